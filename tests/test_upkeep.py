"""Drift of features, alert thresholds and placement in cohorts, against plain Python."""

import random
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from ecglake.operators import metrics, sampling


def largest_gap(month, base):
    if not month or not base:
        return None
    share = lambda rows, x: sum(v <= x for v in rows) / len(rows)
    return max(abs(share(month, x) - share(base, x)) for x in month + base)


def test_thresholds_equal_a_search_over_all(spark):
    rng = random.Random(5)
    rows = []
    for i in range(240):
        p = [rng.randint(0, 9) / 10 for _ in range(4)]
        rows.append((f"r{i}", rng.choice([0, 0, 1, 2]), p.index(max(p)), p))
    scored = spark.createDataFrame(rows, "record_id string, label int, prediction int, probability array<double>")
    ids = lambda part: spark.createDataFrame([(r[0],) for r in part], "record_id string")
    tune, held = rows[:150], rows[150:]
    got = {r.label: r for r in metrics.tune_thresholds(scored, ids(tune), ids(held), k=4).collect()}
    assert sorted(got) == [1, 2, 3]

    def rates(part, c, t):
        own, other = [r for r in part if r[1] == c], [r for r in part if r[1] != c]
        return Fraction(sum(r[3][c] >= t for r in own), len(own)), Fraction(sum(r[3][c] < t for r in other), len(other))

    for c in (1, 2):
        best = min({r[3][c] for r in tune}, key=lambda t: (-sum(rates(tune, c, t)), t))
        r = got[c]
        assert r.threshold == best
        expected = [*rates(tune, c, best), *rates(held, c, best)]
        found = [r.tuned_sensitivity, r.tuned_specificity, r.checked_sensitivity, r.checked_specificity]
        assert all(abs(a - b) < 1e-12 for a, b in zip(found, expected))
        own = [x for x in held if x[1] == c]
        assert abs(r.plain_sensitivity - sum(x[2] == c for x in own) / len(own)) < 1e-12
    assert got[3].threshold is None and got[3].checked_specificity is None and got[3].plain_sensitivity is None


def test_cohorts_keep_their_records_and_place_new_ones(spark):
    records = spark.range(400).select(F.format_string("r%03d", "id").alias("record_id"),
                                      F.when(F.col("id") % 10 == 0, "rare").otherwise("common").alias("diagnosis_label"))
    listed = [("r001", "validation"), ("r001", "development"), ("r002", "validation"), ("r002", "validation"), ("r003", "review")]
    cohorts = spark.createDataFrame(listed, "record_id string, cohort string")
    first = sampling.place_in_cohorts(records, cohorts).collect()
    found = {r.record_id: r for r in first}
    assert len(first) == len(found) == 400
    assert (found["r001"].cohort, found["r002"].cohort) == ("development", "validation")
    assert found["r003"].listed_in is None
    new = [r for r in first if r.listed_in is None]
    total, drawn = Counter(r.diagnosis_label for r in new), Counter(r.diagnosis_label for r in new if r.cohort == "validation")
    assert all(abs(drawn[g] - 0.2 * total[g]) <= 1 for g in total)
    again = sampling.place_in_cohorts(records.orderBy(F.rand()), spark.createDataFrame(first).select("record_id", "cohort")).collect()
    assert {r.record_id: r.cohort for r in again} == {r.record_id: r.cohort for r in first}
    assert sorted(sampling.place_in_cohorts(records.repartition(7), cohorts).collect()) == sorted(first)
