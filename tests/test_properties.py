"""Property tests: brute-force agreement and independence from row order and partitioning."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ecglake.operators import beats, metrics

FS = 500

peak_lists = st.lists(st.integers(min_value=0, max_value=6000), min_size=0, max_size=25, unique=True).map(sorted)


def brute_force_rates(peaks):
    """Rates by the beat rules written out directly: interval check on detected peaks, recomputed between survivors."""
    p = np.asarray(peaks)
    if p.size < 2:
        return []
    rr = np.diff(p) / FS
    kept = p[1:][(rr >= 0.2) & (rr <= 2.0)]
    return list(60.0 / (np.diff(kept) / FS)) if kept.size >= 2 else []


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(peak_lists, min_size=1, max_size=6))
def test_heart_rate_metrics_match_brute_force(spark, records):
    rows = [(f"r{i}", FS, 6000, p) for i, p in enumerate(records)]
    df = spark.createDataFrame(rows, "record_id string, fs int, n_samples int, peaks array<int>")
    got = {r.record_id: r for r in beats.heart_rate_metrics(df).collect()}
    for rid, _, _, p in rows:
        rates = brute_force_rates(p)
        r = got[rid]
        if not rates:
            assert r.mean_hr is None and r.std_hr is None
            continue
        assert r.median_hr == pytest.approx(float(np.median(rates)))
        assert r.mean_hr == pytest.approx(float(np.mean(rates)))
        assert r.std_hr == pytest.approx(float(np.std(rates)), abs=1e-9)
        assert (r.min_hr, r.max_hr) == (pytest.approx(min(rates)), pytest.approx(max(rates)))


scored_rows = st.lists(
    st.tuples(st.integers(0, 7), st.integers(0, 7), st.lists(st.integers(1, 9), min_size=8, max_size=8)),
    min_size=1, max_size=40,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(scored_rows, st.integers(1, 5))
def test_evaluation_ignores_order_and_partitioning(spark, rows, parts):
    data = [(f"r{i:03d}", y, p, [w / sum(ws) for w in ws]) for i, (y, p, ws) in enumerate(rows)]
    schema = "record_id string, label int, prediction int, probability array<double>"
    a = spark.createDataFrame(data, schema)
    b = spark.createDataFrame(list(reversed(data)), schema).repartition(parts)

    def rounded(rows):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)

    def snap(df):
        return (rounded(metrics.macro_scores(df).collect()),
                rounded(metrics.roc_one_vs_rest(df).collect()),
                rounded(metrics.confusion_matrix(df).collect()))

    assert snap(a) == snap(b)
