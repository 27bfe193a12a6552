"""Code census and taxonomy revisions on small made-up tables."""

from ecglake.operators import labels
from ecglake.schemas import TAXONOMY_SCHEMA
from ecglake.sources import dictionary

TAXONOMY = [("1", "Severe", 2, 0), ("2", "Mild", 1, 1), ("9", "Others", 0, 2)]
RECORDS = [("a", ["1", "1", "01"]), ("b", ["2", "5"]), ("c", ["5"]), ("d", None), ("e", []), ("f", ["2", "1"])]


def test_code_census(spark):
    taxonomy = spark.createDataFrame(TAXONOMY, TAXONOMY_SCHEMA)
    records = spark.createDataFrame(RECORDS, "record_id string, diagnosis_code array<string>")
    names = spark.createDataFrame([(1, "one"), (5, "five")], "code long, name string")
    got = dictionary.code_census(labels.severity_label(records, taxonomy), names, taxonomy).collect()
    assert {tuple(r) for r in got} == {
        ("1", "one", "Severe", 2, 0), ("01", "one", None, 1, 0), ("2", None, "Mild", 2, 0), ("5", "five", None, 2, 1)}


def test_revised_taxonomy_moves_records(spark):
    revised = spark.createDataFrame(TAXONOMY, TAXONOMY_SCHEMA)
    previous = revised.where("code <> '1'")
    records = spark.createDataFrame(RECORDS, "record_id string, diagnosis_code array<string>")
    got = {(r.previous_label, r.revised_label): (r.n_records, r.percent) for r in labels.relabelled(records, previous, revised).collect()}
    assert got == {("Others", "Severe"): (1, 25.0), ("Others", "Others"): (3, 75.0), ("Mild", "Mild"): (1, 50.0), ("Mild", "Severe"): (1, 50.0)}
