"""Queries compared with their reference SQL run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from ecglake import jobs
from ecglake.sql import reference_sql

TABLES = ("ecg_headers", "ecg_signals", "cohorts", "condition_names", "severity_taxonomy")

CASES = {
    "scan_records": (reference_sql.read("sources/scan_records.sql"), jobs.scan_records),
    "header_metadata": (reference_sql.read("sources/header_metadata.sql"), jobs.header_metadata),
    "code_dictionary": (reference_sql.read("sources/code_dictionary.sql"), jobs.code_dictionary),
    "diagnosis_names": (reference_sql.composed("sources/diagnosis_names.sql"), jobs.diagnosis_names),
    "cohort_filter": (reference_sql.composed("sources/cohort_filter.sql"), jobs.cohort_filter),
    "coerce_age": (reference_sql.composed("operators/coerce_age.sql"), jobs.coerce_age),
    "age_bands": (reference_sql.composed("operators/age_bands.sql", ("header_metadata", "coerce_age")), jobs.age_bands),
    "severity_label": (reference_sql.composed("operators/severity_label.sql"), jobs.severity_label),
    "age_split": (reference_sql.composed("operators/age_split.sql", ("header_metadata", "coerce_age")), jobs.age_split),
    "encode_labels": (reference_sql.composed("operators/encode_labels.sql", ("header_metadata", "severity_label")),
                      jobs.encode_labels),
    "unclassified_code_sets": (reference_sql.composed("operators/unclassified_code_sets.sql",
                                                      ("header_metadata", "severity_label")), jobs.unclassified_code_sets),
}


def normal(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def duck(folder, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    sql, query = CASES[name]
    cols, expected = duck(folder, sql)
    df = query(spark, folder).select(*cols)
    got = sorted((tuple(normal(v) for v in r) for r in df.collect()), key=repr)
    want = sorted((tuple(normal(v) for v in r) for r in expected), key=repr)
    assert got == want
