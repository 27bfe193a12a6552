"""Ingest pieces: header parsing, waveform validation, the patient CSV round trip and snapshots."""

import csv
import os
import struct
import tempfile

import pyarrow as pa
from pyspark.sql import functions as F

from ecglake import jobs, session
from ecglake.plans import archive
from ecglake.plans.archive import Archive
from ecglake.sources import dictionary, records


def test_header_fields_follow_the_comment_rules(spark):
    # Made-up header text with CRLF ends, repeats, a lower-case dx line and padded values.
    text = ("R1 12 500 5000 08:30:00 15/03/2021\r\n"
            "R1.mat 16+24 1000/mV 16 0 -12 1234 0 I\r\n"
            "#Age:  58 \r\n#Age: 61\r\n#Sex: f\r\n#dx: 1\r\n# Dx: 426783006, 164889003,,426783006\r\n#Note: a:b")
    df = spark.createDataFrame([(text,), ("#Dx:\n#Age: NaN",), ("no comments",)], "content string")
    fields = records.parse_header_text(F.col("content"))
    rows = df.select(*[c.alias(k) for k, c in fields.items()]).collect()
    assert rows[0].age == "61" and rows[0].sex == "f"
    assert rows[0].diagnosis_code == ["426783006", "164889003", "426783006"]
    assert str(rows[0].recorded_at).startswith("2021-03-15 08:30:00")
    assert rows[1].diagnosis_code == [] and rows[1].age == "NaN" and rows[1].sex is None
    assert rows[2].diagnosis_code is None and rows[2].recorded_at is None


def mat(kind=30, rows=12, cols=3, imag=0, name=b"val\x00", values=None, extra=b""):
    head = struct.pack("<5i", kind, rows, cols, imag, len(name)) + name
    body = struct.pack(f"<{rows * cols}h", *(values or range(rows * cols)))
    return head + body + extra


def test_waveform_validation(spark):
    files = [("good", mat()), ("doubles", mat(kind=0)), ("eleven", mat(rows=11)), ("short", mat()[:-2]),
             ("long", mat(extra=b"\x00\x00")), ("empty", b""), ("text", b"not a matrix at all, really")]
    df = spark.createDataFrame(files, "name string, content binary")
    got = {r.name: r.n for r in df.select("name", records.mat_columns(F.col("content")).alias("n")).collect()}
    assert got == {"good": 3, "doubles": None, "eleven": None, "short": None, "long": None, "empty": None, "text": None}


def test_lookup_of_one_record(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    least = Archive.open(spark, folder).stored_ids.agg(F.min("record_id")).first()[0]
    rows = jobs.record_lookup(spark, folder).collect()
    assert {r.record_id for r in rows} == {least} and len(rows) == 12
    assert jobs.record_lookup(spark, folder, "no such record").count() == 0


def test_code_csv_keeps_names_exactly(spark, tmp_path):
    names = {"1": 'with "quotes", commas ', "22": "é 漢", "3": " two\nlines"}
    with open(tmp_path / "codes.csv", "w", newline="") as f:
        writer = csv.writer(f)
        writer.writerows([["Full Name", "Acronym", "Snomed_CT"], *([name, "x", code] for code, name in names.items())])
    got = dictionary.read_code_csv(spark, str(tmp_path / "codes.csv")).collect()
    assert {str(r.snomed_ct): r.full_name for r in got} == names


def test_lost_recordings_and_copies(spark):
    """Made-up headers of one record id: the kept one, a copy, two that share a lost recording, one without a waveform."""
    content = {"a": 1, "b": 1, "c": 2, "d": 2, "e": None}
    headers = spark.createDataFrame([(f"/t/{d}/x/r.hea", None, "r 12 500 3\n#Age: 5\n") for d in content], "path string, modified_at timestamp, content string")
    files = [(f"/t/{d}/x/r.mat", None, bytearray(mat(values=[v] * 36))) for d, v in content.items() if v]
    signals = spark.createDataFrame(files, "path string, modified_at timestamp, content binary")
    found = records.lost_recordings(headers, signals, records.scan_records(headers, signals, "/t")).collect()
    assert {r.header_path[3]: r.status for r in found} == {"b": "copy", "c": "lost", "d": "copy", "e": "unusable"}
    assert {(r.kept_path, r.age) for r in found} == {("/t/a/x/r.hea", "5")}


def test_batches_of_waveform_files_are_bounded_by_bytes(spark):
    archive.tune_session(spark)
    files = spark.range(0, 100, numPartitions=1).select(F.repeat(F.lit("x"), 120_000).cast("binary").alias("content"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(batch)], "bytes": [batch.nbytes]})

    found = files.mapInArrow(sizes, "n long, bytes long").collect()
    assert sum(r.n for r in found) == 100
    assert max(r.bytes for r in found) < 2 * archive.ARROW_BATCH_BYTES
