"""Web archives written from and read back as tables of payload chunks.

A payload travels as rows of a record id, a chunk number and at most a few
hundred kilobytes, so no task holds an oversized record as one value. Readers
carry a running digest over the chunks; the last chunk's row has the payload's
full size and digest.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecglake.llm import files
from ecglake.session import cut_lineage, new_work_dir, ship_package

CHUNK_BYTES = 256 * 1024
_RECORD = "<urn:page:{}>"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digested(pages: DataFrame, key: str, payload: str) -> DataFrame:
    """The pages' key and payload as bytes (null counts as empty) with its size and SHA-1."""
    whole = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    return pages.select(F.col(key).cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), whole.alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1("payload")})


def with_revisits(records: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Append refers_to: the largest page id with the same payload, for all other pages of at least `min_bytes`.

    Only digests that occur more than once are joined back. Pages that repeat
    the largest id itself are all kept as responses.
    """
    copies = (
        records.where(F.col("payload_bytes") >= min_bytes).groupBy(F.col("payload_digest").alias("_digest"))
        .agg(F.max("page_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    )
    joined = records.join(files.written(copies, "repeated-payloads"), F.col("payload_digest") == F.col("_digest"), "left")
    return joined.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first"))).drop("_digest", "_first")


def chunked(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per chunk of each payload, in order; an empty payload and a revisit have one empty chunk."""
    size = F.when(F.col("refers_to").isNull(), F.col("payload_bytes")).otherwise(0)
    numbers = F.sequence(F.lit(0), (F.greatest(size - 1, F.lit(0)) / chunk_bytes).cast("int"))
    start = F.col("chunk") * chunk_bytes + 1
    data = F.when(F.col("refers_to").isNull(), F.substring(F.col("payload"), start, F.lit(chunk_bytes))).otherwise(F.lit(b""))
    return records.withColumn("chunk", F.explode(numbers)).withColumn("data", data).drop("payload")


def _header(row: dict, date: str) -> bytes:
    """Head of a record and of the HTTP message in it."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _RECORD.format("" if row["page_id"] is None else row["page_id"])),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{row['payload_digest']}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", len(http) + (0 if revisit else row["payload_bytes"])),
    ]
    if row["url"]:
        fields.append(("WARC-Target-URI", "".join(f"%{b:02X}" if b <= 32 else chr(b) for b in row["url"].encode()).encode("latin-1").decode()))
    if revisit:
        fields += [("WARC-Refers-To", _RECORD.format(row["refers_to"])), ("WARC-Profile", _PROFILE)]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + http


def write_archives(chunks: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one compressed archive per partition, each record a gzip member of its own.

    `chunks` comes from `chunked`, in its order. Returns path and n_records of
    each file, materialised, so that it names only files of tasks that succeeded.
    """
    ship_package(chunks.sparkSession)
    heads = ["page_id", "url", "payload_bytes", "payload_digest", "refers_to", "chunk"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        n, member = 0, None
        with files.new_file(folder, f"pages-{TaskContext.get().partitionId():06d}", ".warc.gz") as (sink, path):
            for batch in (b for part in ([first], batches) for b in part):
                columns = [batch.column(k).to_pylist() for k in heads]
                for values, data in zip(zip(*columns, strict=True), batch.column("data"), strict=True):
                    row = dict(zip(heads, values, strict=True))
                    if row["chunk"] == 0:
                        if member:
                            sink.write(member.compress(b"\r\n\r\n") + member.flush())
                        member = zlib.compressobj(1, zlib.DEFLATED, 31)
                        sink.write(member.compress(_header(row, date)))
                        n += 1
                    sink.write(member.compress(data.as_buffer()))
            if member:
                sink.write(member.compress(b"\r\n\r\n") + member.flush())
        yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})

    return cut_lineage(chunks.select(*heads, "data").mapInArrow(run, "path string, n_records long"))


def read_archives(archives: DataFrame, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunks of all records in the archives, one task per file.

    Columns: page_id, url, record_type, refers_to, chunk, data, payload_bytes and
    payload_digest so far, and last. On the last chunk they are those of the full
    payload; a revisit has one chunk, with the size and digest its header
    states. A payload that doesn't match its header's digest raises an error.
    """
    ship_package(archives.sparkSession)
    schema = ("page_id long, url string, record_type string, refers_to long, chunk int, data binary, payload_bytes long, "
              "payload_digest string, last boolean")
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                for row in chunks_in(path, chunk_bytes):
                    rows.append(row if with_data else (*row[:5], None, *row[6:]))
                    held += len(row[5]) if with_data else 0
                    if len(rows) >= 5000 or held >= 32 * CHUNK_BYTES:
                        yield _batch(rows, names)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows, names)

    return archives.mapInArrow(run, schema)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def _fields(source) -> dict[str, str]:
    """Header lines up to the empty one."""
    out = {}
    while line := source.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8").partition(":")
        out[name.lower()] = value.strip()
    return out


def _page(record_id: str | None) -> int | None:
    digits = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def chunks_in(path: str, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Stream the chunk rows of one archive, never holding more than a chunk of a payload."""
    system, name = files.locate(path)
    with system.open_input_stream(name) as stream, io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20) as source:
        while version := source.readline():
            if not version.strip():
                continue
            warc = _fields(source)
            source.readline()
            size = int(_fields(source)["content-length"])
            stated = warc["warc-payload-digest"].removeprefix("sha1:")
            head = (_page(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"], _page(warc.get("warc-refers-to")))
            if warc["warc-type"] == "revisit":
                yield (*head, 0, b"", size, stated, True)
                continue
            digest, done, chunk = hashlib.sha1(), 0, 0
            while True:
                data = source.read(min(chunk_bytes, size - done))
                digest.update(data)
                done += len(data)
                if done < size and not data or done == size and digest.hexdigest() != stated:
                    raise ValueError(f"record {warc['warc-record-id']} in {path} is damaged")
                yield (*head, chunk, data, done, digest.hexdigest(), done == size)
                if done == size:
                    break
                chunk += 1


def archive_pages(spark, folder: str) -> DataFrame:
    """Write every page to web archives, read them back, and return each record's type, size and digest."""
    records = with_revisits(digested(spark.read.parquet(f"{folder}/pages.parquet"), "page_id", "html"))
    archives = write_archives(chunked(records), new_work_dir(spark, "web-archives"))
    return read_archives(archives, with_data=False).where("last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
