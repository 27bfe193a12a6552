"""The record tree: find headers, pair them with waveform files, parse and validate.

A record is a `.hea` header exactly two folders below the tree root and the
`.mat` file beside it; the file stem is the record id. Stems repeat (copied
folders, a placeholder stem), so one header per id is chosen: the least path.

Everything here is native Spark SQL. The choice of one header per id is a
partial aggregate joined back on the unique header path, so an id held by a
large share of the files never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecglake.schemas import DEFAULT_ROOT

# MAT level-4 header of a usable waveform as hex: type 30 (int16), 12 rows,
# then (after the column count) imaginary flag 0, name length 4 and "val\0".
MAT_TYPE_AND_ROWS_HEX = "1E0000000C000000"
MAT_TAIL_HEX = "000000000400000076616C00"
MAT_HEADER_BYTES = 24
MAT_ROWS = 12


def _stem_pattern() -> str:
    return r"^([^/]+)/([^/]+)/([^/]+)\.hea$"


def record_id_of(header_path: Column, root: str = DEFAULT_ROOT) -> Column:
    """The record id of a header path, or null where the path isn't that of a scannable header under root."""
    prefix = root.rstrip("/") + "/"
    rest = F.substring(header_path, len(prefix) + 1, 1 << 30)
    return F.when(header_path.startswith(prefix) & rest.rlike(_stem_pattern()), F.regexp_extract(rest, _stem_pattern(), 3))


def scan_records(headers: DataFrame, signals: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """One row per scannable header: record id, paths, chosen flag and file times.

    Columns: record_id, header_path, signal_path, chosen, header_modified_at,
    signal_modified_at.
    """
    prefix = root.rstrip("/") + "/"
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    scannable = (
        headers
        .where(F.col("path").startswith(prefix))
        .select(
            F.col("path").alias("header_path"),
            F.col("modified_at").alias("header_modified_at"),
            rest.alias("rest"),
        )
        .where(F.col("rest").rlike(_stem_pattern()))
        .select(
            F.regexp_extract("rest", _stem_pattern(), 3).alias("record_id"),
            "header_path",
            "header_modified_at",
        )
    )
    # Signal files keyed by the header path they belong to, so both joins
    # below share one partitioning on header_path.
    signal_side = signals.select(
        F.concat(F.expr("left(path, length(path) - 4)"), F.lit(".hea")).alias("header_path"),
        F.col("path").alias("signal_path"),
        F.col("modified_at").alias("signal_modified_at"),
    ).where(F.col("signal_path").endswith(".mat"))
    least = (
        scannable.groupBy("record_id")
        .agg(F.min("header_path").alias("header_path"))
        .select("header_path", F.lit(True).alias("chosen"))
    )
    return (
        scannable
        .join(signal_side, "header_path", "left")
        .join(least, "header_path", "left")
        .select(
            "record_id",
            "header_path",
            "signal_path",
            F.coalesce(F.col("chosen"), F.lit(False)).alias("chosen"),
            "header_modified_at",
            "signal_modified_at",
        )
    )


def _field(texts: Column, name: str) -> Column:
    """Value of the last comment text starting `name:`: between 1st and 2nd colon, trimmed."""
    hits = F.filter(texts, lambda t: t.startswith(f"{name}:"))
    last = F.try_element_at(hits, F.lit(-1))
    value = F.try_element_at(F.split(last, ":", -1), F.lit(2))
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def parse_header_text(content: Column) -> dict[str, Column]:
    """Column expressions for age, sex, diagnosis codes and recording time of a header."""
    lines = F.transform(F.split(content, "\n", -1), lambda line: F.regexp_replace(line, "\r$", ""))
    comments = F.filter(lines, lambda line: line.startswith("#"))
    texts = F.transform(comments, lambda line: F.ltrim(F.substring(line, 2, 1 << 30)))
    dx = _field(texts, "Dx")
    codes = F.filter(
        F.transform(F.split(dx, ",", -1), lambda c: F.regexp_replace(c, r"^\s+|\s+$", "")),
        lambda c: c != "",
    )
    first = F.split(F.regexp_replace(F.try_element_at(lines, F.lit(1)), r"^\s+", ""), r"\s+", -1)
    stamp = F.concat_ws(" ", F.try_element_at(first, F.lit(5)), F.try_element_at(first, F.lit(6)))
    return {
        "age": _field(texts, "Age"),
        "sex": _field(texts, "Sex"),
        "diagnosis_code": F.when(dx.isNotNull(), codes),
        "recorded_at": F.try_to_timestamp(stamp, F.lit("HH:mm:ss dd/MM/yyyy")),
    }


def repeated_ids(scan: DataFrame) -> DataFrame:
    """Record ids held by more than one scannable header, with their chosen (least) header path."""
    return scan.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("header_path").alias("_least")
    ).where(F.col("_n") > 1).select("record_id", "_least")


def chosen_headers(headers: DataFrame, scan: DataFrame, root: str = DEFAULT_ROOT,
                   limit_rows: int = 2_000_000, repeated: DataFrame | None = None) -> DataFrame:
    """(record_id, header_path, content) of chosen headers.

    Header text is filtered where it is read: a header is chosen when its
    record id occurs once, or when it is the least path of a repeated id. The
    repeated ids are a small table broadcast after its size is checked; past
    the limit the chosen paths are joined instead.
    """
    prefix = root.rstrip("/") + "/"
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    text = headers.where(F.col("path").startswith(prefix) & rest.rlike(_stem_pattern())).select(
        F.regexp_extract(rest, _stem_pattern(), 3).alias("record_id"), F.col("path").alias("header_path"), "content")
    repeated = repeated_ids(scan) if repeated is None else repeated
    if repeated.count() <= limit_rows:
        return text.join(F.broadcast(repeated), "record_id", "left").where(
            F.col("_least").isNull() | (F.col("_least") == F.col("header_path"))).drop("_least")
    chosen = scan.where("chosen").select("header_path")
    return text.join(chosen, "header_path", "left_semi")


def header_metadata(headers: DataFrame, scan: DataFrame, root: str = DEFAULT_ROOT,
                    repeated: DataFrame | None = None) -> DataFrame:
    """Patient fields parsed from each chosen header.

    Columns: record_id, age (text), sex (text), diagnosis_code array<string>, recorded_at.
    """
    fields = parse_header_text(F.col("content"))
    return chosen_headers(headers, scan, root, repeated=repeated).select(
        "record_id",
        fields["age"].alias("age"),
        fields["sex"].alias("sex"),
        fields["diagnosis_code"].alias("diagnosis_code"),
        fields["recorded_at"].alias("recorded_at"),
    )


def mat_columns(content: Column) -> Column:
    """Column count N of a usable 12 x N int16 MAT level-4 file, else null."""
    head = F.hex(F.substring(content, 1, MAT_HEADER_BYTES))
    cols_hex = F.concat(
        F.substring(head, 23, 2), F.substring(head, 21, 2), F.substring(head, 19, 2), F.substring(head, 17, 2)
    )
    n = F.conv(cols_hex, 16, 10).cast("bigint")
    size = F.octet_length(content)
    usable = (
        (size >= MAT_HEADER_BYTES)
        & (F.substring(head, 1, 16) == MAT_TYPE_AND_ROWS_HEX)
        & (F.substring(head, 25, 24) == MAT_TAIL_HEX)
        & (n >= 1)
        & (size == F.lit(MAT_HEADER_BYTES) + F.lit(2 * MAT_ROWS) * n)
    )
    return F.when(usable, n.cast("int"))


def signal_files(signals: DataFrame) -> DataFrame:
    """Per waveform file: its path and usable column count (null when unusable).

    A file listing that already carries the decoded `n_samples` (and no
    content) is taken as it is.
    """
    if "content" not in signals.columns and "n_samples" in signals.columns:
        return signals.select(F.col("path").alias("signal_path"), F.col("n_samples").cast("int"))
    return signals.select(F.col("path").alias("signal_path"), mat_columns(F.col("content")).alias("n_samples"))


def ingest_outcome(scan: DataFrame, signals: DataFrame) -> DataFrame:
    """Per scannable header, whether it is ingested and why not.

    Columns: record_id, header_path, signal_path, n_samples, status where status
    is 'stored', 'duplicate_id', 'no_signal' or 'bad_signal' (first that applies).
    """
    files = signal_files(signals)
    joined = scan.join(files, "signal_path", "left")
    status = (
        F.when(~F.col("chosen"), "duplicate_id")
        .when(F.col("signal_path").isNull(), "no_signal")
        .when(F.col("n_samples").isNull(), "bad_signal")
        .otherwise("stored")
    )
    return joined.select(
        "record_id",
        "header_path",
        "signal_path",
        F.when(status == "stored", F.col("n_samples")).alias("n_samples"),
        status.alias("status"),
    )


def _signal_pattern() -> str:
    return r"^([^/]+)/([^/]+)/([^/]+)\.mat$"


def stored_waveform_files(scan: DataFrame, signals: DataFrame, root: str = DEFAULT_ROOT,
                          limit_rows: int = 2_000_000, repeated: DataFrame | None = None) -> DataFrame | None:
    """(record_id, content) of stored records, filtered on the waveform side without shuffling content.

    A waveform file is stored when it is usable, sits at the scannable depth,
    has a header, and its header is its record id's chosen one. Most record
    ids occur once, so only two exception tables are needed: record ids held
    by several headers, with their chosen header path, and waveform files that
    have no header. Both are small key tables; each is broadcast after its
    size is checked. Returns None when either is over the limit, in which
    case the caller joins on the full key set instead.
    """
    prefix = root.rstrip("/") + "/"
    repeated = repeated_ids(scan) if repeated is None else repeated
    listing = signals.select(F.col("path").alias("signal_path")).where(
        F.col("signal_path").startswith(prefix)
        & F.substring("signal_path", len(prefix) + 1, 1 << 30).rlike(_signal_pattern())
    )
    headerless = listing.join(scan.select("signal_path").where(F.col("signal_path").isNotNull()), "signal_path", "left_anti")
    if repeated.count() > limit_rows or headerless.count() > limit_rows:
        return None
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    files = (
        signals.where(F.col("path").startswith(prefix) & rest.rlike(_signal_pattern()))
        .select(
            F.regexp_extract(rest, _signal_pattern(), 3).alias("record_id"),
            F.col("path").alias("signal_path"),
            F.concat(F.expr("left(path, length(path) - 4)"), F.lit(".hea")).alias("header_path"),
            "content",
        )
        .where(mat_columns(F.col("content")).isNotNull())
    )
    kept = (
        files.join(F.broadcast(repeated), "record_id", "left")
        .where(F.col("_least").isNull() | (F.col("_least") == F.col("header_path")))
        .join(F.broadcast(headerless), "signal_path", "left_anti")
    )
    return kept.select("record_id", "content")


def lost_recordings(headers: DataFrame, signals: DataFrame, scan: DataFrame) -> DataFrame:
    """Headers that lose their record id to another one, and whether a recording is lost with them.

    'unusable' has no usable waveform, 'copy' the same waveform bytes as a
    header of that id with a lesser path, and 'lost' is a recording of its own.
    Waveforms are compared by SHA-256 digests, so their bytes aren't moved.
    """
    digests = signals.where(mat_columns(F.col("content")).isNotNull()).select(
        F.col("path").alias("signal_path"), F.sha2("content", 256).alias("digest"))
    held = scan.select("record_id", "header_path", "signal_path", "chosen").join(digests, "signal_path", "left")
    first = held.where(F.col("digest").isNotNull()).groupBy("record_id", "digest").agg(F.min("header_path").alias("first_path"))
    kept = repeated_ids(scan).select("record_id", F.col("_least").alias("kept_path"))
    status = F.when(F.col("digest").isNull(), "unusable").when(F.col("first_path") < F.col("header_path"), "copy").otherwise("lost")
    fields = parse_header_text(F.col("content"))
    texts = headers.select(F.col("path").alias("header_path"), *(fields[c].alias(c) for c in ("age", "sex", "recorded_at")))
    return (
        held.where(~F.col("chosen")).join(first, ["record_id", "digest"], "left").join(kept, "record_id").join(texts, "header_path")
        .select("header_path", "record_id", "kept_path", status.alias("status"), "age", "sex", "recorded_at")
    )
