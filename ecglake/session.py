"""Session-level helpers: table loading, shared work folders and sized broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Archive tables read by the jobs.
TABLES = ("ecg_headers", "ecg_signals", "cohorts", "condition_names", "severity_taxonomy")

# Largest row count of a side that may be broadcast when its rows are narrow keys.
BROADCAST_ROW_LIMIT = 2_000_000


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers, once per context.

    On a local master the package sources are zipped and added with
    `addPyFile`, as `--py-files` would, so kernels run in `mapInArrow` import
    them wherever the driver was started; a zip is immutable, so workers never
    change what was shipped. A cluster job ships the package itself
    (`--py-files` or an installed package), so nothing is staged there.
    """
    sc = spark.sparkContext
    key = (id(sc), sc.applicationId)
    if key in _SHIPPED or not sc.master.startswith("local"):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package)
    path = os.path.join(tempfile.mkdtemp(prefix="ecglake-code-"), "ecglake.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for root, dirs, files in os.walk(package):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    archive.write(full, os.path.relpath(full, parent))
    sc.addPyFile(path)
    _SHIPPED.add(key)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One archive table, stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All archive tables of a folder, lazily."""
    return {name: read_table(spark, folder, name) for name in TABLES}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir).

    On a local master without one, a fresh folder is made and set, so tests and
    single-machine runs work; a cluster must name a shared folder itself.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="ecglake-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one job run."""
    return f"{shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, limit_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark df for broadcast only after counting it below limit_rows.

    The count is one narrow job over a key table; beyond the limit the join is
    left to Spark's shuffle strategies.
    """
    if df.count() <= limit_rows:
        return F.broadcast(df)
    return df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise df into the shared checkpoint folder, surviving executor loss."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of df (broadcast, no shuffle)."""
    key = "_scalar_key"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(one_row.withColumn(key, F.lit(1))), key).drop(key)
