"""Files that tasks write and read in the cluster's shared folder through Arrow's file systems."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame

from ecglake.session import new_work_dir


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file: a local path, or a URI such as file:, hdfs:, s3: or gs:."""
    return fs.FileSystem.from_uri(uri)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Spark then knows its real size: joins broadcast it only below the session's
    threshold and shuffle it beyond.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def new_file(folder: str, prefix: str, suffix: str):
    """Open a fresh file for writing; yields the stream and the file's URI.

    Each call takes a name of its own, so a repeated or speculative task never
    touches another attempt's file. Readers use only files named in the table
    that the successful attempts returned.
    """
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    name = f"{prefix}-{uuid.uuid4().hex}{suffix}"
    with system.open_output_stream(f"{path.rstrip('/')}/{name}") as stream:
        yield stream, f"{folder.rstrip('/')}/{name}"
