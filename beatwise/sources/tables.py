"""Reading the stored tables a job works on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def stream_glob(path: str) -> str:
    """A path the file stream source accepts for a single file or a folder.

    The file stream source lists a folder or a glob; a path to one file is
    turned into an equivalent glob that matches only that file.
    """
    local = path.removeprefix("file:")
    if "://" in path and not path.startswith("file:"):
        return path
    if os.path.isfile(local):
        head, tail = os.path.split(path)
        return f"{head}/[{tail[0]}]{tail[1:]}"
    return path
