"""Read the input tables of a data folder with their declared schemas."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from retainlens.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``; known tables are read with their declared schema.

    Parquet scans push filters and column selections down, so callers should select
    and filter on the returned frame rather than on a collected copy.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def table_state(spark: SparkSession, data_dir: str, names: Sequence[str]) -> str:
    """A digest of the tables' file names, sizes and times, which changes when their rows do."""
    jvm = spark.sparkContext._jvm
    found = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = [fs.getFileStatus(path)]
        while files:
            file = files.pop()
            if file.isDirectory():
                files += fs.listStatus(file.getPath())
            else:
                found.append((file.getPath().toString(), file.getLen(),
                              file.getModificationTime()))
    return hashlib.sha256(repr(sorted(found)).encode()).hexdigest()
