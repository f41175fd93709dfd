"""Sinks and sources for member tables, report tables and saved models.

Member tables are written as many part files (Parquet, or text with a header row),
so the write runs on every executor. Report tables hold a handful of rows and are
written as one text file in report order. Both are read back with a declared schema
and text reads fail fast on a row that does not fit it.

Writing again replaces the earlier output: the new one is written beside its place and,
once complete, takes the place by renaming. Readers, also a plain Spark read, see either
the old or the new output. The old one stays beside it under a hidden name that ends in the
time of its replacement, until you remove it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Text kept byte for byte: no trimming of leading or trailing spaces on either side.
_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


class ScoredTableMissing(FileNotFoundError):
    """The scored member table is not where a report job expects it."""


def replace_output(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Calls ``write`` with a new folder and then puts that folder at ``path``.

    If writing fails, what is at ``path`` stays as it is.
    """
    parent, name = path.rstrip("/").rsplit("/", 1) if "/" in path else (".", path)
    beside = f"{parent}/_{name}.{uuid.uuid4().hex[:8]}"
    write(beside)
    jvm = spark.sparkContext._jvm
    new, place = (jvm.org.apache.hadoop.fs.Path(p) for p in (beside, path))
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    old = jvm.org.apache.hadoop.fs.Path(f"{parent}/_{name}.replaced-{stamp}")
    replaced = fs.exists(place)
    if replaced and not fs.rename(place, old):
        raise OSError(f"cannot set aside the earlier output at {path}")
    if not fs.rename(new, place):
        if replaced:
            fs.rename(old, place)
        raise OSError(f"cannot put the new output {beside} at {path}")
    return path


def write_member_csv(df: DataFrame, path: str) -> str:
    """Write a member table as header-carrying text files, replacing what is at ``path``."""
    return replace_output(df.sparkSession, path, df.write.options(**_TEXT_OPTIONS).csv)


def read_member_csv(spark: SparkSession, path: str, schema: StructType,
                    missing_hint: str = "run the scoring job first") -> DataFrame:
    """Read a member table written by :func:`write_member_csv` with its declared schema.

    A malformed row fails the read. A missing path raises :class:`ScoredTableMissing`.
    """
    try:
        return (spark.read.schema(schema).options(**_TEXT_OPTIONS)
                .option("mode", "FAILFAST").option("enforceSchema", "false").csv(path))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            raise ScoredTableMissing(f"No member table at {path}: {missing_hint}.") from err
        raise


def write_member_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a member table as Parquet or header-carrying text, replacing what is at ``path``."""
    if fmt == "csv":
        return write_member_csv(df, path)
    return replace_output(df.sparkSession, path, df.write.parquet)


def read_member_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                      missing_hint: str = "run the scoring job first") -> DataFrame:
    """Read a member table written by :func:`write_member_table` with its declared schema."""
    if fmt == "csv":
        return read_member_csv(spark, path, schema, missing_hint)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            raise ScoredTableMissing(f"No member table at {path}: {missing_hint}.") from err
        raise


def require_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail with a clear error when a required column is missing or holds a null."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"member table lacks required columns: {', '.join(missing)}")
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    bad = [f"{c} ({row[c]} nulls)" for c in columns if row[c]]
    if bad:
        raise ValueError(f"member table has nulls in required columns: {', '.join(bad)}")
    return df


def write_report_csv(df: DataFrame, path: str, order_by: Sequence[str],
                     drop: Sequence[str] = ()) -> str:
    """Write a small report table as one text file with a header row, in report order.

    ``drop`` names ordering-only columns removed after sorting, so the file holds
    just the report's own columns.
    """
    ordered = df.repartition(1).sortWithinPartitions(*order_by)
    if drop:
        ordered = ordered.drop(*drop)
    return replace_output(df.sparkSession, path, ordered.write.options(**_TEXT_OPTIONS).csv)


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report table written by :func:`write_report_csv`."""
    return read_member_csv(spark, path, schema, missing_hint="export the reports first")
