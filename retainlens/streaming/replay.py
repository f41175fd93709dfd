"""Feeds a stored receipt log to the streaming jobs, to fill their outputs from the past.

The log is written once more as files by quarter of arrival, oldest first, and the jobs read
that folder as they read newly arriving receipts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlens.session import new_work_dir
from retainlens.sources import read_table
from retainlens.streaming import transactions as streams


def arrival_files(receipts: DataFrame, out_dir: str, files: int = 8) -> str:
    """Write receipts into one folder for each quarter of arrival, the oldest first.

    The log is read once, to sort it by quarter; each folder then reads its own quarter only.
    A folder has ``files`` files at most, however many receipts arrived.
    """
    spark, by_quarter = receipts.sparkSession, f"{out_dir}-by-quarter"
    (receipts.withColumn("quarter", F.to_date(F.date_trunc("quarter", F.col("ingested_at"))))
     .write.partitionBy("quarter").parquet(by_quarter))
    dealt = spark.read.parquet(by_quarter)
    starts = sorted(r["quarter"] for r in dealt.select("quarter").distinct().collect())
    for at, start in enumerate(starts):
        (dealt.where(F.col("quarter") == F.lit(start)).drop("quarter").coalesce(files)
         .write.parquet(f"{out_dir}/part={at:05d}"))
    return out_dir


def _replayed(spark: SparkSession, data_dir: str, start: Callable) -> str:
    work = new_work_dir(spark, "replay")
    files = spark.sparkContext.defaultParallelism
    source = arrival_files(read_table(spark, data_dir, "pos_transactions"), f"{work}/arrivals",
                           files)
    query = start(streams.receipt_stream(spark, f"{source}/*", files_per_trigger=files),
                  f"{work}/out", f"{work}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return f"{work}/out"


def streaming_transactions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The receipt log with corrections applied, maintained from the log read as a stream."""
    return streams.current_clean_receipts(
        spark, _replayed(spark, data_dir, streams.start_clean_receipts))


def streaming_member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-member visits and spend, maintained from the receipt log read as a stream."""
    return streams.current_member_profile(
        spark, _replayed(spark, data_dir, streams.start_member_profile))
