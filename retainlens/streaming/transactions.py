"""The receipt log and member activity profile, maintained from a stream of receipts.

Receipts arrive in ingestion order; corrections and re-sends may arrive months
after the sale. Two streaming queries keep the results current:

* **Clean receipts.** Each micro-batch appends the newest version of its receipts, and
  readers take the newest of all batches. No state is held and no row is ever too late.
* **Member profile.** Each micro-batch is merged into a log of receipt versions, kept in
  ranges of receipt numbers. Numbers follow the time of sale, so a batch reads only the few
  ranges it touches to find each receipt's previous version, also when a correction moves
  the sale to another day or member. It writes deltas for each member and day: what the
  previous version had added is taken back, and the new version is added. The profile is
  the sum of the deltas.

Micro-batches only append. Deltas carry their batch id and an attempt id, and
readers count only the newest attempt of each batch; versions of a replayed batch
are exact copies, and lookups read only versions of earlier batches. A restart
from the checkpoint therefore never counts a row twice, and nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retainlens.operators.activity import CHURN_WINDOW_DAYS, DEFAULT_AS_OF, YEAR_DAYS
from retainlens.operators.cleaning import TRANSACTION_COLUMNS, normalize_tender
from retainlens.sources import POS_TRANSACTIONS_SCHEMA

# Receipt numbers in one part of the version log.
RECEIPTS_PER_RANGE = 1_000_000
# What the version log keeps of a receipt: all that its contribution to the profile depends on.
VERSION_COLUMNS = ["txn_id", "member_id", "txn_ts", "amount", "ingested_at"]


def receipt_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Receipts read as a stream of Parquet files, oldest file first, with a declared schema."""
    return (spark.readStream.schema(POS_TRANSACTIONS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))


def _newest_versions(receipts: DataFrame, arrival: str = "ingested_at") -> DataFrame:
    """One row per receipt number: the one that arrived last."""
    newest_first = Window.partitionBy("txn_id").orderBy(F.col(arrival).desc())
    return (receipts.withColumn("__v", F.row_number().over(newest_first))
            .where(F.col("__v") == 1).drop("__v"))


def _append_batch(out_dir: str):
    """Append the newest versions of a micro-batch, tagged with the batch id.

    A replayed batch appends the same versions again; readers keep one row per
    receipt, so the copies never change the result.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (_newest_versions(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").parquet(out_dir))
    return write


def start_clean_receipts(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the streaming query that keeps the versions of every receipt."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_append_batch(out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_clean_receipts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean receipt log as of the last completed micro-batch."""
    return _newest_versions(spark.read.parquet(out_dir)).select(
        *[normalize_tender().alias("tender") if c == "tender" else F.col(c)
          for c in TRANSACTION_COLUMNS])


def _contribution_columns(prefix: str = "") -> list:
    """A version's contribution: member, sale day, receipt, visit (0 or 1), cents (0 if null)."""
    amount = F.col(f"{prefix}amount")
    return [
        F.col(f"{prefix}member_id").alias("member_id"),
        F.to_date(F.col(f"{prefix}txn_ts")).alias("day"),
        F.lit(1).alias("receipts"),
        F.when(amount > 0, F.lit(1)).otherwise(F.lit(0)).alias("visits"),
        F.coalesce((amount.cast("decimal(18,2)") * F.lit(100)).cast("long"), F.lit(0))
        .alias("cents"),
    ]


def _profile_batch(out_dir: str):
    versions_dir, deltas_dir = f"{out_dir}/versions", f"{out_dir}/deltas"

    def process(batch: DataFrame, batch_id: int) -> None:
        txn_range = F.floor(F.col("txn_id") / RECEIPTS_PER_RANGE).alias("txn_range")
        ranges = [r["txn_range"] for r in batch.select(txn_range).distinct().collect()]
        newer = _newest_versions(batch.select(*VERSION_COLUMNS, txn_range))
        prior = _prior_versions(batch.sparkSession, versions_dir, ranges, batch_id)
        if prior is not None:
            newer = _newest_versions(newer.join(prior, "txn_id", "left"), "p_ingested_at").where(
                F.col("p_ingested_at").isNull() | (F.col("ingested_at") > F.col("p_ingested_at")))
        newer = newer.persist()
        try:
            deltas = newer.select(*_contribution_columns())
            if prior is not None:
                deltas = deltas.unionByName(
                    newer.where(F.col("p_ingested_at").isNotNull())
                    .select(*_contribution_columns("p_"))
                    .select("member_id", "day", *[
                        (-F.col(c)).alias(c) for c in ("receipts", "visits", "cents")]))
            attempt = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
            (deltas.where(F.col("member_id").isNotNull())
             .groupBy("member_id", "day")
             .agg(*[F.sum(c).cast("long").alias(c) for c in ("receipts", "visits", "cents")])
             .withColumn("batch_id", F.lit(batch_id).cast("long"))
             .withColumn("attempt", F.lit(attempt))
             .write.mode("append").parquet(deltas_dir))
            # dealt by range, so that a batch adds few files to each
            (newer.select(*VERSION_COLUMNS, "txn_range",
                          F.lit(batch_id).cast("long").alias("batch_id"))
             .hint("rebalance", "txn_range")
             .write.mode("append").partitionBy("txn_range").parquet(versions_dir))
        finally:
            newer.unpersist()

    return process


def _prior_versions(spark: SparkSession, versions_dir: str, ranges: list, batch_id: int):
    """Earlier versions of the receipts in the given ranges, or None if no log yet.

    Only the parts of the log that a batch touches are read. A replayed batch may have appended
    its versions already; those rows carry its batch id and are skipped here, and as exact
    copies they never change which version is latest.
    """
    from pyspark.errors import AnalysisException

    if not ranges or batch_id == 0:
        return None
    try:
        log = spark.read.parquet(versions_dir)
    except AnalysisException:
        return None
    earlier = log.where(F.col("txn_range").isin(ranges) & (F.col("batch_id") < batch_id))
    return earlier.select(
        "txn_id", *[F.col(c).alias(f"p_{c}") for c in
                    ("member_id", "txn_ts", "amount", "ingested_at")])


def start_member_profile(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the streaming query that keeps per-member, per-day visit and spend deltas."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_profile_batch(out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_member_profile(spark: SparkSession, out_dir: str,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The member activity profile from the summed per-day deltas.

    A micro-batch replayed after a restart appends its deltas again under a newer
    attempt id; only the newest attempt of each batch counts.
    """
    deltas = spark.read.parquet(f"{out_dir}/deltas")
    newest = deltas.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    days = (deltas.join(newest, ["batch_id", "attempt"], "left_semi")
            .groupBy("member_id", "day")
            .agg(*[F.sum(c).alias(c) for c in ("receipts", "visits", "cents")])
            .where(F.col("receipts") > 0))
    d = as_of
    in_history = F.col("day") < F.lit(d)
    in_year = (F.col("day") >= F.lit(d - dt.timedelta(days=YEAR_DAYS))) & in_history
    in_window = (F.col("day") >= F.lit(d)) & (
        F.col("day") < F.lit(d + dt.timedelta(days=CHURN_WINDOW_DAYS)))
    visit_day = F.when((F.col("visits") > 0) & in_history, F.col("day"))
    return (days.groupBy("member_id")
            .agg(F.min(visit_day).alias("first_visit"), F.max(visit_day).alias("last_visit"),
                 F.coalesce(F.sum(F.when(in_year, F.col("visits"))), F.lit(0)).cast("long")
                 .alias("year_visits"),
                 (F.coalesce(F.sum(F.when(in_year, F.col("cents"))), F.lit(0)).cast("double")
                  / F.lit(100.0)).alias("year_spend"),
                 F.coalesce(F.sum(F.when(in_window, F.col("visits"))), F.lit(0)).cast("long")
                 .alias("later_visits")))
