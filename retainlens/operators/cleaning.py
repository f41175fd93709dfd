"""Validation and de-duplication of the raw inputs.

* The CRM member export: one current row per member code, labels normalized,
  later exports replacing earlier ones; rejected members go to a quarantine table.
* The point-of-sale log: one row per receipt, the latest-ingested version winning,
  with a quarantine of receipts that cannot count toward member figures.
* Membership terms: exact repeats removed.

Every de-duplication is a hash aggregation or a window partitioned by a key whose
groups are small by nature (a receipt, a member code), so no single task receives
a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainlens.functions import normalize_code, normalize_label, strip_space

# The nine data columns of a member export row besides its code.
SNAPSHOT_DATA_COLUMNS = [
    "join_date", "has_credit_card", "visit_frequency", "recency_days", "frequency_annual",
    "monetary_annual", "avg_transaction_value", "member_tier", "churned",
]

# Valid visit bands and spend tiers, compared after trimming and lower-casing.
VISIT_BANDS = ["low", "medium", "high"]
SPEND_TIERS = ["gold", "silver", "bronze"]

# Quarantine reasons, in the order the checks run; a member gets the first that fails.
SNAPSHOT_REJECT_REASONS = ["conflict", "null", "bad_band", "bad_tier", "bad_flag", "negative"]


def _latest_snapshot_rows(snapshot: DataFrame) -> DataFrame:
    """Per normalized code: the latest export time, its distinct row count and one row.

    Repeats are removed first, also those that differ only in case or white space; two aggregations with partial (map-side)
    combining then pick the latest export, so a code with many exports stays cheap.
    """
    distinct_rows = snapshot.withColumns({
        "member_code": normalize_code("member_code"),
        "visit_frequency": normalize_label("visit_frequency"),
        "member_tier": normalize_label("member_tier")}).dropDuplicates()
    per_export = (distinct_rows
                  .withColumn("member_id", normalize_code("member_code"))
                  .groupBy("member_id", "exported_at")
                  .agg(F.count(F.lit(1)).alias("rows_at_export"),
                       F.first(F.struct(*SNAPSHOT_DATA_COLUMNS)).alias("data")))
    latest = (per_export.groupBy("member_id")
              .agg(F.max_by(F.struct("exported_at", "rows_at_export", "data"),
                            "exported_at").alias("latest")))
    return latest.select(
        "member_id",
        F.col("latest.exported_at").alias("exported_at"),
        F.col("latest.rows_at_export").alias("rows_at_export"),
        *[F.col(f"latest.data.{c}").alias(c) for c in SNAPSHOT_DATA_COLUMNS])


def _reject_reason() -> F.Column:
    band = normalize_label("visit_frequency")
    tier = normalize_label("member_tier")
    any_null = None
    for c in SNAPSHOT_DATA_COLUMNS:
        any_null = F.col(c).isNull() if any_null is None else (any_null | F.col(c).isNull())
    bad_flag = ~F.col("has_credit_card").isin(0, 1) | ~F.col("churned").isin(0, 1)
    negative = ((F.col("recency_days") < 0) | (F.col("frequency_annual") < 0)
                | (F.col("monetary_annual") < 0) | (F.col("avg_transaction_value") < 0))
    return (F.when(F.col("rows_at_export") > 1, "conflict")
            .when(any_null, "null")
            .when(~band.isin(*VISIT_BANDS), "bad_band")
            .when(~tier.isin(*SPEND_TIERS), "bad_tier")
            .when(bad_flag, "bad_flag")
            .when(negative, "negative"))


def validate_snapshot(snapshot: DataFrame) -> DataFrame:
    """Latest export row per normalized member code with ``reject_reason`` (null if kept)."""
    return _latest_snapshot_rows(snapshot).withColumn("reject_reason", _reject_reason())


def kept_members(checked: DataFrame) -> DataFrame:
    """Members that pass validation, from the output of :func:`validate_snapshot`."""
    return checked.where(F.col("reject_reason").isNull()).select(
        "member_id", "join_date", "has_credit_card",
        normalize_label("visit_frequency").alias("visit_frequency"),
        "recency_days", "frequency_annual", "monetary_annual", "avg_transaction_value",
        F.initcap(normalize_label("member_tier")).alias("member_tier"), "churned")


def rejected_members(checked: DataFrame) -> DataFrame:
    """Rejected member codes, from the output of :func:`validate_snapshot`."""
    return checked.where(F.col("reject_reason").isNotNull()).select(
        "member_id", "exported_at", F.col("reject_reason").alias("reason"))


def snapshot_members(snapshot: DataFrame) -> DataFrame:
    """The validated ten-column member table from the CRM export.

    member_id is the code trimmed and upper-cased; the visit band is lower case and
    the tier is Gold, Silver or Bronze; other columns are unchanged.
    """
    return kept_members(validate_snapshot(snapshot))


def snapshot_quarantine(snapshot: DataFrame) -> DataFrame:
    """Member codes the validation rejects, with their latest export time and first failed check."""
    return rejected_members(validate_snapshot(snapshot))


def normalize_tender(col: str = "tender") -> F.Column:
    """Payment method trimmed, lower case, spaces inside replaced by underscores."""
    return F.translate(F.lower(strip_space(col)), " ", "_")


TRANSACTION_COLUMNS = ["txn_id", "member_id", "store_id", "channel", "txn_ts", "amount",
                       "item_count", "tender", "ingested_at"]


def transactions_clean(pos: DataFrame) -> DataFrame:
    """One row per receipt: the latest-ingested version, tender normalized.

    Rows that share txn_id and ingested_at are exact re-sends and count once. The
    window is partitioned by receipt number, so groups hold a handful of rows, and
    Spark limits each group to its first row before the shuffle.
    """
    latest_first = Window.partitionBy("txn_id").orderBy(F.col("ingested_at").desc())
    return (pos.withColumn("__version", F.row_number().over(latest_first))
            .where(F.col("__version") == 1)
            .select(*[normalize_tender().alias("tender") if c == "tender" else F.col(c)
                      for c in TRANSACTION_COLUMNS]))


# Receipt quarantine reasons, in the order the checks run.
TRANSACTION_REJECT_REASONS = ["null_amount", "unknown_store", "arrived_before_sale"]


def transactions_rejects(clean: DataFrame, stores: DataFrame) -> DataFrame:
    """Valid receipts that cannot count toward member figures, with the first failing check.

    Guest sales (no member) and online sales (no store) are not rejects. The store
    list is a small dimension, so the planner broadcasts it by its file size.
    """
    known = stores.select(F.col("store_id").alias("__known_store")).dropDuplicates()
    joined = clean.join(known, clean["store_id"] == known["__known_store"], "left")
    reason = (F.when(F.col("amount").isNull(), "null_amount")
              .when(F.col("store_id").isNotNull() & F.col("__known_store").isNull(),
                    "unknown_store")
              .when(F.col("ingested_at") < F.col("txn_ts"), "arrived_before_sale"))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("txn_id", "member_id", "reason"))


def renewals_distinct(renewals: DataFrame) -> DataFrame:
    """Membership terms with exact repeats removed."""
    return renewals.dropDuplicates()
