"""Churn insights over a scored member table: rates, lifts, audiences, revenue.

Each insight is one aggregate or one filter over the member table. Rates by several
dimensions come from a single pass: every member row is expanded into one
(dimension, category) pair per dimension and then grouped once, with map-side
combining, instead of one scan per dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlens.functions import normalize_label, round_half_even, safe_divide

# Revenue recovery: yearly value of a retained member and the assumed win-back rate.
RETAINED_ANNUAL_VALUE = 130.0
RECOVERY_RATE = 0.50

# Tiers counted as high value in the revenue estimate and the card audience.
HIGH_VALUE_TIERS = ["Gold", "Silver"]

# Churn-rate dimensions: (dimension name, column).
CHURN_DIMENSIONS = [
    ("has_credit_card", "has_credit_card"),
    ("visit_frequency", "visit_frequency"),
    ("member_tier", "member_tier"),
]


def churn_rate_by_dimension(members: DataFrame, dimensions=tuple(CHURN_DIMENSIONS),
                            label_col: str = "churned") -> DataFrame:
    """Members, churned count and unrounded churn rate per category of each dimension."""
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"),
                               F.col(col).cast("string").alias("category"))
                      for name, col in dimensions])
    expanded = members.select(F.inline(pairs), F.col(label_col).alias("__y"))
    return (expanded.where(F.col("category").isNotNull())
            .groupBy("dimension", "category")
            .agg(F.count(F.lit(1)).alias("members"),
                 F.sum(F.col("__y").cast("long")).alias("churned"))
            .withColumn("churn_rate", safe_divide(F.col("churned"), F.col("members"))))


def retention_lifts(members: DataFrame) -> DataFrame:
    """Relative retention lift of card holders over non-holders and of high over low band.

    lift = (1 - churn of the favoured group) / (1 - churn of the other) - 1; null
    when a group is missing or the other group churned entirely. A missing high
    band counts as no churn.
    """
    y = F.col("churned").cast("double")
    card, band = F.col("has_credit_card"), F.col("visit_frequency")
    stats = members.agg(
        F.avg(F.when(card == 1, y)).alias("c1"), F.avg(F.when(card == 0, y)).alias("c0"),
        F.avg(F.when(band == "high", y)).alias("h"), F.avg(F.when(band == "low", y)).alias("l"))
    c1, c0, l = F.col("c1"), F.col("c0"), F.col("l")
    h = F.coalesce(F.col("h"), F.lit(0.0))
    card_lift = F.when(c1.isNotNull() & c0.isNotNull() & (c0 != 1.0),
                       (F.lit(1.0) - c1) / (F.lit(1.0) - c0) - F.lit(1.0))
    visit_lift = F.when(l.isNotNull() & (l != 1.0),
                        (F.lit(1.0) - h) / (F.lit(1.0) - l) - F.lit(1.0))
    return stats.select(card_lift.alias("card_lift"), visit_lift.alias("visit_lift"))


def member_kpis(scored: DataFrame) -> DataFrame:
    """Members, historical churn count and rate, predicted churners and mean spend."""
    return scored.agg(
        F.count(F.lit(1)).alias("total_members"),
        F.coalesce(F.sum(F.col("churned").cast("long")), F.lit(0)).alias("churned_count"),
        F.coalesce(F.sum(F.col("churn_predicted").cast("long")), F.lit(0)).alias("predicted_at_risk"),
        F.avg("monetary_annual").alias("avg_annual_spend"),
    ).select("total_members", "churned_count",
             safe_divide(F.col("churned_count"), F.col("total_members")).alias("churn_rate"),
             "predicted_at_risk", "avg_annual_spend")


def at_risk_high_value(scored: DataFrame) -> DataFrame:
    """Predicted churners in the Gold or Silver tier."""
    return (scored.where((F.col("churn_predicted") == 1)
                         & F.col("member_tier").isin(*HIGH_VALUE_TIERS))
            .select("member_id", "member_tier", "has_credit_card", "churn_probability"))


def card_promotion_audience(scored: DataFrame) -> DataFrame:
    """At-risk Gold or Silver members without the co-branded card."""
    return (scored.where((F.col("churn_predicted") == 1) & (F.col("has_credit_card") == 0)
                         & F.col("member_tier").isin(*HIGH_VALUE_TIERS))
            .select("member_id", "member_tier", "churn_probability"))


def engagement_audience(scored: DataFrame) -> DataFrame:
    """Predicted churners in the low visit band, any tier."""
    return (scored.where((F.col("churn_predicted") == 1) & (F.col("visit_frequency") == "low"))
            .select("member_id", "member_tier", "frequency_annual", "churn_probability"))


def vip_audience(scored: DataFrame, p85: float | None, cutoff: float = 0.5) -> DataFrame:
    """Churners (probability above ``cutoff``) spending at least the 85th percentile of all members."""
    if p85 is None:
        return scored.where(F.lit(False)).select("member_id", "monetary_annual", "churn_probability")
    return (scored.where((F.col("churn_probability") > F.lit(float(cutoff)))
                         & (F.col("monetary_annual") >= F.lit(float(p85))))
            .select("member_id", "monetary_annual", "churn_probability"))


def audience_flags(scored: DataFrame, p85: float | None, keep: Sequence[str] = ()) -> DataFrame:
    """Per member: whether it is in the card, engagement and VIP audiences (cutoff 0.5).

    ``keep`` names further columns to return.
    """
    predicted = F.col("churn_predicted") == 1
    in_card = predicted & (F.col("has_credit_card") == 0) & F.col("member_tier").isin(*HIGH_VALUE_TIERS)
    in_engagement = predicted & (F.col("visit_frequency") == "low")
    in_vip = (F.lit(False) if p85 is None else
              (F.col("churn_probability") > F.lit(0.5)) & (F.col("monetary_annual") >= F.lit(float(p85))))
    return scored.select("member_id", *keep,
                         F.coalesce(in_card, F.lit(False)).alias("in_card"),
                         F.coalesce(in_engagement, F.lit(False)).alias("in_engagement"),
                         F.coalesce(in_vip, F.lit(False)).alias("in_vip"))


def audience_overlap(scored: DataFrame, p85: float | None) -> DataFrame:
    """Member counts per combination of audience memberships, for members in any audience."""
    flags = audience_flags(scored, p85)
    return (flags.where(F.col("in_card") | F.col("in_engagement") | F.col("in_vip"))
            .groupBy("in_card", "in_engagement", "in_vip")
            .agg(F.count(F.lit(1)).alias("members")))


def revenue_recovery(scored: DataFrame, annual_value: float = RETAINED_ANNUAL_VALUE,
                     recovery_rate: float = RECOVERY_RATE) -> DataFrame:
    """Predicted churners in Gold or Silver and the revenue their win-back could recover."""
    at_risk = (F.col("churn_predicted") == 1) & F.col("member_tier").isin(*HIGH_VALUE_TIERS)
    return (scored.agg(F.count_if(at_risk).alias("n_at_risk"))
            .withColumn("revenue_opportunity",
                        F.col("n_at_risk").cast("double") * F.lit(float(annual_value))
                        * F.lit(float(recovery_rate))))


def segment_summary(scored: DataFrame) -> DataFrame:
    """Per segment: members, churn rate and mean spend, both rounded half to even to 2 places."""
    return (scored.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.avg(F.col("churned").cast("double")).alias("__rate"),
                 F.avg("monetary_annual").alias("__spend"))
            .select("segment", "count", round_half_even("__rate", 2).alias("churn_rate"),
                    round_half_even("__spend", 2).alias("avg_monetary")))


def churn_rate_by_region(members: DataFrame, stores: DataFrame,
                         store_col: str = "home_store_id") -> DataFrame:
    """Observed churn rate and mean spend of members by the region of their home store.

    The store list is a fixed-size dimension; the planner broadcasts it by its size.
    """
    regions = stores.select(F.col("store_id").alias("__store"), F.col("region").alias("__region"))
    joined = members.join(regions, members[store_col] == regions["__store"], "left")
    return (joined.withColumn("region", F.coalesce(F.col("__region"), F.lit("unknown")))
            .groupBy("region")
            .agg(F.count(F.lit(1)).alias("members"),
                 F.avg(F.col("churned").cast("double")).alias("churn_rate"),
                 F.avg("monetary_annual").alias("avg_monetary")))


def churn_by_membership_type(members: DataFrame) -> DataFrame:
    """Observed churn rate and mean spend by membership type.

    ``members`` must carry the account's ``membership_type``, of which case and surrounding
    white space do not count. A missing or other type is ``unknown``.
    """
    kind = F.initcap(normalize_label("membership_type"))
    known = F.when(kind.isin("Standard", "Executive", "Business"), kind).otherwise("unknown")
    return (members.groupBy(known.alias("membership_type"))
            .agg(F.count(F.lit(1)).alias("members"),
                 F.avg(F.col("churned").cast("double")).alias("churn_rate"),
                 F.avg("monetary_annual").alias("avg_monetary")))


def store_churn_ranking(members: DataFrame, stores: DataFrame, top: int = 20,
                        min_members: int = 1, store_col: str = "home_store_id") -> DataFrame:
    """The ``top`` home stores by observed churn rate of their members, with counts.

    Ties rank by more members, then by store id. Members without a known home store
    are left out. The ranking is a top-k over one row per store, which Spark runs as
    a per-partition top-k and a small merge.
    """
    per_store = (members.where(F.col(store_col).isNotNull())
                 .groupBy(F.col(store_col).alias("store_id"))
                 .agg(F.count(F.lit(1)).alias("members"),
                      F.sum(F.col("churned").cast("long")).alias("churned"),
                      F.avg("monetary_annual").alias("avg_monetary"))
                 .where(F.col("members") >= F.lit(int(min_members)))
                 .withColumn("churn_rate", safe_divide(F.col("churned"), F.col("members"))))
    named = per_store.join(stores.select("store_id", "store_name", "region"), "store_id", "inner")
    return (named.orderBy(F.col("churn_rate").desc(), F.col("members").desc(), F.col("store_id"))
            .limit(int(top))
            .select("store_id", "store_name", "region", "members", "churned", "churn_rate",
                    "avg_monetary"))


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Members per (segment before, segment after) among members scored at both dates.

    Both inputs hold one row per member with ``member_id`` and ``segment``.
    """
    b = before.select("member_id", F.col("segment").alias("segment_before"))
    a = after.select("member_id", F.col("segment").alias("segment_after"))
    return (b.join(a, "member_id", "inner")
            .groupBy("segment_before", "segment_after")
            .agg(F.count(F.lit(1)).alias("members")))


def campaign_contact_list(scored: DataFrame, p85: float | None,
                          campaigns: Sequence[tuple[str, str, float]]) -> DataFrame:
    """One campaign for each at-risk member and one contact for each household.

    ``scored`` also has household_id and email. ``campaigns`` are (audience flag, name,
    rate); a member gets the one with the highest rate. Members without an email address
    are left out first. A household's contact has the highest rate, then the greatest
    spend, then the lowest member_id; members without a household each stand for themselves.
    """
    offers = [F.when(F.col(flag), F.struct(F.lit(float(rate)).alias("rate"),
                                           F.lit(name).alias("action")))
              for flag, name, rate in campaigns]
    email = F.lower(F.trim(F.col("email"), F.lit(" \t")))
    reachable = (audience_flags(scored, p85, ["household_id", "email", "monetary_annual"])
                 .withColumn("email", email)
                 .withColumn("offer", F.array_max(F.array_compact(F.array(*offers))))
                 .where(F.col("offer").isNotNull() & (F.col("email") != "")))
    alone = F.when(F.col("household_id").isNull(), F.col("member_id"))
    contact = F.min(F.struct((-F.col("offer.rate")).alias("rate"),
                             (-F.col("monetary_annual")).alias("spend"), "member_id", "email",
                             "offer.action"))
    return (reachable.groupBy("household_id", alone.alias("alone")).agg(contact.alias("contact"))
            .select("contact.member_id", "household_id", "contact.email", "contact.action"))
