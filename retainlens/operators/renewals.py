"""What past membership renewals teach: history, retention curves, scorecard weights.

A renewal opens 30 days before a term ends. ``renewal_history`` gives each term the member's
figures as of that day, so the history holds nothing that was unknown when the member
decided.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainlens.functions import clip, safe_divide
from retainlens.operators import bands
from retainlens.operators.activity import YEAR_DAYS

#: Days before the end of a term on which its renewal opens.
RENEWAL_OPENS_DAYS = 30
HISTORY_FROM = dt.date(2022, 7, 1)
HISTORY_TO = dt.date(2025, 1, 1)

HISTORY_COLUMNS = ["term_id", "member_id", "as_of", "has_credit_card", "recency_days",
                   "frequency_annual", "monetary_annual", "visit_frequency", "churned"]
_MONEY = "decimal(18,2)"


def renewal_history(terms: DataFrame, accounts: DataFrame, clean: DataFrame,
                    first: dt.date = HISTORY_FROM, last: dt.date = HISTORY_TO,
                    year_days: int = YEAR_DAYS) -> DataFrame:
    """One row per term whose renewal opened from ``first`` to ``last``, with its outcome.

    ``terms`` are without repeats and ``clean`` is the de-duplicated receipt log. Members
    without an earlier visit are left out; ``churned`` is null while undecided. Also
    returned is ``recorded_at``, when the outcome became known.

    Receipts are first summed by member and day, in every task before the shuffle. A member
    then has no more rows than there are days, however many receipts, and these are joined
    with the member's few terms.
    """
    day = F.to_date("txn_ts")
    days = (clean.where(F.col("member_id").isNotNull() & (day < F.lit(last)))
            .groupBy("member_id", day.alias("day"))
            .agg(F.count_if(F.col("amount") > 0).alias("visits"),
                 F.sum(F.col("amount").cast(_MONEY)).alias("spend")))
    opens = F.date_sub("term_end", RENEWAL_OPENS_DAYS)
    dated = terms.select(F.col("member_id").alias("holder"), "term_id", opens.alias("as_of"),
                         "renewed", "recorded_at").where(F.col("as_of").between(first, last))
    in_year = F.col("day") >= F.date_sub("as_of", year_days)
    figures = (days.join(dated, (F.col("member_id") == F.col("holder"))
                         & (F.col("day") < F.col("as_of")))
               .groupBy("member_id", "term_id", "as_of", "renewed", "recorded_at")
               .agg(F.max(F.when(F.col("visits") > 0, F.col("day"))).alias("last_visit"),
                    F.coalesce(F.sum(F.when(in_year, F.col("visits"))), F.lit(0)).cast("int")
                    .alias("frequency_annual"),
                    F.coalesce(F.sum(F.when(in_year, F.col("spend"))), F.lit(0)).cast("double")
                    .alias("monetary_annual"))
               .where(F.col("last_visit").isNotNull()))
    cards = accounts.select(F.col("member_id"), "has_credit_card")
    return figures.join(cards, "member_id", "left").select(
        "term_id", "member_id", "as_of",
        F.coalesce("has_credit_card", F.lit(0)).cast("int").alias("has_credit_card"),
        F.datediff("as_of", "last_visit").cast("int").alias("recency_days"),
        "frequency_annual", "monetary_annual",
        bands.visit_band_expr(F.col("frequency_annual")).alias("visit_frequency"),
        (F.lit(1) - F.col("renewed")).cast("int").alias("churned"), "recorded_at")


def renewal_survival(terms: DataFrame) -> DataFrame:
    """Share of terms renewed at every renewal of a joining year, and what remains after it.

    A member's terms are numbered by start. Undecided terms count in neither number;
    ``survival`` is the product of the year's renewal rates so far.
    """
    member = Window.partitionBy("member_id")
    numbered = terms.select(
        "renewed", F.year(F.min("term_start").over(member)).alias("cohort_year"),
        F.row_number().over(member.orderBy("term_start", "term_id")).alias("term_number"))
    rates = (numbered.where(F.col("renewed").isNotNull()).groupBy("cohort_year", "term_number")
             .agg(F.count(F.lit(1)).alias("decided"), F.count_if(F.col("renewed") == 1)
                  .alias("renewed")))
    so_far = Window.partitionBy("cohort_year").orderBy("term_number").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rate = safe_divide(F.col("renewed"), F.col("decided"))
    return (rates.withColumn("renewal_rate", rate)
            .withColumn("survival", F.product("renewal_rate").over(so_far))
            .select("cohort_year", "term_number", "decided", "renewed", "renewal_rate",
                    "survival"))


def scorecard_weights(history: DataFrame) -> DataFrame:
    """Weights of the churn scorecard that fit the known outcomes best, beside the assumed ones.

    Least squares from one aggregate: the sums of products of the five terms with each other
    and with the outcome. Terms that depend on each other, such as a band nobody is in, share
    the weight that any of them could have. Without outcomes the weights are null.
    """
    known = history.where(F.col("churned").isNotNull())
    mean, deviation = bands.spend_moments(known)
    spend = clip(bands.zscore_expr(F.col("monetary_annual"), mean, deviation),
                 -bands.Z_CLIP, bands.Z_CLIP)
    band = F.col("visit_frequency")
    terms = known.select(
        F.lit(1.0).alias("base"), F.col("has_credit_card").cast("double").alias("card"),
        (band == "low").cast("double").alias("low"), (band == "high").cast("double").alias("high"),
        spend.alias("spend"), F.col("churned").cast("double").alias("outcome"))
    assumed = {"base": bands.BASE_PROPENSITY, "card": -bands.CARD_WEIGHT,
               "low": bands.LOW_BAND_WEIGHT, "high": -bands.HIGH_BAND_WEIGHT,
               "spend": -bands.SPEND_WEIGHT}
    names = [*assumed, "outcome"]
    row = terms.agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}")
                      for at, a in enumerate(names) for b in names[at:]]).first()
    weights = [None] * len(assumed)
    if row["base_base"]:
        sums = np.array([[row[f"{a}_{b}" if names.index(a) <= names.index(b) else f"{b}_{a}"]
                          for b in names] for a in assumed])
        weights = np.linalg.lstsq(sums[:, :-1], sums[:, -1], rcond=1e-12)[0].tolist()
    return history.sparkSession.createDataFrame(
        [(name, weight, value) for (name, value), weight in zip(assumed.items(), weights)],
        "term string, weight double, assumed double")
