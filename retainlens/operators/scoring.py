"""The deterministic scored member table.

RFM scores, the nearest of five fixed centres as the segment, and the rule-based
scorecard as the churn probability. It stands in for trained models wherever a
report, an audience or an evaluation must be reproducible exactly, and it runs
unchanged on the CRM export or on members built from the transaction log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlens.operators.bands import GOLD_QUANTILE, SILVER_QUANTILE, scorecard_expr
from retainlens.operators.rfm import with_rfm_scores_and_spend
from retainlens.operators.segments import (
    REFERENCE_CENTRES,
    assign_nearest,
    name_segments,
    standardize,
)

# Probability above which a member is predicted to churn.
PREDICTION_CUTOFF = 0.5

SCORECARD_COLUMNS = [
    "member_id", "has_credit_card", "visit_frequency", "recency_days", "frequency_annual",
    "monetary_annual", "member_tier", "churned", "RFM_Score", "cluster", "segment",
    "churn_probability", "churn_predicted",
]


def predicted_flag(probability: F.Column, cutoff: float = PREDICTION_CUTOFF) -> F.Column:
    """1 when the churn probability is above the cutoff, else 0."""
    return F.when(probability > F.lit(float(cutoff)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def scorecard_with_spend_cutoffs(members: DataFrame, centres=tuple(REFERENCE_CENTRES),
                                 keep: tuple[str, ...] = ()) -> tuple[DataFrame, float | None, float | None]:
    """The scored table and the exact p50 and p85 of spend over all its members.

    ``keep`` names further member columns for the scored table. The percentiles are read off
    the spend ranking that the M score needs anyway.
    """
    base = members.select("member_id", "has_credit_card", "visit_frequency", "recency_days",
                          "frequency_annual", "monetary_annual", "member_tier", "churned", *keep)
    ranked, (p50, p85) = with_rfm_scores_and_spend(base, [SILVER_QUANTILE, GOLD_QUANTILE])
    named, _ = name_segments(assign_nearest(standardize(ranked), centres))
    probability = scorecard_expr(F.col("has_credit_card"), F.col("visit_frequency"),
                                 F.col("z_monetary"))
    scored = (named.withColumn("churn_probability", probability)
              .withColumn("churn_predicted", predicted_flag(F.col("churn_probability"))))
    return scored.select(*SCORECARD_COLUMNS, *keep), p50, p85


def scorecard_scored_members(members: DataFrame, centres=tuple(REFERENCE_CENTRES)) -> DataFrame:
    """Score every member: RFM_Score, fixed-centre cluster and segment, scorecard churn."""
    return scorecard_with_spend_cutoffs(members, centres)[0]
