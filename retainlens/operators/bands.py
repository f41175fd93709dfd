"""Member bands and the rule-based churn scorecard.

* Visit band: ``low`` below 6 visits a year, ``medium`` below 20, else ``high``.
* Spend tier: Gold above the 85th spend percentile, Silver above the median, else
  Bronze; both comparisons strict.
* Scorecard: a churn propensity from card holding, visit band and standardized
  spend, clipped to [0.02, 0.98].
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlens.functions import clip, round_half_even
from retainlens.operators.ranking import approx_percentiles, exact_percentiles

# Visit band cut points: annual visits below LOW_CUT are low, below HIGH_CUT medium.
LOW_CUT = 6
HIGH_CUT = 20

# Spend tier percentiles: Gold above the 85th, Silver above the 50th.
SILVER_QUANTILE = 0.5
GOLD_QUANTILE = 0.85

# Scorecard weights: base propensity, card holder, low band, high band, spend z-score,
# the clip of z, and the clip of the propensity.
BASE_PROPENSITY = 0.50
CARD_WEIGHT = 0.30
LOW_BAND_WEIGHT = 0.35
HIGH_BAND_WEIGHT = 0.32
SPEND_WEIGHT = 0.10
Z_CLIP = 2.0
PROPENSITY_BOUNDS = (0.02, 0.98)


def visit_band_expr(frequency: Column, low_cut: int = LOW_CUT, high_cut: int = HIGH_CUT) -> Column:
    """``low`` if visits < low_cut, ``medium`` if < high_cut, else ``high``."""
    return (F.when(frequency < low_cut, F.lit("low"))
            .when(frequency < high_cut, F.lit("medium"))
            .when(frequency.isNotNull(), F.lit("high")))


def visit_band(members: DataFrame, low_cut: int = LOW_CUT, high_cut: int = HIGH_CUT) -> DataFrame:
    """Recompute the visit band from ``frequency_annual``, ignoring the stored band."""
    return members.select("member_id", "frequency_annual",
                          visit_band_expr(F.col("frequency_annual"), low_cut, high_cut)
                          .alias("band"))


def spend_tier_expr(spend: Column, p50: float | None, p85: float | None) -> Column:
    """Gold if spend > p85, else Silver if spend > p50, else Bronze (strict comparisons)."""
    if p50 is None or p85 is None:
        return F.lit(None).cast("string")
    return (F.when(spend > F.lit(float(p85)), F.lit("Gold"))
            .when(spend > F.lit(float(p50)), F.lit("Silver"))
            .otherwise(F.lit("Bronze")))


def spend_tier_cutoffs(members: DataFrame, spend_col: str = "monetary_annual",
                       id_col: str = "member_id") -> tuple[float | None, float | None]:
    """Exact (p50, p85) of spend over all members, linearly interpolated."""
    p50, p85 = exact_percentiles(members, spend_col, [SILVER_QUANTILE, GOLD_QUANTILE], id_col)
    return p50, p85


def spend_tier(members: DataFrame, approximate: bool = False,
               relative_error: float = 0.001) -> DataFrame:
    """Spend tier per member from the spend percentiles of all members.

    With ``approximate`` the cut points come from one ``percentile_approx`` pass
    (rank error below ``relative_error`` * n) instead of the exact ranking shuffle.
    """
    if approximate:
        p50, p85 = approx_percentiles(members, "monetary_annual",
                                      [SILVER_QUANTILE, GOLD_QUANTILE], relative_error)
    else:
        p50, p85 = spend_tier_cutoffs(members)
    return members.select("member_id", "monetary_annual",
                          spend_tier_expr(F.col("monetary_annual"), p50, p85).alias("tier"))


def spend_moments(members: DataFrame, spend_col: str = "monetary_annual") -> tuple[float | None, float | None]:
    """Mean and population standard deviation of spend over all members."""
    row = members.agg(F.avg(spend_col).alias("m"), F.stddev_pop(spend_col).alias("s")).first()
    return (row["m"], row["s"]) if row is not None else (None, None)


def zscore_expr(value: Column, mean: float | None, std: float | None) -> Column:
    """(value - mean) / population deviation; 0 for every row when the deviation is 0."""
    if mean is None or std is None or std == 0.0:
        return F.when(value.isNotNull(), F.lit(0.0))
    return (value.cast("double") - F.lit(float(mean))) / F.lit(float(std))


def scorecard_expr(card: Column, band: Column, spend_z: Column, places: int = 6,
                   base: float = BASE_PROPENSITY, card_weight: float = CARD_WEIGHT,
                   low_weight: float = LOW_BAND_WEIGHT, high_weight: float = HIGH_BAND_WEIGHT,
                   spend_weight: float = SPEND_WEIGHT, z_clip: float = Z_CLIP,
                   bounds: tuple[float, float] = PROPENSITY_BOUNDS) -> Column:
    """Churn propensity, evaluated left to right in doubles, clipped and rounded half to even."""
    p = (F.lit(float(base))
         - F.lit(float(card_weight)) * card.cast("double")
         + F.lit(float(low_weight)) * (band == "low").cast("double")
         - F.lit(float(high_weight)) * (band == "high").cast("double")
         - F.lit(float(spend_weight)) * clip(spend_z, -z_clip, z_clip))
    return round_half_even(clip(p, *bounds), places)


def churn_scorecard(members: DataFrame, **weights) -> DataFrame:
    """Rule-based churn probability per member (6 decimals).

    ``weights`` override the keyword arguments of :func:`scorecard_expr`.
    """
    mean, std = spend_moments(members)
    z = zscore_expr(F.col("monetary_annual"), mean, std)
    return members.select(
        "member_id",
        scorecard_expr(F.col("has_credit_card"), F.col("visit_frequency"), z, **weights)
        .alias("churn_probability"))
