"""Recency, frequency and monetary (RFM) quintile scores.

* R: quintile of the raw recency value, reversed (5 = most recent). Bins are
  right-closed: R = 5 minus the number of quintile edges strictly below the value,
  so equal recencies share a score and equal edges skip scores instead of failing.
* F and M: quintiles of the ordinal rank of visits and of spend, ties broken by
  member id, so tied values may land in neighbouring scores.

Edges come from one aggregate. For F and M, values and ids alone are ranked
(:func:`retainlens.operators.ranking.global_rank`), and members are scored by comparing them
with the members at which each quintile begins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlens.operators.ranking import global_rank, percentiles_from_rank, small_domain_percentiles
from retainlens.session import checkpoint_root

QUINTILES = [0.2, 0.4, 0.6, 0.8]


def recency_edges(members: DataFrame, recency_col: str = "recency_days") -> list[float | None]:
    """Exact quintile edges (20th, 40th, 60th, 80th percentiles) of recency days."""
    return small_domain_percentiles(members, recency_col, QUINTILES)


def recency_score_expr(recency: Column, edges: Sequence[float | None]) -> Column:
    """R = 5 - number of edges strictly below the recency (a value on an edge stays lower)."""
    below = [F.when(recency > F.lit(float(e)), F.lit(1)).otherwise(F.lit(0))
             for e in edges if e is not None]
    if not below:
        return F.lit(None).cast("int")
    total = below[0]
    for b in below[1:]:
        total = total + b
    return (F.lit(len(below) + 1) - total).cast("int")


def with_ordinal_ranks(members: DataFrame, id_col: str = "member_id",
                       frequency_col: str = "frequency_annual",
                       spend_col: str = "monetary_annual") -> tuple[DataFrame, int]:
    """Add ``freq_rank`` and ``spend_rank`` (1..n, ties by id in binary string order)."""
    by_freq, n = global_rank(members, [frequency_col, id_col], "freq_rank")
    by_spend, _ = global_rank(by_freq, [spend_col, id_col], "spend_rank")
    return by_spend, n


def ordinal_ranks(members: DataFrame) -> DataFrame:
    """Global ordinal ranks of members by annual visits and by annual spend."""
    narrow = members.select("member_id", "frequency_annual", "monetary_annual")
    ranked, _ = with_ordinal_ranks(narrow)
    return ranked.select("member_id", "freq_rank", "spend_rank")


def quintile_starts(n: int, bins: int = 5) -> list[int]:
    """The ranks among ``n`` rows at which bins 2 to ``bins`` of quintile_from_rank begin."""
    return [1 - (n - 2 - b * (n - 1)) // bins for b in range(2, bins + 1)] if n > 1 else []


def rank_quintile(members: DataFrame, value_col: str, quantiles: Sequence[float] = (),
                  id_col: str = "member_id") -> tuple[Column, list[float | None]]:
    """The quintile of each member's rank by ``value_col``, and percentiles of that column.

    Only values and ids are sorted. The members at which a quintile begins are fetched, and
    the score is the number of them that a member does not come before.
    """
    ranked, n = global_rank(members.select(value_col, id_col), [value_col, id_col], "__rank")
    starts = ranked.where(F.col("__rank").isin(quintile_starts(n))).collect() if n > 1 else []
    value, key = F.col(value_col), F.col(id_col)
    score = F.lit(1)
    for row in starts:
        first = F.lit(row[value_col])
        reached = (value > first) | ((value == first) & (key >= F.lit(row[id_col])))
        score = score + F.when(reached, F.lit(1)).otherwise(F.lit(0))
    return score.cast("int"), percentiles_from_rank(ranked, "__rank", value_col, n, quantiles)


def with_rfm_scores_and_spend(members: DataFrame, quantiles: Sequence[float] = ()
                              ) -> tuple[DataFrame, list[float | None]]:
    """``with_rfm_scores``, and exact spend percentiles read off the same ranking."""
    checkpoint_root(members.sparkSession)
    members = members.checkpoint(eager=True)
    edges = recency_edges(members)
    by_visits, _ = rank_quintile(members, "frequency_annual")
    by_spend, percentiles = rank_quintile(members, "monetary_annual", quantiles)
    scored = members.withColumns({
        "R": recency_score_expr(F.col("recency_days"), edges), "F": by_visits, "M": by_spend})
    return scored.withColumn("RFM_Score", (F.col("R") + F.col("F") + F.col("M")).cast("int")), \
        percentiles


def with_rfm_scores(members: DataFrame) -> DataFrame:
    """All member columns plus R, F, M and RFM_Score (their sum, 3 to 15).

    The members are stored once; no full row is shuffled.
    """
    return with_rfm_scores_and_spend(members)[0]


def rfm_scores(members: DataFrame) -> DataFrame:
    """R, F, M and RFM_Score per member."""
    narrow = members.select("member_id", "recency_days", "frequency_annual", "monetary_annual")
    return with_rfm_scores(narrow).select("member_id", "R", "F", "M", "RFM_Score")


def rfm_churn_by_score(scored: DataFrame) -> DataFrame:
    """Members and observed churn rate per RFM_Score value."""
    return (scored.groupBy("RFM_Score")
            .agg(F.count(F.lit(1)).alias("members"),
                 F.avg(F.col("churned").cast("double")).alias("churn_rate")))
