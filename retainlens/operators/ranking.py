"""Exact global ranks and percentiles without funnelling rows into one task.

``Window.orderBy`` without a partition moves every row to a single task, and Spark's
``percentile`` merges every distinct value in one buffer. Both are fine for a few
thousand rows and fail at cluster scale. Here rows are range-partitioned on a
unique ordering key (the value plus a tie-breaking id), sorted inside each bucket
and numbered there; the per-bucket row counts, one number per bucket, are turned
into offsets on the driver. One shuffle, balanced even when one value holds a
third of all rows, because the tie-breaker keeps every key distinct.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlens.session import checkpoint_root, shuffle_partitions

_BUCKET = "__rank_bucket"
_LOCAL = "__rank_local"

# monotonically_increasing_id() puts the partition index above bit 33 and the
# row's position inside the partition below it.
_ROW_BITS = 33


def global_rank(df: DataFrame, order_by: Sequence[str], rank_col: str = "rank",
                num_buckets: int | None = None) -> tuple[DataFrame, int]:
    """Add ``rank_col``, the 1-based position of each row in ascending ``order_by`` order.

    ``order_by`` must be a unique key (end it with an id); ties in it would be broken
    arbitrarily. Returns the ranked frame, whose lineage is cut by a checkpoint so
    that counting and numbering see the same bucket layout, and the row count.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    buckets = num_buckets or shuffle_partitions(spark)
    ordered = (df.repartitionByRange(buckets, *order_by)
               .sortWithinPartitions(*order_by)
               .withColumn(_BUCKET, F.spark_partition_id())
               .withColumn(_LOCAL, F.monotonically_increasing_id()
                           - F.shiftleft(F.col(_BUCKET).cast("long"), _ROW_BITS))
               .checkpoint(eager=True))
    sizes = {r[_BUCKET]: r["n"] for r in
             ordered.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for b in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(b, 0)
    if not offsets:
        ranked = ordered.withColumn(rank_col, F.lit(None).cast("long"))
    else:
        offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]),
                              F.col(_BUCKET) + 1)
        ranked = ordered.withColumn(rank_col, offset + F.col(_LOCAL) + F.lit(1))
    return ranked.drop(_BUCKET, _LOCAL), running


def quintile_from_rank(rank: Column | str, n: int, bins: int = 5) -> Column:
    """Equal-count bin 1..bins of a 1-based rank among n rows: ceil(bins*(r-1)/(n-1)).

    This is the bin of ``qcut`` applied to ordinal ranks: it differs from ``ntile``
    when n is not a multiple of ``bins``. Computed in long integers; n = 1 gives 1.
    """
    r = F.col(rank) if isinstance(rank, str) else rank
    if n <= 1:
        return F.lit(1)
    scaled = (F.lit(bins) * (r.cast("long") - 1) + F.lit(n - 2)).cast("long")
    return F.greatest(F.lit(1), F.floor(scaled / F.lit(n - 1)).cast("int")).cast("int")


def interpolate_positions(n: int, quantiles: Sequence[float]) -> list[tuple[int, int, float]]:
    """Zero-based (lower, upper, fraction) positions of each quantile among n sorted values."""
    out = []
    for q in quantiles:
        pos = (n - 1) * Fraction(str(q))
        lo = math.floor(pos)
        hi = math.ceil(pos)
        out.append((lo, hi, float(pos - lo)))
    return out


def exact_percentiles(df: DataFrame, value_col: str, quantiles: Sequence[float],
                      tiebreak_col: str) -> list[float | None]:
    """Exact linearly interpolated percentiles of ``value_col`` at ``quantiles``.

    The value at zero-based position (n-1)q of the ascending order, interpolated
    between the two neighbouring positions. Rows are ranked by (value, tiebreak) with
    :func:`global_rank` and only the rows at the needed positions are fetched, so
    the work is one balanced shuffle whatever the number of distinct values. Positions
    are exact fractions and results are not rounded. Nulls in ``value_col`` are ignored.
    """
    values = df.select(value_col, tiebreak_col).where(F.col(value_col).isNotNull())
    ranked, n = global_rank(values, [value_col, tiebreak_col], "__pos")
    return percentiles_from_rank(ranked, "__pos", value_col, n, quantiles)


def percentiles_from_rank(ranked: DataFrame, rank_col: str, value_col: str, n: int,
                          quantiles: Sequence[float]) -> list[float | None]:
    """Interpolated percentiles read off an existing 1-based rank of ``value_col``.

    Reuses the ordering another step already paid for; only the rows at the needed
    positions are fetched.
    """
    if n == 0:
        return [None for _ in quantiles]
    spans = interpolate_positions(n, quantiles)
    wanted = sorted({p + 1 for lo, hi, _ in spans for p in (lo, hi)})
    at = {r[rank_col]: float(r[value_col]) for r in
          ranked.where(F.col(rank_col).isin(wanted)).select(rank_col, value_col).collect()}
    result = []
    for lo, hi, frac in spans:
        low, high = at[lo + 1], at[hi + 1]
        result.append(low if hi == lo else low + (high - low) * frac)
    return result


def small_domain_percentiles(df: DataFrame, value_col: str, quantiles: Sequence[float],
                             places: int = 6) -> list[float | None]:
    """Exact percentiles for a column with few distinct values (days, counts, bands).

    Spark's ``percentile`` keeps a value -> count map per partial aggregate, so its
    memory grows with the number of distinct values, not rows. Use
    :func:`exact_percentiles` for continuous measures such as spend.
    """
    row = df.agg(F.percentile(F.col(value_col), [float(q) for q in quantiles])
                 .alias("p")).first()
    if row is None or row["p"] is None:
        return [None for _ in quantiles]
    return [None if v is None else round(float(v), places) for v in row["p"]]


def approx_percentiles(df: DataFrame, value_col: str, quantiles: Sequence[float],
                       relative_error: float = 0.001) -> list[float | None]:
    """Percentiles whose rank error is at most ``relative_error`` * n, in one pass.

    Each result is a value that occurs in the column. For very large member tables
    where one extra shuffle matters more than exactness.
    """
    accuracy = max(1, int(math.ceil(1.0 / relative_error)))
    row = df.agg(F.percentile_approx(F.col(value_col), [float(q) for q in quantiles],
                                     accuracy).alias("p")).first()
    if row is None or row["p"] is None:
        return [None for _ in quantiles]
    return [None if v is None else float(v) for v in row["p"]]
