"""Global ranks, rank quintiles and percentiles against pandas and NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from retainlens.operators import rfm
from retainlens.operators.ranking import (
    approx_percentiles,
    exact_percentiles,
    global_rank,
    quintile_from_rank,
    small_domain_percentiles,
)


def _frame(spark, values):
    rows = [(f"M{i:06d}", int(v), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "member_id string, k int, x double")


def test_global_rank_matches_first_rank_with_a_hot_value(spark):
    rng = np.random.default_rng(7)
    values = rng.integers(0, 40, size=3000)
    values[:1000] = 5  # one value holds a third of the rows
    df = _frame(spark, values)
    ranked, n = global_rank(df, ["k", "member_id"], "r", num_buckets=16)
    assert n == 3000
    got = {r["member_id"]: r["r"] for r in ranked.collect()}
    pdf = pd.DataFrame({"member_id": [f"M{i:06d}" for i in range(3000)], "k": values})
    expected = pdf.sort_values(["k", "member_id"]).reset_index(drop=True)
    assert all(got[m] == i + 1 for i, m in enumerate(expected["member_id"]))


def test_global_rank_does_not_depend_on_partitioning(spark):
    df = _frame(spark, np.arange(500) % 7)
    a, _ = global_rank(df.repartition(3), ["k", "member_id"], "r", num_buckets=5)
    b, _ = global_rank(df.repartition(11), ["k", "member_id"], "r", num_buckets=2)
    assert sorted(a.select("member_id", "r").collect()) == sorted(b.select("member_id", "r").collect())


@pytest.mark.parametrize("n", [2, 3, 4, 7, 12, 13, 14, 101, 1498])
def test_rank_quintile_matches_qcut(spark, n):
    df = spark.range(1, n + 1).select(F.col("id").alias("r"))
    got = [r["q"] for r in df.select(quintile_from_rank("r", n).alias("q")).orderBy("r").collect()]
    expected = pd.qcut(pd.Series(np.arange(1, n + 1)), 5, labels=[1, 2, 3, 4, 5]).astype(int)
    assert got == list(expected)


def test_seven_distinct_frequencies(spark):
    df = spark.range(1, 8).select(F.col("id").alias("r"))
    got = [r["q"] for r in df.select(quintile_from_rank("r", 7).alias("q")).orderBy("r").collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]


def test_one_row_gets_score_one(spark):
    df = spark.range(1, 2).select(F.col("id").alias("r"))
    assert df.select(quintile_from_rank("r", 1).alias("q")).first()["q"] == 1


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    spend = np.round(rng.lognormal(7.0, 0.8, size=2001), 2)
    rows = [(f"M{i:06d}", float(v)) for i, v in enumerate(spend)]
    df = spark.createDataFrame(rows, "member_id string, x double")
    got = exact_percentiles(df, "x", [0.5, 0.85, 0.0, 1.0], "member_id")
    assert got == pytest.approx(list(np.percentile(spend, [50, 85, 0, 100])), abs=1e-6)


def test_single_value_percentile(spark):
    df = spark.createDataFrame([("M1", 42.5)], "member_id string, x double")
    assert exact_percentiles(df, "x", [0.5, 0.85], "member_id") == [42.5, 42.5]


def test_recency_score_edges(spark):
    recency = [5, 10, 20, 20, 20, 40, 60, 90, 200, 364]
    df = spark.createDataFrame([(f"M{i}", v) for i, v in enumerate(recency)],
                               "member_id string, recency_days int")
    edges = small_domain_percentiles(df, "recency_days", rfm.QUINTILES)
    got = [r["R"] for r in df.select(rfm.recency_score_expr(F.col("recency_days"), edges)
                                     .alias("R")).collect()]
    assert got == [5, 5, 4, 4, 4, 3, 2, 2, 1, 1]


def test_duplicate_edges_skip_scores(spark):
    recency = [1, 1, 1, 1, 1, 1, 2, 3, 4, 5]
    df = spark.createDataFrame([(f"M{i}", v) for i, v in enumerate(recency)],
                               "member_id string, recency_days int")
    edges = small_domain_percentiles(df, "recency_days", rfm.QUINTILES)
    got = [r["R"] for r in df.select(rfm.recency_score_expr(F.col("recency_days"), edges)
                                     .alias("R")).collect()]
    assert got[:6] == [5] * 6
    assert len(set(got)) < 5 and min(got) >= 1


def test_approx_percentiles_are_values_near_the_exact_position(spark):
    values = list(range(1, 1001))
    df = spark.createDataFrame([(f"M{i}", v) for i, v in enumerate(values)],
                               "member_id string, recency_days int")
    got = approx_percentiles(df, "recency_days", [0.2, 0.8])
    for q, v in zip([0.2, 0.8], got):
        assert v in values
        assert abs(values.index(v) - 999 * q) <= 10


def test_quintile_starts_agree_with_the_rank_rule():
    for n in [1, 2, 3, 4, 5, 6, 7, 8, 9, 11, 99, 1498]:
        bins = [max(1, (5 * (r - 1) + n - 2) // (n - 1)) if n > 1 else 1 for r in range(1, n + 1)]
        starts = rfm.quintile_starts(n)
        assert bins == [1 + sum(r >= s for s in starts) for r in range(1, n + 1)]
