"""Edge cases: ties on cut points, missing groups, constant columns, one-class holdouts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainlens.operators import bands, evaluation, insights, kmeans, ranking, rfm, segments
from retainlens.sources import MEMBER_SCHEMA


def _members(spark, rows):
    full = [(m, dt.date(2021, 1, 1), card, band, rec, freq, spend, 10.0, "Bronze", churn)
            for m, card, band, rec, freq, spend, churn in rows]
    return spark.createDataFrame(full, MEMBER_SCHEMA)


def test_spend_on_the_85th_percentile_is_vip_but_not_gold(spark):
    spends = [100.0 * i for i in range(1, 22)]
    members = _members(spark, [(f"M{i:06d}", 0, "low", 10, 3, s, 0) for i, s in enumerate(spends)])
    p50, p85 = bands.spend_tier_cutoffs(members)
    assert p85 == 1800.0
    tiers = {r["monetary_annual"]: r["tier"] for r in bands.spend_tier(members).collect()}
    assert tiers[1800.0] == "Silver" and tiers[1900.0] == "Gold"
    scored = members.withColumn("churn_probability", F.lit(0.9))
    vip = {r["monetary_annual"] for r in insights.vip_audience(scored, p85).collect()}
    assert 1800.0 in vip and 1700.0 not in vip


def test_lifts_are_null_without_low_members_or_when_all_of_them_churn(spark):
    no_low = _members(spark, [("M1", 1, "high", 1, 30, 10.0, 0), ("M2", 0, "medium", 9, 9, 10.0, 1)])
    assert insights.retention_lifts(no_low).first()["visit_lift"] is None
    all_low_churn = _members(spark, [("M1", 1, "low", 1, 3, 10.0, 1), ("M2", 0, "high", 9, 30, 10.0, 0)])
    row = insights.retention_lifts(all_low_churn).first()
    assert row["visit_lift"] is None
    one_side = _members(spark, [("M1", 1, "low", 1, 3, 10.0, 1)])
    assert insights.retention_lifts(one_side).first()["card_lift"] is None


def test_constant_spend_gives_zero_z_and_all_bronze(spark):
    members = _members(spark, [(f"M{i}", i % 2, "low", 10 + i, 3, 500.0, 0) for i in range(6)])
    assert {r["tier"] for r in bands.spend_tier(members).collect()} == {"Bronze"}
    z = segments.standardize(members)
    assert {r["z_monetary"] for r in z.collect()} == {0.0}
    probs = {r["churn_probability"] for r in bands.churn_scorecard(members).collect()}
    assert probs == {0.85, 0.55}


def test_one_class_holdout_has_null_auc(spark):
    holdout = spark.createDataFrame([(f"M{i}", 0, 0.1 * i) for i in range(5)],
                                    "member_id string, churned int, churn_probability double")
    row = evaluation.roc_auc(holdout).first()
    assert row["auc"] is None and row["positives"] == 0 and row["negatives"] == 5
    assert evaluation.binned_roc_auc(holdout).first()["auc"] is None


def test_ties_in_probability_count_half(spark):
    holdout = spark.createDataFrame([("M1", 1, 0.5), ("M2", 0, 0.5), ("M3", 1, 0.9), ("M4", 0, 0.1)],
                                    "member_id string, churned int, churn_probability double")
    assert evaluation.roc_auc(holdout).first()["auc"] == 0.875


def test_empty_holdout_has_no_best_cutoff_and_null_report_values(spark):
    holdout = spark.createDataFrame([], "member_id string, churned int, churn_probability double")
    assert evaluation.best_threshold(holdout).count() == 0
    sweep = evaluation.threshold_sweep(holdout).collect()
    assert len(sweep) == 40 and all(r["accuracy"] is None for r in sweep)


def test_kmeans_finish_raises_when_unfinished(spark):
    points = spark.createDataFrame([(0.0, 0.0, 0.0), (1.0, 0.0, 0.0), (9.0, 0.0, 0.0)],
                                   "x double, y double, z double")
    with pytest.raises(RuntimeError):
        kmeans._settle(points, [kmeans.Fit(np.array([(0.0, 0.0, 0.0), (1.0, 0.0, 0.0)]))], 1e-12, 1)


def test_recency_score_without_members_is_null(spark):
    score = rfm.recency_score_expr(F.lit(3), [None] * 4)
    assert spark.range(1).select(score.alias("r")).first().r is None


def test_percentiles_are_not_rounded(spark):
    rows = spark.createDataFrame([(0, 0.0), (1, 1e-8)], "id long, v double")
    assert ranking.exact_percentiles(rows, "v", [0.5], "id") == [5e-9]


def test_membership_types_count_alike_in_any_spelling(spark):
    kinds = ["Business", " business\t", "EXECUTIVE", "standard", "Trial", None]
    members = _members(spark, [(f"M{at}", 0, "low", 9, 3, 10.0 * at, at % 2) for at in range(6)])
    typed = members.withColumn("membership_type", F.element_at(
        F.array(*map(F.lit, kinds)), F.substring("member_id", 2, 1).cast("int") + 1))
    found = {row["membership_type"]: tuple(row)[1:]
             for row in insights.churn_by_membership_type(typed).collect()}
    assert found == {"Business": (2, 0.5, 5.0), "Executive": (1, 0.0, 20.0),
                     "Standard": (1, 1.0, 30.0), "unknown": (2, 0.5, 45.0)}
