"""A twelve-member golden table with hand-checked results for every report operator.

Clusters and churn probabilities are given inputs; tiers, R, F and M are expected
outputs. Twelve rows make ``ntile`` give a different answer from the rank quintile.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retainlens.operators import bands, evaluation, insights, rfm, segments
from retainlens.operators.scoring import predicted_flag

# id, card, band, recency, visits, spend, churned, cluster, p, tier, R, F, M
GOLDEN = [
    ("M000001", 1, "high", 3, 40, 5200.0, 0, 3, 0.05, "Gold", 5, 5, 5),
    ("M000002", 1, "high", 10, 25, 1500.0, 0, 3, 0.10, "Silver", 5, 5, 4),
    ("M000003", 0, "high", 10, 25, 900.0, 0, 0, 0.345, "Bronze", 5, 5, 2),
    ("M000004", 0, "medium", 20, 12, 3100.0, 0, 0, 0.555, "Silver", 4, 4, 5),
    ("M000005", 1, "medium", 35, 12, 1500.0, 0, 0, 0.20, "Silver", 4, 4, 4),
    ("M000006", 0, "medium", 50, 8, 700.0, 1, 4, 0.625, "Bronze", 3, 3, 2),
    ("M000007", 1, "medium", 80, 6, 1100.0, 0, 4, 0.415, "Bronze", 3, 3, 3),
    ("M000008", 0, "low", 90, 5, 4000.0, 1, 1, 0.80, "Gold", 2, 2, 5),
    ("M000009", 1, "low", 150, 3, 400.0, 0, 2, 0.605, "Bronze", 2, 1, 1),
    ("M000010", 0, "low", 200, 3, 1300.0, 1, 1, 0.70, "Silver", 1, 2, 3),
    ("M000011", 0, "low", 300, 1, 250.0, 1, 2, 0.95, "Bronze", 1, 1, 1),
    ("M000012", 1, "low", 364, 1, 600.0, 1, 2, 0.455, "Bronze", 1, 1, 1),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(r[0], dt.date(2022, 1, 1), r[1], r[2], r[3], r[4], r[5], 50.0, r[6], r[7], r[8])
            for r in GOLDEN]
    df = spark.createDataFrame(rows, (
        "member_id string, join_date date, has_credit_card int, visit_frequency string, "
        "recency_days int, frequency_annual int, monetary_annual double, "
        "avg_transaction_value double, churned int, cluster int, churn_probability double"))
    tiers = bands.spend_tier(df).select("member_id", F.col("tier").alias("member_tier"))
    members = df.join(tiers, "member_id")
    scored = rfm.with_rfm_scores(members)
    named, naming = segments.name_segments(scored)
    named = named.withColumn("churn_predicted", predicted_flag(F.col("churn_probability")))
    return {"members": members, "scored": named.cache(), "naming": naming}


def test_tiers_and_scores(golden):
    got = {r["member_id"]: (r["member_tier"], r["R"], r["F"], r["M"])
           for r in golden["scored"].collect()}
    assert got == {r[0]: (r[9], r[10], r[11], r[12]) for r in GOLDEN}


def test_percentiles(golden):
    assert rfm.recency_edges(golden["members"]) == [12.0, 41.0, 86.0, 190.0]
    assert bands.spend_tier_cutoffs(golden["members"]) == (1200.0, 3415.0)


def test_segment_names(golden):
    names = {r["cluster"]: r["segment"] for r in golden["naming"].collect()}
    assert names == {2: "Hibernating", 1: "At Risk", 4: "Potential", 0: "Loyal", 3: "Champions"}


def test_lifts(golden):
    row = insights.retention_lifts(golden["members"]).first()
    assert row["card_lift"] == pytest.approx(1.5)
    assert row["visit_lift"] == pytest.approx(4.0)


def test_revenue_recovery(golden):
    ids = sorted(r["member_id"] for r in insights.at_risk_high_value(golden["scored"]).collect())
    assert ids == ["M000004", "M000008", "M000010"]
    row = insights.revenue_recovery(golden["scored"]).first()
    assert (row["n_at_risk"], row["revenue_opportunity"]) == (3, 195.0)


def test_evaluation(golden):
    holdout = golden["scored"]
    best = evaluation.best_threshold(holdout).first()
    assert best["threshold"] == 0.61
    assert best["correct"] == 11 and best["accuracy"] == pytest.approx(11 / 12)
    auc = evaluation.roc_auc(holdout).first()
    assert auc["auc"] == pytest.approx(33 / 35)
    cells = evaluation.confusion_cells(
        holdout, F.when(F.col("churn_probability") >= 0.61, 1).otherwise(0)).first()
    assert (cells["n00"], cells["n01"], cells["n10"], cells["n11"]) == (7, 0, 1, 4)
    report = {r["label"]: r for r in evaluation.classification_report(holdout, 0.61).collect()}
    assert report["1"]["precision"] == pytest.approx(1.0)
    assert report["1"]["recall"] == pytest.approx(0.8)
    assert report["accuracy"]["f1"] == pytest.approx(11 / 12)
    assert report["macro avg"]["support"] == 12
