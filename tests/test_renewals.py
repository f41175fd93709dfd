"""Renewal history, forecast and scorecard weights, and the campaign contact list."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainlens.operators import evaluation, insights, renewal_forecast, renewals
from retainlens.plans import queries
from retainlens.sources.schemas import RENEWAL_HISTORY_SCHEMA

DAY = dt.date(2024, 7, 1)


def _history(spark, seed: int, terms: int, first: dt.date):
    """Made-up terms whose outcome follows the days since the last visit."""
    rng = np.random.default_rng(seed)
    rows = []
    for at in range(terms):
        opened = first + dt.timedelta(days=int(rng.integers(0, 180)))
        away, visits = int(rng.integers(1, 365)), int(rng.integers(0, 40))
        band = "low" if visits < 6 else "medium" if visits < 20 else "high"
        rows.append((seed * 10_000 + at, at, opened, int(rng.integers(0, 2)), away, visits,
                     round(float(rng.gamma(2, 300)), 2), band, int(away + rng.normal(0, 60) > 200),
                     dt.datetime.combine(opened + dt.timedelta(days=40), dt.time())))
    return spark.createDataFrame(rows, RENEWAL_HISTORY_SCHEMA)


def test_a_receipt_counts_for_every_term_whose_year_holds_it(spark):
    terms = spark.createDataFrame(
        [(at, 1, dt.date(2023, 3, 1) + dt.timedelta(days=at), 1, None) for at in range(3)],
        "term_id long, member_id long, term_end date, renewed int, recorded_at timestamp_ntz")
    opens = dt.date(2023, 1, 30)
    sales = [(opens - dt.timedelta(days=365), 5.0), (opens - dt.timedelta(days=364), -1.5),
             (opens, 7.0), (opens + dt.timedelta(days=1), None)]
    receipts = spark.createDataFrame(
        [(1, dt.datetime.combine(day, dt.time(9)), amount) for day, amount in sales],
        "member_id long, txn_ts timestamp_ntz, amount double")
    accounts = spark.createDataFrame([(2, 1)], "member_id long, has_credit_card int")
    found = renewals.renewal_history(terms, accounts, receipts).orderBy("term_id").collect()
    assert [(r.recency_days, r.frequency_annual, r.monetary_annual, r.has_credit_card)
            for r in found] == [(365, 1, 3.5, 0), (1, 1, 5.5, 0), (2, 1, 7.0, 0)]


def test_later_rows_do_not_change_the_forecast_model(spark):
    past, future = _history(spark, 1, 400, dt.date(2023, 7, 1)), _history(spark, 2, 300, DAY)
    late = past.limit(50).select(
        (F.col("term_id") + 5000).alias("term_id"),
        *[F.lit(DAY).cast("timestamp_ntz").alias(c) if c == "recorded_at" else c
          for c in past.columns[1:]])
    scores = []
    for history in (past, past.union(late).union(future).repartition(5)):
        train = renewal_forecast.training_terms(history)
        assert train.count() == 400
        model = renewal_forecast.fit_renewal_model(train, {"maxIter": 10})
        scores.append(renewal_forecast.forecast_renewals(model, future))
    first, second = (sorted(map(tuple, frame.collect())) for frame in scores)
    assert first == second and len(first) == 300
    labelled = scores[0].join(future.select("term_id", "churned"), "term_id").withColumn(
        "member_id", F.col("term_id"))
    assert evaluation.roc_auc(labelled).first()["auc"] > 0.8


@pytest.mark.parametrize("left_out", [None, "high"])
def test_scorecard_weights_have_the_smallest_error(spark, left_out):
    history = _history(spark, 3, 300, dt.date(2023, 7, 1))
    if left_out:
        history = history.where(F.col("visit_frequency") != left_out)
    rows = history.collect()
    spend = np.array([r.monetary_annual for r in rows])
    terms = np.column_stack([
        np.ones(len(rows)), [r.has_credit_card for r in rows],
        [r.visit_frequency == "low" for r in rows], [r.visit_frequency == "high" for r in rows],
        np.clip((spend - spend.mean()) / spend.std(), -2, 2)]).astype(float)
    outcome = np.array([r.churned for r in rows], float)
    undecided = history.limit(20).withColumn("churned", F.lit(None).cast("int"))
    found = renewals.scorecard_weights(history.union(undecided)).collect()
    assert [(r.term, r.assumed) for r in found] == [
        ("base", 0.5), ("card", -0.3), ("low", 0.35), ("high", -0.32), ("spend", -0.1)]
    best = np.linalg.lstsq(terms, outcome, rcond=None)[0]
    errors = [((terms @ w - outcome) ** 2).sum() for w in ([r.weight for r in found], best)]
    assert np.isclose(*errors, rtol=1e-9)


def test_weights_without_outcomes_are_null(spark):
    empty = spark.createDataFrame([], RENEWAL_HISTORY_SCHEMA)
    assert [r.weight for r in renewals.scorecard_weights(empty).collect()] == [None] * 5


def test_one_contact_for_each_household(spark):
    """Made-up members: the higher rate wins, then spend, then the lower id."""
    rows = [("M1", 1, " A@x.test\t", 900.0, "Gold", 1), ("M2", 1, "b@x.test", 10.0, "Bronze", 1),
            ("M3", 2, "c@x.test", 20.0, "Silver", 0), ("M4", 2, "d@x.test", 20.0, "Silver", 0),
            ("M5", None, "e@x.test", 5.0, "Bronze", 1), ("M6", None, "e@x.test", 5.0, "Bronze", 1),
            ("M7", 3, " \t", 999.0, "Gold", 0), ("M8", 3, None, 999.0, "Gold", 0),
            ("M9", 4, "i@x.test", 30.0, "Silver", 1)]
    scored = spark.createDataFrame(
        rows, "member_id string, household_id long, email string, monetary_annual double, "
              "member_tier string, has_credit_card int").withColumns({
                  "visit_frequency": F.when(F.col("member_id") == "M9", "high").otherwise("low"),
                  "churn_probability": F.lit(0.9), "churn_predicted": F.lit(1)})
    campaigns = [("in_card", "card", 0.3), ("in_engagement", "visits", 0.2), ("in_vip", "vip", 0.4)]
    found = insights.campaign_contact_list(scored, 500.0, campaigns).collect()
    assert sorted(map(tuple, found)) == [
        ("M1", 1, "a@x.test", "vip"), ("M3", 2, "c@x.test", "card"),
        ("M5", None, "e@x.test", "visits"), ("M6", None, "e@x.test", "visits")]
