"""Boosted trees: the same model for any partitioning, in few Spark jobs."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from retainlens.operators import boosting, churn_model

FITTED = ("nodeFeatures", "nodeThresholds", "leafValues")


@pytest.fixture(scope="module")
def rows(spark):
    made_up = spark.range(3000).select(
        "id", F.rand(1).alias("a"), F.rand(2).alias("b"), (F.col("id") % 3).alias("c")).withColumn(
        "y", ((F.col("a") > 0.5) != (F.col("b") > 0.3)).cast("int"))
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(
        made_up).checkpoint()


def _jobs(spark, group, work):
    spark.sparkContext.setJobGroup(group, group)
    try:
        result = work()
        return result, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_trees_learn_an_interaction(rows):
    model = boosting.fit_boosted_trees(rows, "id", "y", maxIter=30)
    scored = churn_model.churn_probability(model, rows, keep=("id", "y"))
    assert scored.where(F.col("churn_predicted") == F.col("y")).count() > 2900


def test_spread_rows_give_the_same_trees(rows, monkeypatch):
    one = boosting.fit_boosted_trees(rows, "id", "y", maxIter=4)
    monkeypatch.setattr(boosting, "TASK_ROWS", 1000)
    monkeypatch.setattr(boosting, "CHECKPOINT_TREES", 2)
    many = boosting.fit_boosted_trees(rows.repartition(5), "id", "y", maxIter=4)
    for name in FITTED:
        assert one.getOrDefault(name) == many.getOrDefault(name)


def test_more_trees_take_no_more_jobs(spark, rows):
    _, few = _jobs(spark, "few", lambda: boosting.fit_boosted_trees(rows, "id", "y", maxIter=2))
    _, more = _jobs(spark, "more", lambda: boosting.fit_boosted_trees(rows, "id", "y", maxIter=40))
    assert more == few


def test_spread_rows_take_one_job_for_each_level(spark, rows, monkeypatch):
    monkeypatch.setattr(boosting, "TASK_ROWS", 1000)
    _, few = _jobs(spark, "two", lambda: boosting.fit_boosted_trees(
        rows, "id", "y", maxIter=2, maxDepth=3))
    _, more = _jobs(spark, "six", lambda: boosting.fit_boosted_trees(
        rows, "id", "y", maxIter=6, maxDepth=3))
    assert more - few == 4 * 3


def test_equal_rows_grow_trees_without_a_job_for_each_level(spark, rows, monkeypatch):
    alike = VectorAssembler(inputCols=["coarse", "c"], outputCol="features").transform(
        rows.drop("features").withColumn("coarse", F.round("a", 1))).checkpoint()
    monkeypatch.setattr(boosting, "TASK_ROWS", 1000)
    _, few = _jobs(spark, "alike few", lambda: boosting.fit_boosted_trees(
        alike, "id", "y", maxIter=2))
    _, more = _jobs(spark, "alike more", lambda: boosting.fit_boosted_trees(
        alike, "id", "y", maxIter=6))
    assert more == few
