"""The batch jobs chained end to end on a small folder, and the text round trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retainlens.operators import churn_model
from retainlens.plans import jobs, queries
from retainlens.session import new_work_dir
from retainlens.sources import (
    MEMBER_SCHEMA,
    SCORED_SCHEMA,
    ScoredTableMissing,
    read_member_table,
    write_member_table,
)


def test_member_text_round_trip_keeps_values(spark):
    # Made-up members whose text holds commas, quotes and surrounding spaces.
    rows = [("M000001", dt.date(2020, 2, 29), 1, " high,", 3, 40, 1234.56, 0.1 + 0.2, "Gold", 0),
            ("M000002", None, 0, 'said "low"', 200, 1, -0.0, 1e-17, " Bronze ", 1)]
    df = spark.createDataFrame(rows, MEMBER_SCHEMA)
    path = new_work_dir(spark, "text-test")
    write_member_table(df, path, "csv")
    back = read_member_table(spark, path, MEMBER_SCHEMA, "csv")
    assert sorted(back.collect()) == sorted(df.collect())


MEMBER = ("M000001", None, 1, "high", 3, 40, 1.0, 1.0, "Gold", 0)


def test_a_plain_read_sees_only_the_last_output(spark):
    path = new_work_dir(spark, "replace-test")
    second = spark.createDataFrame([("M000002", *MEMBER[1:])], MEMBER_SCHEMA)
    for fmt in ("parquet", "csv"):
        write_member_table(spark.createDataFrame([MEMBER] * 3, MEMBER_SCHEMA), f"{path}/{fmt}", fmt)
        write_member_table(second, f"{path}/{fmt}", fmt)
        back = spark.read.option("header", True).format(fmt).load(f"{path}/{fmt}")
        assert [r.member_id for r in back.collect()] == ["M000002"]
        assert len(back.columns) == len(MEMBER_SCHEMA)


def test_a_failed_write_leaves_the_earlier_output(spark):
    path = new_work_dir(spark, "failed-test")
    write_member_table(spark.createDataFrame([MEMBER], MEMBER_SCHEMA), path)
    broken = spark.range(1).select(F.raise_error(F.lit("made to fail")).alias("member_id"))
    with pytest.raises(Exception, match="made to fail"):
        write_member_table(broken, path)
    assert read_member_table(spark, path, MEMBER_SCHEMA).count() == 1


def test_missing_scored_table_says_score_first(spark):
    with pytest.raises(ScoredTableMissing, match="scoring job first"):
        read_member_table(spark, new_work_dir(spark, "absent"), SCORED_SCHEMA, "csv")


def test_null_in_required_column_is_rejected(spark):
    rows = [("M000001", None, 1, "high", 3, 40, 10.0, 1.0, "Gold", 0)]
    path = new_work_dir(spark, "null-test")
    write_member_table(spark.createDataFrame(rows, MEMBER_SCHEMA), path)
    with pytest.raises(ValueError, match="join_date"):
        jobs.score_members_job(spark, path, new_work_dir(spark, "null-out"))


def test_results_do_not_depend_on_partitioning(spark, medium_dir):
    a = queries.rfm_scores(spark, medium_dir).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = queries.rfm_scores(spark, medium_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a) == sorted(b)


def _single_task_steps(plan: str) -> list[str]:
    """Operators fed by a single-partition exchange that are not merges of partial aggregates."""
    lines = [line for line in plan.splitlines() if line.strip()]
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            if "partial_" not in below:
                bad.append(below.strip())
    return bad


def test_segment_migration_counts_members_built_at_both_dates(spark, medium_dir):
    from retainlens.operators import activity, cleaning

    moves = queries.segment_migration(spark, medium_dir)
    clean = cleaning.transactions_clean(queries.read_table(spark, medium_dir, "pos_transactions"))
    accounts = queries.read_table(spark, medium_dir, "member_accounts")
    before = activity.build_member_table(clean, accounts, queries.MIGRATION_FROM).select("member_id")
    after = activity.build_member_table(clean, accounts, queries.AS_OF).select("member_id")
    both = before.join(after, "member_id").count()
    rows = moves.collect()
    assert sum(r["members"] for r in rows) == both
    names = {"Hibernating", "At Risk", "Potential", "Loyal", "Champions"}
    assert {r["segment_before"] for r in rows} <= names and {r["segment_after"] for r in rows} <= names


def _splits_of(query, spark, data_dir, monkeypatch):
    """How often a query splits the members; with two trees, to keep it short."""
    split, calls = churn_model.stratified_split, []
    monkeypatch.setitem(churn_model.GBT_PARAMS, "maxIter", 2)
    monkeypatch.setattr(queries, "_FITTED", {})
    monkeypatch.setattr(churn_model, "stratified_split",
                        lambda *args, **kw: calls.append(1) or split(*args, **kw))
    assert query(spark, data_dir).count()
    return len(calls)


def test_end_to_end_scores_and_splits_members_once(spark, small_dir, monkeypatch):
    assert _splits_of(queries.retention_end_to_end, spark, small_dir, monkeypatch) == 1


def test_score_members_scores_and_splits_members_once(spark, small_dir, monkeypatch):
    assert _splits_of(queries.score_members, spark, small_dir, monkeypatch) == 1
