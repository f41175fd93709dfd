"""Streams give the batch results, whatever a correction changes and however late it comes."""

from __future__ import annotations

import datetime as dt

from retainlens.operators import activity, cleaning
from retainlens.session import new_work_dir
from retainlens.sources import POS_TRANSACTIONS_SCHEMA
from retainlens.streaming import replay
from retainlens.streaming import transactions as streams


def _receipt(txn_id, member, day, amount, arrived):
    return (txn_id, member, 101, "in_store", dt.datetime.combine(day, dt.time(10)), amount, 1,
            "card", dt.datetime.combine(arrived, dt.time(12)))


def test_corrections_replace_earlier_versions(spark):
    """Made-up receipts, corrected to another day, member or amount, one 200 days late."""
    first, later = dt.date(2024, 3, 1), dt.date(2024, 3, 9)
    batches = [
        [_receipt(1, 7, first, 10.0, first), _receipt(2, 8, first, 5.0, first),
         _receipt(3, 9, first, 3.0, first), _receipt(3, 9, first, 3.0, first)],
        [_receipt(1, 7, later, 10.0, later), _receipt(2, 7, first, 5.0, later)],
        [_receipt(3, 9, first, -3.0, first + dt.timedelta(days=200)),
         _receipt(4, None, later, 1.0, later), _receipt(1, 7, first, 10.0, first)],
        [_receipt(4, 9, later, 1.0, dt.date(2024, 12, 1))],
    ]
    work = new_work_dir(spark, "stream-test")
    for at, rows in enumerate(batches):
        spark.createDataFrame(rows, POS_TRANSACTIONS_SCHEMA).coalesce(1).write.parquet(
            f"{work}/in/part={at}")
        # each start continues from the checkpoint of the one before
        stream = streams.receipt_stream(spark, f"{work}/in/*")
        streams.start_clean_receipts(stream, f"{work}/clean", f"{work}/c1").awaitTermination()
        streams.start_member_profile(stream, f"{work}/profile", f"{work}/c2").awaitTermination()
    log = spark.createDataFrame(sum(batches, []), POS_TRANSACTIONS_SCHEMA)
    clean = cleaning.transactions_clean(log)
    assert sorted(streams.current_clean_receipts(spark, f"{work}/clean").collect(), key=str) == \
        sorted(clean.collect(), key=str)
    assert sorted(streams.current_member_profile(spark, f"{work}/profile").collect(), key=str) == \
        sorted(activity.member_activity_profile(clean).collect(), key=str)


def test_replay_takes_one_batch_for_each_quarter(spark):
    """More receipts, in more input files, make larger batches, not more of them."""
    day = dt.date(2024, 1, 10)
    rows = [_receipt(n, n % 7, day, 1.0, day + dt.timedelta(days=90 * (n % 3))) for n in range(300)]
    work = new_work_dir(spark, "replay-test")
    spark.createDataFrame(rows, POS_TRANSACTIONS_SCHEMA).repartition(12).write.parquet(
        f"{work}/data/pos_transactions.parquet")
    out = replay._replayed(spark, f"{work}/data", streams.start_member_profile)
    batches = spark.read.parquet(f"{out}/deltas").select("batch_id").distinct()
    assert batches.count() <= 3
    assert streams.current_member_profile(spark, out).count() == 7
