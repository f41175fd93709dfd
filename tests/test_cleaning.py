"""Validation of the member export and de-duplication of the receipt log."""

from __future__ import annotations

import datetime as dt

from retainlens.operators import activity, cleaning

SNAPSHOT_DDL = ("member_code string, exported_at timestamp_ntz, join_date date, "
                "has_credit_card int, visit_frequency string, recency_days int, "
                "frequency_annual int, monetary_annual double, avg_transaction_value double, "
                "member_tier string, churned int")

T0 = dt.datetime(2024, 7, 1, 2, 0, 0)
T1 = dt.datetime(2024, 7, 10, 2, 0, 0)
D = dt.date(2020, 1, 1)


def _snapshot(spark):
    # Made-up export rows covering each validation rule.
    rows = [
        ("M000001", T0, D, 1, "high", 3, 30, 900.0, 30.0, "Gold", 0),
        ("M000001", T0, D, 1, "high", 3, 30, 900.0, 30.0, "Gold", 0),       # exact repeat
        (" m000002\t", T0, D, 0, "\tLOW ", 200, 2, 50.0, 25.0, "bronze ", 1),  # variants
        ("M000003", T0, D, 0, "low", 200, 2, 50.0, 25.0, "Bronze", 1),
        ("M000003", T1, D, 0, "medium", 20, 9, 450.0, 50.0, "Silver", 0),   # later export wins
        ("M000004", T0, D, 0, "low", 200, 2, 50.0, 25.0, "Bronze", 1),
        ("M000004", T0, D, 1, "low", 200, 2, 50.0, 25.0, "Bronze", 1),      # conflict
        ("M000005", T0, None, 0, "low", 200, 2, 50.0, 25.0, "Bronze", 1),   # null
        ("M000006", T0, D, 0, "weekly", 200, 2, 50.0, 25.0, "Bronze", 1),   # bad band
        ("M000007", T0, D, 0, "low", 200, 2, 50.0, 25.0, "Platinum", 1),    # bad tier
        ("M000008", T0, D, 2, "low", 200, 2, 50.0, 25.0, "Bronze", 1),      # bad flag
        ("M000009", T0, D, 0, "low", 200, 2, -5.0, 25.0, "Bronze", 1),      # negative
        ("M000010", T0, D, 0, "weekly", 200, 2, -5.0, 25.0, "Bronze", 7),   # first check wins
    ]
    return spark.createDataFrame(rows, SNAPSHOT_DDL)


def test_snapshot_members_and_quarantine_partition_the_codes(spark):
    snap = _snapshot(spark)
    kept = {r["member_id"]: r for r in cleaning.snapshot_members(snap).collect()}
    rejected = {r["member_id"]: r["reason"] for r in cleaning.snapshot_quarantine(snap).collect()}
    assert sorted(kept) == ["M000001", "M000002", "M000003"]
    assert kept["M000002"]["visit_frequency"] == "low"
    assert kept["M000002"]["member_tier"] == "Bronze"
    assert kept["M000003"]["visit_frequency"] == "medium"
    assert rejected == {"M000004": "conflict", "M000005": "null", "M000006": "bad_band",
                        "M000007": "bad_tier", "M000008": "bad_flag", "M000009": "negative",
                        "M000010": "bad_band"}


def test_snapshot_validation_ignores_row_order(spark):
    snap = _snapshot(spark)
    a = sorted(cleaning.snapshot_members(snap.repartition(5)).collect())
    b = sorted(cleaning.snapshot_members(snap.orderBy("member_code", ascending=False)).collect())
    assert a == b


POS_DDL = ("txn_id long, member_id long, store_id int, channel string, txn_ts timestamp_ntz, "
           "amount double, item_count int, tender string, ingested_at timestamp_ntz")


def _pos(spark):
    ts = dt.datetime(2024, 6, 1, 10, 0, 0)
    late = dt.datetime(2024, 9, 1, 10, 0, 0)
    # Made-up receipts: a re-send, a late correction, a guest sale, a return and odd stores.
    rows = [
        (1, 10, 101, "in_store", ts, 50.0, 3, "STORE CARD", ts),
        (1, 10, 101, "in_store", ts, 50.0, 3, "STORE CARD", ts),
        (2, 10, 101, "in_store", ts, 80.0, 3, "Cash ", ts),
        (2, 10, 101, "in_store", ts, 70.0, 3, "Cash ", late),
        (3, None, 101, "in_store", ts, 20.0, 1, "card", ts),
        (4, 10, None, "online", ts, -15.0, 1, "card", ts),
        (5, 11, 999, "in_store", ts, 12.0, 1, None, ts),
        (6, 11, 101, "in_store", ts, None, 1, "card", ts),
        (7, 11, 101, "in_store", dt.datetime(2024, 7, 5), 9.0, 1, "card",
         dt.datetime(2024, 7, 4)),
    ]
    return spark.createDataFrame(rows, POS_DDL)


def test_transactions_clean_keeps_latest_version(spark):
    clean = {r["txn_id"]: r for r in cleaning.transactions_clean(_pos(spark)).collect()}
    assert sorted(clean) == [1, 2, 3, 4, 5, 6, 7]
    assert clean[2]["amount"] == 70.0
    assert clean[1]["tender"] == "store_card" and clean[2]["tender"] == "cash"


def test_transactions_rejects(spark):
    stores = spark.createDataFrame([(101, "East")], "store_id int, region string")
    rejects = {r["txn_id"]: r["reason"] for r in
               cleaning.transactions_rejects(cleaning.transactions_clean(_pos(spark)), stores).collect()}
    assert rejects == {5: "unknown_store", 6: "null_amount", 7: "arrived_before_sale"}


def test_activity_profile(spark):
    profile = {r["member_id"]: r for r in activity.member_activity_profile(
        cleaning.transactions_clean(_pos(spark))).collect()}
    assert sorted(profile) == [10, 11]
    m = profile[10]
    assert m["year_visits"] == 2 and m["year_spend"] == 105.0
    assert m["first_visit"] == dt.date(2024, 6, 1) and m["later_visits"] == 0
    assert profile[11]["later_visits"] == 1


def test_renewal_labels(spark):
    ddl = ("term_id long, member_id long, term_start date, term_end date, fee double, "
           "renewed int, renewed_on date, cancel_reason string, recorded_at timestamp_ntz")
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, 10, dt.date(2023, 8, 1), dt.date(2024, 7, 31), 60.0, 1, None, None, t),
        (1, 10, dt.date(2023, 8, 1), dt.date(2024, 7, 31), 60.0, 1, None, None, t),
        (2, 11, dt.date(2023, 9, 1), dt.date(2024, 8, 31), 60.0, 0, None, "moved", t),
        (3, 12, dt.date(2023, 9, 1), dt.date(2024, 8, 31), 60.0, None, None, None, t),
        (4, 13, dt.date(2022, 9, 1), dt.date(2023, 8, 31), 60.0, 0, None, None, t),
    ]
    labels = {r["member_id"]: r["churned"] for r in activity.renewal_churn_labels(
        spark.createDataFrame(rows, ddl)).collect()}
    assert labels == {10: 0, 11: 1}
