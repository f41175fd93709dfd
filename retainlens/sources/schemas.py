"""Declared schemas of the input tables and of the member tables the jobs write.

Reading with a declared schema, instead of inferring one, makes a changed upstream
type fail at the scan rather than silently change a result.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STORES_SCHEMA = _schema(
    ("store_id", IntegerType()), ("store_code", StringType()), ("store_name", StringType()),
    ("region", StringType()), ("format", StringType()), ("opened_on", DateType()),
    ("closed_on", DateType()), ("square_feet", IntegerType()),
)

MEMBER_ACCOUNTS_SCHEMA = _schema(
    ("member_id", LongType()), ("member_code", StringType()), ("household_id", LongType()),
    ("membership_type", StringType()), ("home_store_id", IntegerType()),
    ("join_date", DateType()), ("has_credit_card", IntegerType()),
    ("birth_year", IntegerType()), ("display_name", StringType()), ("email", StringType()),
    ("notes", StringType()), ("updated_at", TimestampNTZType()),
)

MEMBER_SNAPSHOT_SCHEMA = _schema(
    ("member_code", StringType()), ("exported_at", TimestampNTZType()),
    ("join_date", DateType()), ("has_credit_card", IntegerType()),
    ("visit_frequency", StringType()), ("recency_days", IntegerType()),
    ("frequency_annual", IntegerType()), ("monetary_annual", DoubleType()),
    ("avg_transaction_value", DoubleType()), ("member_tier", StringType()),
    ("churned", IntegerType()),
)

RENEWALS_SCHEMA = _schema(
    ("term_id", LongType()), ("member_id", LongType()), ("term_start", DateType()),
    ("term_end", DateType()), ("fee", DoubleType()), ("renewed", IntegerType()),
    ("renewed_on", DateType()), ("cancel_reason", StringType()),
    ("recorded_at", TimestampNTZType()),
)

POS_TRANSACTIONS_SCHEMA = _schema(
    ("txn_id", LongType()), ("member_id", LongType()), ("store_id", IntegerType()),
    ("channel", StringType()), ("txn_ts", TimestampNTZType()), ("amount", DoubleType()),
    ("item_count", IntegerType()), ("tender", StringType()),
    ("ingested_at", TimestampNTZType()),
)

TABLE_SCHEMAS = {
    "stores": STORES_SCHEMA,
    "member_accounts": MEMBER_ACCOUNTS_SCHEMA,
    "member_snapshot": MEMBER_SNAPSHOT_SCHEMA,
    "renewals": RENEWALS_SCHEMA,
    "pos_transactions": POS_TRANSACTIONS_SCHEMA,
}

# The ten-column member table: one row per member, the input of scoring.
MEMBER_SCHEMA = _schema(
    ("member_id", StringType()), ("join_date", DateType()),
    ("has_credit_card", IntegerType()), ("visit_frequency", StringType()),
    ("recency_days", IntegerType()), ("frequency_annual", IntegerType()),
    ("monetary_annual", DoubleType()), ("avg_transaction_value", DoubleType()),
    ("member_tier", StringType()), ("churned", IntegerType()),
)

# The 22-column scored table: the member table, RFM scores, segment, model features
# and the churn prediction.
SCORED_SCHEMA = StructType(list(MEMBER_SCHEMA.fields) + list(_schema(
    ("R", IntegerType()), ("F", IntegerType()), ("M", IntegerType()),
    ("RFM_Score", IntegerType()), ("cluster", IntegerType()), ("segment", StringType()),
    ("visit_freq_enc", IntegerType()), ("rfm_recency_x_freq", IntegerType()),
    ("spend_per_visit", DoubleType()), ("is_high_value", IntegerType()),
    ("churn_probability", DoubleType()), ("churn_predicted", IntegerType()),
).fields))

# The 13-column scored table the report and audience operators need.
SCORECARD_SCORED_SCHEMA = _schema(
    ("member_id", StringType()), ("has_credit_card", IntegerType()),
    ("visit_frequency", StringType()), ("recency_days", IntegerType()),
    ("frequency_annual", IntegerType()), ("monetary_annual", DoubleType()),
    ("member_tier", StringType()), ("churned", IntegerType()), ("RFM_Score", IntegerType()),
    ("cluster", IntegerType()), ("segment", StringType()),
    ("churn_probability", DoubleType()), ("churn_predicted", IntegerType()),
)

# Member codes rejected by the export validation, with the first failed check.
QUARANTINE_SCHEMA = _schema(
    ("member_id", StringType()), ("exported_at", TimestampNTZType()), ("reason", StringType()),
)

# Figures of each membership term when its renewal opened, with the outcome.
RENEWAL_HISTORY_SCHEMA = _schema(
    ("term_id", LongType()), ("member_id", LongType()), ("as_of", DateType()),
    ("has_credit_card", IntegerType()), ("recency_days", IntegerType()),
    ("frequency_annual", IntegerType()), ("monetary_annual", DoubleType()),
    ("visit_frequency", StringType()), ("churned", IntegerType()),
    ("recorded_at", TimestampNTZType()),
)

# A contact of a retention campaign.
CONTACT_SCHEMA = _schema(
    ("member_id", StringType()), ("household_id", LongType()), ("email", StringType()),
    ("action", StringType()),
)

# The forecast for each term that comes up for renewal.
RENEWAL_FORECAST_SCHEMA = _schema(
    ("term_id", LongType()), ("member_id", LongType()), ("churn_probability", DoubleType()),
    ("churn_predicted", IntegerType()),
)
