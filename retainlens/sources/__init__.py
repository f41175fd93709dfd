"""Declared schemas, table readers and the text-file sinks of the jobs."""

from retainlens.sources.schemas import (
    MEMBER_ACCOUNTS_SCHEMA,
    MEMBER_SCHEMA,
    MEMBER_SNAPSHOT_SCHEMA,
    POS_TRANSACTIONS_SCHEMA,
    QUARANTINE_SCHEMA,
    CONTACT_SCHEMA,
    RENEWAL_FORECAST_SCHEMA,
    RENEWAL_HISTORY_SCHEMA,
    RENEWALS_SCHEMA,
    SCORECARD_SCORED_SCHEMA,
    SCORED_SCHEMA,
    STORES_SCHEMA,
)
from retainlens.sources.tables import read_table
from retainlens.sources.files import (
    ScoredTableMissing,
    read_member_csv,
    read_member_table,
    read_report_csv,
    require_columns,
    write_member_csv,
    write_member_table,
    write_report_csv,
)

__all__ = [
    "CONTACT_SCHEMA", "RENEWAL_FORECAST_SCHEMA", "RENEWAL_HISTORY_SCHEMA",
    "MEMBER_ACCOUNTS_SCHEMA", "MEMBER_SCHEMA", "MEMBER_SNAPSHOT_SCHEMA",
    "POS_TRANSACTIONS_SCHEMA", "QUARANTINE_SCHEMA", "RENEWALS_SCHEMA", "SCORECARD_SCORED_SCHEMA",
    "SCORED_SCHEMA", "STORES_SCHEMA", "read_table", "ScoredTableMissing",
    "read_member_csv", "read_member_table", "read_report_csv", "require_columns",
    "write_member_csv", "write_member_table", "write_report_csv",
]
