"""Member activity from the transaction log and churn labels from renewals.

The member table is built as of a date D:

* a *visit* is a valid receipt with a member and a positive amount;
* *history* is visits before D; the *year* is receipts dated 1 to 365 days before D;
* the observed churn label is 1 when a member has no visit in the 180 days from D.

All measures are conditional aggregates in one ``groupBy(member_id)``: Spark combines
them map-side first, so an account that carries a tenth of all receipts costs no
more than any other once the partial aggregates are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlens.functions import round_half_even, strip_space
from retainlens.operators.bands import spend_tier_expr, visit_band_expr
from retainlens.operators.ranking import exact_percentiles

DEFAULT_AS_OF = dt.date(2024, 7, 1)
YEAR_DAYS = 365
CHURN_WINDOW_DAYS = 180

# Amounts are summed as exact decimals and converted to double once at the end.
_MONEY = "decimal(18,2)"


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def member_activity_profile(clean: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                            year_days: int = YEAR_DAYS,
                            window_days: int = CHURN_WINDOW_DAYS) -> DataFrame:
    """Per member: first/last history visit, trailing-year visits and net spend, later visits.

    ``clean`` is the de-duplicated receipt log. Guest receipts are ignored; returns
    (negative amounts) reduce the year's spend but are not visits.
    """
    d = _as_date(as_of)
    day = F.to_date("txn_ts")
    is_visit = F.col("amount") > 0
    in_history = day < F.lit(d)
    in_year = (day >= F.lit(d - dt.timedelta(days=year_days))) & (day < F.lit(d))
    in_window = (day >= F.lit(d)) & (day < F.lit(d + dt.timedelta(days=window_days)))
    history_visit_day = F.when(is_visit & in_history, day)
    return (clean.where(F.col("member_id").isNotNull())
            .groupBy("member_id")
            .agg(F.min(history_visit_day).alias("first_visit"),
                 F.max(history_visit_day).alias("last_visit"),
                 F.count_if(is_visit & in_year).alias("year_visits"),
                 F.coalesce(F.sum(F.when(in_year, F.col("amount").cast(_MONEY))),
                            F.lit(0).cast(_MONEY)).cast("double").alias("year_spend"),
                 F.count_if(is_visit & in_window).alias("later_visits")))


def member_rows_from_activity(profile: DataFrame, accounts: DataFrame,
                              as_of: dt.date | str = DEFAULT_AS_OF,
                              keep_account_columns: tuple[str, ...] = ()) -> DataFrame:
    """Members with a history visit, joined to their account, before the spend tier.

    Both sides hold one row per member, so this is a sort-merge join that reuses the
    aggregation's partitioning on member_id for the profile side.
    """
    d = _as_date(as_of)
    acct = accounts.select(
        F.col("member_id").alias("__account_id"),
        strip_space("member_code").alias("__code"),
        F.col("join_date").alias("__account_join"),
        F.col("has_credit_card").alias("__account_card"),
        *[F.col(c).alias(f"__acct_{c}") for c in keep_account_columns])
    joined = (profile.where(F.col("last_visit").isNotNull())
              .join(acct, profile["member_id"] == acct["__account_id"], "inner"))
    frequency = F.col("year_visits").cast("int")
    monetary = F.col("year_spend")
    return joined.select(
        F.col("__code").alias("member_id"),
        F.coalesce(F.col("__account_join"), F.col("first_visit")).alias("join_date"),
        F.coalesce(F.col("__account_card"), F.lit(0)).cast("int").alias("has_credit_card"),
        visit_band_expr(frequency).alias("visit_frequency"),
        F.datediff(F.lit(d), F.col("last_visit")).cast("int").alias("recency_days"),
        frequency.alias("frequency_annual"),
        monetary.alias("monetary_annual"),
        F.when(frequency > 0, round_half_even(monetary / frequency, 2))
        .otherwise(F.lit(0.0)).alias("avg_transaction_value"),
        F.when(F.col("later_visits") > 0, F.lit(0)).otherwise(F.lit(1)).cast("int")
        .alias("churned"),
        *[F.col(f"__acct_{c}").alias(_kept_name(c)) for c in keep_account_columns])


def _kept_name(column: str) -> str:
    """Name of a kept account column in the member table (the account id is account_id)."""
    return "account_id" if column == "member_id" else column


def build_member_table(clean: DataFrame, accounts: DataFrame,
                       as_of: dt.date | str = DEFAULT_AS_OF,
                       keep_account_columns: tuple[str, ...] = ()) -> DataFrame:
    """The ten-column member table as of ``as_of``, with the observed churn label.

    The spend tier needs the exact 50th and 85th spend percentiles over all built
    members, so the pre-tier rows are checkpointed once and reused for both the
    percentile pass and the output.
    """
    profile = member_activity_profile(clean, as_of)
    rows = member_rows_from_activity(profile, accounts, as_of, keep_account_columns)
    rows = rows.checkpoint(eager=True)
    p50, p85 = exact_percentiles(rows, "monetary_annual", [0.5, 0.85], "member_id")
    return rows.select(
        "member_id", "join_date", "has_credit_card", "visit_frequency", "recency_days",
        "frequency_annual", "monetary_annual", "avg_transaction_value",
        spend_tier_expr(F.col("monetary_annual"), p50, p85).alias("member_tier"),
        "churned", *[_kept_name(c) for c in keep_account_columns])


def renewal_churn_labels(renewals: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                         window_days: int = CHURN_WINDOW_DAYS) -> DataFrame:
    """Churn label per member from the decided term ending in [D, D + window).

    With several such terms the latest term_end wins, then the greatest term_id;
    exact repeats of a term are the same candidate. churned = 1 when not renewed.
    """
    d = _as_date(as_of)
    decided = renewals.where(
        (F.col("term_end") >= F.lit(d))
        & (F.col("term_end") < F.lit(d + dt.timedelta(days=window_days)))
        & F.col("renewed").isNotNull())
    latest = decided.groupBy("member_id").agg(
        F.max(F.struct("term_end", "term_id", "renewed")).alias("t"))
    return latest.select(
        "member_id", F.col("t.term_id").alias("term_id"), F.col("t.term_end").alias("term_end"),
        F.when(F.col("t.renewed") == 0, F.lit(1)).otherwise(F.lit(0)).cast("int")
        .alias("churned"))


def churn_label_agreement(built: DataFrame, renewal_labels: DataFrame) -> DataFrame:
    """Members per (renewal label, observed label) among members that have both.

    ``built`` must carry the account id (``account_id``). Both sides hold one row per
    member, so the join is a plain sort-merge join on the account id.
    """
    labels = renewal_labels.select(F.col("member_id").alias("account_id"),
                                   F.col("churned").alias("renewal_churned"))
    return (built.select("account_id", F.col("churned").alias("observed_churned"))
            .join(labels, "account_id", "inner")
            .groupBy("renewal_churned", "observed_churned")
            .agg(F.count(F.lit(1)).alias("members")))
