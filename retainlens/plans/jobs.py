"""Batch jobs: build the member table, score it, export the dashboard reports.

Each job reads what the previous one wrote, with a declared schema, and writes its
outputs in place of earlier ones once they are complete, so a failed or repeated run leaves
readers seeing the same result as one clean run. Member tables are written in parallel part
files (Parquet by default, text with a header on request); report tables are single text
files in report order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retainlens.operators import activity, cleaning, churn_model, evaluation, insights, reports
from retainlens.operators import bands, renewal_forecast, renewals, rfm, scoring, segments
from retainlens.sources import (
    MEMBER_SCHEMA,
    QUARANTINE_SCHEMA,
    RENEWAL_HISTORY_SCHEMA,
    SCORED_SCHEMA,
    read_member_table,
    read_table,
    require_columns,
    write_member_table,
    write_report_csv,
)
from retainlens.sources.files import read_report_csv

# Report tables: sort columns, then the ordering-only columns dropped before writing.
REPORT_ORDER = {
    "segment_summary": (["segment"], []),
    "dash_overview": (["position"], ["position"]),
    "dash_segments": (["segment"], []),
    "dash_churn_drivers": (["driver_order", "category_key"], ["driver_order", "category_key"]),
    "dash_recommendations": (["priority"], []),
    "model_report": (["position"], ["position"]),
}


def write_report(df: DataFrame, path: str, name: str) -> str:
    """Write report table ``name`` in its report order."""
    order, drop = REPORT_ORDER[name]
    return write_report_csv(df, path, order, drop)


@dataclass
class JobOutputs:
    """Where a job wrote its tables, by output name."""
    paths: dict[str, str] = field(default_factory=dict)

    def manifest(self, spark: SparkSession) -> DataFrame:
        """One row per output: name and path."""
        rows = sorted(self.paths.items())
        return spark.createDataFrame(rows, "output string, path string")


def build_members_job(spark: SparkSession, data_dir: str, out_path: str,
                      as_of: dt.date = activity.DEFAULT_AS_OF, fmt: str = "parquet") -> str:
    """Build the member table from accounts and the receipt log and write it."""
    pos = read_table(spark, data_dir, "pos_transactions")
    accounts = read_table(spark, data_dir, "member_accounts")
    members = activity.build_member_table(cleaning.transactions_clean(pos), accounts, as_of)
    return write_member_table(members, out_path, fmt)


def renewal_history_job(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Write the history of past renewals, with when each outcome was recorded."""
    history = renewals.renewal_history(
        cleaning.renewals_distinct(read_table(spark, data_dir, "renewals")),
        read_table(spark, data_dir, "member_accounts"),
        cleaning.transactions_clean(read_table(spark, data_dir, "pos_transactions")))
    return write_member_table(history, out_path)


def renewal_forecast_job(spark: SparkSession, history_path: str, out_dir: str,
                         day: dt.date = renewal_forecast.FORECAST_FROM,
                         params: dict | None = None) -> JobOutputs:
    """Learn from the renewals known before ``day`` and score those opening from then on.

    Writes the model, the retention lifts of the training terms and the scored terms.
    """
    history = read_member_table(spark, history_path, RENEWAL_HISTORY_SCHEMA,
                                missing_hint="build the renewal history first")
    train = renewal_forecast.training_terms(history, day)
    model = renewal_forecast.fit_renewal_model(train, params)
    outputs = JobOutputs()
    outputs.paths["model"] = churn_model.save_model(model, f"{out_dir}/model")
    outputs.paths["retention_lifts"] = write_member_table(insights.retention_lifts(train),
                                                          f"{out_dir}/retention_lifts")
    outputs.paths["scored"] = write_member_table(
        renewal_forecast.forecast_renewals(model, history, day), f"{out_dir}/scored")
    return outputs


def contact_list_job(spark: SparkSession, data_dir: str, out_path: str,
                     as_of: dt.date = activity.DEFAULT_AS_OF) -> str:
    """Write whom to contact for which retention campaign, from accounts and receipts."""
    contact = ("household_id", "email")
    members = activity.build_member_table(
        cleaning.transactions_clean(read_table(spark, data_dir, "pos_transactions")),
        read_table(spark, data_dir, "member_accounts"), as_of, keep_account_columns=contact)
    scored, _, p85 = scoring.scorecard_with_spend_cutoffs(members, keep=contact)
    rates = {name: rate for _, name, _, rate in reports.CAMPAIGNS}
    campaigns = [(flag, name, rates[name]) for flag, name in reports.CAMPAIGN_FLAGS.items()]
    return write_member_table(insights.campaign_contact_list(scored, p85, campaigns), out_path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the quarantine written by :func:`snapshot_members_job`."""
    return read_member_table(spark, path, QUARANTINE_SCHEMA,
                             missing_hint="run the member validation first")


def snapshot_members_job(spark: SparkSession, data_dir: str, out_path: str,
                         quarantine_path: str | None = None, fmt: str = "parquet") -> str:
    """Validate the CRM export; write the member table and, if asked, the quarantine.

    The validation runs once and is checkpointed, so both outputs see the same rows.
    """
    checked = cleaning.validate_snapshot(read_table(spark, data_dir, "member_snapshot"))
    checked = checked.checkpoint(eager=True)
    write_member_table(cleaning.kept_members(checked), out_path, fmt)
    if quarantine_path:
        write_member_table(cleaning.rejected_members(checked), quarantine_path)
    return out_path


@dataclass
class ScoringResult:
    """What the scoring job produced."""
    scored: DataFrame
    model: object
    outputs: JobOutputs
    threshold: float | None
    kmeans_cost: float


def score_members_job(spark: SparkSession, members_path: str, out_dir: str,
                      fmt: str = "parquet", kmeans_starts: int = segments.KMEANS_STARTS,
                      segment_names: Sequence[str] = tuple(segments.SEGMENT_NAMES),
                      gbt_params: dict | None = None, model=None,
                      fit: Callable[[DataFrame], object] | None = None) -> ScoringResult:
    """Score every member: RFM, K-Means segment and the boosted churn classifier.

    Writes the model (classifier, feature list and band encoding), the model report, the
    segment summary, the retention lifts and the 22-column scored table under ``out_dir``.
    There is a segment for each of ``segment_names``, from the lowest to the highest mean RFM
    score. A given
    ``model`` is used instead of fitting one on the training split; so is what ``fit`` returns
    for the members with their scores and split.
    """
    members = read_member_table(spark, members_path, MEMBER_SCHEMA, fmt,
                                missing_hint="build the member table first")
    require_columns(members, [f.name for f in MEMBER_SCHEMA.fields])
    base = segments.standardize(rfm.with_rfm_scores(members))
    centres, cost = segments.fit_kmeans(base, k=len(segment_names), starts=kmeans_starts)
    named, _ = segments.name_segments(segments.assign_nearest(base, centres), segment_names)
    split = churn_model.stratified_split(named).checkpoint(eager=True)
    outputs = JobOutputs()

    if model is None and fit is not None:
        model = fit(split)
    if model is None:
        model = churn_model.fit_churn_model(split.where(F.col("split") == "train"),
                                            params=gbt_params, members=split)
    outputs.paths["model"] = churn_model.save_model(model, f"{out_dir}/model")

    keep = tuple(c for c in split.columns) + tuple(churn_model.DERIVED_FEATURES)
    scored_all = churn_model.churn_probability(model, split, keep=keep).checkpoint(eager=True)

    holdout = scored_all.where(F.col("split") == "test")
    best = evaluation.best_threshold(holdout)
    best_row = best.first()
    threshold = None if best_row is None else best_row["threshold"]
    report = reports.model_report(best, evaluation.roc_auc(holdout),
                                  evaluation.classification_report(holdout, threshold),
                                  insights.revenue_recovery(scored_all))
    report = report.withColumn("position", F.monotonically_increasing_id())
    outputs.paths["model_report"] = write_report(report, f"{out_dir}/model_report",
                                                 "model_report")

    scored = scored_all.select(*[f.name for f in SCORED_SCHEMA.fields])
    outputs.paths["scored"] = write_member_table(scored, f"{out_dir}/scored", fmt)
    reread = read_member_table(spark, outputs.paths["scored"], SCORED_SCHEMA, fmt)
    outputs.paths["segment_summary"] = write_report(
        insights.segment_summary(reread), f"{out_dir}/segment_summary", "segment_summary")
    outputs.paths["retention_lifts"] = write_member_table(insights.retention_lifts(reread),
                                                          f"{out_dir}/retention_lifts")
    return ScoringResult(reread, model, outputs, threshold, cost)


def export_reports_job(spark: SparkSession, scored_path: str, out_dir: str,
                       fmt: str = "parquet", schema: StructType = SCORED_SCHEMA,
                       accuracy_text: str | None = reports.DEFAULT_ACCURACY_TEXT) -> JobOutputs:
    """Read the scored member table and write the four dashboard report tables."""
    scored = read_member_table(spark, scored_path, schema, fmt)
    scored = scored.checkpoint(eager=True)
    p85 = bands.spend_tier_cutoffs(scored)[1]
    pages = {
        "dash_overview": reports.dash_overview(insights.member_kpis(scored), accuracy_text),
        "dash_segments": reports.dash_segments(scored),
        "dash_churn_drivers": reports.dash_churn_drivers(scored),
        "dash_recommendations": reports.dash_recommendations(scored, p85),
    }
    outputs = JobOutputs()
    for name, page in pages.items():
        outputs.paths[name] = write_report(page, f"{out_dir}/{name}", name)
    return outputs


REPORT_SCHEMAS = {
    "dash_overview": "metric string, value string",
    "dash_segments": ("segment string, member_count bigint, churn_rate double, avg_recency double, "
                      "avg_frequency double, avg_monetary double, credit_card_pct double, "
                      "revenue_at_risk double"),
    "dash_churn_drivers": "driver string, category string, churn_rate double",
    "segment_summary": "segment string, count bigint, churn_rate double, avg_monetary double",
    "model_report": "section string, metric string, value double",
    "dash_recommendations": ("priority int, action string, target_segment string, "
                             "target_count bigint, rationale string, est_revenue_impact double"),
}


def report_schema(name: str) -> StructType:
    """Declared schema of dashboard report ``name`` as written."""
    fields = []
    for part in REPORT_SCHEMAS[name].split(","):
        col, dtype = part.split()
        fields.append({"name": col, "type": {"bigint": "long", "int": "integer"}.get(dtype, dtype),
                       "nullable": True, "metadata": {}})
    return StructType.fromJson({"type": "struct", "fields": fields})


def read_report(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read back a dashboard report written by :func:`export_reports_job`."""
    return read_report_csv(spark, path, report_schema(name))
