"""Named queries: each takes (spark, data_dir) and returns a lazy DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Queries over the CRM
export start from the validated member table; queries over raw activity start from
the de-duplicated transaction log. Scalars such as percentiles are computed by
Spark and passed into the final plan as literals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlens.operators import activity, bands, cleaning, evaluation, insights, rfm
from retainlens.operators import churn_model, renewals, scoring, segments
from retainlens.operators.ranking import approx_percentiles
from retainlens.plans import jobs
from retainlens.session import new_work_dir
from retainlens.sources.tables import table_state
from retainlens.sources import (
    CONTACT_SCHEMA,
    MEMBER_SCHEMA,
    RENEWAL_FORECAST_SCHEMA,
    RENEWAL_HISTORY_SCHEMA,
    SCORECARD_SCORED_SCHEMA,
    read_member_table,
    read_table,
    write_member_table,
)

AS_OF = activity.DEFAULT_AS_OF


# ---------------------------------------------------------------- inputs

def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.snapshot_members(read_table(spark, data_dir, "member_snapshot"))


def _clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.transactions_clean(read_table(spark, data_dir, "pos_transactions"))


def _scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.scorecard_scored_members(_members(spark, data_dir))


def _built_members(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                   keep=()) -> DataFrame:
    return activity.build_member_table(_clean_transactions(spark, data_dir),
                                       read_table(spark, data_dir, "member_accounts"),
                                       as_of, keep_account_columns=tuple(keep))


# ---------------------------------------------------------------- validation

def _validated_snapshot(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    work = new_work_dir(spark, "snapshot")
    members = jobs.snapshot_members_job(spark, data_dir, f"{work}/members",
                                        quarantine_path=f"{work}/quarantine")
    return members, f"{work}/quarantine"


def snapshot_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated member table from the CRM export, one current row per member.

    Runs the validation job, which writes the member table and the quarantine, and
    returns the member table as written.
    """
    members_path, _ = _validated_snapshot(spark, data_dir)
    return read_member_table(spark, members_path, MEMBER_SCHEMA)


def snapshot_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member codes of the CRM export that fail validation, with the first failed check."""
    _, quarantine_path = _validated_snapshot(spark, data_dir)
    return jobs.read_quarantine(spark, quarantine_path)


def transactions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The receipt log with corrections applied and re-sends removed."""
    return _clean_transactions(spark, data_dir)


def transactions_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid receipts that cannot count toward member figures, with a reason."""
    return cleaning.transactions_rejects(_clean_transactions(spark, data_dir),
                                         read_table(spark, data_dir, "stores"))


def member_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five validated members in member id order."""
    return _members(spark, data_dir).orderBy("member_id").limit(5)


# ---------------------------------------------------------------- member building

def member_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-member visits and spend as of the reporting date."""
    return activity.member_activity_profile(_clean_transactions(spark, data_dir), AS_OF)


def build_member_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-column member table built from accounts and the receipt log, as written."""
    path = jobs.build_members_job(spark, data_dir, new_work_dir(spark, "members"))
    return read_member_table(spark, path, MEMBER_SCHEMA)


def _as_report(spark: SparkSession, page: DataFrame, name: str) -> DataFrame:
    """Write a report table in report order and return it as read back."""
    path = jobs.write_report(page, new_work_dir(spark, name), name)
    return jobs.read_report(spark, path, name)


def renewal_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn labels from the renewal outcome of terms ending after the reporting date."""
    return activity.renewal_churn_labels(
        cleaning.renewals_distinct(read_table(spark, data_dir, "renewals")), AS_OF)


def churn_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members by renewal-based churn label against the observed no-visit label."""
    built = _built_members(spark, data_dir, keep=("member_id",))
    labels = activity.renewal_churn_labels(
        cleaning.renewals_distinct(read_table(spark, data_dir, "renewals")), AS_OF)
    return activity.churn_label_agreement(built, labels)


def churn_rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed churn and spend of built members by home-store region."""
    built = _built_members(spark, data_dir, keep=("home_store_id",))
    return insights.churn_rate_by_region(built, read_table(spark, data_dir, "stores"))


def churn_by_membership_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed churn and spend of built members by membership type, to tell bulk buyers apart."""
    return insights.churn_by_membership_type(
        _built_members(spark, data_dir, keep=("membership_type",)))


def store_churn_ranking(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Top home stores by observed churn rate of members built from receipts."""
    built = _built_members(spark, data_dir, keep=("home_store_id",))
    return insights.store_churn_ranking(built, read_table(spark, data_dir, "stores"), top)


# Earlier as-of date compared with the reporting date in the segment migration.
MIGRATION_FROM = dt.date(2024, 1, 1)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per (fixed-centre segment six months earlier, segment at the reporting date)."""
    clean = _clean_transactions(spark, data_dir).checkpoint(eager=True)
    accounts = read_table(spark, data_dir, "member_accounts")
    before = scoring.scorecard_scored_members(
        activity.build_member_table(clean, accounts, MIGRATION_FROM))
    after = scoring.scorecard_scored_members(activity.build_member_table(clean, accounts, AS_OF))
    return insights.segment_migration(before, after)


def rfm_churn_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and observed churn rate per RFM score, from members built from receipts."""
    built = _built_members(spark, data_dir)
    return rfm.rfm_churn_by_score(rfm.with_rfm_scores(built))


def raw_scorecard_scored_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deterministic scored table over members built from the receipt log."""
    return scoring.scorecard_scored_members(_built_members(spark, data_dir))


# ---------------------------------------------------------------- bands and scores

def visit_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit band recomputed from annual visits."""
    return bands.visit_band(_members(spark, data_dir))


def spend_tier_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 85th percentile of annual spend."""
    members = _members(spark, data_dir)
    p50, p85 = bands.spend_tier_cutoffs(members)
    return members.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(p50).cast("double").alias("p50"), F.lit(p85).cast("double").alias("p85"))


def spend_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend tier per member from the exact spend percentiles."""
    return bands.spend_tier(_members(spark, data_dir))


def approx_spend_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend tier per member from approximate percentiles (one pass, no ranking shuffle)."""
    return bands.spend_tier(_members(spark, data_dir), approximate=True)


def churn_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based churn probability per member."""
    return bands.churn_scorecard(_members(spark, data_dir))


def ordinal_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global ordinal ranks by annual visits and by annual spend."""
    return rfm.ordinal_ranks(_members(spark, data_dir))


def _edges_row(members: DataFrame, edges) -> DataFrame:
    return members.agg(F.count(F.lit(1)).alias("n")).select(
        *[F.lit(e).cast("double").alias(f"e{q}") for e, q in zip(edges, (20, 40, 60, 80))])


def recency_quintile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quintile edges of recency days."""
    members = _members(spark, data_dir)
    return _edges_row(members, rfm.recency_edges(members))


def approx_recency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate recency quintile edges from one percentile sketch pass."""
    members = _members(spark, data_dir)
    return _edges_row(members, approx_percentiles(members, "recency_days", rfm.QUINTILES))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """R, F, M and RFM_Score per member."""
    return rfm.rfm_scores(_members(spark, data_dir))


def standardized_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of raw recency, visits and spend per member."""
    members = _members(spark, data_dir).select("member_id", *segments.RFM_RAW_COLUMNS)
    return segments.standardize(members).select("member_id", *segments.Z_COLUMNS)


def nearest_centre_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of the five fixed centres per member."""
    members = _members(spark, data_dir).select("member_id", *segments.RFM_RAW_COLUMNS)
    return segments.assign_nearest(segments.standardize(members)).select("member_id", "cluster")


def segment_naming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-centre clusters named by ascending mean RFM score."""
    members = _members(spark, data_dir)
    scored = segments.assign_nearest(segments.standardize(rfm.with_rfm_scores(
        members.select("member_id", *segments.RFM_RAW_COLUMNS))))
    _, naming = segments.name_segments(scored)
    return naming.select("cluster", "members", "mean_rfm", "segment")


def scorecard_scored_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deterministic scored member table over the CRM export."""
    return _scorecard(spark, data_dir)


# ---------------------------------------------------------------- insights

def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-segment members, churn rate and mean spend, written as a report table."""
    return _as_report(spark, insights.segment_summary(_scorecard(spark, data_dir)),
                      "segment_summary")


def retention_lifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention lift of card holders and of high-band visitors."""
    return insights.retention_lifts(_members(spark, data_dir))


def member_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline member figures."""
    return insights.member_kpis(_scorecard(spark, data_dir))


def churn_rate_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded churn rate by card holding, visit band and tier."""
    return insights.churn_rate_by_dimension(_members(spark, data_dir))


def revenue_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted Gold/Silver churners and their win-back revenue."""
    return insights.revenue_recovery(_scorecard(spark, data_dir))


def at_risk_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted churners in Gold or Silver."""
    return insights.at_risk_high_value(_scorecard(spark, data_dir))


def card_promotion_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-risk Gold or Silver members without the card."""
    return insights.card_promotion_audience(_scorecard(spark, data_dir))


def engagement_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted churners in the low visit band."""
    return insights.engagement_audience(_scorecard(spark, data_dir))


def _scorecard_p85(spark: SparkSession, data_dir: str) -> tuple[DataFrame, float | None]:
    scored, _, p85 = scoring.scorecard_with_spend_cutoffs(_members(spark, data_dir))
    return scored, p85


def vip_audience(spark: SparkSession, data_dir: str, cutoff: float = 0.5) -> DataFrame:
    """Churners spending at least the 85th percentile of all members."""
    scored, p85 = _scorecard_p85(spark, data_dir)
    return insights.vip_audience(scored, p85, cutoff)


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of the three campaign audiences."""
    scored, p85 = _scorecard_p85(spark, data_dir)
    return insights.audience_overlap(scored, p85)


# ---------------------------------------------------------------- dashboard pages


# ---------------------------------------------------------------- evaluation

def _holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.hash_holdout(_scorecard(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy at forty cutoffs."""
    return evaluation.threshold_sweep(_holdout(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cutoff with the best holdout accuracy."""
    return evaluation.best_threshold(_holdout(spark, data_dir))


def holdout_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact holdout ROC AUC."""
    return evaluation.roc_auc(_holdout(spark, data_dir))


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout ROC AUC over probability bins."""
    return evaluation.binned_roc_auc(_holdout(spark, data_dir))


def _tuned(holdout: DataFrame) -> float | None:
    row = evaluation.best_threshold(holdout).first()
    return None if row is None else row["threshold"]


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 on the holdout at the tuned cutoff."""
    holdout = _holdout(spark, data_dir).checkpoint(eager=True)
    return evaluation.classification_report(holdout, _tuned(holdout))


# ---------------------------------------------------------------- segmentation (K-Means)

def _kmeans_fit(spark: SparkSession, data_dir: str, starts: int = segments.KMEANS_STARTS):
    members = _members(spark, data_dir)
    base = segments.standardize(rfm.with_rfm_scores(members.select(
        "member_id", *segments.RFM_RAW_COLUMNS)))
    centres, _ = segments.fit_kmeans(base, starts=starts)
    named, naming = segments.name_segments(segments.assign_nearest(base, centres))
    return named, naming, centres


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-Means segment per member: best of ten seeded starts in standardized RFM space."""
    named, _, _ = _kmeans_fit(spark, data_dir)
    return named.select("member_id", "cluster", "segment")


def segment_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The K-Means centres with their size, mean RFM score and segment name."""
    named, naming, centres = _kmeans_fit(spark, data_dir)
    return segments.centre_table(named, centres, naming)


def segment_count_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-Means with two to eight segments: sizes, centres and spread of each."""
    members = _members(spark, data_dir).select(*segments.RFM_RAW_COLUMNS)
    return segments.segment_count_choice(segments.standardize(members))


# ---------------------------------------------------------------- renewals

def _renewal_history(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    path = jobs.renewal_history_job(spark, data_dir, new_work_dir(spark, "renewal-history"))
    return path, read_member_table(spark, path, RENEWAL_HISTORY_SCHEMA)


def renewal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member figures when each term came up for renewal, with the outcome, as written."""
    return _renewal_history(spark, data_dir)[1].select(*renewals.HISTORY_COLUMNS)


def renewal_risk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each term coming up for renewal is lost, learned from earlier ones."""
    path, _ = _renewal_history(spark, data_dir)
    outputs = jobs.renewal_forecast_job(spark, path, new_work_dir(spark, "renewal-forecast"))
    return read_member_table(spark, outputs.paths["scored"], RENEWAL_FORECAST_SCHEMA)


def scorecard_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard weights estimated from renewal outcomes, beside the assumed ones."""
    return renewals.scorecard_weights(_renewal_history(spark, data_dir)[1])


def renewal_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention curve of each joining year."""
    return renewals.renewal_survival(
        cleaning.renewals_distinct(read_table(spark, data_dir, "renewals")))


def campaign_contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom to contact for which retention campaign, one member for each household."""
    path = jobs.contact_list_job(spark, data_dir, new_work_dir(spark, "contacts"))
    return read_member_table(spark, path, CONTACT_SCHEMA)


# ---------------------------------------------------------------- churn model

def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen churn-model features per member with the label."""
    return churn_model.churn_features(rfm.with_rfm_scores(_members(spark, data_dir)))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split stratified on the churn label."""
    return churn_model.stratified_split(_members(spark, data_dir)).select(
        "member_id", "churned", "split")


def _split_members(members: DataFrame) -> DataFrame:
    return churn_model.stratified_split(rfm.with_rfm_scores(members)).checkpoint(eager=True)


# Fitted models of this process, by application, state of the input files, member source and
# classifier, so that queries over the same input reuse one fit instead of repeating it.
_FITTED: dict[tuple, str] = {}
_SOURCE_TABLES = {"snapshot": ["member_snapshot"], "built": ["member_accounts", "pos_transactions"]}


def _fitted_model(spark: SparkSession, data_dir: str, source: str, split: DataFrame,
                  classifier: str = "gbt"):
    key = (spark.sparkContext.applicationId, table_state(spark, data_dir, _SOURCE_TABLES[source]),
           source, classifier)
    if key in _FITTED:
        return churn_model.load_model(_FITTED[key]), _FITTED[key]
    model = churn_model.fit_churn_model(split.where(F.col("split") == "train"), classifier,
                                        members=split)
    _FITTED[key] = churn_model.save_model(model, new_work_dir(spark, f"churn-{classifier}-model"))
    return model, _FITTED[key]


def _test_scores(model, split: DataFrame) -> DataFrame:
    test = split.where(F.col("split") == "test")
    return churn_model.churn_probability(model, test, keep=("member_id", "churned")).select(
        "member_id", "churned", "churn_probability")


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree churn model trained on the training split, scored on the test members."""
    split = _split_members(_members(spark, data_dir))
    model, _ = _fitted_model(spark, data_dir, "snapshot", split)
    return _test_scores(model, split)


def train_balanced_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced 200-tree random forest, trained and scored like the boosted model."""
    split = _split_members(_members(spark, data_dir))
    model, _ = _fitted_model(spark, data_dir, "snapshot", split, "forest")
    return _test_scores(model, split)


def train_churn_model_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree model on members built from receipts, with the observed churn label."""
    split = _split_members(_built_members(spark, data_dir))
    model, _ = _fitted_model(spark, data_dir, "built", split)
    return _test_scores(model, split)


def churn_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted churn model, load it back and score every member."""
    split = _split_members(_members(spark, data_dir))
    model, _ = _fitted_model(spark, data_dir, "snapshot", split)
    target = new_work_dir(spark, "churn-model-copy")
    churn_model.save_model(model, target)
    churn_model.save_model(model, target)
    loaded = churn_model.load_model(target)
    return churn_model.churn_probability(loaded, split).select(
        "member_id", "churn_probability", "churn_predicted")


# ---------------------------------------------------------------- jobs and round trips

def score_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring job over the validated CRM export: the 22-column scored table."""
    work = new_work_dir(spark, "scoring")
    members_path = jobs.snapshot_members_job(spark, data_dir, f"{work}/members",
                                             quarantine_path=f"{work}/quarantine")
    return jobs.score_members_job(
        spark, members_path, f"{work}/scored",
        fit=lambda split: _fitted_model(spark, data_dir, "snapshot", split)[0]).scored


def export_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export job over the deterministic scored table: written reports and their rows."""
    work = new_work_dir(spark, "export")
    scored_path = write_member_table(_scorecard(spark, data_dir), f"{work}/scored", "csv")
    outputs = jobs.export_reports_job(spark, scored_path, f"{work}/reports", fmt="csv",
                                      schema=SCORECARD_SCORED_SCHEMA)
    return _report_rows(spark, outputs)


def _report_rows(spark: SparkSession, outputs: jobs.JobOutputs) -> DataFrame:
    frames = []
    for name, path in sorted(outputs.paths.items()):
        if name in jobs.REPORT_SCHEMAS:
            frames.append(jobs.read_report(spark, path, name).agg(
                F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("report"), F.lit(path).alias("path"), "rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def retention_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build members from receipts, score them, export the reports; each stage reads the last."""
    work = new_work_dir(spark, "end-to-end")
    members_path = jobs.build_members_job(spark, data_dir, f"{work}/members")
    scoring = jobs.score_members_job(
        spark, members_path, f"{work}/scored",
        fit=lambda split: _fitted_model(spark, data_dir, "built", split)[0])
    exported = jobs.export_reports_job(spark, scoring.outputs.paths["scored"], f"{work}/reports")
    return _report_rows(spark, exported)


def scored_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deterministic scored table as text with a header and read it back."""
    path = new_work_dir(spark, "scored-text")
    scored = _scorecard(spark, data_dir).checkpoint(eager=True)
    write_member_table(scored, path, "csv")
    write_member_table(scored, path, "csv")
    return read_member_table(spark, path, SCORECARD_SCORED_SCHEMA, "csv")
