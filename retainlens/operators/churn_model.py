"""Churn classifier: features, stratified split, MLlib training, scoring, persistence.

The fitted model is one ``PipelineModel``: the band encoder (alphabetical
``StringIndexer``), a ``SQLTransformer`` deriving the interaction features, the
``VectorAssembler`` holding the feature list, and the classifier. Saving it stores
classifier, feature list and encoding together, and loading it scores new rows the
same way.

F and M are ranks within the scored table, so scores of a new batch are relative to
that batch: recompute RFM on each full member snapshot before scoring it.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlens.functions import unit_hash
from retainlens.operators.boosting import fit_boosted_trees
from retainlens.operators.ranking import global_rank
from retainlens.sources.files import replace_output

# Model features, in the order the classifier sees them.
FEATURES = [
    "has_credit_card", "visit_freq_enc", "recency_days", "frequency_annual", "monetary_annual",
    "avg_transaction_value", "R", "F", "M", "RFM_Score", "rfm_recency_x_freq",
    "spend_per_visit", "is_high_value",
]

# Features derived inside the fitted pipeline from the member table and RFM scores.
DERIVED_FEATURES = ["visit_freq_enc", "rfm_recency_x_freq", "spend_per_visit", "is_high_value"]

# Gradient-boosted trees: rounds, depth, learning rate, row sample per round, seed.
GBT_PARAMS = {"maxIter": 300, "maxDepth": 5, "stepSize": 0.05, "subsamplingRate": 0.8,
              "seed": 42}

# Balanced random forest: trees, depth and seed.
FOREST_PARAMS = {"numTrees": 200, "maxDepth": 5, "seed": 42}

# Stratified split: held-out share and seed.
TEST_SHARE = 0.2
SPLIT_SEED = 42

# Derived features, computed inside the fitted pipeline so a loaded model needs only
# the member table with its RFM scores.
_DERIVE_SQL = """
SELECT *,
       CAST(__band_index AS INT) AS visit_freq_enc,
       CAST(R * F AS INT) AS rfm_recency_x_freq,
       CAST(monetary_annual AS DOUBLE) / (frequency_annual + 1) AS spend_per_visit,
       CAST(CASE WHEN member_tier = 'Gold' THEN 1 ELSE 0 END AS INT) AS is_high_value
FROM __THIS__
"""


def feature_stages(features_col: str = "features") -> list:
    """Encoder, feature derivation and assembler stages (unfitted)."""
    return [
        StringIndexer(inputCol="visit_frequency", outputCol="__band_index",
                      stringOrderType="alphabetAsc", handleInvalid="error"),
        SQLTransformer(statement=_DERIVE_SQL),
        VectorAssembler(inputCols=list(FEATURES), outputCol=features_col),
    ]


def churn_features(members_rfm: DataFrame) -> DataFrame:
    """The thirteen model features per member, in model order, with the label."""
    encoder = Pipeline(stages=feature_stages()[:2]).fit(members_rfm)
    return encoder.transform(members_rfm).select("member_id", *FEATURES, "churned")


def _test_quotas(class_counts: dict[int, int], test_share: float) -> dict[int, int]:
    n = sum(class_counts.values())
    test_total = math.ceil(Fraction(str(test_share)) * n)
    quotas = {c: (test_total * k) // n for c, k in class_counts.items()}
    left = test_total - sum(quotas.values())
    by_remainder = sorted(class_counts, key=lambda c: (-((test_total * class_counts[c]) % n), c))
    for c in by_remainder[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(members: DataFrame, label_col: str = "churned",
                     test_share: float = TEST_SHARE, seed: int = SPLIT_SEED,
                     id_col: str = "member_id") -> DataFrame:
    """Add ``split`` ('train'/'test') with exact per-class test quotas.

    The test set has ceil(share * n) members, shared between classes by largest
    remainder; inside a class the members with the lowest seeded hash of their id
    are taken. Ranking by (label, hash, id) is one balanced range shuffle, so the
    split is the same for any partitioning and never sends a class to one task.
    """
    counts = {r[label_col]: r["n"] for r in
              members.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return members.withColumn("split", F.lit(None).cast("string"))
    quotas = _test_quotas(counts, test_share)
    keyed = members.withColumn("__h", unit_hash(f"{seed}:", F.col(id_col)))
    ranked, _ = global_rank(keyed, [label_col, "__h", id_col], "__r")
    offsets, running = {}, 0
    for c in sorted(counts):
        offsets[c] = running
        running += counts[c]
    offset = F.create_map(*[x for c in sorted(counts) for x in (F.lit(c), F.lit(offsets[c]))])
    quota = F.create_map(*[x for c in sorted(counts) for x in (F.lit(c), F.lit(quotas[c]))])
    within = F.col("__r") - F.element_at(offset, F.col(label_col))
    is_test = within <= F.element_at(quota, F.col(label_col))
    return (ranked.withColumn("split", F.when(is_test, "test").otherwise("train"))
            .drop("__h", "__r"))


def class_weights(train: DataFrame, label_col: str = "churned") -> dict[int, float]:
    """Balanced weights n / (classes * n_c) from the training label counts."""
    counts = {r[label_col]: r["n"] for r in
              train.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    n, k = sum(counts.values()), len(counts)
    return {c: n / (k * m) for c, m in counts.items()}


def fit_churn_model(train: DataFrame, classifier: str = "gbt", params: dict | None = None,
                    label_col: str = "churned", members: DataFrame | None = None):
    """Fit the feature pipeline and a classifier on the training members.

    The visit bands are encoded as they occur in ``members``, all members to be scored (by
    default, the training members), so that a band without training members can be scored.

    ``classifier`` is ``gbt`` (boosted trees, unweighted) or ``forest`` (random
    forest with balanced class weights). The training rows are cached while the
    iterative fit runs.
    """
    data = train.withColumn("__label", F.col(label_col).cast("double"))
    if classifier == "gbt":
        model = None
    elif classifier == "forest":
        weights = class_weights(train, label_col)
        weight = F.create_map(*[x for c, w in sorted(weights.items())
                                for x in (F.lit(c), F.lit(float(w)))])
        data = data.withColumn("__weight", F.element_at(weight, F.col(label_col)))
        settings = {**FOREST_PARAMS, **(params or {})}
        model = RandomForestClassifier(featuresCol="features", labelCol="__label",
                                       weightCol="__weight", **settings)
    else:
        raise ValueError(f"unknown classifier {classifier!r}")
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        encoder, *derived = feature_stages()
        encoder = encoder.fit(members if members is not None else data)
        if model is not None:
            return Pipeline(stages=[encoder, *derived, model]).fit(data)
        features = PipelineModel([encoder, *derived])
        trees = fit_boosted_trees(features.transform(data), "member_id", "__label",
                                  **{**GBT_PARAMS, **(params or {})})
        return PipelineModel([*features.stages, trees])
    finally:
        data.unpersist()


def churn_probability(model, members_rfm: DataFrame, keep: tuple[str, ...] = ("member_id",),
                      cutoff: float = 0.5) -> DataFrame:
    """Score members: ``churn_probability`` of class 1 and ``churn_predicted`` at ``cutoff``."""
    scored = model.transform(members_rfm)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(*keep, p.alias("churn_probability")).withColumn(
        "churn_predicted",
        F.when(F.col("churn_probability") > F.lit(float(cutoff)), 1).otherwise(0).cast("int"))


def save_model(model, path: str) -> str:
    """Save the fitted pipeline (encoder, feature list, classifier), replacing an earlier copy."""
    return replace_output(SparkSession.getActiveSession(), path, model.write().save)


def load_model(path: str):
    """Load the pipeline saved at ``path`` by :func:`save_model`."""
    return PipelineModel.load(path)
