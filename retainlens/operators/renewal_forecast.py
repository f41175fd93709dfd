"""Forecast of lost renewals, learned from the terms decided before a given day.

The training set is cut twice: a term counts only if its renewal opened before the day and
its outcome was recorded before it. Rows that arrive later never change the model.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlens.operators.boosting import fit_boosted_trees
from retainlens.operators.churn_model import GBT_PARAMS, churn_probability

FORECAST_FROM = dt.date(2024, 7, 1)

FEATURES = ["has_credit_card", "visit_freq_enc", "recency_days", "frequency_annual",
            "monetary_annual", "spend_per_visit", "missed_visits"]
# missed_visits: visits that the member would usually have made since the last one
_DERIVE_SQL = """
SELECT *,
       CAST(__band_index AS INT) AS visit_freq_enc,
       monetary_annual / (frequency_annual + 1) AS spend_per_visit,
       recency_days * frequency_annual / 365.0D AS missed_visits
FROM __THIS__
"""


def training_terms(history: DataFrame, day: dt.date = FORECAST_FROM) -> DataFrame:
    """Terms that had opened for renewal, and whose outcome was known, before ``day``."""
    return history.where(F.col("churned").isNotNull() & (F.col("as_of") < F.lit(day))
                         & (F.col("recorded_at") < F.lit(day).cast("timestamp_ntz")))


def fit_renewal_model(train: DataFrame, params: dict | None = None) -> PipelineModel:
    """Boosted trees that predict ``churned`` from a term's figures when its renewal opened."""
    bands = StringIndexerModel.from_labels(["high", "low", "medium"], "visit_frequency",
                                           "__band_index", handleInvalid="keep")
    features = PipelineModel([bands, SQLTransformer(statement=_DERIVE_SQL),
                              VectorAssembler(inputCols=FEATURES, outputCol="features")])
    data = train.withColumn("__label", F.col("churned").cast("double")).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        trees = fit_boosted_trees(features.transform(data), "term_id", "__label",
                                  **{**GBT_PARAMS, **(params or {})})
        return PipelineModel([*features.stages, trees])
    finally:
        data.unpersist()


def forecast_renewals(model: PipelineModel, history: DataFrame,
                      day: dt.date = FORECAST_FROM) -> DataFrame:
    """Probability that each term opening for renewal from ``day`` on is lost."""
    return churn_probability(model, history.where(F.col("as_of") >= F.lit(day)),
                             keep=("term_id", "member_id"))
