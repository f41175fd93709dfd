"""Holdout evaluation of churn probabilities.

Every measure is one aggregate over the holdout: the forty-cutoff accuracy sweep is
forty ``count_if`` columns of a single pass, the class report is built from the
four confusion cells, and the exact ROC AUC uses the rank-sum formula over a
balanced global ranking (ties count half).
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlens.functions import safe_divide, unit_hash
from retainlens.operators.ranking import global_rank

# Holdout share and hash prefix of the evaluation holdout.
HOLDOUT_SHARE = 0.2
HOLDOUT_PREFIX = "split:"

# Cutoffs (30 + i) / 100 for i = 0..39: 0.30, 0.31, ..., 0.69.
SWEEP_THRESHOLDS = [(30 + i) / 100 for i in range(40)]


def hash_holdout(scored: DataFrame, id_col: str = "member_id", share: float = HOLDOUT_SHARE,
                 prefix: str = HOLDOUT_PREFIX) -> DataFrame:
    """Members whose seeded hash of the id falls below ``share``; partition independent."""
    return scored.where(unit_hash(prefix, F.col(id_col)) < F.lit(float(share)))


def _sweep_with_size(holdout: DataFrame, prob_col: str, label_col: str) -> DataFrame:
    prob, label = F.col(prob_col), F.col(label_col)
    aggs = [F.count(F.lit(1)).alias("holdout")]
    for i, t in enumerate(SWEEP_THRESHOLDS):
        hit = F.when(prob >= F.lit(t), F.lit(1)).otherwise(F.lit(0))
        aggs.append(F.count_if(hit == label).alias(f"c{i}"))
    wide = holdout.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"c{i}").alias("correct"))
                      for i, t in enumerate(SWEEP_THRESHOLDS)])
    return (wide.select("holdout", F.inline(pairs))
            .withColumn("accuracy", safe_divide(F.col("correct"), F.col("holdout"))))


def threshold_sweep(holdout: DataFrame, prob_col: str = "churn_probability",
                    label_col: str = "churned") -> DataFrame:
    """Correct predictions and accuracy at each of the forty cutoffs (predict p >= t)."""
    return _sweep_with_size(holdout, prob_col, label_col).select("threshold", "correct", "accuracy")


def best_threshold(holdout: DataFrame, prob_col: str = "churn_probability",
                   label_col: str = "churned") -> DataFrame:
    """The lowest cutoff among those with the most correct predictions; no row if empty."""
    sweep = _sweep_with_size(holdout, prob_col, label_col).where(F.col("holdout") > 0)
    return (sweep.orderBy(F.col("correct").desc(), F.col("threshold").asc()).limit(1)
            .select("threshold", "accuracy", "correct", "holdout"))


def roc_auc(holdout: DataFrame, prob_col: str = "churn_probability", label_col: str = "churned",
            id_col: str = "member_id") -> DataFrame:
    """Exact ROC AUC (Mann-Whitney), ties counting half; null when a class is absent.

    Positives' average ranks are summed per distinct probability; the ranks come
    from one balanced range shuffle, and the per-probability sums are a partial
    aggregation, so a probability shared by many members is cheap.
    """
    narrow = holdout.select(F.col(prob_col).alias("p"), F.col(label_col).alias("y"),
                            F.col(id_col).alias("id"))
    ranked, _ = global_rank(narrow, ["p", "id"], "r")
    per_value = ranked.groupBy("p").agg(
        F.min("r").alias("lo"), F.max("r").alias("hi"),
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg"))
    big = "decimal(38,0)"
    totals = per_value.agg(
        F.sum(F.col("pos").cast(big) * (F.col("lo") + F.col("hi")).cast(big)).alias("s2"),
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"))
    p, n = F.col("positives").cast(big), F.col("negatives").cast(big)
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 ((F.col("s2") - p * (p + F.lit(1))).cast("double")
                  / (F.lit(2.0) * p.cast("double") * n.cast("double"))))
    return totals.select(auc.alias("auc"), "positives", "negatives")


def binned_roc_auc(holdout: DataFrame, prob_col: str = "churn_probability",
                   label_col: str = "churned", bins: int = 1000) -> DataFrame:
    """ROC AUC from MLlib's binned curve (``numBins`` points); counts are exact."""
    counts = holdout.agg(F.count_if(F.col(label_col) == 1).alias("positives"),
                         F.count_if(F.col(label_col) == 0).alias("negatives"))
    row = counts.first()
    auc = None
    if row["positives"] > 0 and row["negatives"] > 0:
        data = holdout.select(F.col(prob_col).cast("double").alias("score"),
                              F.col(label_col).cast("double").alias("label"))
        auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                            metricName="areaUnderROC",
                                            numBins=bins).evaluate(data)
    return counts.select(F.lit(auc).cast("double").alias("auc"), "positives", "negatives")


def confusion_cells(holdout: DataFrame, pred: F.Column, label_col: str = "churned") -> DataFrame:
    """One row with the four cells n{label}{prediction} of the confusion matrix."""
    y = F.col(label_col)
    return holdout.agg(*[F.count_if((y == i) & (pred == j)).alias(f"n{i}{j}")
                         for i in (0, 1) for j in (0, 1)])


def classification_report(holdout: DataFrame, threshold: float | None,
                          prob_col: str = "churn_probability",
                          label_col: str = "churned") -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and weighted rows.

    Predictions are ``probability >= threshold``. A class row appears when the class
    occurs among labels or predictions; any 0/0 gives 0.
    """
    t = 0.5 if threshold is None else float(threshold)
    pred = F.when(F.col(prob_col) >= F.lit(t), F.lit(1)).otherwise(F.lit(0))
    cells = confusion_cells(holdout, pred, label_col)

    def ratio(a, b):
        return F.coalesce(safe_divide(a, b), F.lit(0.0))

    n = {k: F.col(k) for k in ("n00", "n01", "n10", "n11")}
    total = n["n00"] + n["n01"] + n["n10"] + n["n11"]
    per_class = {}
    for c in (0, 1):
        o = 1 - c
        hits = n[f"n{c}{c}"]
        support = hits + n[f"n{c}{o}"]
        predicted = hits + n[f"n{o}{c}"]
        precision = ratio(hits, predicted)
        recall = ratio(hits, support)
        f1 = ratio(F.lit(2.0) * precision * recall, precision + recall)
        present = (support + predicted) > 0
        per_class[c] = (precision, recall, f1, support, present)
    present_count = sum(F.when(per_class[c][4], F.lit(1)).otherwise(F.lit(0)) for c in (0, 1))

    def macro(i):
        s = sum(F.when(per_class[c][4], per_class[c][i]).otherwise(F.lit(0.0)) for c in (0, 1))
        return safe_divide(s, present_count)

    def weighted(i):
        s = sum(per_class[c][i] * per_class[c][3].cast("double") for c in (0, 1))
        return ratio(s, total)

    rows = []
    for c in (0, 1):
        precision, recall, f1, support, present = per_class[c]
        rows.append(F.struct(F.lit(str(c)).alias("label"), precision.alias("precision"),
                             recall.alias("recall"), f1.alias("f1"),
                             support.cast("long").alias("support"), present.alias("keep")))
    rows.append(F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"),
                         ratio(n["n00"] + n["n11"], total).alias("f1"),
                         total.cast("long").alias("support"), (total > 0).alias("keep")))
    for name, agg in (("macro avg", macro), ("weighted avg", weighted)):
        rows.append(F.struct(F.lit(name).alias("label"), agg(0).alias("precision"),
                             agg(1).alias("recall"), agg(2).alias("f1"),
                             total.cast("long").alias("support"), (total > 0).alias("keep")))
    return (cells.select(F.inline(F.array(*rows))).where(F.col("keep"))
            .select("label", "precision", "recall", "f1", "support"))
