"""Model invariants: K-Means fixed points, exact split quotas, classifier persistence."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainlens.operators import churn_model, evaluation, rfm, segments
from retainlens.plans import queries
from retainlens.session import new_work_dir


def _blobs(spark, seed=5):
    rng = np.random.default_rng(seed)
    centres = [(-5.0, 0.0, 0.0), (5.0, 5.0, 0.0), (0.0, -5.0, 5.0)]
    rows = []
    for c, (x, y, z) in enumerate(centres):
        for i in range(60):
            rows.append((f"M{c}{i:03d}", float(x + rng.normal(0, 0.3)), float(y + rng.normal(0, 0.3)),
                         float(z + rng.normal(0, 0.3)), c))
    return spark.createDataFrame(rows, "member_id string, z_recency double, z_frequency double, "
                                       "z_monetary double, truth int")


def test_kmeans_recovers_separated_blobs_at_a_fixed_point(spark):
    points = _blobs(spark)
    centres, cost = segments.fit_kmeans(points, k=3, starts=3, max_iter=50)
    assigned = segments.assign_nearest(points, centres)
    pairs = assigned.groupBy("truth").agg(F.countDistinct("cluster").alias("n")).collect()
    assert all(r["n"] == 1 for r in pairs)
    assert assigned.select("cluster").distinct().count() == 3
    means = {r["cluster"]: (r["a"], r["b"], r["c"]) for r in assigned.groupBy("cluster").agg(
        F.avg("z_recency").alias("a"), F.avg("z_frequency").alias("b"),
        F.avg("z_monetary").alias("c")).collect()}
    for cid, centre in enumerate(centres):
        assert all(math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9) for u, v in zip(centre, means[cid]))
    assert cost > 0


def test_segment_names_follow_mean_rfm(spark, medium_dir):
    members = queries._members(spark, medium_dir)
    base = segments.standardize(rfm.with_rfm_scores(members))
    named, naming = segments.name_segments(segments.assign_nearest(base))
    ordered = [r["segment"] for r in naming.orderBy("mean_rfm", "cluster").collect()]
    assert ordered == segments.SEGMENT_NAMES[:len(ordered)]


def test_standardized_columns_have_unit_deviation(spark, medium_dir):
    z = queries.standardized_rfm(spark, medium_dir)
    row = z.agg(*[F.avg(c).alias(f"m{c}") for c in segments.Z_COLUMNS],
                *[F.stddev_pop(c).alias(f"s{c}") for c in segments.Z_COLUMNS]).first()
    for c in segments.Z_COLUMNS:
        assert abs(row[f"m{c}"]) < 1e-9 and abs(row[f"s{c}"] - 1) < 1e-9


def test_constant_column_standardizes_to_zero(spark):
    df = spark.createDataFrame([(f"M{i}", 7, i, 1.0 * i) for i in range(5)],
                               "member_id string, recency_days int, frequency_annual int, "
                               "monetary_annual double")
    z = segments.standardize(df)
    assert {r["z_recency"] for r in z.collect()} == {0.0}


def test_stratified_split_quotas_and_stability(spark, medium_dir):
    members = queries._members(spark, medium_dir)
    split = churn_model.stratified_split(members)
    counts = {(r["churned"], r["split"]): r["n"] for r in
              split.groupBy("churned", "split").agg(F.count(F.lit(1)).alias("n")).collect()}
    n0 = counts[(0, "train")] + counts[(0, "test")]
    n1 = counts[(1, "train")] + counts[(1, "test")]
    n = n0 + n1
    test_total = math.ceil(n / 5)
    assert counts[(0, "test")] + counts[(1, "test")] == test_total
    for nc, c in ((n0, 0), (n1, 1)):
        assert counts[(c, "test")] in (test_total * nc // n, test_total * nc // n + 1)
    again = churn_model.stratified_split(members.repartition(3))
    assert sorted(split.select("member_id", "split").collect()) == \
        sorted(again.select("member_id", "split").collect())


def test_quota_remainder_goes_to_larger_fraction():
    assert churn_model._test_quotas({0: 7, 1: 3}, 0.2) == {0: 1, 1: 1}
    assert churn_model._test_quotas({0: 1498 - 737, 1: 737}, 0.2) == {0: 152, 1: 148}


@pytest.fixture(scope="module")
def small_split(spark, medium_dir):
    members = rfm.with_rfm_scores(queries._members(spark, medium_dir))
    return churn_model.stratified_split(members).checkpoint(eager=True)


def test_boosted_model_round_trip_scores_identically(spark, small_split):
    train = small_split.where(F.col("split") == "train")
    model = churn_model.fit_churn_model(train, params={"maxIter": 5})
    before = churn_model.churn_probability(model, small_split)
    path = new_work_dir(spark, "model-test")
    churn_model.save_model(model, path)
    churn_model.save_model(model, path)
    after = churn_model.churn_probability(churn_model.load_model(path), small_split)
    a = {r["member_id"]: r["churn_probability"] for r in before.collect()}
    b = {r["member_id"]: r["churn_probability"] for r in after.collect()}
    assert a == b
    assert all(0.0 <= p <= 1.0 for p in a.values())


def test_features_are_plain_integers_in_model_order(spark, small_split):
    feats = churn_model.churn_features(small_split)
    assert feats.columns == ["member_id", *churn_model.FEATURES, "churned"]
    assert dict(feats.dtypes)["visit_freq_enc"] == "int"
    enc = {r["visit_frequency"]: r["visit_freq_enc"] for r in
           churn_model.feature_stages()[0].fit(small_split).transform(small_split)
           .select("visit_frequency", F.col("__band_index").cast("int").alias("visit_freq_enc"))
           .distinct().collect()}
    assert enc == {"high": 0, "low": 1, "medium": 2}


def test_balanced_forest_learns_the_label(spark, data_root):
    members = rfm.with_rfm_scores(queries._members(spark, f"{data_root}/sf0.1"))
    split = churn_model.stratified_split(members).checkpoint(eager=True)
    model = churn_model.fit_churn_model(split.where(F.col("split") == "train"), "forest",
                                        params={"numTrees": 50})
    test = churn_model.churn_probability(model, split.where(F.col("split") == "test"),
                                         keep=("member_id", "churned"))
    auc = evaluation.roc_auc(test).first()["auc"]
    assert auc >= 0.72


def test_class_weights_balance_the_classes(spark):
    df = spark.createDataFrame([(0,)] * 6 + [(1,)] * 2, "churned int")
    w = churn_model.class_weights(df)
    assert w == {0: 8 / 12, 1: 8 / 4}


def test_kmeans_segments_are_a_fixed_point_on_members(spark, medium_dir):
    named, naming, centres = queries._kmeans_fit(spark, medium_dir)
    z = segments.standardize(queries._members(spark, medium_dir).select(
        "member_id", *segments.RFM_RAW_COLUMNS)).select("member_id", *segments.Z_COLUMNS)
    assigned = named.select("member_id", "cluster").join(z, "member_id")
    means = {r["cluster"]: [r[c] for c in segments.Z_COLUMNS] for r in assigned.groupBy("cluster")
             .agg(*[F.avg(c).alias(c) for c in segments.Z_COLUMNS]).collect()}
    assert len(means) == 5
    for r in assigned.collect():
        point = [r[c] for c in segments.Z_COLUMNS]
        dist = {cid: sum((p - m) ** 2 for p, m in zip(point, centre)) for cid, centre in means.items()}
        assert dist[r["cluster"]] <= min(dist.values()) * (1 + 1e-6) + 1e-12
    order = [row["segment"] for row in naming.orderBy("mean_rfm", "cluster").collect()]
    assert order == segments.SEGMENT_NAMES


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_segment_count_is_a_fixed_point_and_costs_fall(spark, data_root, folder):
    rows = queries.segment_count_choice(spark, f"{data_root}/{folder}").collect()
    points = np.array([tuple(r)[1:] for r in
                       queries.standardized_rfm(spark, f"{data_root}/{folder}").collect()], float)
    costs = []
    for k in range(2, 9):
        fit = sorted((r for r in rows if r.k == k), key=lambda r: r.cluster)
        centres = np.array([(r.c_recency, r.c_frequency, r.c_monetary) for r in fit])
        distance = ((points[:, None] - centres) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        assert np.bincount(nearest, minlength=k).tolist() == [r.members for r in fit]
        assert np.allclose(centres, [points[nearest == c].mean(axis=0) for c in range(k)], atol=1e-9)
        assert np.isclose(distance.min(axis=1).sum(), sum(r.within_ss for r in fit))
        costs.append(sum(r.within_ss for r in fit))
    assert all(b <= a * (1 + 1e-6) for a, b in zip(costs, costs[1:]))


def test_no_more_clusters_than_distinct_points(spark):
    points = spark.createDataFrame([(0.0, 0.0, 1.0)] * 50 + [(1.0, 0.0, 0.0), (5.0, 5.0, 5.0)],
                                   "z_recency double, z_frequency double, z_monetary double")
    rows = segments.segment_count_choice(points).collect()
    assert sorted((r.k, r.members) for r in rows) == [(2, 1), (2, 51), (3, 1), (3, 1), (3, 50)]
    assert len(segments.fit_kmeans(points)[0]) == 3
    assert segments.segment_count_choice(points.limit(0)).count() == 0


def test_a_band_without_training_members_can_be_scored(spark, small_split):
    train = small_split.where((F.col("split") == "train") & (F.col("visit_frequency") != "low"))
    model = churn_model.fit_churn_model(train, params={"maxIter": 2}, members=small_split)
    scored = churn_model.churn_probability(model, small_split)
    assert scored.where("churn_probability is not null").count() == small_split.count()
