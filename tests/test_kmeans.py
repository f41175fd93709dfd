"""K-Means passes: every core takes part, also when the points come in one partition."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from retainlens.operators import kmeans


def test_points_of_one_partition_are_spread_over_tasks(spark, monkeypatch):
    seen, measured = [], kmeans._pass

    def recorded(points, fits):
        seen.append(points.rdd.getNumPartitions())
        return measured(points, fits)

    monkeypatch.setattr(kmeans, "_pass", recorded)
    monkeypatch.setattr(kmeans, "TASK_POINTS", 500)
    points = spark.range(0, 2000, 1, 1).select(
        *[F.rand(seed).alias(name) for seed, name in enumerate("xyz")])
    fits = kmeans.fit_clusters(points, ["x", "y", "z"], [2, 3], 2, 42, 20)
    assert set(seen) == {4}
    assert [int(fit.members.sum()) for fit in fits.values()] == [2000, 2000]


def test_nearest_centre_is_the_first_of_equals():
    points = np.array([[0.0, 2.0, 1.0], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]])
    nearest, distance = kmeans._nearest(points, np.array([[0.0, 0, 0], [2.0, 0, 0]]))
    assert nearest.tolist() == [0, 1, 0]
    assert distance.tolist() == [0.0, 0.0, 1.0]
