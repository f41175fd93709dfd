"""K-Means for several numbers of clusters and several starts at once.

Each pass over the cached points moves the centres of every fit: a task assigns its points
to the nearest centre of each fit and returns sums for each centre, which Spark adds up.
A pass costs the same number of jobs for one fit as for seventy, and only a few numbers for
each centre reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct points that the seeded starts are fitted to before they see all points, and how
#: often their centres move there.
START_POINTS = 10_000
_SAMPLE_MOVES = 200
#: Points for each task, and points compared with all centres at once.
TASK_POINTS = 50_000
_CHUNK = 4096
_SUMS = ("fit int, cluster int, n long, x double, y double, z double, ss double, far_ss double, "
         "far array<double>")


@dataclass
class Fit:
    """Centres, and for each its members, their squared distances and the farthest of them."""
    centres: np.ndarray
    members: np.ndarray | None = None
    within_ss: np.ndarray | None = None
    farthest: np.ndarray | None = None

    @property
    def cost(self) -> float:
        return float(self.within_ss.sum())


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the nearest centre, the first of equals, and its squared distance.

    Points are columns: one centre at a time is compared with all of them.
    """
    nearest, least = np.zeros(points.shape[1], np.int64), np.full(points.shape[1], np.inf)
    for at, centre in enumerate(centres):
        distance = sum((values - place) ** 2 for values, place in zip(points, centre))
        closer = distance < least
        np.copyto(nearest, at, where=closer)
        np.copyto(least, distance, where=closer)
    return nearest, least


def _start(sample: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """``k`` centres to start from: sample points far apart, moved to fit the sample.

    Each point is drawn with its squared distance to the earlier ones. Fitting the sample
    first saves most of the passes over all points.
    """
    rng = np.random.default_rng(seed)
    centres = sample[rng.integers(len(sample))][None]
    distance = ((sample - centres[0]) ** 2).sum(axis=1)
    while len(centres) < k:
        centres = np.vstack([centres, sample[rng.choice(len(sample), p=distance / distance.sum())]])
        distance = np.minimum(distance, ((sample - centres[-1]) ** 2).sum(axis=1))
    columns = np.ascontiguousarray(sample.T)
    for _ in range(_SAMPLE_MOVES):
        nearest, _ = _nearest(columns, centres)
        members = np.bincount(nearest, weights, k)
        means = np.column_stack([np.bincount(nearest, weights * sample[:, d], k) for d in range(3)])
        if not members.all():
            break
        means /= members[:, None]
        if np.abs(means - centres).max() < 1e-12:
            break
        centres = means
    return centres


def _pass(points: DataFrame, fits: Sequence[Fit]) -> list[np.ndarray]:
    """Measures every fit on all points and returns the mean of each centre's members."""
    centres = [fit.centres for fit in fits]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(c), 5)) for c in centres]
        far = [np.full((len(c), 4), -1.0) for c in centres]
        for batch in batches:
            values = np.column_stack([column.to_numpy() for column in batch.columns])
            for at in range(0, len(values), _CHUNK):
                x = values[at:at + _CHUNK]
                columns = np.ascontiguousarray(x.T)
                for c, total, most in zip(centres, totals, far):
                    nearest, own = _nearest(columns, c)
                    for d, weight in enumerate((None, *columns, own)):
                        total[:, d] += np.bincount(nearest, weight, len(c))
                    order = np.flatnonzero(own > most[nearest, 0])  # few, after the first points
                    order = order[np.argsort(own[order], kind="stable")]
                    best = np.full(len(c), -1)
                    best[nearest[order]] = order
                    found = np.flatnonzero(best >= 0)
                    most[found] = np.column_stack([own, x])[best[found]]
        rows = np.concatenate([np.column_stack([np.full(len(t), i), np.arange(len(t)), t, m[:, 0]])
                               for i, (t, m) in enumerate(zip(totals, far))])
        places = np.concatenate([m[:, 1:] for m in far]).tolist()
        kinds = [pa.int32(), pa.int32(), pa.int64(), *[pa.float64()] * 5]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(column).cast(kind) for column, kind in zip(rows.T, kinds)),
             pa.array(places, pa.list_(pa.float64()))], [f.split()[0] for f in _SUMS.split(", ")])

    rows = (points.mapInArrow(sums, _SUMS).groupBy("fit", "cluster")
            .agg(*[F.sum(name).alias(name) for name in ("n", "x", "y", "z", "ss")],
                 F.max(F.struct("far_ss", "far")).alias("far")).collect())
    means = [fit.centres.copy() for fit in fits]
    for fit in fits:
        fit.members = np.zeros(len(fit.centres), np.int64)
        fit.within_ss = np.zeros(len(fit.centres))
        fit.farthest = np.full((len(fit.centres), 4), -1.0)
    for row in rows:
        fit = fits[row.fit]
        fit.members[row.cluster], fit.within_ss[row.cluster] = row.n, row.ss
        fit.farthest[row.cluster] = [row.far.far_ss, *row.far.far]
        if row.n:
            means[row.fit][row.cluster] = [row.x / row.n, row.y / row.n, row.z / row.n]
    return means


def _settle(points: DataFrame, fits: Sequence[Fit], tolerance: float, passes: int) -> None:
    """Moves centres to the means of their members until none moves more than ``tolerance``.

    A centre without members moves to the point that is farthest from its own centre.
    """
    moving = list(fits)
    for _ in range(passes):
        still = []
        for fit, means in zip(moving, _pass(points, moving)):
            far = fit.farthest[np.argsort(-fit.farthest[:, 0])]
            for place, empty in zip(far, np.flatnonzero(fit.members == 0)):
                means[empty] = place[1:]
            if np.abs(means - fit.centres).max() > tolerance:
                fit.centres = means
                still.append(fit)
        moving = still
        if not moving:
            return
    if tolerance < 1e-9:
        raise RuntimeError(f"K-Means centres still move after {passes} passes")
    _pass(points, moving)


def fit_clusters(points: DataFrame, coordinates: Sequence[str], ks: Sequence[int], starts: int,
                 seed: int, passes: int) -> dict[int, Fit]:
    """The best K-Means fit for each number of clusters in ``ks``.

    Of ``starts`` seeded starts with up to ``passes`` moves each, the one with the lowest
    total squared distance is finished: each centre is then the mean of its members, and
    they are nearest to it. No cluster is empty. A larger number of clusters never has a
    higher total: where its starts end worse, it continues from the smaller fit. Numbers
    above that of distinct points have no fit. Coordinates are three and not null.
    """
    points = points.select(*[F.col(c).cast("double").alias(c) for c in coordinates])
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    dealt = points
    try:
        tasks = -(-max(points.count(), 1) // TASK_POINTS)
        dealt = points.repartition(tasks).persist(StorageLevel.MEMORY_AND_DISK)
        rows = (points.groupBy(*coordinates).count()
                .orderBy(F.xxhash64(*coordinates), *coordinates).limit(START_POINTS).collect())
        sample = np.array([tuple(row) for row in rows], float).reshape(-1, 4)
        sample, weights = sample[:, :3], sample[:, 3]
        ks = [k for k in sorted(ks) if k <= len(sample)]
        tried = {k: [Fit(_start(sample, weights, k, seed + at)) for at in range(starts)] for k in ks}
        if not tried:
            return {}
        _settle(dealt, [fit for fits in tried.values() for fit in fits], 1e-3, passes)
        best = {k: min(fits, key=lambda fit: fit.cost) for k, fits in tried.items()}
        for fit in best.values():
            fit.centres = fit.centres[np.lexsort(fit.centres.T[::-1])]
        _settle(dealt, list(best.values()), 1e-12, 10_000)
        for k in ks[1:]:
            smaller = best.get(k - 1)
            if smaller and best[k].cost > smaller.cost:
                place = smaller.farthest[smaller.farthest[:, 0].argmax(), 1:]
                best[k] = Fit(np.vstack([smaller.centres, place]))
                _settle(dealt, [best[k]], 1e-12, 10_000)
        return best
    finally:
        dealt.unpersist()
        points.unpersist()
