"""Gradient-boosted trees for two classes, grown from sums over binned features.

A level of a tree needs only sums for each node, feature and bin. Rows with the same label and
the same bins always share a node and a target, so they are held as one group. All cores draw
the row samples and count them by group. Up to a million groups then grow all trees in one task,
without a job for each level. More groups stay spread over all cores, and each level is one job
without a shuffle. Loss, trees and probabilities follow MLlib's ``GBTClassifier``. Row samples
depend on the row's id and all sums are exact, so the model does not depend on how the rows are
partitioned or grouped.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, keyword_only
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bins of a feature, and the rows whose values set the limits between them.
BIN_BITS = 5
BINS = 2 ** BIN_BITS
LIMIT_ROWS = 10_000
#: Most groups that one task grows all trees from, rows for each task that draws samples, and
#: trees between two checkpoints.
TASK_ROWS = 1_000_000
CHECKPOINT_TREES = 25
# Targets are rounded to multiples of this, so that sums of up to 2^31 of them are exact.
_STEP = 2.0 ** -20
_NEVER = float(np.finfo(float).max)


def bin_limits(rows: DataFrame) -> list[np.ndarray]:
    """For each feature up to 31 limits between its values, from the rows with the least keys.

    Like MLlib, only the limits come from so few rows; the trees learn from all of them.
    """
    found = rows.orderBy("key", "x").limit(LIMIT_ROWS).select("x").collect()
    limits = []
    for values in np.array([row.x for row in found], float).T:
        distinct = np.unique(values)
        if len(distinct) > BINS:
            limits.append(np.unique(np.quantile(values, np.arange(1, BINS) / BINS)))
        else:
            limits.append(distinct[:-1] + np.diff(distinct) / 2)
    return limits


def _sampled(keys: np.ndarray, seed: int, share: float) -> np.ndarray:
    """Whether each row is in the sample of this seed, by a hash of its key."""
    mixed = keys ^ np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return (mixed >> np.uint64(11)) < np.uint64(int(share * (1 << 53)))


@dataclass
class Groups:
    """Groups of equal training rows, with the target and the row sample of the next tree.

    ``pairs`` holds the bins of two features in one number, so that one pass sums both.
    """
    pairs: np.ndarray
    label: np.ndarray
    margin: np.ndarray
    target: np.ndarray | None = None
    drawn: np.ndarray | None = None
    count: np.ndarray | None = None
    node: np.ndarray | None = None
    level: int = 0

    @classmethod
    def of(cls, looks: pa.Array, width: int) -> Groups:
        """The groups with these looks: a byte for the bin of each feature, then the label."""
        *bins, label = np.frombuffer(b"".join(looks.to_pylist()), np.uint8).reshape(-1, width + 1).T
        return cls(paired(np.stack(bins)), 2 * label.astype(np.int8) - 1, np.zeros(len(label)))

    def aim(self, at: int, count: np.ndarray) -> Groups:
        """Sets the target of tree number ``at``: what the trees before it leave to explain.

        ``count`` tells how many rows of each group are in the tree's sample.
        """
        y = self.label
        target = np.rint(4 * y / (1 + np.exp(2 * y * self.margin)) / _STEP) * _STEP if at else y
        drawn = np.flatnonzero(count).astype(np.int32)
        # 32 bits hold multiples of _STEP up to 4 exactly
        return replace(self, target=target.astype(np.float32), drawn=drawn,
                       count=count.astype(np.int32), node=None, level=0)

    def descend(self, tree: Tree, level: int) -> np.ndarray:
        """Where the groups stand among the nodes of a level, going on from the last level."""
        if self.node is None:
            self.node = np.zeros(len(self.label), np.int64)
        every, pairs = np.arange(len(self.label)), self.pairs.ravel()
        for above in range(self.level, level):
            at = slice(2 ** above - 1, 2 ** (above + 1) - 1)
            feature, last = tree.feature[at], tree.last[at].astype(np.uint16)
            both = pairs.take((feature // 2 * len(every)).take(self.node) + every)
            shift = np.where(feature % 2, 0, BIN_BITS).astype(np.uint16).take(self.node)
            self.node = 2 * self.node + ((both >> shift) % BINS > last.take(self.node))
        self.level = level
        return self.node

    def sums(self, tree: Tree, level: int, chosen: np.ndarray, width: int) -> np.ndarray:
        """Sampled rows and their targets, summed for one child of each node, feature and bin."""
        node = self.descend(tree, level).take(self.drawn)
        mine = np.flatnonzero((node & 1) == chosen.take(node >> 1))
        rows, first = self.drawn.take(mine), (node.take(mine) >> 1) * BINS ** 2
        count = self.count.take(rows).astype(float)
        weight = count * self.target.take(rows)
        out = np.empty((2, len(chosen), width + 1, BINS))
        for i in range(0, width, 2):
            key = first + self.pairs[i // 2].take(rows)
            for total, weights in zip(out, (count, weight)):
                both = np.bincount(key, weights, len(chosen) * BINS ** 2).reshape(-1, BINS, BINS)
                total[:, i], total[:, i + 1] = both.sum(axis=2), both.sum(axis=1)
        return out[:, :, :width]

    def add(self, tree: Tree) -> Groups:
        """Adds a finished tree to what is predicted."""
        return replace(self, margin=self.margin + tree.value.take(self.descend(tree, tree.depth)))


class Tree:
    """A complete tree: feature and last left bin of each node, value of each leaf.

    A node that is not worth a split sends all rows left.
    """

    def __init__(self, depth: int):
        self.depth, self.value = depth, np.zeros(2 ** depth)
        self.feature, self.last = np.zeros(2 ** depth - 1, int), np.full(2 ** depth - 1, BINS)

    def grow(self, width: int, sums_of: Callable[..., np.ndarray]) -> Tree:
        """Splits level by level by the largest fall in variance.

        ``sums_of`` gives the sums of :meth:`Groups.sums` over all rows.
        """
        sums = sums_of(self, 0, np.zeros(1, int), width)
        for level in range(self.depth):
            nodes = 2 ** level
            every = np.arange(nodes)
            n, total = sums.sum(axis=3)[:, :, :1, None]
            left_n, left = sums.cumsum(axis=3)
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = left ** 2 / left_n + (total - left) ** 2 / (n - left_n) - total ** 2 / n
            gain = np.where((left_n > 0) & (left_n < n), gain, 0).reshape(nodes, -1)
            best = gain.argmax(axis=1)
            split = gain[every, best] > 1e-9
            at = slice(nodes - 1, 2 * nodes - 1)
            self.feature[at] = np.where(split, best // BINS, 0)
            self.last[at] = np.where(split, best % BINS, BINS)
            whole = np.stack([n.ravel(), total.ravel()])
            lefts = np.stack([left_n, left]).reshape(2, nodes, -1)[:, every, best]
            lefts = np.where(split, lefts, whole)
            if level + 1 == self.depth:  # the last splits already tell the totals of the leaves
                n, total = np.stack([lefts, whole - lefts], axis=2).reshape(2, -1)
                self.value = total / np.maximum(n, 1)
                return self
            # only the smaller child of each node is summed; its sibling has the rest
            smaller = (2 * lefts[0] > whole[0]).astype(int)
            part = sums_of(self, level + 1, smaller, width)
            both = np.empty((2, nodes, 2, width, BINS))
            both[:, every, smaller], both[:, every, 1 - smaller] = part, sums - part
            sums = both.reshape(2, 2 * nodes, width, BINS)


def paired(bins: np.ndarray) -> np.ndarray:
    """The bins of features 0 and 1, 2 and 3 and so on in one number each."""
    pairs = bins[::2].astype(np.uint16) << BIN_BITS
    pairs[:len(bins) // 2] |= bins[1::2]
    return pairs


@dataclass
class Block:
    """Training rows of one task: their keys, the group of each row, and the looks of the groups."""
    key: np.ndarray
    group: np.ndarray
    looks: pa.Array | None

    def draw(self, seed: int, share: float, groups: int) -> np.ndarray:
        """How many rows of each group are in the sample of this seed."""
        return np.bincount(self.group[_sampled(self.key, seed, share)], minlength=groups)


def _binned(rows: DataFrame, limits: list[np.ndarray]) -> DataFrame:
    """The key of each row and its looks: a byte for the bin of each feature, then the label."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(-1, len(limits))
            bins = [np.searchsorted(cuts, column) for cuts, column in zip(limits, x.T)]
            looks = np.stack([*bins, batch["y"].to_numpy()], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array([row.tobytes() for row in looks], pa.binary())],
                ["key", "looks"])

    return rows.mapInArrow(look, "key long, looks binary")


def _blocks(binned: DataFrame) -> RDD:
    """One :class:`Block` for each task that has rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("key", pa.int64()),
                                                         ("looks", pa.binary())]))
        if len(rows):
            groups = rows["looks"].combine_chunks().dictionary_encode()
            block = Block(rows["key"].to_numpy().view(np.uint64), groups.indices.to_numpy(),
                          groups.dictionary)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block)])], ["block"])

    return binned.mapInArrow(pack, "block binary").rdd.map(lambda row: pickle.loads(row.block))


def _boost_in_task(blocks: RDD, width: int, trees: int, depth: int, rate: float, share: float,
                   seed: int) -> list[Tree]:
    """Grows all trees in one task, which gets the samples counted by group, tree after tree."""

    def draw(part: int, held: Iterator[Block]) -> Iterator[tuple]:
        for block in held:
            yield (-1, part), block.looks
            for at in range(trees):
                count = block.draw(seed + at, share, len(block.looks))
                yield (at, part), count.astype(np.min_scalar_type(count.max()))

    def grow(draws: Iterator[tuple]) -> Iterator[Tree]:
        by_tree = groupby(draws, lambda drawn: drawn[0][0])
        looks = {part: found for (_, part), found in next(by_tree)[1]}
        merged = pa.concat_arrays(looks.values()).dictionary_encode()
        ends = np.cumsum([len(found) for found in looks.values()])
        group_of = dict(zip(looks, np.split(merged.indices.to_numpy(), ends[:-1])))
        groups = Groups.of(merged.dictionary, width)
        for at, parts in by_tree:
            count = np.zeros(len(groups.label), np.int64)
            for (_, part), drawn in parts:
                count[group_of[part]] += drawn
            groups = groups.aim(at, count)
            tree = Tree(depth).grow(width, groups.sums)
            tree.value *= rate if at else 1.0
            groups = groups.add(tree)
            yield tree

    return (blocks.mapPartitionsWithIndex(draw).repartitionAndSortWithinPartitions(1)
            .mapPartitions(grow).collect())


def _boost_across_tasks(blocks: RDD, width: int, trees: int, depth: int, rate: float,
                        share: float, seed: int) -> list[Tree]:
    grown, tree = [], None
    state = blocks.map(lambda block: (replace(block, looks=None), Groups.of(block.looks, width)))
    for at in range(trees):
        before = state

        def aim(held, tree=tree, at=at):
            block, groups = held
            groups = groups.add(tree) if tree else groups
            return block, groups.aim(at, block.draw(seed + at, share, len(groups.label)))

        state = before.map(aim)
        state.persist(StorageLevel.MEMORY_AND_DISK)
        if at % CHECKPOINT_TREES == CHECKPOINT_TREES - 1:
            state.checkpoint()

        def sums_of(*wanted, state=state):
            return state.map(lambda held: held[1].sums(*wanted)).reduce(np.add)

        tree = Tree(depth).grow(width, sums_of)
        tree.value *= rate if at else 1.0
        grown.append(tree)
        before.unpersist()
    state.unpersist()
    return grown


def fit_boosted_trees(data: DataFrame, id_col: str, label_col: str, features_col: str = "features",
                      maxIter: int = 300, maxDepth: int = 5, stepSize: float = 0.05,
                      subsamplingRate: float = 0.8, seed: int = 42) -> BoostedTreesModel:
    """Fit trees that predict the label (0 or 1) from a vector of features.

    ``id_col`` tells rows apart when each tree draws its sample of them.
    """
    rows = data.select(F.xxhash64(id_col).alias("key"), F.col(label_col).cast("double").alias("y"),
                       vector_to_array(features_col).alias("x"))
    limits = bin_limits(rows)
    if not limits:
        raise ValueError("no rows to learn from")
    settings = (len(limits), maxIter, maxDepth, stepSize, subsamplingRate, seed)
    binned = _binned(rows, limits).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, groups = binned.count(), binned.select("looks").distinct().count()
        tasks = max(data.sparkSession.sparkContext.defaultParallelism, -(-n // TASK_ROWS))
        if groups <= TASK_ROWS:
            trees = _boost_in_task(_blocks(binned.repartition(tasks)), *settings)
        else:  # equal rows meet in one task, so that no group is held twice
            trees = _boost_across_tasks(_blocks(binned.repartition(tasks, "looks")), *settings)
    finally:
        binned.unpersist()
    return BoostedTreesModel(
        featuresCol=features_col, depth=maxDepth,
        nodeFeatures=[int(f) for tree in trees for f in tree.feature],
        nodeThresholds=[float(limits[f][b]) if b < len(limits[f]) else _NEVER
                        for tree in trees for f, b in zip(tree.feature, tree.last)],
        leafValues=[float(value) for tree in trees for value in tree.value])


class BoostedTreesModel(Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees: adds ``probability``, a vector with the probabilities of 0 and 1.

    Trees are complete: node ``i`` has the children ``2i + 1`` (values up to the threshold) and
    ``2i + 2``.
    """

    depth = Param(Params._dummy(), "depth", "levels of each tree", TypeConverters.toInt)
    nodeFeatures = Param(Params._dummy(), "nodeFeatures", "feature of each node, tree by tree",
                         TypeConverters.toListInt)
    nodeThresholds = Param(Params._dummy(), "nodeThresholds", "threshold of each node",
                           TypeConverters.toListFloat)
    leafValues = Param(Params._dummy(), "leafValues", "value of each leaf, tree by tree",
                       TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, featuresCol="features", depth=None, nodeFeatures=None,
                 nodeThresholds=None, leafValues=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        depth = self.getOrDefault("depth")
        feature = np.array(self.getOrDefault("nodeFeatures")).reshape(-1, 2 ** depth - 1)
        threshold = np.array(self.getOrDefault("nodeThresholds")).reshape(feature.shape)
        value = np.array(self.getOrDefault("leafValues")).reshape(-1, 2 ** depth)

        @F.pandas_udf("double")
        def probability(features: pd.Series) -> pd.Series:
            margin = np.zeros(len(features))
            if len(features):
                x, every = np.stack(features.to_numpy()), np.arange(len(features))
                for f, t, leaves in zip(feature, threshold, value):
                    node = np.zeros(len(x), np.int64)
                    for _ in range(depth):
                        node = 2 * node + 1 + (x[every, f[node]] > t[node])
                    margin += leaves[node - len(f)]
            return pd.Series(1 / (1 + np.exp(-2 * margin)))

        lost = probability(vector_to_array(self.getFeaturesCol()))
        return dataset.withColumn("probability", lost).withColumn(
            "probability", array_to_vector(F.array(1 - F.col("probability"), "probability")))
