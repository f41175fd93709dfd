"""Mixes document sources to target weights, in shuffled output shards.

Each source is cut into blocks of documents by a hash. A source's target says how many
whole blocks it supplies, each at most as often as the repeat limit allows. A splitting
tree halves the output shards again and again; at every node one multivariate
hypergeometric draw decides how many of each source's blocks go left. Leaves then take
disjoint runs of each source's permuted blocks, and rows are shuffled inside a shard.
Only totals per source and block reach the driver, never documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainlens.llm.quality import WHITE_SPACE
from retainlens.llm.tables import spares_input_columns, stored

BLOCKS = 1024


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    spaced = F.split(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)), " ")
    return F.coalesce(F.size(F.filter(spaced, lambda w: w != "")), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[float], total: float,
                   max_repeats: float = 2.0) -> np.ndarray:
    """Each source's share of ``total`` by weight, no source above its size times the limit.

    What a source cannot take is shared again among the others by weight.
    """
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    limits, targets, free = max_repeats * sizes, np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while free.any():
        left = total - limits[~free].sum()
        targets = np.where(free, left * weights / weights[free].sum(), limits)
        over = free & (targets > limits)
        if not over.any():
            return targets
        free &= ~over
    return limits


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deals each source's blocks to ``shards`` shards; row per shard, column per source."""
    if shards == 1 or not quotas.sum():
        return np.vstack([quotas, np.zeros((shards - 1, len(quotas)), np.int64)])
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards,
                                            method="marginals")
    return np.vstack([split_quotas(drawn, left, rng),
                      split_quotas(quotas - drawn, shards - left, rng)])


@spares_input_columns
def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5,
                max_repeats: int = 2, shards: int = 64, seed: int = 7) -> DataFrame:
    """The documents with their source's target and the shards that draw them.

    Sources in code point order, null last, get the weights in turn. The mix holds
    ``total_share`` times all words. Added columns, replacing input columns of these names:
    ``size`` (words), ``source_size``, ``target`` (words wanted of the source) and
    ``draws``, an array with one shard number for every time the mix takes the document,
    at most ``max_repeats`` of them. Reruns over the same rows agree.

    The last block of a source is cut between documents, so its words miss the target by
    about half a document. Empty or null texts have size 0 and go with their block.
    """
    spark = docs.sparkSession
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.drop("size", "source_size", "target", "draws").withColumns(
        {"size": word_count(F.col("text")), "_order": order,
         "_block": F.pmod(order, F.lit(BLOCKS)).cast("int")})
    narrow = stored(sized.select("source", "size", "_order", "_block"), "document-sizes")
    blocks = narrow.groupBy("source", "_block").agg(F.sum("size").alias("words")).collect()

    names = sorted({row.source for row in blocks}, key=lambda name: (name is None, name))
    place = {name: at for at, name in enumerate(names)}
    words = np.zeros((len(names), BLOCKS), np.int64)
    for row in blocks:
        words[place[row.source], row._block] = row.words
    sizes = words.sum(axis=1)
    targets = source_targets(sizes, [weights[at % len(weights)] for at in range(len(names))],
                             total_share * sizes.sum(), max_repeats)

    rng = np.random.default_rng(seed)
    whole, cuts = [], []
    for at, name in enumerate(names):
        drawn = np.concatenate([rng.permutation(BLOCKS) for _ in range(max_repeats)])
        filled = np.cumsum(words[at, drawn])
        count = int(np.searchsorted(filled, targets[at] + 0.5, side="right"))
        whole.append(drawn[:count])
        if count < len(drawn):
            wanted = targets[at] - (filled[count - 1] if count else 0)
            cuts.append((name, int(drawn[count]), float(wanted), int(rng.integers(shards))))
    quotas = split_quotas(np.array([len(drawn) for drawn in whole], np.int64), shards, rng)
    plan: list[list[list[int]]] = [[[] for _ in range(BLOCKS)] for _ in names]
    for at, drawn in enumerate(whole):
        for block, shard in zip(drawn, np.repeat(np.arange(shards), quotas[:, at])):
            plan[at][block].append(int(shard))

    last = {row.source: row.last for row in _last_orders(narrow, cuts).collect()}
    cut = {name: (block, last.get(name), shard) for name, block, _, shard in cuts}
    totals = spark.createDataFrame(
        [(name, int(sizes[at]), float(targets[at]), plan[at], *cut.get(name, (None,) * 3))
         for at, name in enumerate(names)],
        "_source string, source_size long, target double, _plan array<array<int>>, "
        "_cut int, _last long, _shard int")
    partly = (F.col("_block") == F.col("_cut")) & (F.col("_order") <= F.col("_last"))
    return (sized.join(F.broadcast(totals), sized["source"].eqNullSafe(totals["_source"]))
            .withColumn("draws", F.concat(
                F.get("_plan", F.col("_block")),
                F.when(partly, F.array("_shard")).otherwise(F.array().cast("array<int>"))))
            .drop(*[name for name in totals.columns if name[0] == "_"], "_order", "_block"))


def _last_orders(sizes: DataFrame, cuts: list[tuple[str | None, int, float, int]]) -> DataFrame:
    """For each source's cut block, the last document that still belongs to the mix."""
    wanted = sizes.sparkSession.createDataFrame(
        cuts, "_name string, _cut int, _wanted double, _shard int")
    running = F.sum("size").over(Window.partitionBy("_name").orderBy("_order"))
    return (sizes.join(F.broadcast(wanted), sizes["source"].eqNullSafe(wanted["_name"])
                       & (sizes["_block"] == wanted["_cut"]))
            .withColumn("_running", running)
            .where(F.col("_running") - F.col("size") / 2 <= F.col("_wanted"))
            .groupBy("source").agg(F.max("_order").alias("last")))


@spares_input_columns
def mixture(mixed: DataFrame, seed: int = 7) -> DataFrame:
    """The mix itself: a row for every draw, shard by shard, shuffled inside each shard.

    Takes the result of ``mix_sources`` and returns its document columns and ``shard``,
    which replaces an input column of that name. Documents never drawn do not appear.
    """
    kept = [c for c in mixed.columns
            if c not in ("size", "source_size", "target", "draws", "shard")]
    rows = mixed.select(*kept, F.posexplode("draws").alias("_copy", "shard"))
    return (rows.withColumn("_at", F.xxhash64(F.lit(seed), "shard", "_copy", "doc_id", "text"))
            .repartitionByRange("shard", "_at").sortWithinPartitions("shard", "_at")
            .drop("_at", "_copy"))
