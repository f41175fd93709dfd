"""Exact top-k search by inner product over an impact-ordered index.

Vectors are grouped into tiles. A tile's postings are cut into segments by the size of
their impact, the largest first, and a segment is applied to a whole tile of queries at
once. After each segment the length of what is left of every vector bounds its final
score. Once few vectors can still be among the best k, these are scored exactly; if the
bounds never prove that, all segments are used, which gives exact scores as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainlens.llm.tables import stored

TILE_ROWS = 4096
#: Most tiles of vectors, and of queries, that one task holds at a time.
SHARE_TILES = 32
#: Least absolute impact of each segment's postings, as a share of the tile's largest.
SEGMENTS = (0.3, 0.15, 0.06, 0.0)
_FEW = 0.03


def quantised(vector: str, factor: int = 64) -> Column:
    """floor(factor * x) for every component; null if a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(
        vector, lambda x: F.floor(F.lit(float(factor)) * x.cast("double")).cast("long")))


def _tiles(vectors: DataFrame, side: str) -> DataFrame:
    """Rows (tile, ids, dims, impacts): up to ``TILE_ROWS`` vectors packed as small integers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, TILE_ROWS):
                part = batch.slice(first, TILE_ROWS)
                lists = part["impacts"]
                sizes = np.diff(lists.offsets.to_numpy())
                dims = max(1, int(sizes.max()))
                impacts = np.zeros((len(sizes), dims), np.int64)
                impacts[np.arange(dims) < sizes[:, None]] = lists.flatten().to_numpy()
                least, most = impacts.min(initial=0), impacts.max(initial=0)
                impacts = impacts.astype(next(
                    kind for kind in (np.int16, np.int32, np.int64)
                    if np.iinfo(kind).min <= least and most <= np.iinfo(kind).max))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([value], kind) for value, kind in
                     ((part["vec_id"].to_numpy().tobytes(), pa.binary()), (dims, pa.int32()),
                      (impacts.tobytes(), pa.binary()))], ["ids", "dims", "impacts"])

    packed = vectors.mapInArrow(pack, "ids binary, dims int, impacts binary")
    return stored(packed.withColumn("tile", F.monotonically_increasing_id()), side)


def _matrix(ids: bytes, dims: int, impacts: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, np.int64)
    rows = np.frombuffer(impacts, f"i{len(impacts) // (len(found) * dims)}").reshape(-1, dims)
    return found, np.pad(rows.astype(np.int64), ((0, 0), (0, width - dims)))


def _exact_type(left: np.ndarray, right: np.ndarray) -> type:
    """The fastest number type in which all inner products of the rows are exact."""
    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


def tile_top_k(queries: np.ndarray, vectors: np.ndarray, k: int,
               known: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Query rows, vector rows and exact scores of all that can be among a query's best k.

    ``known`` has a score for each query that k vectors of other tiles reach; lower ones are
    left out.
    """
    kind = _exact_type(queries, vectors)
    q, v = queries.astype(kind), vectors.astype(kind)
    scores = np.zeros((len(q), len(v)), kind)
    size, largest = np.abs(vectors), np.abs(vectors).max(initial=0)
    left = np.ones(vectors.shape, bool)
    length = np.linalg.norm(queries.astype(float), axis=1)[:, None]
    k = min(k, len(v))
    for share in SEGMENTS:
        segment = left & (size >= share * largest)
        scores += q @ np.where(segment, v, 0).T
        left &= ~segment
        if not share:
            break
        slack = length * np.linalg.norm(np.where(left, vectors, 0).astype(float), axis=1) * 1.0001 + 1
        sure = (known[:, None] if known is not None else
                np.partition(scores - slack, len(v) - k, axis=1)[:, len(v) - k, None])
        possible = scores + slack >= sure
        if possible.mean() <= _FEW:
            row, column = np.nonzero(possible)
            exact = np.empty(len(row), np.int64)
            for first in range(0, len(row), 1 << 16):
                part = slice(first, first + (1 << 16))
                exact[part] = (queries[row[part]] * vectors[column[part]]).sum(axis=1)
            if known is not None:
                high = exact >= known[row]
                row, column, exact = row[high], column[high], exact[high]
            return row, column, exact
    least = (known[:, None] if known is not None else
             np.partition(scores, len(v) - k, axis=1)[:, len(v) - k, None])
    row, column = np.nonzero(scores >= least)
    return row, column, scores[row, column].astype(np.int64)


def _dealt(tiles: DataFrame, own: str, shares: int, other: str, others: int) -> DataFrame:
    """Tiles dealt evenly into ``shares``, with a copy of each for every share of the other side."""
    ids = sorted(row.tile for row in tiles.select("tile").collect())
    place = F.array_position(F.lit(ids).cast("array<long>"), F.col("tile"))
    return tiles.select((place % shares).cast("int").alias(own),
                        F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
                        "ids", "dims", "impacts").repartition(4 * shares * others, "share", "part")


def _best(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The best ``k`` of the matches (query, vec_id, score) of each query."""
    query, vector, score = found
    order = np.lexsort((vector, -score, query))
    query = query[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return [query[best], vector[order][best], score[order][best]]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, best first.

    Both tables have ``vec_id`` and ``impacts``, an array of integers; null impacts take no
    part, and shorter vectors count as filled up with zeros. A query's own id is no
    candidate. Returns query_id, rank from 1, vec_id and score; equal scores go to the
    smaller vec_id, and with fewer than ``k`` candidates all are returned.

    A vec_id counts once on each side. If its rows differ, the least array of impacts
    stands for it.
    """
    index, asked = (_tiles(side.where("impacts IS NOT NULL").groupBy("vec_id")
                           .agg(F.min("impacts").alias("impacts")), name)
                    for side, name in ((vectors, "index"), (queries, "queries")))
    # each share of the queries meets each share of the index in one task, which passes on only
    # the best matches of the whole share
    tiles, cores = index.count(), vectors.sparkSession.sparkContext.defaultParallelism
    shares = max(1, min(tiles, 2 * cores), -(-tiles // SHARE_TILES))
    parts = max(1, -(-asked.count() // SHARE_TILES))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [[np.empty(0, np.int64)] * 3]
        held = right.to_pylist()
        for q in left.to_pylist():
            best, known = [np.empty(0, np.int64)] * 3, None
            for v in held:
                width = max(q["dims"], v["dims"])
                query_ids, wanted = _matrix(q["ids"], q["dims"], q["impacts"], width)
                ids, rows = _matrix(v["ids"], v["dims"], v["impacts"], width)
                query, vector, score = tile_top_k(wanted, rows, k + 1, known)
                matches = query_ids[query], ids[vector], score
                other = matches[0] != matches[1]
                best = _best([np.concatenate([old, new[other]])
                              for old, new in zip(best, matches)], k)
                if len(best[0]) == k * len(query_ids):
                    # the rows of each query are its best k, the lowest last
                    asked_ids, lowest = best[0][::k], best[2][k - 1::k]
                    known = lowest[np.searchsorted(asked_ids, query_ids)]
            found.append(best)
        return pa.table(dict(zip(("query_id", "vec_id", "score"),
                                 map(np.concatenate, zip(*found)))))

    found = (_dealt(asked, "part", parts, "share", shares).groupBy("share", "part")
             .cogroup(_dealt(index, "share", shares, "part", parts).groupBy("share", "part"))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
