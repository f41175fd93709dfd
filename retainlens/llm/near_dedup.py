"""Finds groups of near-duplicate documents by the Jaccard similarity of word shingles.

MinHash samples of each document are used twice. Bands of three propose documents that
may be alike, and all samples are folded into an odd sketch, a parity bitmap: the number
of bits in which two sketches differ estimates the similarity of the documents closely
when it is high. Proposals whose sketches differ too much are dropped, the others are
checked on the full shingle sets. Equal sets count once throughout. Within a bucket each
set is compared with one leader at a time; only what stays unconnected after a few leaders
is compared further, and only with sets that share one of its rarest shingles. So neither a
large group of copies nor the many pages of one template turn into all of their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlens.llm import textarrays as ta
from retainlens.llm.components import connected_components
from retainlens.llm.tables import stored

SHINGLE_WORDS = 5
BANDS, ROWS = 20, 3
SAMPLES, SKETCH_WORDS = BANDS * ROWS, 8
LEADER_ROUNDS = 2
COUNTERS = 1 << 20
BEFORE = 8

_rng = np.random.default_rng(5)
_MULTIPLIERS = _rng.integers(1, 1 << 63, SAMPLES, dtype=np.uint64) * 2 + 1
_PLACES = _rng.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * 2 + 1
_LETTERS = ta.byte_values(21, skip_space=True)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, ascending in each, and how many each text has.

    A text with fewer words than a shingle has one shingle, the whole; without words, none.
    """
    data, offsets = ta.flat_texts(texts)
    starts, ends = ta.word_bounds(data, offsets)
    words = ta.range_hashes(data, starts, ends, _LETTERS)
    first = np.searchsorted(starts, offsets)
    counts = np.diff(first)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    hashes = np.zeros(len(words), np.uint64)
    for place, factor in enumerate(_PLACES):
        hashes += padded[place:place + len(words)] * factor
    hashes = ta.mix(hashes)
    found = []
    for at, count in zip(first[:-1].tolist(), counts.tolist()):
        if count >= SHINGLE_WORDS:
            found.append(np.unique(hashes[at:at + count - SHINGLE_WORDS + 1]))
        elif count:
            found.append(ta.mix((words[at:at + count] * _PLACES[:count]).sum(keepdims=True)
                                + np.uint64(count)))
        else:
            found.append(words[:0])
    return (np.concatenate(found) if found else words[:0],
            np.fromiter(map(len, found), np.int64, len(found)))


def _min_hashes(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of samples for each non-empty set."""
    found = np.empty((SAMPLES, len(starts)), np.uint64)
    for row, factor in zip(found, _MULTIPLIERS):
        np.minimum.reduceat(hashes * factor, starts, out=row)
    return found.T


def _odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps: each sample flips the bit that it is hashed to."""
    bits = 64 * SKETCH_WORDS
    numbered = samples + np.arange(samples.shape[1], dtype=np.uint64)
    place = (ta.mix(numbered) % np.uint64(bits)).astype(np.int64)
    row = np.arange(len(samples))[:, None] * bits
    odd = np.bincount((row + place).ravel(), minlength=len(samples) * bits) & 1
    return np.packbits(odd.astype(np.uint8).reshape(len(samples), bits), axis=1).view(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    bounds = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.ravel()))


def shingle_features(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, n_shingles, set_key, bands and sketch of every document.

    ``set_key`` tells shingle sets apart and is null for an empty one.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.text_slices(batch):
                hashes, counts = shingles(part["text"])
                full = counts > 0
                starts = (np.cumsum(counts) - counts)[full]
                keys = np.zeros((len(counts), 1 + BANDS + SKETCH_WORDS), np.int64)
                if len(starts):
                    samples = _min_hashes(hashes, starts)
                    bands = samples.reshape(-1, BANDS, ROWS) * _PLACES[:ROWS]
                    bands = ta.mix(bands.sum(axis=2) + np.arange(BANDS, dtype=np.uint64))
                    keys[full, 0] = ta.mix(np.add.reduceat(ta.mix(hashes), starts)).view(np.int64)
                    keys[full, 1:1 + BANDS] = bands.view(np.int64)
                    keys[full, 1 + BANDS:] = _odd_sketches(samples)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_key"], pa.array(counts),
                     pa.array(keys[:, 0], mask=~full), _lists(keys[:, 1:1 + BANDS]),
                     _lists(keys[:, 1 + BANDS:])],
                    ["doc_id", "text_key", "n_shingles", "set_key", "bands", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        features, f"doc_id {kind}, text_key long, n_shingles long, set_key long, "
                  "bands array<long>, sketch array<long>")


def _sketch_distance(a: str, b: str) -> Column:
    """Number of differing bits of two odd sketches."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0),
                       lambda total, n: total + n)


def _sketch_limit(similarity: float) -> int:
    """Sketch bits in which sets of this similarity practically never differ.

    Each unequal sample flips a bit in both sketches, some of them twice. The limit allows
    for 4.5 standard deviations more unequal samples than expected.
    """
    unequal = SAMPLES * (1 - similarity) + 4.5 * np.sqrt(SAMPLES * similarity * (1 - similarity))
    bits = 64 * SKETCH_WORDS
    return int(bits / 2 * (1 - (1 - 2 / bits) ** (2 * unequal)))


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set_key, shingles) for the wanted documents, given by doc_id and text_key."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.text_slices(batch):
                hashes, counts = shingles(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [part["set_key"], pa.ListArray.from_arrays(
                        pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)),
                        pa.array(hashes.view(np.int64)))], ["set_key", "shingles"])

    texts = docs.select("doc_id", "text").join(
        wanted.hint("shuffle_hash"), docs["doc_id"].eqNullSafe(wanted["_id"])
        & (F.xxhash64(docs["text"]) == wanted["_text"]))
    return texts.select("set_key", "text").mapInArrow(sets, "set_key long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full sets are at least so similar."""
    left = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("_b"))
    sized = (pairs.join(left, "a").join(right, "b")
             .select("a", "b", F.size(F.array_intersect("_a", "_b")).alias("both"),
                     (F.size("_a") + F.size("_b")).alias("total")))
    percent = round(100 * similarity)
    return sized.where(100 * F.col("both") >= percent * (F.col("total") - F.col("both"))).select(
        "a", "b")


def _open_buckets(buckets: DataFrame, found: DataFrame) -> DataFrame:
    """Members of the buckets that hold more than one component, with their component."""
    placed = (buckets.select("bucket", "set_key", "sketch").join(
        found.withColumnRenamed("node", "set_key"), "set_key", "left")
        .withColumn("component", F.coalesce("component", "set_key")))
    split = (placed.groupBy("bucket").agg(F.min("component").alias("low"),
                                          F.max("component").alias("high"))
             .where("low <> high").select("bucket"))
    return placed.join(split, "bucket")


def _leader_pairs(open_: DataFrame, turn: int, similarity: float) -> DataFrame:
    """Pairs each set with the nearest leader of its buckets that it isn't connected with."""
    leaders = open_.groupBy("bucket").agg(
        F.min(F.struct(F.xxhash64(F.lit(turn), "set_key"), F.col("set_key").alias("b"),
                       F.col("sketch").alias("b_sketch"), F.col("component").alias("b_component"))
              ).alias("leader")).select("bucket", "leader.*")
    near = (open_.join(leaders, "bucket").where("component <> b_component")
            .withColumn("distance", _sketch_distance("sketch", "b_sketch"))
            .where(F.col("distance") <= _sketch_limit(similarity)))
    return near.groupBy(F.col("set_key").alias("a")).agg(F.min_by("b", "distance").alias("b"))


def _rare_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of each set: enough that alike sets share one of them.

    ``sets`` has set_key, component, sketch and shingles. With all shingles in one order, the
    rarest first, two sets linked at ``similarity`` share a shingle that is among the first
    size - ceil(similarity * size) + 1 of the larger set and, where ``indexed``, among still
    fewer of the smaller one. ``rest`` counts the set's shingles from this one on, ``before``
    has the last few rows' shingles before it. Shingles are counted by hash range, which
    changes how rare they seem but loses no pair.
    """
    percent = round(100 * similarity)

    def flat(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, ...]]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                sizes = np.diff(part["shingles"].offsets.to_numpy()).astype(np.int64)
                hashes = part["shingles"].flatten().to_numpy(zero_copy_only=False)
                yield part, sizes, hashes, hashes & (COUNTERS - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for *_, place in flat(batches):
            total += np.bincount(place, minlength=COUNTERS)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])],
                                         ["place", "n"])

    counted = (sets.select("shingles").mapInArrow(count, "place long, n long")
               .groupBy("place").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted["place"].to_numpy()] = counted["n"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sizes, hashes, place in flat(batches):
            owner = np.repeat(np.arange(len(sizes)), sizes)
            seen = shared.value[place]
            order = np.lexsort((hashes, seen, owner))
            size = sizes[owner]
            at = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
            wanted = np.flatnonzero((at <= size + -percent * size // 100) & (seen[order] > 1))
            size, at, owner, found = size[wanted], at[wanted], owner[wanted], hashes[order[wanted]]
            indexed = at <= size + -2 * percent * size // (100 + percent)
            near = np.arange(len(found))[:, None] - np.arange(1, BEFORE + 1)
            own = near >= np.searchsorted(owner, owner)[:, None]
            before = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(own.sum(axis=1))).astype(np.int32)),
                pa.array(found[near[own]]))
            owner = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), part["set_key"].take(owner), part["component"].take(owner),
                 part["sketch"].take(owner), pa.array(size), pa.array(size - at),
                 pa.array(indexed), before],
                ["shingle", "set_key", "component", "sketch", "size", "rest", "indexed", "before"])

    return sets.select("set_key", "component", "sketch", "shingles").mapInArrow(
        rarest, "shingle long, set_key long, component long, sketch array<long>, size long, "
                "rest long, indexed boolean, before array<long>")


def _other_pairs(open_: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """All pairs in different components that share a rare shingle and have alike sketches."""
    left = open_.select("set_key", "component", "sketch").distinct()
    rare = stored(_rare_shingles(stored(sets.join(left, "set_key"), "open-sets"), similarity),
                  "rare-shingles")
    percent = round(100 * similarity)
    x, y = rare.alias("x"), rare.where("indexed").alias("y")
    return (x.join(y, (F.col("x.shingle") == F.col("y.shingle"))
                   & (F.col("x.component") != F.col("y.component"))
                   & (F.struct("y.size", "y.set_key") < F.struct("x.size", "x.set_key"))
                   # rarer shingles are not shared, so the rest must hold the whole overlap
                   & ((100 + percent) * F.least("x.rest", "y.rest")
                      >= percent * (F.col("x.size") + F.col("y.size")))
                   & (_sketch_distance("x.sketch", "y.sketch") <= _sketch_limit(similarity))
                   # most pairs that share several shingles come from the first one only
                   & ~F.arrays_overlap("x.before", "y.before"))
            .select(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b")).distinct())


def near_duplicates(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """doc_id, text_key, n_shingles, component_id and kept for every document.

    Documents are linked if the intersection of their shingle sets holds at least
    ``similarity`` of the union. ``component_id`` is the least doc_id that links reach and
    ``kept`` marks the document that has it. ``text_key`` is the text's ``xxhash64``.

    Texts without words (also null ones) are linked with nothing, and neither is a null
    doc_id, whose component is null and which is kept. Rows that repeat a doc_id are kept
    or dropped by their own text. Sets are told apart by 64-bit hashes.
    """
    features = stored(shingle_features(docs), "shingle-features")
    nodes = (features.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key")
             .agg(F.min(F.struct("doc_id", "text_key", "sketch", "bands")).alias("f"))
             .select("set_key", "f.*"))
    members = nodes.select("set_key", "sketch", "doc_id", "text_key",
                           F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").count().where("count > 1").select("bucket")
    buckets = stored(members.join(shared, "bucket"), "buckets")
    wanted = buckets.groupBy("set_key").agg(F.min(F.struct("doc_id", "text_key")).alias("f"))
    sets = stored(_full_sets(docs, wanted.select(
        "set_key", F.col("f.doc_id").alias("_id"), F.col("f.text_key").alias("_text"))),
        "shingle-sets")

    open_ = buckets.select("bucket", "set_key", "sketch",
                           F.col("set_key").alias("component"))
    links = None
    for turn in range(LEADER_ROUNDS):
        more = stored(_confirmed(_leader_pairs(open_, turn, similarity), sets, similarity), "links")
        links = more if links is None else links.union(more)
        found = connected_components(links)
        open_ = stored(_open_buckets(buckets, found), "open-buckets")
    links = links.union(_confirmed(_other_pairs(open_, sets, similarity), sets, similarity))
    found = connected_components(links)

    ids = (nodes.select("set_key", "doc_id").join(
        found.withColumnRenamed("node", "set_key"), "set_key", "left")
        .withColumn("component", F.coalesce("component", "set_key")))
    least = ids.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = ids.join(least, "component").select("set_key", "component_id")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (features.select("doc_id", "text_key", "n_shingles", "set_key")
            .join(named, "set_key", "left")
            .select("doc_id", "text_key", "n_shingles", own.alias("component_id"),
                    F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept")))
