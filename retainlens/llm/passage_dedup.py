"""Removes passages of text that an earlier document already has, to the byte.

Every string of ``LENGTH`` bytes has an anchor, the place in it whose next few bytes hash
lowest, so equal strings have equal anchors. Only suffixes that start at an anchor are
sorted, and only those whose first bytes may occur twice. Each task sends sorted runs in
which a suffix holds just what differs from the one before it. The receiving task combines
the runs with a loser tree that remembers how long a prefix two suffixes share and never
compares it again. Suffixes with the same anchor then stand together, and their strings
are compared with what comes before the anchor included.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlens.llm import textarrays as ta
from retainlens.llm.seen_twice import maybe_repeated, repeat_filter
from retainlens.session import shuffle_partitions

LENGTH = 50
ANCHOR = 20
FILTER_BITS = 29
RUN_ITEMS = 200_000

_BYTES = ta.byte_values(31, fold_case=False)


def anchors(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Bytes, text offsets, and for every anchor its place, first and last string, and hash."""
    data, offsets = ta.flat_texts(texts)
    none = np.zeros(0, np.int64)
    count = len(data) - LENGTH + 1
    if count < 1:
        return data, offsets, none, none, none, none.astype(np.uint64)
    hashes = ta.window_hashes(data, ANCHOR, _BYTES)
    place = np.arange(len(hashes), dtype=np.uint64)
    lowest = hashes & np.uint64(0xFFFFFFFF00000000) | place
    width, wanted = 1, LENGTH - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    chosen = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(count, bool)
    for end in offsets[1:-1]:
        inside[max(0, end - LENGTH + 1):end] = False
    start = np.flatnonzero(inside)
    chosen = chosen[start]
    new = np.append(True, (np.diff(chosen) != 0) | (np.diff(start) != 1))[:len(start)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    return data, offsets, chosen[first], start[first], start[last], hashes[chosen[first]]


def _shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes are known to agree."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    while a[known:known + 8] == b[known:known + 8]:
        known += 8
    while known < end and a[known] == b[known]:
        known += 1
    return known


class Run:
    """A sorted run of suffixes, front-coded for the exchange.

    Each item has what follows the anchor, what comes before it, and where it occurs:
    pairs of a document's number in ``docs`` and the first byte.
    """

    def __init__(self, items: dict[tuple[bytes, bytes], list[int]], docs: list[tuple]):
        ordered = sorted(items)
        shared, rests, before = [], [], b""
        for suffix, _ in ordered:
            shared.append(_shared_prefix(before, suffix))
            rests.append(suffix[shared[-1]:])
            before = suffix
        places = [items[key] for key in ordered]
        used, number = np.unique(np.array([p for at in places for p in at[::2]], np.int64),
                                 return_inverse=True)
        self.packed = zstandard.compress(pickle.dumps((
            bytes(shared), bytes(map(len, rests)), b"".join(rests),
            bytes(len(left) for _, left in ordered), b"".join(left for _, left in ordered),
            np.array([len(at) // 2 for at in places], np.uint32), number.astype(np.uint32),
            np.array([p for at in places for p in at[1::2]], np.uint32),
            [docs[at] for at in used.tolist()]), protocol=5), 1)


def read_run(packed: bytes) -> Iterator[tuple[bytes, int, bytes, list[tuple], list[int]]]:
    """(suffix, prefix shared with the one before, text before the anchor, docs, places)."""
    shared, sizes, rests, left_sizes, lefts, counts, number, places, docs = pickle.loads(
        zstandard.decompress(packed))
    at = left_at = place_at = 0
    suffix = b""
    numbers, places = number.tolist(), places.tolist()
    for common, size, left_size, count in zip(shared, sizes, left_sizes, counts.tolist()):
        suffix = suffix[:common] + rests[at:at + size]
        yield (suffix, common, lefts[left_at:left_at + left_size],
               [docs[n] for n in numbers[place_at:place_at + count]],
               places[place_at:place_at + count])
        at, left_at, place_at = at + size, left_at + left_size, place_at + count


def merge_runs(runs: Iterable[Iterator[tuple]]) -> Iterator[tuple]:
    """The items of all runs in order, each with the prefix it shares with the one before.

    Every loser in the tree keeps how much of its prefix it shares with the item that beat
    it. A longer shared prefix wins without a comparison; only equal ones are compared, from
    the first unknown byte on.
    """
    runs = list(runs)
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads = [next(run, None) for run in runs] + [None] * (size - len(runs))
    shared = [0] * size
    losers = [-1] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs whose prefixes are known against the same item."""
        if heads[b] is None or heads[a] is None:
            return (a, b) if heads[b] is None else (b, a)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        x, y = heads[a][0], heads[b][0]
        known = _shared_prefix(x, y, shared[a])
        if x[known:known + 1] <= y[known:known + 1]:
            shared[b] = known
            return a, b
        shared[a] = known
        return b, a

    winners = [*range(size)]
    level = size
    while level > 1:
        level //= 2
        above = []
        for at in range(level):
            winner, losers[level + at] = play(winners[2 * at], winners[2 * at + 1])
            above.append(winner)
        winners = above
    winner = winners[0] if winners else 0
    while runs and heads[winner] is not None:
        suffix, _, *rest = heads[winner]
        yield suffix, shared[winner], *rest
        heads[winner] = following = next(runs[winner], None)
        shared[winner] = following[1] if following else 0
        node = (size + winner) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _repeated_strings(group: list[tuple]) -> Iterator[tuple]:
    """(document, first byte, end) of all strings at one anchor that an earlier document has."""
    least = [min(doc[0] for doc in docs) for _, _, docs, _ in group]
    if min(least) == max(doc[0] for _, _, docs, _ in group for doc in docs):
        return
    earliest: dict[bytes, int] = {}
    texts = [left + suffix for suffix, left, _, _ in group]
    if len(group) > 1:
        for text, doc_id in zip(texts, least):
            for at in range(len(text) - LENGTH + 1):
                string = text[at:at + LENGTH]
                if earliest.get(string, doc_id) >= doc_id:
                    earliest[string] = doc_id
    for text, own, (_, _, docs, places) in zip(texts, least, group):
        count = len(text) - LENGTH + 1
        first = ([earliest[text[at:at + LENGTH]] for at in range(count)] if len(group) > 1
                 else [own] * count)
        low, high = min(first), max(first)
        for doc, place in zip(docs, places):
            if doc[0] > high:
                yield doc, place, place + len(text)
            elif doc[0] > low:
                for at, found in enumerate(first):
                    if found < doc[0]:
                        yield doc, place + at, place + at + LENGTH


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, first, end): byte ranges that repeat strings of earlier documents."""
    bits = repeat_filter(docs, lambda texts: anchors(texts)[-1], FILTER_BITS)
    shared = docs.sparkSession.sparkContext.broadcast(bits)
    parts = shuffle_partitions(docs.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, held, size, ids = shared.value, [{} for _ in range(parts)], 0, []

        def runs() -> pa.RecordBatch:
            full = [part for part in range(parts) if held[part]]
            return pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int32()),
                 pa.array([Run(held[part], ids).packed for part in full], pa.binary())],
                ["part", "run"])

        for batch in batches:
            for piece in ta.text_slices(batch):
                data, offsets, place, first, last, hashes = anchors(piece["text"])
                hit = np.flatnonzero(maybe_repeated(bits, hashes))
                owner = np.searchsorted(offsets, first[hit], side="right") - 1
                raw, begun = data.tobytes(), len(ids)
                ids.extend(zip(piece["doc_id"].to_pylist(), piece["text_key"].to_pylist()))
                for part, q, a, b, doc, start in zip(
                        (hashes[hit] % np.uint64(parts)).tolist(), place[hit].tolist(),
                        first[hit].tolist(), (last[hit] + LENGTH).tolist(),
                        (owner + begun).tolist(), (first[hit] - offsets[owner]).tolist()):
                    found = held[part].setdefault((raw[q:b], raw[a:q]), [])
                    found.append(doc)
                    found.append(start)
                size += len(hit)
                if size > RUN_ITEMS:
                    yield runs()
                    held, size, ids = [{} for _ in range(parts)], 0, []
        if size:
            yield runs()

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[bytes]] = {}
        for batch in batches:
            for part, run in zip(batch["part"].to_pylist(), batch["run"].to_pylist()):
                if part not in waiting and waiting:
                    yield from _ranges(waiting.popitem()[1])
                waiting.setdefault(part, []).append(run)
        for runs in waiting.values():
            yield from _ranges(runs)

    usable = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    return (usable.mapInArrow(send, "part int, run binary")
            .repartition(parts, "part").sortWithinPartitions("part")
            .mapInArrow(combine, "doc_id long, text_key long, first int, end int"))


def _ranges(runs: list[bytes]) -> Iterator[pa.RecordBatch]:
    """The repeated ranges found by merging one part's runs."""
    found: list[tuple] = []
    group: list[tuple] = []

    def batch() -> pa.RecordBatch:
        docs, first, end = zip(*found)
        ids, keys = zip(*docs)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(keys, pa.int64()), pa.array(first, pa.int32()),
             pa.array(end, pa.int32())], ["doc_id", "text_key", "first", "end"])

    for suffix, shared, left, docs, places in merge_runs(map(read_run, runs)):
        if shared < ANCHOR and group:
            found.extend(_repeated_strings(group))
            group = []
            if len(found) > 100_000:
                yield batch()
                found = []
        group.append((suffix, left, docs, places))
    found.extend(_repeated_strings(group) if group else ())
    if found:
        yield batch()


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``kept``, the remaining bytes, per document.

    A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a document
    with a smaller doc_id. Strings are judged on the input texts and never cross documents.
    ``n_spans`` counts the maximal removed runs. A cut may fall inside a character, so
    ``kept`` is binary.

    A null text is empty. Rows with a null doc_id are kept whole and hide nothing from
    others; rows that share a doc_id do not count as earlier than each other.
    """
    ranges = (repeated_passages(docs).groupBy(F.col("doc_id").alias("_id"), "text_key")
              .agg(F.collect_list("first").alias("first"), F.collect_list("end").alias("end")))
    joined = docs.select("doc_id", "text").join(
        ranges.hint("shuffle_hash"), (docs["doc_id"] == ranges["_id"])
        & (F.xxhash64(docs["text"]) == ranges["text_key"]), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.text_slices(batch):
                data, offsets = ta.flat_texts(part["text"])
                rows = []
                for a, b, first, end in zip(offsets.tolist(), offsets[1:].tolist(), part["first"],
                                            part["end"]):
                    text = data[a:b]
                    if not first.is_valid:
                        rows.append((len(text), 0, 0, text.tobytes()))
                        continue
                    edges = np.zeros(len(text) + 1, np.int32)
                    np.add.at(edges, first.values.to_numpy(), 1)
                    np.add.at(edges, end.values.to_numpy(), -1)
                    gone = np.cumsum(edges[:-1]) > 0
                    spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
                    rows.append((len(text), int(gone.sum()), int(spans), text[~gone].tobytes()))
                sizes, removed, spans, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", "text", "first", "end").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
