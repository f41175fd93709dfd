"""A pair of Bloom filters, for keys seen once and for keys seen again, built in parallel.

The filters have a fixed number of bits, so their size does not grow with the data. A key
that occurs twice is always found; the more distinct keys there are, the more of those
that occur once are found as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from retainlens.llm import textarrays as ta

_SEGMENT = 16
_HELD = 1 << 22


def _positions(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two filter positions of each 64-bit key."""
    mask, shift = np.uint64((1 << bits) - 1), np.uint64(64 - bits)
    return keys & mask, keys >> shift


def _rows(held: list[np.ndarray]) -> pa.RecordBatch:
    """The positions that a task filled once and more than once, by filter segment."""
    filled, count = np.unique(np.concatenate(held), return_counts=True)
    segment = (filled >> np.uint64(_SEGMENT)).astype(np.int32)
    low = (filled & np.uint64((1 << _SEGMENT) - 1)).astype("<u2")
    cuts = np.append(0, np.flatnonzero(np.diff(segment)) + 1).tolist()
    ends = [*cuts[1:], len(filled)]
    again = count > 1
    return pa.RecordBatch.from_arrays(
        [pa.array(segment[cuts]), pa.array([low[a:b].tobytes() for a, b in zip(cuts, ends)]),
         pa.array([low[a:b][again[a:b]].tobytes() for a, b in zip(cuts, ends)])],
        ["segment", "once", "twice"])


def repeat_filter(docs: DataFrame, keys: Callable[[pa.Array], np.ndarray], bits: int) -> np.ndarray:
    """The second filter, packed into bytes; ``keys`` gives the 64-bit keys of many texts."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in ta.text_slices(batch):
                found = _positions(keys(part["text"]), bits)
                held.extend(found)
                size += 2 * len(found[0])
                if size > _HELD:
                    yield _rows(held)
                    held, size = [], 0
        if size:
            yield _rows(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, once, twice in zip(*(column.to_pylist() for column in batch.columns)):
                seen = filters.setdefault(segment, np.zeros(1 << _SEGMENT, np.uint8))
                place = np.frombuffer(once, "<u2")
                seen[place] = np.minimum(seen[place] + 1, 2)
                seen[np.frombuffer(twice, "<u2")] = 2
        for segment, seen in filters.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([segment], pa.int32()), pa.array([np.packbits(seen > 1).tobytes()])],
                ["segment", "bits"])

    parts = (docs.select("text")
             .mapInArrow(fill, "segment int, once binary, twice binary")
             .repartition("segment").mapInArrow(merge, "segment int, bits binary"))
    width = 1 << (_SEGMENT - 3)
    found = np.zeros(1 << (bits - 3), np.uint8)
    for row in parts.toLocalIterator():
        found[row.segment * width:(row.segment + 1) * width] = np.frombuffer(row.bits, np.uint8)
    return found


def maybe_repeated(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may occur twice; never False for one that does."""
    sure = np.ones(len(keys), bool)
    for place in _positions(keys, len(found).bit_length() + 2):
        place = place.astype(np.int64)
        sure &= (found[place >> 3] >> (7 - (place & 7)) & 1).astype(bool)
    return sure
