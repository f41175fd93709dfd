"""Words, lines and their 64-bit hashes for many texts at once, as flat numpy arrays.

A batch of texts is one UTF-8 byte array plus one offset per text. White space is
ASCII space and the control characters tab to carriage return; a word is a maximal run
of other bytes. Hashes are sums of random byte values times powers of an odd number,
modulo 2**64, so the hash of any byte range costs a few array passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_MAX_BYTES = 1 << 20
_powers: dict[int, np.ndarray] = {}

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


def byte_values(seed: int, fold_case: bool = True, skip_space: bool = False) -> np.ndarray:
    """One random 64-bit value per byte; A-Z may share those of a-z, white space may be 0."""
    values = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64) * 2 + 1
    if fold_case:
        values[65:91] = values[97:123]
    if skip_space:
        values[SPACE] = 0
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every output bit is usable."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, _MAX_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if size <= 2 * _MAX_BYTES:
            _powers[base] = table
    return table[:size]


def text_slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = _MAX_BYTES,
                max_rows: int = 1 << 31) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about ``max_bytes`` of text; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, first = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if total and total + size > max_bytes or row - first >= max_rows:
            yield batch.slice(first, row - first)
            total, first = 0, row
        total += size
    if first < batch.num_rows:
        yield batch.slice(first)


def flat_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and the offsets between them; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end positions of all words; no word crosses a text boundary."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    space = separators[data]
    breaks = np.ones(len(data) + 1, bool)
    breaks[1:-1] = space[:-1] | space[1:]
    breaks[offsets] = True
    solid = ~space
    return np.flatnonzero(solid & breaks[:-1]), np.flatnonzero(solid & breaks[1:]) + 1


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 values: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each range; ranges are ascending and disjoint, empty ones give 0."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    terms = np.zeros(len(data) + 1, np.uint64)
    np.multiply(values[data], _power_table(_BASE, len(data)), out=terms[:-1])
    edges = np.empty(2 * len(starts), np.int64)
    edges[::2], edges[1::2] = starts, ends
    sums = np.add.reduceat(terms, edges)[::2]
    hashes = mix(sums * _power_table(_INVERSE, len(data) + 1)[starts])
    hashes[starts == ends] = 0
    return hashes


def window_hashes(data: np.ndarray, width: int, values: np.ndarray) -> np.ndarray:
    """Hash of the ``width`` bytes from each position on, equal for equal bytes."""
    terms = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power_table(_BASE, len(data)), out=terms[1:])
    sums = terms[width:] - terms[:-width]
    return mix(sums * _power_table(_INVERSE, len(sums)))


def line_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of all lines and each line's text number; an empty text has one empty line."""
    newlines = np.flatnonzero(data == 10)
    starts = np.concatenate([offsets[:-1], newlines + 1])
    owner = np.concatenate([np.arange(len(offsets) - 1),
                            np.searchsorted(offsets, newlines, side="right") - 1])
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    ends = np.empty_like(starts)
    ends[:-1] = starts[1:] - 1
    last = np.append(owner[1:] != owner[:-1], True) if len(owner) else np.zeros(0, bool)
    ends[last] = offsets[1:]
    return starts, ends, owner


def stripped(starts: np.ndarray, ends: np.ndarray, word_starts: np.ndarray,
             word_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges without white space at both ends; a blank range becomes empty."""
    first = np.searchsorted(word_starts, starts)
    last = np.searchsorted(word_starts, ends) - 1
    blank = first > last
    if not len(word_starts):
        return starts, starts
    begin = np.where(blank, starts, word_starts[np.minimum(first, len(word_starts) - 1)])
    return begin, np.where(blank, begin, word_ends[last])
