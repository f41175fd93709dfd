"""Removes lines that many documents share, such as menus, notices and footers.

Two Bloom filters over hashed line keys, one for keys seen once and one for keys seen
in a second document, are built in one pass over the texts. Only lines that the second
filter suspects are shuffled; exact document counts per 128-bit key then decide. The
filters have a fixed size, so what is broadcast does not grow. With more distinct lines
than they can tell apart, more lines are shuffled and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlens.llm import textarrays as ta
from retainlens.llm.seen_twice import maybe_repeated, repeat_filter
from retainlens.llm.tables import spares_input_columns, stored

FILTER_BITS = 26
_FIRST, _SECOND = ta.byte_values(11), ta.byte_values(12)


def _line_keys(texts: pa.Array, min_chars: int) -> tuple[np.ndarray, ...]:
    """Text number, line number and two key hashes of every line long enough to count."""
    data, offsets = ta.flat_texts(texts)
    starts, ends, owner = ta.line_bounds(data, offsets)
    number = np.arange(len(starts)) - np.searchsorted(owner, owner)
    begin, end = ta.stripped(starts, ends, *ta.word_bounds(data, offsets))
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long = chars[end] - chars[begin] >= max(1, min_chars)
    begin, end = begin[long], end[long]
    return (owner[long], number[long], ta.range_hashes(data, begin, end, _FIRST),
            ta.range_hashes(data, begin, end, _SECOND))


def _first_in_text(owner: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Marks one line for each distinct key of each text."""
    order = np.lexsort((second, first, owner))
    new = np.ones(len(order), bool)
    new[1:] = ((np.diff(owner[order]) != 0) | (first[order][1:] != first[order][:-1])
               | (second[order][1:] != second[order][:-1]))
    marks = np.empty(len(order), bool)
    marks[order] = new
    return marks


def suspected_repeats(docs: DataFrame, bits: np.ndarray, min_chars: int = 1) -> DataFrame:
    """One row for each line whose key the filter holds; ``first`` marks one a document."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            for part in ta.text_slices(batch):
                owner, number, first, second = _line_keys(part["text"], min_chars)
                hit = maybe_repeated(bits, first)
                marks = _first_in_text(owner[hit], first[hit], second[hit])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(owner[hit])),
                     part["text_key"].take(pa.array(owner[hit])),
                     pa.array(number[hit].astype(np.int32)), pa.array(first[hit].view(np.int64)),
                     pa.array(second[hit].view(np.int64)), pa.array(marks)],
                    ["doc_id", "text_key", "line", "key1", "key2", "first"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        suspects, f"doc_id {kind}, text_key long, line int, key1 long, key2 long, first boolean")


@spares_input_columns
def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """The documents without the lines whose key occurs in ``min_docs`` or more of them.

    A line's key is the line without white space at its ends and with A-Z lower-cased;
    keys under ``min_chars`` characters are never common. All lines of a common key go,
    in every document; the others stay in order. ``text`` gets the remaining lines and
    ``n_lines`` and ``n_dropped`` are added, replacing input columns of these names.

    A null or empty text has one empty line and is returned as it is. Each row counts as
    a document, also where rows or ids repeat or an id is null.
    """
    docs = docs.drop("n_lines", "n_dropped")

    def keys(texts: pa.Array) -> np.ndarray:
        owner, _, first, second = _line_keys(texts, min_chars)
        return first[_first_in_text(owner, first, second)]

    bits = repeat_filter(docs, keys, FILTER_BITS)
    lines = stored(suspected_repeats(docs, bits, min_chars), "suspected-lines")
    common = (lines.groupBy("key1", "key2").agg(F.count_if("first").alias("n"))
              .where(F.col("n") >= min_docs).select("key1", "key2"))
    dropped = (lines.join(common, ["key1", "key2"])
               .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
               .agg(F.collect_set("line").alias("_dropped")))
    joined = docs.join(dropped.hint("shuffle_hash"),
                       docs["doc_id"].eqNullSafe(dropped["_id"])
                       & (F.xxhash64(docs["text"]) == dropped["_key"]), "left")
    parts = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "_dropped")
    rest = F.array_join(F.transform(kept, lambda i: F.get(parts, i)), "\n")
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    return joined.select(
        *[F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(rest).alias("text")
          if c == "text" else docs[c] for c in docs.columns],
        F.coalesce(n_lines, F.lit(1)).cast("long").alias("n_lines"),
        F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")).cast("long")
        .alias("n_dropped"))
