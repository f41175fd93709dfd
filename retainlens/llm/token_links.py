"""Links the tokens of two vocabularies that cover the same text.

Both token sequences of a text spell the same bytes. Where a token of each ends at the same
byte, the text is cut into groups, and within a group every token of one vocabulary is linked
with every token of the other. How many documents hold a pair of ids linked tells which
tokens of the vocabularies correspond.

A batch of texts is worked on as Arrow columns: lists of ids are flattened with the number
of their text, running sums of token lengths give the ends, and joins on them give the
groups and links. Each task counts its pairs of ids, and Spark adds the counts up.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from retainlens.llm import textarrays as ta
from retainlens.llm.bpe import byte_symbols
from retainlens.llm.tables import stored

#: Pairs whose counts every task gets. Any other pair is in fewer than one in this many of
#: all documents' pairs, so none of them makes a large group when they are joined.
FREQUENT_PAIRS = 1 << 17
_HELD_PAIRS = 1 << 21
_TEXT_BYTES = 1 << 20
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
_LONG_SPACE = re.compile(r"\s{10000}")
#: The split pattern of byte-level vocabularies.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_DOCUMENT = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
             "pairs array<long>, links array<long>")


class _Vocabulary:
    """Token ids of texts and the bytes of each token."""

    def __init__(self, description: bytes):
        if description[:1] == b"{":
            model = json.loads(description)["model"]
            values = {symbol: bytes([byte]) for byte, symbol in enumerate(byte_symbols())}
            ranks = {b"".join(map(values.__getitem__, token)): at
                     for token, at in model["vocab"].items() if values.keys() >= set(token)}
            # the ids of joined tokens follow the order of the merges, which is all it takes
            library = tiktoken.Encoding("text", pat_str=_PIECES, mergeable_ranks=ranks,
                                        special_tokens={})
            spelled = [b""] * (max(ranks.values()) + 1)
            for token, at in ranks.items():
                spelled[at] = token
            # tiktoken is several times faster, but fails on very long white space
            careful = Tokenizer.from_str(description.decode())
            careful.no_truncation()
            careful.no_padding()
            careful.encode_special_tokens = True
            self.encode = lambda texts: [
                careful.encode(" " + text, add_special_tokens=False).ids
                if _LONG_SPACE.search(text) else library.encode_ordinary(" " + text)
                for text in texts]
        else:
            pieces = SentencePieceProcessor(model_proto=description)
            spelled = []
            for piece in map(pieces.id_to_piece, range(pieces.get_piece_size())):
                byte = _BYTE_PIECE.fullmatch(piece)
                spelled.append(bytes([int(byte[1], 16)]) if byte
                               else piece.replace("▁", " ").encode())
            self.encode = lambda texts: pieces.encode(texts, num_threads=1)
        self.bytes = pa.array(spelled, pa.large_binary())
        self.sizes = pc.binary_length(self.bytes)

    def tokens(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text with a space before it."""
        return pa.array(self.encode(texts) if texts else [], pa.list_(pa.int32()))


def _spells(ids: pa.ListArray, vocabulary: _Vocabulary, texts: list[bytes]) -> np.ndarray:
    """Whether the tokens of each text spell it, byte for byte."""
    joined = vocabulary.bytes.take(ids.flatten())
    _, offsets, data = joined.buffers()
    ends = np.frombuffer(offsets, np.int64)[ids.offsets.to_numpy()]
    data = memoryview(data or b"").cast("B")
    return np.fromiter((data[a:b] == text for a, b, text in zip(ends, ends[1:], texts)), bool,
                       len(texts))


def _ends(ids: pa.ListArray, vocabulary: _Vocabulary) -> pa.Table:
    """One row for each token: its text, id and the byte of the text where it ends."""
    flat, doc = ids.flatten(), pc.list_parent_indices(ids)
    ends = pc.cumulative_sum(pc.cast(vocabulary.sizes.take(flat), pa.int64())).to_numpy()
    bounds = ids.offsets.to_numpy()
    before = np.append(0, ends)[bounds[:-1]]
    return pa.table({"doc": doc, "id": flat, "end": ends - before[doc.to_numpy()],
                     "at": np.arange(len(flat))})


def _joined(left: pa.Table, right: pa.Table, keys: list[str]) -> pa.Table:
    return left.join(right, keys, join_type="inner", use_threads=False)


def _grouped(tokens: pa.Table, shared: np.ndarray) -> pa.Table:
    """Adds the number of each token's group; a group ends with a token in ``shared``."""
    last = np.zeros(len(tokens), np.int64)
    last[shared] = 1
    return tokens.append_column("group", pa.array(np.cumsum(last) - last))


def _written(a: pa.Table, b: pa.Table, docs: int) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3`` in decimal ids."""
    groups = [side["group"].to_numpy() for side in (a, b)]
    # a group's tokens of one side come before those of the other
    places = [a["at"].to_numpy() + np.searchsorted(groups[1], groups[0], side="left"),
              b["at"].to_numpy() + np.searchsorted(groups[0], groups[1], side="right")]
    order = np.empty(len(a) + len(b), np.int64)
    order[places[0]] = np.arange(len(a))
    order[places[1]] = np.arange(len(b)) + len(a)
    texts = []
    for side, group, mark in zip((a, b), groups, "|;"):
        final = pa.array(np.append(group[1:] != group[:-1], True))
        texts.append(pc.binary_join_element_wise(
            pc.cast(side["id"], pa.large_string()).combine_chunks(),
            pc.if_else(final, mark, ",").cast(pa.large_string()), pa.scalar("", pa.large_string())))
    _, offsets, data = pa.concat_arrays(texts).take(pa.array(order)).buffers()
    owner = np.concatenate([a["doc"].to_numpy(), b["doc"].to_numpy()])[order]
    bounds = np.frombuffer(offsets, np.int64)[np.searchsorted(owner, np.arange(docs + 1))]
    data = memoryview(data)
    return [hashlib.sha256(data[first:end - 1]).hexdigest() if end > first else ""
            for first, end in zip(bounds.tolist(), bounds[1:].tolist())]


def _aligned(texts: list[str | None], first: _Vocabulary, second: _Vocabulary) -> list[pa.Array]:
    """The columns of ``_DOCUMENT`` for a few texts."""
    data = [b" " + text.encode() if text else b"" for text in texts]
    ids = [side.tokens([text or "" for text in texts]) for side in (first, second)]
    right = np.array([bool(text) for text in texts]) & _spells(ids[0], first, data) & _spells(
        ids[1], second, data)
    a, b = (_ends(side, vocabulary).filter(pa.array(right).take(pc.list_parent_indices(side)))
            for side, vocabulary in zip(ids, (first, second)))
    a, b = (side.set_column(3, "at", pa.array(np.arange(len(side)))) for side in (a, b))
    docs = len(texts)
    if not len(a):
        zeros, none = pa.array(np.zeros(docs, np.int64)), pa.array([[]] * docs, pa.list_(pa.int64()))
        return [zeros] * 4 + [pa.array([""] * docs), none, none]

    cuts = _joined(a.select(["doc", "end", "at"]),
                   b.select(["doc", "end", "at"]).rename_columns(["doc", "end", "at_b"]),
                   ["doc", "end"])
    a, b = _grouped(a, cuts["at"].to_numpy()), _grouped(b, cuts["at_b"].to_numpy())
    # equal ids of a group are linked at once, so its size in the join is that of its ids
    counts = [side.group_by(["doc", "group", "id"], use_threads=False).aggregate([([], "count_all")])
              for side in (a, b)]
    linked = _joined(counts[0], counts[1].rename_columns(["doc", "group", "id_b", "count_b"]),
                     ["doc", "group"])
    pair = pc.add(pc.shift_left(pc.cast(linked["id"], pa.int64()), 32),
                  pc.cast(linked["id_b"], pa.int64()))
    pairs = pa.table({"doc": linked["doc"], "pair": pair,
                      "links": pc.multiply(linked["count_all"], linked["count_b"])})
    pairs = pairs.group_by(["doc", "pair"], use_threads=False).aggregate(
        [("links", "sum")]).sort_by([("doc", "ascending"), ("pair", "ascending")])
    owner = pairs["doc"].to_numpy()
    offsets = pa.array(np.searchsorted(owner, np.arange(docs + 1)).astype(np.int32))

    def per_document(table: pa.Table) -> np.ndarray:
        return np.bincount(table["doc"].to_numpy(), minlength=docs)

    links = np.append(0, np.cumsum(pairs["links_sum"].to_numpy()))[offsets.to_numpy()]
    lists = [pa.ListArray.from_arrays(offsets, pairs[name].combine_chunks())
             for name in ("pair", "links_sum")]
    return [pa.array(column) for column in (per_document(a), per_document(b), per_document(cuts),
                                            np.diff(links))] + [
        pa.array(_written(a, b, docs)), *lists]


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents hold each pair of ids, and whether it is the first id's usual one."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.Table:
            return pa.concat_tables(held).group_by("pair", use_threads=False).aggregate(
                [("n", "sum")]).rename_columns(["pair", "n"])

        for batch in batches:
            pairs = batch["pairs"].flatten()
            held.append(pa.table({"pair": pairs, "n": np.ones(len(pairs), np.int64)}))
            size += len(pairs)
            if size > _HELD_PAIRS:
                held = [counted()]
                size = len(held[0])
                if size > _HELD_PAIRS // 2:
                    yield from held.pop().to_batches()
                    size = 0
        if held:
            yield from counted().to_batches()

    counts = aligned.select("pairs").mapInArrow(partial, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n"))
    usual = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    return stored(counts.withColumn("best", F.col("n") == usual), "pair-counts")


def align_tokens(docs: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """The documents without ``text`` and with the links between their tokens.

    The files are a byte-level BPE description (``.json``) of ``tokenizers``, with ids in the
    order of its merges, or a model of ``sentencepiece``. Texts are encoded with a space before them; special tokens in them are
    plain text. Added are n_a and n_b (tokens of each vocabulary), n_groups, n_links (pairs
    of tokens in a group), n_best (links whose pair is in more documents than any other with
    the same first id, or as many), count_sum (over the links, the documents that hold the
    pair) and groups_sha256. A text that is null or empty, or that the tokens of either
    vocabulary do not spell byte for byte, has no tokens: its numbers are 0, its digest is
    empty. Repeated rows count as documents of their own. Input columns named like an added
    one are replaced.
    """
    spark = docs.sparkSession
    files = [open(name, "rb").read() for name in (first_file, second_file)]
    shared = spark.sparkContext.broadcast(files)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = map(_Vocabulary, shared.value)
        names = [field.split()[0] for field in _DOCUMENT.split(", ")]
        for batch in batches:
            for part in ta.text_slices(batch, max_bytes=_TEXT_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [part["row"], *_aligned(part["text"].to_pylist(), first, second)],
                    ["row", *names])

    added = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    row = F.struct(*[name for name in docs.columns if name not in ("text", *added)]).alias("row")
    texts = docs.select(row, "text")
    row_type = texts.schema["row"].dataType.simpleString()
    aligned = stored(texts.mapInArrow(align, f"row {row_type}, {_DOCUMENT}")
                     .withColumn("serial", F.monotonically_increasing_id()), "token-links")
    counts = _pair_counts(aligned)

    frequent = counts.orderBy(F.desc("n"), "pair").limit(FREQUENT_PAIRS).toArrow().sort_by("pair")
    table = spark.sparkContext.broadcast([frequent[name].to_numpy() for name in
                                          ("pair", "n", "best")])

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = table.value
        for batch in batches:
            found, links = (batch[name].flatten().to_numpy() for name in ("pairs", "links"))
            owner = pc.list_parent_indices(batch["pairs"]).to_numpy()
            at = np.minimum(np.searchsorted(pairs, found), max(len(pairs) - 1, 0))
            hit = pairs[at] == found if len(found) else np.zeros(0, bool)
            sums = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
            np.add.at(sums[0], owner[hit], links[hit] * best[at[hit]])
            np.add.at(sums[1], owner[hit], links[hit] * n[at[hit]])
            rest = np.searchsorted(owner[~hit], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["serial"], *map(pa.array, sums),
                 pa.ListArray.from_arrays(rest, found[~hit]),
                 pa.ListArray.from_arrays(rest, links[~hit])],
                ["serial", "n_best", "count_sum", "pairs", "links"])

    looked_up = aligned.select("serial", "pairs", "links").mapInArrow(
        known, "serial long, n_best long, count_sum long, pairs array<long>, links array<long>")
    rare = (looked_up.select("serial", F.explode(F.arrays_zip("pairs", "links")).alias("link"))
            .select("serial", F.col("link.pairs").alias("pair"), F.col("link.links").alias("links"))
            .join(counts, "pair")
            .select("serial", (F.col("links") * F.col("best").cast("long")).alias("n_best"),
                    (F.col("links") * F.col("n")).alias("count_sum")))
    sums = looked_up.select("serial", "n_best", "count_sum").unionAll(rare).groupBy("serial").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "links").join(sums, "serial").select("row.*", *added)
