"""Byte-pair encoding and decoding of texts with a published word-level vocabulary.

Texts are normalized and cut into words, and a task encodes each distinct word once while
its cache has room. New words are merged together: their symbols lie in one flat array, every round
joins each word's lowest-ranked pair, and ranks are found by binary search over the sorted
pair keys. Only pairs next to a merge are looked up again.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from retainlens.llm import textarrays as ta

#: Memory for the words that a task has encoded, and what a word takes besides its characters.
CACHE_BYTES = 48 << 20
_ENTRY_BYTES = 200
_NO_RANK = np.iinfo(np.int32).max
_WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    names = dict.fromkeys(range(256), "")
    names.update((byte, chr(byte)) for byte in plain)
    rest = iter(range(256, 512))
    return [names[byte] or chr(next(rest)) for byte in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file of the ``tokenizers`` library.

    Supported are byte-level BPE models with a word-end suffix whose every merge makes a
    token of its own, as in the file's ``model`` part.
    """

    def __init__(self, description: str):
        parts = json.loads(description)
        vocabulary, merges = parts["model"]["vocab"], parts["model"]["merges"]
        end = parts["model"]["end_of_word_suffix"]
        self.size = len(vocabulary) + len(parts["added_tokens"])
        pairs = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges],
                         np.int64).reshape(-1, 3)
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        self.rank = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.rank]
        self.made = pairs[:, 2].astype(np.int32)
        symbols = byte_symbols()
        self.inner = np.array([vocabulary[s] for s in symbols], np.int32)
        self.last = np.array([vocabulary[s + end] for s in symbols], np.int32)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        names = {at: name for name, at in [*vocabulary.items(), *self.special.items()]}
        self.names = [names.get(at, "").encode() for at in range(self.size)]
        self.forget_words()

    def forget_words(self) -> None:
        """Empties the cache, so that an idle worker does not hold its memory."""
        self.cache: dict[str, bytes] = {}
        self.cached_bytes = 0

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank[at], _NO_RANK)

    def merged(self, words: list[str]) -> list[bytes]:
        """The ids of each word as packed 32-bit integers."""
        encoded = [word.encode() for word in words]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        data = np.frombuffer(b"".join(encoded), np.uint8)
        ends = np.cumsum(sizes) - 1
        symbols = self.inner[data]
        symbols[ends] = self.last[data[ends]]
        owner = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        ranks = np.full(len(symbols), _NO_RANK, np.int32)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        ranks[inside] = self._ranks(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(ranks, starts)
            lengths = np.diff(np.append(starts, len(symbols)))
            open_ = np.repeat(best != _NO_RANK, lengths)
            done.append((owner[~open_], symbols[~open_]))
            chosen = open_ & (ranks == np.repeat(best, lengths))
            at = np.flatnonzero(chosen)
            if not len(at):
                break
            # of pairs that overlap, every second one from the left is joined
            run = np.append(True, np.diff(at) != 1)
            first = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - first) % 2 == 0]
            symbols[at] = self.made[ranks[at]]
            gone = ~open_
            gone[at + 1] = True
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            left = np.maximum(at - 1, 0)
            left -= gone[left] & (left > 0)
            changed[left] = True
            symbols, owner, ranks, changed = (x[~gone] for x in (symbols, owner, ranks, changed))
            look = np.flatnonzero(changed)
            ranks[look] = _NO_RANK
            look = look[look + 1 < len(symbols)]
            look = look[owner[look] == owner[look + 1]]
            ranks[look] = self._ranks(symbols[look], symbols[look + 1])
        owner, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        packed = symbols[order].astype("<u4").tobytes()
        bounds = (4 * np.append(0, np.cumsum(np.bincount(owner, minlength=len(words))))).tolist()
        return [packed[a:b] for a, b in zip(bounds, bounds[1:])]

    def words(self, text: str) -> list[str]:
        """The normalized words of a text without special tokens."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return _WORD.findall(text.lower())

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; the strings of special tokens get their own ids."""
        pieces = [[(part, None) if part in self.special else (None, self.words(part))
                   for part in (self.split.split(text) if "<|" in text else (text,))]
                  for text in texts]
        new = {word for parts in pieces for _, words in parts if words for word in words}
        used, new = new, new.difference(self.cache)
        self.cached_bytes += sum(map(len, new)) + _ENTRY_BYTES * len(new)
        if self.cached_bytes > CACHE_BYTES:
            self.forget_words()
            new = used
            self.cached_bytes = sum(map(len, new)) + _ENTRY_BYTES * len(new)
        if new:
            words = list(new)
            self.cache.update(zip(words, self.merged(words)))
        ids = self.cache.__getitem__
        return [b"".join(self.special[special].to_bytes(4, "little") if special
                         else b"".join(map(ids, words)) for special, words in parts)
                for parts in pieces]

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ids with a space between them."""
        return b" ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode()


_loaded: dict[int, WordBpe] = {}


def _tokenizer(description: str) -> WordBpe:
    """The worker's tokenizer; its vocabulary is kept between tasks."""
    key = hash(description)
    if key not in _loaded:
        _loaded[key] = WordBpe(description)
    return _loaded[key]


def _extended(frame: DataFrame, name: str, kind: str) -> StructType:
    return StructType(list(frame.schema.fields)).add(name, kind)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The documents with ``ids``, packed little-endian 32-bit token ids.

    Equal to the ``tokenizers`` library without special tokens added, truncation or
    padding. A null text is empty and has no ids. An input column ``ids`` is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.drop("ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        try:
            for batch in batches:
                for part in ta.text_slices(batch):
                    ids = tokenizer.encode([text or "" for text in part["text"].to_pylist()])
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(ids, pa.binary())], [*part.schema.names, "ids"])
        finally:
            tokenizer.forget_words()

    return docs.mapInArrow(encode, _extended(docs, "ids", "binary"))


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The encoded documents with ``text`` decoded from ``ids``; null ids give null."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())
    others = [name for name in encoded.columns if name != "text"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            for part in ta.text_slices(batch, "ids"):
                texts = [None if ids is None else tokenizer.decode(ids)
                         for ids in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    rest = encoded.select(*others)
    return rest.mapInArrow(decode, _extended(rest, "text", "string"))
