"""Counts the tokens of documents for a word-level BPE vocabulary without keeping any ids.

Tokens of such a vocabulary never cross white space, so a text's count is the sum over its
words. The lengths of the corpus's most frequent words are looked up in a small table that
every task gets; the other words are encoded by the ``tokenizers`` library and kept in a
cache of the task. No word is shuffled: only each task's short list of frequent words is
merged, and it decides where a length is looked up, never what it is.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retainlens.llm import textarrays as ta

#: Words in the table of frequent words, and distinct words that a task counts at once.
FREQUENT_WORDS = 1 << 14
_COUNTED_WORDS = 1 << 18
#: Bytes of words in a task's cache, and of a word in the table of frequent ones.
CACHE_BYTES = 8 << 20
_LONGEST_FREQUENT = 64


def words_of(text: str | None) -> list[bytes]:
    """The words between ASCII white space; A-Z in lower case unless special tokens may occur."""
    data = (text or "").encode()
    return data.split() if b"<|" in data else data.lower().split()


class WordLengths:
    """Token counts of words, by the ``tokenizers`` library, with a cache of bounded size."""

    def __init__(self, description: str, frequent: dict[bytes, int]):
        # tasks already use all cores
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.frequent = frequent
        self.cache: dict[bytes, int] = {}
        self.cached_bytes = 0

    def encoded(self, words: list[bytes]) -> list[int]:
        """The number of tokens of each word."""
        found = self.tokenizer.encode_batch_fast([word.decode() for word in words],
                                                 add_special_tokens=False)
        return [len(one) for one in found]

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text."""
        totals, missed = [], []
        for text in texts:
            words = words_of(text)
            lengths = list(map(self.frequent.get, words))
            missed.append([word for word, n in zip(words, lengths) if n is None])
            totals.append(sum(filter(None, lengths)))
        rare = {word for words in missed for word in words}
        new = rare.difference(self.cache)
        self.cached_bytes += sum(map(len, new))
        if self.cached_bytes > CACHE_BYTES:
            self.cache.clear()
            new, self.cached_bytes = rare, sum(map(len, rare))
        if new:
            words = list(new)
            self.cache.update(zip(words, self.encoded(words)))
        return [total + sum(map(self.cache.__getitem__, words))
                for total, words in zip(totals, missed)]


def frequent_words(docs: DataFrame, size: int = FREQUENT_WORDS) -> list[bytes]:
    """About the ``size`` most frequent words of all texts.

    A task counts its words, drops the rarer half when it holds too many, and passes on its
    ``size`` most frequent ones.
    """
    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for part in ta.text_slices(batch):
                for text in part["text"].to_pylist():
                    counts.update(words_of(text))
                if len(counts) > _COUNTED_WORDS:
                    counts = Counter(dict(counts.most_common(_COUNTED_WORDS // 2)))
        top = [(word, n) for word, n in counts.most_common(size) if len(word) <= _LONGEST_FREQUENT]
        yield pa.RecordBatch.from_arrays([pa.array([word for word, _ in top], pa.binary()),
                                          pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    rows = (docs.select("text").mapInArrow(summaries, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size))
    return [bytes(row.word) for row in rows.collect()]


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The documents without ``text`` and with ``n_tokens``, equal to the library's count.

    No special tokens are added and nothing is cut or padded; special tokens that a text
    spells out count as one. A null or empty text has none. An input column ``n_tokens`` is
    replaced. The vocabulary must drop white space, as word-level ones do.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        description = file.read()
    words = frequent_words(docs)
    frequent = dict(zip(words, WordLengths(description, {}).encoded(words))) if words else {}
    shared = docs.sparkSession.sparkContext.broadcast((description, frequent))
    kept = [name for name in docs.columns if name not in ("text", "n_tokens")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = WordLengths(*shared.value)
        for batch in batches:
            for part in ta.text_slices(batch):
                counts = lengths.count(part["text"].to_pylist())
                yield part.select(kept).append_column("n_tokens", pa.array(counts, pa.int64()))

    schema = StructType([docs.schema[name] for name in kept]).add("n_tokens", "long")
    return docs.select(*kept, "text").mapInArrow(count, schema)
