"""Identifies the language of documents with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A group of three letters is bound into one
vector by rotating the letters' vectors by their place and multiplying them; a document is
the bundle, that is the sum, of its groups. Documents of a known language are bundled into
a prototype, and a text gets the language whose prototype has the highest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlens.llm import textarrays as ta

DIMENSIONS = 1024
UNDETERMINED = "und"
_LETTERS = 4096
_MERGE_TASKS = 8
_ROWS = 512


@cache
def _letter_places() -> np.ndarray:
    """Vector number of each code point: 0 for all but letters, which share from 4096 on."""
    codes = np.arange(0x110000)
    letter = np.fromiter((chr(code).isalpha() for code in codes), bool, len(codes))
    return np.where(letter, 1 + codes % (_LETTERS - 1), 0).astype(np.int64)


@cache
def _letter_vectors() -> np.ndarray:
    return np.random.default_rng(9).choice(np.array([-1, 1], np.int8), (_LETTERS, DIMENSIONS))


def _group_vectors(groups: np.ndarray) -> np.ndarray:
    letters = _letter_vectors()
    first, second, third = groups // _LETTERS**2, groups // _LETTERS % _LETTERS, groups % _LETTERS
    bound = np.roll(letters[first], 2, axis=1) * np.roll(letters[second], 1, axis=1)
    return (bound * letters[third]).astype(np.float32)


def document_vectors(texts: list[str | None]) -> np.ndarray:
    """One vector of length 1 for each text, or zeros for a text without letters.

    Upper and lower case count alike, and what is not a letter separates words.
    """
    lowered = [f" {text.lower()} " if text else " " for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    letters = _letter_places()[codes]
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in lowered])
    kept = letters > 0
    kept[1:] |= letters[:-1] > 0
    kept[:-1] |= (letters[1:] > 0) & (letters[:-1] == 0)
    letters, owner = letters[kept], owner[kept]
    if len(letters) < 3:
        return np.zeros((len(texts), DIMENSIONS), np.float32)
    groups = (letters[:-2] * _LETTERS + letters[1:-1]) * _LETTERS + letters[2:]
    inside = (owner[:-2] == owner[2:]) & (letters[1:-1] > 0)
    distinct, place = np.unique(groups[inside], return_inverse=True)
    bundled = np.zeros((len(texts), DIMENSIONS), np.float32)
    owner = owner[:-2][inside]
    for first in range(0, len(distinct), 4096):
        chosen = (place >= first) & (place < first + 4096)
        width = min(4096, len(distinct) - first)
        counts = np.bincount(owner[chosen] * width + place[chosen] - first,
                             minlength=len(texts) * width).reshape(len(texts), width)
        bundled += counts.astype(np.float32) @ _group_vectors(distinct[first:first + width])
    norms = np.linalg.norm(bundled, axis=1, keepdims=True)
    return bundled / np.maximum(norms, 1e-9)


def language_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """One prototype for each value of ``lang``, learned from all rows of ``text``.

    Rows without a language or without a letter teach nothing. Tasks send one sum for each
    language, and a few tasks add these up, so the driver gets a handful of vectors.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in ta.text_slices(batch, max_rows=_ROWS):
                vectors = document_vectors(part["text"].to_pylist())
                languages = np.array(part["lang"].to_pylist(), object)
                for language in set(languages):
                    total = vectors[languages == language].sum(axis=0, dtype=np.float64)
                    sums[language] = sums.get(language, 0) + total
        yield from _rows(sums)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, vector in zip(batch["lang"].to_pylist(), batch["vector"]):
                sums[language] = sums.get(language, 0) + vector.values.to_numpy()
        yield from _rows(sums)

    schema = "lang string, vector array<double>"
    parts = (labelled.where("lang IS NOT NULL").select("text", "lang").mapInArrow(bundle, schema)
             .repartition(_MERGE_TASKS).mapInArrow(add, schema).collect())
    found: dict[str, np.ndarray] = {}
    for row in sorted(parts, key=lambda row: (row.lang, row.vector)):
        found[row.lang] = found.get(row.lang, 0) + np.array(row.vector)
    return {language: (vector / norm).astype(np.float32) for language, vector in found.items()
            if (norm := np.linalg.norm(vector))}


def _rows(sums: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if sums:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()),
             pa.array([vector.tolist() for vector in sums.values()], pa.list_(pa.float64()))],
            ["lang", "vector"])


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """doc_id, lang_pred and score, the cosine with that language's prototype, from 0 to 1.

    A null text, one without letters, or an empty set of prototypes gives ``und`` and 0.
    Equal cosines go to the first language in code point order.
    """
    names = sorted(prototypes)
    table = np.stack([prototypes[name] for name in names]) if names else None

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.text_slices(batch, max_rows=_ROWS):
                vectors = document_vectors(part["text"].to_pylist())
                known = vectors.any(axis=1) if names else np.zeros(len(vectors), bool)
                cosines = vectors @ table.T if names else np.zeros((len(vectors), 1))
                best = cosines.argmax(axis=1)
                score = np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0).astype(float)
                found = [names[at] if sure else UNDETERMINED for at, sure in zip(best, known)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(found, pa.string()), pa.array(score)],
                    ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        identify, f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is in the fifth that never teaches a prototype."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))
