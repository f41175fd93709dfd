"""Finds licence notices in documents and names their licence family.

A logistic regression over hashed word n-grams reads every paragraph in overlapping windows
of words and gives a probability for each family, for other licences and for no licence. It
is trained here, on the notices below with words dropped and added around them, against
passages of a bounded sample of documents. What it takes for a notice is then compared with
the families' notices, word by word. A notice that matches none of them has family
``unknown``.

A paragraph ends at a line without letters or digits. Line breaks and comment marks inside
a paragraph do not count, so wrapped notices and source file headers are found too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlens.llm import textarrays as ta

_GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Family -> wordings by which authors state that licence. Version numbers do not count.
NOTICES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License",
        "Released under the Apache 2.0 license.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Released under the BSD 3-Clause License.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License.",
    ),
} | {
    family: (
        f"This work is licensed under the GNU {name} Public License, version 3.",
        f"This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the GNU {name} Public License as published by the Free Software Foundation",
        f"Released under the {family}, version 2 or later.",
    ) for family, name in _GNU.items()
} | {
    f"CC-{code}": (
        f"Licensed under CC {code} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
    ) for code, name in _CREATIVE_COMMONS.items()
}
UNKNOWN = "unknown"
#: Notices of other licences; the model learns from them how licences read in general.
OTHER_NOTICES = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted",
    "This is free and unencumbered software released into the public domain.",
    "The authors dedicate this work to the public domain.",
    "Permission is granted to anyone to use this software for any purpose, including commercial "
    "applications, and to alter it and redistribute it freely",
    "Distributed under the Boost Software License, Version 1.0.",
    "This program is made available under the terms of the Eclipse Public License.",
    "Licensed under the European Union Public Licence.",
    "This font is licensed under the SIL Open Font License.",
    "You may copy and distribute this package under the terms of the Artistic License.",
    "Use of this software is governed by the license in the accompanying file.",
    "This software has been placed in the public domain and is free for any use.",
    "Released into the public domain.",
)
#: Short notices that name a licence; the model sees them with many made-up names.
NAMED_NOTICES = [f"{verb} under the {terms}{{}} {kind}."
                 for verb in ("Released", "Licensed", "Distributed", "Available")
                 for terms in ("", "terms of the ")
                 for kind in ("License", "Licence", "Public License", "Software License")]
#: Sentences on licences that grant none.
OTHER_SENTENCES = (
    "The driver lost his license after the second offence.",
    "This work is published every month and released on Friday.",
    "The general public may visit the free exhibition without restriction.",
    "She received the MIT scholarship in her second year.",
    "A fishing license is required under the terms of the state law, version 2.",
    "The Apache helicopter was released in 1984.",
    "He applied for a license to sell food and permission to build a new hall.",
    "The album was released under the name of the first band.",
    "All rights reserved.",
)
#: An unknown licence must use one of these words.
GRANT_WORDS = {"license", "licence", "licensed", "licenced", "permission", "permitted", "domain"}

SAMPLE_PASSAGES, PASSAGE_CHARS = 500, 400
BLOCK_WORDS, WINDOW_BLOCKS = 8, (2, 6)
_BUCKETS = 1 << 18
_NGRAMS = 3
_SEPARATOR = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
_LETTERS = ta.byte_values(41)


def _word_grams(data: np.ndarray, first: np.ndarray, end: np.ndarray,
                unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of words within a unit, and the number of each one's first word."""
    words = ta.range_hashes(data, first, end, _LETTERS)
    grams, places, joined = [words], [np.arange(len(words))], words
    for extra in range(1, _NGRAMS):
        joined = ta.mix(joined[:-1] * np.uint64(3) + words[extra:])
        inside = np.flatnonzero(unit[:-extra] == unit[extra:])
        grams.append(joined[inside])
        places.append(inside)
    return (np.concatenate(grams) % np.uint64(_BUCKETS)).astype(np.int64), np.concatenate(places)


def _text_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the texts and each one's text number."""
    data, offsets = ta.flat_texts(pa.array(texts))
    first, end = ta.word_bounds(data, offsets, _SEPARATOR)
    owner = np.searchsorted(offsets, first, side="right") - 1
    grams, word = _word_grams(data, first, end, owner)
    return grams, owner[word]


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _examples(ordinary: list[str], rng: np.random.Generator) -> tuple[list[str], np.ndarray]:
    """Training texts and their class: the families, other licences, and no licence."""
    filler = np.array([word for text in ordinary for word in text.split()] or ["word"])
    texts, classes = [], []
    for number, notices in enumerate([*NOTICES.values(), OTHER_NOTICES, OTHER_SENTENCES]):
        for notice in notices:
            for _ in range(40):
                words = [word for word in notice.split() if rng.random() > 0.05]
                around = rng.choice(filler, rng.integers(0, 12)).tolist()
                cut = int(rng.integers(len(around) + 1))
                texts.append(" ".join([*around[:cut], *words, *around[cut:]]))
                classes.append(number)
    named = [notice.format(name) for notice in NAMED_NOTICES for name in rng.choice(filler, 20)]
    none = ordinary + [" ".join(rng.choice(filler, size)) for size in rng.integers(1, 17, 2000)]
    classes += [len(NOTICES)] * len(named) + [len(NOTICES) + 1] * len(none)
    return texts + named + none, np.array(classes)


def train_notice_model(docs: DataFrame, seed: int = 3) -> np.ndarray:
    """Weights of every n-gram bucket (rows) for every class; the last row is the intercept.

    ``SAMPLE_PASSAGES`` documents, chosen by a hash over the whole table, each give a passage
    of ``PASSAGE_CHARS`` characters from a place chosen the same way, as examples without a
    licence. Passages that hold a known notice or one of ``GRANT_WORDS`` are left out, since
    nobody has said whether they grant a licence. A fifth of all examples is held back to
    calibrate the probabilities. Only n-grams of the notices and sentences above have a
    weight, so the words around a notice do not speak against it.
    """
    chosen = F.xxhash64("doc_id", "text")
    place = F.pmod(chosen, F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1))).cast("int") + 1
    rows = (docs.where("text <> ''")
            .select(chosen.alias("chosen"), F.substring("text", place, F.lit(PASSAGE_CHARS))
                    .alias("passage"))
            .orderBy("chosen", "passage").limit(SAMPLE_PASSAGES).collect())
    ordinary = [" ".join(row.passage.split()) for row in rows
                if not matching_notices(row.passage) and not _may_grant(row.passage)]
    rng = np.random.default_rng(seed)
    texts, classes = _examples(ordinary, rng)
    grams, example = _text_grams(texts)
    told, _ = _text_grams([*(notice for notices in NOTICES.values() for notice in notices),
                           *OTHER_NOTICES, *NAMED_NOTICES, *OTHER_SENTENCES])
    telling = np.isin(grams, told)
    grams = np.append(grams[telling], np.full(len(texts), _BUCKETS))
    example = np.append(example[telling], np.arange(len(texts)))

    teach = rng.random(len(texts)) > 0.2
    used, column = np.unique(grams, return_inverse=True)
    counts = np.zeros((len(texts), len(used)), np.float32)
    np.add.at(counts, (example, column), 1)
    wanted = np.eye(len(NOTICES) + 2, dtype=np.float32)[classes]
    weights = np.zeros((len(used), wanted.shape[1]), np.float32)
    total = np.zeros_like(weights)
    for _ in range(60):
        error = np.where(teach[:, None], _softmax(counts @ weights) - wanted, 0)
        slope = counts.T @ error + 1e-3 * weights
        total += slope**2
        weights -= 0.3 * slope / np.sqrt(total + 1e-8)

    def loss(scale: float) -> float:
        chance = _softmax(counts[~teach] @ weights * scale)[wanted[~teach] > 0]
        return -np.log(chance + 1e-12).mean()

    table = np.zeros((_BUCKETS + 1, weights.shape[1]), np.float32)
    table[used] = weights * min((0.25, 0.5, 1.0, 2.0), key=loss)
    return table


def _word_pairs(text: str) -> set[tuple[str, str]]:
    """Neighbouring words in lower case, without numbers and the word version."""
    words = "".join(c.lower() if c.isalnum() else " " for c in text).split()
    words = [word for word in words
             if word not in ("v", "version") and not word.removeprefix("v").isdigit()]
    return set(zip(words, words[1:]))


def _may_grant(text: str) -> bool:
    return any(GRANT_WORDS.intersection(pair) for pair in _word_pairs(text))


_PAIRS = [(family, _word_pairs(notice)) for family, notices in NOTICES.items()
          for notice in notices]
#: Word pair -> what it tells of a family: less, the more families use it.
_TELLS = {pair: 1 / len({family for family, known in _PAIRS if pair in known})
          for _, pairs in _PAIRS for pair in pairs}


def _weight(pairs: set[tuple[str, str]]) -> float:
    return sum(map(_TELLS.__getitem__, pairs))


_WEIGHTS = [_weight(pairs) for _, pairs in _PAIRS]


def matching_notices(text: str, least_share: float = 0.8) -> dict[str, float]:
    """Families of which the text holds most of a notice, with the share that it holds.

    A family is left out if all that speaks for it is part of another one's longer notice.
    """
    words = _word_pairs(text)
    held = [(family, pairs & words, whole) for (family, pairs), whole in zip(_PAIRS, _WEIGHTS)]
    good = [(family, pairs, share) for family, pairs, whole in held
            if pairs and (share := _weight(pairs) / whole) >= least_share]
    found: dict[str, float] = {}
    for family, pairs, share in good:
        if not any(pairs < other for name, other, _ in good if name != family):
            found[family] = max(share, found.get(family, 0))
    return found


def _passages(texts: pa.Array, weights: np.ndarray) -> Iterator[tuple[int, int, str, float]]:
    """Text, paragraph, wording and probability of all that the model takes for a notice."""
    data, offsets = ta.flat_texts(texts)
    first, end = ta.word_bounds(data, offsets, _SEPARATOR)
    if not len(first):
        return
    starts, _, owner = ta.line_bounds(data, offsets)
    line = np.searchsorted(starts, first, side="right") - 1
    text = np.searchsorted(offsets, first, side="right") - 1
    new = np.append(True, (np.diff(line) > 1) | (np.diff(text) > 0))
    paragraph = np.cumsum(new) - 1
    word = np.arange(len(first)) - np.flatnonzero(new)[paragraph]
    opens = word % BLOCK_WORDS == 0
    block, begins = np.cumsum(opens) - 1, np.flatnonzero(opens)
    of_block = paragraph[begins]
    stop = np.searchsorted(of_block, of_block, side="right")

    grams, place = _word_grams(data, first, end, paragraph)
    known = np.flatnonzero(weights.any(axis=1)[grams])
    sums = np.zeros((len(begins) + 1, weights.shape[1]))
    np.add.at(sums, block[place[known]] + 1, weights[grams[known]])
    sums = np.cumsum(sums, axis=0)
    chance, covered = np.zeros(len(begins)), np.zeros(len(begins) + 1, np.int64)
    for width in WINDOW_BLOCKS:
        until = np.minimum(np.arange(len(begins)) + width, stop)
        none = _softmax(sums[until] - sums[:-1] + weights[-1])[:, -1]
        likely = np.flatnonzero(none < 0.5)
        np.add.at(covered, likely, 1)
        np.add.at(covered, until[likely], -1)
        for ahead in range(width):
            inside = likely[likely + ahead < until[likely]]
            np.maximum.at(chance, inside + ahead, 1 - none[inside])
    marked = np.flatnonzero(np.cumsum(covered[:-1]) > 0)
    breaks = np.flatnonzero((np.diff(marked) > 1) | (np.diff(of_block[marked]) > 0)) + 1
    edges = np.append(begins, len(first))
    for run in np.split(marked, breaks) if len(marked) else ():
        low, high = first[edges[run[0]]], end[edges[run[-1] + 1] - 1]
        number = int(text[edges[run[0]]])
        yield (number, int(of_block[run[0]] - paragraph[np.searchsorted(text, number)]),
               data[low:high].tobytes().decode(), float(chance[run].max()))


def find_licenses(docs: DataFrame, weights: np.ndarray, least_share: float = 0.8,
                  least_unknown: float = 0.8) -> DataFrame:
    """doc_id and ``notices``, an array of (paragraph, family, probability, share).

    Every paragraph of every text is read. A passage that is likelier a licence notice than
    not counts for each family of which it holds ``least_share`` of a notice. If it holds
    none, it counts as ``unknown``, with share 0, from a probability of ``least_unknown`` on.
    A null or empty text has no notices.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    kind = pa.list_(pa.struct([("paragraph", pa.int32()), ("family", pa.string()),
                               ("probability", pa.float64()), ("share", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.text_slices(batch):
                found: list[list[dict]] = [[] for _ in range(part.num_rows)]
                for text, paragraph, wording, chance in _passages(part["text"], shared.value):
                    families = matching_notices(wording, least_share)
                    if not families and chance >= least_unknown and _may_grant(wording):
                        families = {UNKNOWN: 0.0}
                    found[text].extend(
                        {"paragraph": paragraph, "family": family, "probability": chance,
                         "share": share} for family, share in families.items())
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found, kind)],
                                                 ["doc_id", "notices"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, notices array<struct<paragraph: int, family: string, "
              "probability: double, share: double>>")
