"""Licence notices in made-up documents: wrapped, commented, unlisted, and none at all."""

from __future__ import annotations

import numpy as np
import pytest

from retainlens.llm import licenses

MIT_HEADER = """\
# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction, including without limitation the rights
# to use, copy, modify, merge, publish, distribute, sublicense, and/or sell it"""
GPL_HEADER = """\
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""
ISC_GRANT = """\
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the notice stays."""
CASES = [
    (MIT_HEADER, {"MIT"}),
    (GPL_HEADER, {"GPL"}),
    (GPL_HEADER.replace("General", "Lesser General"), {"LGPL"}),
    (ISC_GRANT, {"unknown"}),
    ("This is free software released into the public domain.", {"unknown"}),
    ("Released under the Zope Public License.", {"unknown"}),
    ("Licensed under CC BY-SA 3.0.", {"CC-BY-SA"}),
    ("Licensed under the Apache License, Version 2.0.", {"Apache"}),
    ("Released under the MIT License.\nLicensed under CC BY 4.0.", {"MIT", "CC-BY"}),
    ("The court gave her a license to drive and released him on Friday.", set()),
    ("The film was released under the title of the book.", set()),
    ("", set()), (None, set()), ("\n\n", set()), ("# \n *", set()),
]


@pytest.fixture(scope="module")
def found(spark):
    """Families by case, alone and in the middle of a long text of other words."""
    rng = np.random.default_rng(12)
    words = ["".join(rng.choice(list("aeiklmnorst"), 6)) for _ in range(400)]
    other = [" ".join(rng.choice(words, 300)) for _ in range(80)]
    texts = [text for text, _ in CASES]
    texts += [f"{other[0]}\n{text}\n{other[1]}" for text, _ in CASES]
    docs = spark.createDataFrame([*enumerate(texts + other)], "doc_id long, text string")
    rows = licenses.find_licenses(docs, licenses.train_notice_model(docs)).collect()
    return {row.doc_id: row.notices for row in rows}


@pytest.mark.parametrize("number", range(len(CASES)))
def test_notices_are_named(found, number):
    for doc_id in (number, number + len(CASES)):
        assert {notice.family for notice in found[doc_id]} == CASES[number][1]


def test_texts_without_notices_have_none(found):
    assert not any(found[doc_id] for doc_id in range(2 * len(CASES), len(found)))
