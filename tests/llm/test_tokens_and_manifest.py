"""Token counts, token links and the Merkle manifest against plain Python versions."""

from __future__ import annotations

import collections
import hashlib
import os

import numpy as np
import pytest

from retainlens.llm import merkle, token_counts, token_links

SCHEMA = "doc_id long, text string, lang string, tree string, n_tokens string, pairs string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: odd white space and letters, spelled-out special tokens, long words."""
    rng = np.random.default_rng(3)
    words = "the of and paper's naïve straße 12,5 Zürich’s I'll !!! 東京 a".split()
    texts = [None, "", " ", "one", "  two  spaces\t\ttab\r\n\x0bend ", "It's 'tis we're'll ''s",
             "İSTANBUL Σας Ⅷ ǅ é K", "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|>", "▁a",
             "a\x1cb\x85c\xa0d e　f", "nul \x00 � \U0001f600‍\U0001f600",
             "\U000323b0՘!ᲉꟋ", "z" * 5000, "<s> </s> <unk> <0x41>", "#" * 300,
             "a" + " " * 20_000 + "b"]
    texts += [" ".join(rng.choice(words, int(n))) for n in rng.integers(1, 300, 40)]
    texts += [texts[-1], " ".join(rng.choice(words, 30_000))]
    return [(at, text, (None, "en", "en", "de")[at % 4], "old", "old", "old")
            for at, text in enumerate(texts)] + [(7, "again", "en", "x", "y", "z"),
                                                 (None, "no id", "fr", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(docs, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(_file("word_bpe_49k.json"))
    counted = token_counts.count_tokens(docs, _file("word_bpe_49k.json"))
    assert counted.columns == ["doc_id", "lang", "tree", "pairs", "n_tokens"]
    expected = [(row[0], len(library.encode(row[1] or "", add_special_tokens=False).ids))
                for row in rows]
    found = [(r.doc_id, r.n_tokens) for r in counted.collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_token_counts_do_not_depend_on_the_tables(rows, monkeypatch):
    with open(_file("word_bpe_49k.json"), encoding="utf-8") as file:
        description = file.read()
    texts = [row[1] for row in rows]
    plain = token_counts.WordLengths(description, {})
    expected = plain.count(texts)
    words = token_counts.words_of(texts[-4])[:3]
    monkeypatch.setattr(token_counts, "CACHE_BYTES", 100)
    small = token_counts.WordLengths(description, dict(zip(words, plain.encoded(words))))
    assert [small.count([text])[0] for text in texts] == expected


def _links_by_loops(texts: list[str | None]) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    symbols = {symbol: byte for byte, symbol in enumerate(token_links.byte_symbols())}

    def spelled(piece: str) -> bytes:
        if piece.startswith("<0x") and piece.endswith(">"):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()

    found = []
    for text in texts:
        groups = []
        if text:
            a = [(at, bytes(symbols[c] for c in first.id_to_token(at)))
                 for at in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(at, spelled(second.id_to_piece(at))) for at in second.encode(text)]
            if b"".join(x for _, x in a) == b"".join(x for _, x in b) == b" " + text.encode():
                while a:
                    left, right = [a.pop(0)], [b.pop(0)]
                    while (gap := sum(len(x) for _, x in left) - sum(len(x) for _, x in right)):
                        (left if gap < 0 else right).append((a if gap < 0 else b).pop(0))
                    groups.append(([at for at, _ in left], [at for at, _ in right]))
        found.append(groups)
    documents = collections.Counter(pair for groups in found for pair in {
        (x, y) for left, right in groups for x in left for y in right})
    most = collections.defaultdict(int)
    for (x, _), n in documents.items():
        most[x] = max(most[x], n)
    result = []
    for groups in found:
        links = [(x, y) for left, right in groups for x in left for y in right]
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right))
                           for left, right in groups)
        result.append((sum(len(left) for left, _ in groups), sum(len(right) for _, right in groups),
                       len(groups), len(links), sum(documents[p] == most[p[0]] for p in links),
                       sum(documents[p] for p in links),
                       hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return result


@pytest.mark.parametrize("frequent", [token_links.FREQUENT_PAIRS, 20])
def test_token_links_equal_plain_loops(docs, rows, monkeypatch, frequent):
    monkeypatch.setattr(token_links, "FREQUENT_PAIRS", frequent)
    rows = [row if len(row[1] or "") < 100_000 else (row[0], row[1][:20_000], *row[2:])
            for row in rows]
    table = docs.sparkSession.createDataFrame(rows, SCHEMA).repartition(3)
    linked = token_links.align_tokens(table, _file("byte_bpe_50k.json"),
                                      _file("piece_bpe_32k.model"))
    found = [(r.doc_id, *r[-7:]) for r in linked.collect()]
    expected = [(row[0], *links) for row, links in zip(rows, _links_by_loops([r[1] for r in rows]))]
    assert sorted(found, key=str) == sorted(expected, key=str)


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves: list[str], children: int) -> tuple[str, list[list[str]]]:
    """The root of some leaves and each leaf's siblings, level by level."""
    beside = [[] for _ in leaves]
    owners = [[at] for at in range(len(leaves))]
    while len(leaves) > 1:
        for at, own in enumerate(owners):
            first = at - at % children
            others = leaves[first:at] + leaves[at + 1:first + children]
            for leaf in own:
                beside[leaf] += others
        leaves = [_hash(*leaves[at:at + children]) for at in range(0, len(leaves), children)]
        owners = [sum(owners[at:at + children], []) for at in range(0, len(owners), children)]
    return leaves[0], beside


@pytest.mark.parametrize(("children", "extra"), [(2, 300), (3, 40), (5, 0)])
def test_manifest_equals_a_plain_tree(spark, rows, children, extra):
    rows = [row[:3] for row in rows] + [(1000 + at, f"text {at}", "fr") for at in range(extra)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root string").repartition(5)
    leaves = docs.withColumn("leaf", merkle.row_digest(["doc_id", "root", "text"])).withColumn(
        "tree", docs["root"])
    manifest = merkle.merkle_manifest(leaves, "tree", "doc_id", children)
    found = {r.leaf: r for r in manifest.withColumns({
        "digest": merkle.proof_digest("proof"), "again": merkle.folded("leaf", "proof"),
        "other": merkle.folded(merkle.row_digest(["doc_id"]), "proof")}).collect()}

    def digest(row: tuple) -> str:
        values = ("" if value is None else str(value) for value in (row[0], row[2], row[1]))
        return _hash(*["-" if kept is None else f"{len(value.encode())}:{value}"
                       for kept, value in zip((row[0], row[2], row[1]), values)])

    groups = collections.defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0] or 0, digest(row)))
    ordered = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [_tree([leaf for *_, leaf in sorted(groups[name])], children) for name in ordered]
    root, above = _tree([subroot for subroot, _ in trees], children)
    assert len(found) == len(rows)
    for name, (subroot, beside), rest in zip(ordered, trees, above):
        for (*_, leaf), own in zip(sorted(groups[name]), beside):
            got = found[leaf]
            assert (got.subroot, got.root, got.digest) == (subroot, root, _hash(*own, *rest))
            assert got.again == root != got.other


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert token_counts.count_tokens(empty, _file("word_bpe_49k.json")).count() == 0
    assert token_links.align_tokens(empty, _file("byte_bpe_50k.json"),
                                    _file("piece_bpe_32k.model")).count() == 0
    leaves = empty.withColumn("leaf", merkle.row_digest(["doc_id", "text"]))
    assert merkle.merkle_manifest(leaves, "lang", "doc_id").count() == 0
