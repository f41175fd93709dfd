"""Corpus operators against plain Python versions, on small rows with odd ones among them."""

from __future__ import annotations

import collections
import os
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from retainlens.llm import (bpe, language, licenses, line_dedup, mixing, near_dedup, passage_dedup,
                            quality, token_store, top_k)

SCHEMA = "doc_id long, text string, lang string, source string, n_lines string"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "re") for b in ("t", "s", "rn", "vel", "dox")]


def _text(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: copies, near copies, shared lines and passages, odd texts."""
    base, passage = _text(1, 120), _text(2, 40)
    texts = [base, base, base + " kat", passage + "\n" + _text(3, 60), _text(4, 60) + passage,
             None, "", "  \t", "one", "a b c d", "Σας İ ß é\x00 <|endoftext|> x", "\n\n",
             _text(5, 30_000), "#### $$$$ " * 60, "Menu \n" + _text(6, 55)]
    texts += [f" menu\n{_text(10 + at, 60)}\nReleased under the MIT License." for at in range(12)]
    return [(at, text, "en" if at % 2 else None, None if at % 5 == 0 else f"s{at % 3}", "old")
            for at, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates_match_all_pairs(docs, rows):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[at:at + 5]) for at in range(max(1, len(words) - 4))} if words else set()

    sets = {row[0]: shingles(row[1]) for row in rows}
    component = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in range(a):
            both, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if both and 100 * both >= 75 * union:
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {d: new if c == old else c for d, c in component.items()}
    found = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        d: (len(s), component[d], component[d] == d) for d, s in sets.items()}


def test_pages_of_one_template_are_not_paired_by_it(spark):
    template = _text(30, 700).split()
    texts = []
    for at in range(60):
        own = [f"own{at}x{n}" for n in range(150 if at % 2 else 240)]
        texts.append(" ".join(template + own))
    texts.append(texts[0] + " end")
    pages = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hashes, counts = near_dedup.shingles(pa.array(texts))
    sets = [(at, at, [0] * near_dedup.SKETCH_WORDS, part.view(np.int64).tolist())
            for at, part in enumerate(np.split(hashes, np.cumsum(counts)[:-1]))]
    rare = near_dedup._rare_shingles(spark.createDataFrame(
        sets, "set_key long, component long, sketch array<long>, shingles array<long>"), 0.75)
    indexed = {(r.shingle, r.set_key) for r in rare.where("indexed").collect()}
    meet = {(r.set_key, key) for r in rare.collect() for shingle, key in indexed
            if shingle == r.shingle and key != r.set_key}
    assert meet == {(0, 60), (60, 0)}
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(pages).collect()}
    assert found == {at: at % 60 for at in range(61)}


def test_one_row_of_each_near_duplicate_group_stays(spark):
    base, other = _text(40, 120), _text(41, 120)
    rows = 2 * [(1, base), (2, base + " kat"), (None, base), (None, other), (3, None)]
    rows += [(1, base + " lot"), (None, other + " kat")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, table, "").collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:50]) for r in kept) == sorted(
        [(1, base[:50]), (0, other[:50]), (3, "")])


def test_common_lines_match_a_count_of_lines(docs, rows):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").lower()

    counts = collections.Counter(k for row in rows
                                 for k in {key(x) for x in (row[1] or "").split("\n")} if k)
    found = {r.doc_id: r for r in line_dedup.drop_common_lines(docs).collect()}
    for row in rows:
        lines = (row[1] or "").split("\n")
        kept = [line for line in lines if counts[key(line)] < 10]
        got = found[row[0]]
        assert (got.text or "", got.n_lines, got.n_dropped) == (
            "\n".join(kept), len(lines), len(lines) - len(kept))


def test_repeated_passages_match_all_strings(docs, rows):
    seen: set[bytes] = set()
    found = {r.doc_id: r for r in passage_dedup.drop_repeated_passages(docs).collect()}
    for row in rows:
        data = (row[1] or "").encode()
        own = [data[at:at + 50] for at in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for at, string in enumerate(own):
            if string in seen:
                gone[at:at + 50] = True
        seen.update(own)
        assert bytes(found[row[0]].kept) == np.frombuffer(data, np.uint8)[~gone].tobytes()


def test_merged_runs_are_sorted_and_know_their_prefixes():
    words = sorted({_text(seed, 3).encode() for seed in range(60)})
    runs = [[(w, 0 if not at else passage_dedup._shared_prefix(part[at - 1], w), b"", [], [])
             for at, w in enumerate(part)] for part in (words[::3], words[1::3], words[2::3])]
    merged = list(passage_dedup.merge_runs(map(iter, runs)))
    assert [item[0] for item in merged] == words
    assert [item[1] for item in merged[1:]] == [
        passage_dedup._shared_prefix(a, b) for a, b in zip(words, words[1:])]


def test_mix_meets_targets_and_reruns_agree(docs):
    mixed = mixing.mix_sources(docs)
    first = {r.doc_id: r for r in mixed.collect()}
    assert {d: r.draws for d, r in first.items()} == {
        r.doc_id: r.draws for r in mixing.mix_sources(docs).collect()}
    assert all(len(r.draws) <= 2 for r in first.values())
    assert mixing.mixture(mixed).count() == sum(len(r.draws) for r in first.values())
    assert mixing.source_targets([100, 10], [1, 1], 165).tolist() == [145, 20]


def test_mix_takes_about_its_target_of_each_source(spark):
    table = spark.createDataFrame(
        [(at, _text(at, 20 + at % 60), "abc"[at % 7 // 3]) for at in range(900)],
        "doc_id long, text string, source string")
    taken, sizes, targets = collections.Counter(), collections.Counter(), {}
    for row in mixing.mix_sources(table).collect():
        assert row.size == len(row.text.split())
        taken[row.source] += row.size * len(row.draws)
        sizes[row.source] += row.size
        targets[row.source] = row.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert target <= 2 * sizes[source]
        assert abs(taken[source] - target) <= 80


@pytest.mark.parametrize("operator", [
    line_dedup.drop_common_lines, quality.rule_ledger, mixing.mix_sources])
def test_input_columns_named_like_internal_ones_stay(docs, operator):
    names = ["_dropped", "_id", "_key", "_words", "_lines", "_block", "_order", "_plan", "_last"]
    wider = docs.selectExpr("*", *[f"doc_id + {at} AS {name}" for at, name in enumerate(names)])
    plain = {row.doc_id: row for row in operator(docs).collect()}
    for row in operator(wider).collect():
        assert [row[name] for name in names] == [row.doc_id + at for at in range(len(names))]
        assert all(row[name] == value for name, value in plain[row.doc_id].asDict().items())


def test_quality_measurements_and_ablations(docs, rows):
    ledger = quality.rule_ledger(docs)
    found = {r.doc_id: r for r in ledger.collect()}
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")
        windows = [tuple(words[at:at + 3]) for at in range(len(words) - 2)]
        counts = collections.Counter(windows)
        repeated = {at + k for at, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        got = found[row[0]]
        lines = [x for x in (row[1] or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        assert (got.n_words, got.word_chars, got.n_repeat_words) == (
            len(words), sum(map(len, words)), len(repeated))
        assert (got.n_symbols, got.n_dup_lines) == (
            len(re.findall(r"[#*$%&|<>]", row[1] or "")), len(lines) - len(set(lines)))
    failed = {r.rule: r.failed for r in quality.ablations(ledger).collect()}
    assert failed["too_few_words"] == sum(r.n_words < 50 for r in found.values())


def test_long_words_are_odd_only_in_scripts_with_spaces(spark):
    letters = [chr(0x4E00 + at) for at in range(2000)]
    rng = np.random.default_rng(8)
    chinese = "\n".join("，".join("".join(rng.choice(letters, 12)) for _ in range(30)) + "。"
                        for _ in range(60))
    joined = " ".join(_text(at, 8).replace(" ", "") for at in range(60))
    ledger = quality.rule_ledger(spark.createDataFrame(
        [(0, chinese), (1, joined)], "doc_id long, text string"))
    assert {r.doc_id: r.failed_rules for r in ledger.collect()} == {
        0: 0, 1: quality.policy_mask(("odd_word_length",))}


def test_token_files_and_bpe_match_the_tokenizers_library(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(_tokenizer_file("byte_bpe_50k.json"))
    token_store.write_tokens(docs, _tokenizer_file("byte_bpe_50k.json"), f"{tmp_path}/t", end_id=2)
    start = 0
    for got, row in zip(token_store.read_tokens(spark, f"{tmp_path}/t").orderBy("doc_id").collect(),
                        rows):
        ids = [*library.encode(row[1] or "", add_special_tokens=False).ids, 2]
        assert (got.start, np.frombuffer(got.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)

    file = _tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    coded = bpe.decode_documents(bpe.encode_documents(docs, file), file)
    for got in coded.collect():
        ids = library.encode(rows[got.doc_id][1] or "", add_special_tokens=False).ids
        assert np.frombuffer(got.ids, "<u4").tolist() == ids
        assert got.text == library.decode(ids, skip_special_tokens=False)


def test_packed_values_come_back():
    values = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], np.uint32)
    assert token_store.unpack(*token_store.pack(values), len(values)).tolist() == values.tolist()


def test_top_k_matches_all_inner_products(spark):
    rng = np.random.default_rng(4)
    rows = [(at, rng.normal(size=8).round(1).tolist()) for at in range(120)]
    rows += [(120, None), (121, [float("nan")] * 8), (122, rows[0][1]), (140, [1.0, None])]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>").select(
        "vec_id", top_k.quantised("v").alias("impacts"))
    found = top_k.top_k(table, table.where("vec_id % 20 = 0"), k=5).collect()
    vectors = {at: np.floor(64 * np.array(v)).astype(int) for at, v in rows[:120] + rows[122:123]}
    expected = [(q, rank + 1, at, -score) for q in range(0, 120, 20) for rank, (score, at) in
                enumerate(sorted((-int(v @ vectors[q]), at) for at, v in vectors.items()
                                 if at != q)[:5])]
    assert sorted(map(tuple, found)) == expected


def test_top_k_counts_repeated_vectors_once(spark):
    rng = np.random.default_rng(9)
    table = spark.createDataFrame([(at, rng.integers(-50, 50, 8).tolist()) for at in range(60)],
                                  "vec_id long, impacts array<long>")
    once = top_k.top_k(table, table.where("vec_id < 5"), k=20).collect()
    twice = table.union(table).union(table)
    found = top_k.top_k(twice, twice.where("vec_id < 5"), k=20).collect()
    assert len(once) == 100 and sorted(found) == sorted(once)


def test_language_is_right_on_held_out_documents(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    prototypes = language.language_prototypes(table.where(~language.held_out()))
    found = language.identify_languages(table.where(language.held_out()), prototypes).join(
        table, "doc_id").select("lang", "lang_pred").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95


def test_language_profiles_match_a_plain_bundle():
    texts = [_text(at, 3) for at in range(40)] + [None, "", "42", "Ab"]
    vectors = language._letter_vectors().astype(int)
    for text, found in zip(texts, language.document_vectors(texts)):
        total = np.zeros(language.DIMENSIONS)
        padded = f" {(text or '').lower()} "
        codes = [1 + ord(c) % 4095 if c.isalpha() else 0 for c in padded]
        for a, b, c in zip(codes, codes[1:], codes[2:]):
            if b:
                total += np.roll(vectors[a], 2) * np.roll(vectors[b], 1) * vectors[c]
        assert found == pytest.approx(total / max(np.linalg.norm(total), 1e-9), abs=1e-5)


def test_licence_notices_are_named(docs, rows):
    found = licenses.find_licenses(docs, licenses.train_notice_model(docs)).collect()
    assert {r.doc_id for r in found if r.notices} == {
        row[0] for row in rows if "MIT License" in (row[1] or "")}
    assert {n.family for r in found for n in r.notices} == {"MIT"}


def test_empty_tables_give_empty_results(spark, empty, tmp_path):
    file = _tokenizer_file("byte_bpe_50k.json")
    token_store.write_tokens(empty, file, f"{tmp_path}/none", end_id=2)
    for result in (near_dedup.near_duplicates(empty), line_dedup.drop_common_lines(empty),
                   passage_dedup.drop_repeated_passages(empty), mixing.mix_sources(empty),
                   quality.rule_ledger(empty), token_store.read_tokens(spark, f"{tmp_path}/none"),
                   language.identify_languages(empty, language.language_prototypes(empty)),
                   licenses.find_licenses(empty, licenses.train_notice_model(empty))):
        assert result.count() == 0
