"""One function for each corpus report, taking ``(spark, data_dir)``.

Each runs its operator over the whole ``documents`` or ``embeddings`` table and returns
one row per document or hit, with digests in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlens.llm import (bpe, language, licenses, line_dedup, merkle, mixing, near_dedup,
                            passage_dedup, quality, token_counts, token_links, token_store, top_k)
from retainlens.session import new_work_dir
from retainlens.sources.tables import read_table


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of every document and whether the quality rules keep it."""
    ledger = quality.rule_ledger(read_table(spark, data_dir, "documents"))
    return ledger.select("doc_id", *quality.MEASURES, "failed_rules",
                         quality.fails("base").alias("base_failed"),
                         (~quality.fails("v1")).alias("kept"))


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that each document loses because ten or more documents share them."""
    cleaned = line_dedup.drop_common_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.size("draws")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to and whether it stays."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id", "kept")


def token_file_index(spark: SparkSession, data_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of each document in token files written and read back."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = new_work_dir(spark, "tokens")
    token_store.write_tokens(read_table(spark, data_dir, "documents"),
                             os.path.join(folder, "byte_bpe_50k.json"), path, end_id=2)
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, data_dir: str,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    file = os.path.join(folder, "word_bpe_49k.json")
    encoded = bpe.encode_documents(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), file)
    return bpe.decode_documents(encoded, file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    prototypes = language.language_prototypes(docs.where(~language.held_out()))
    found = language.identify_languages(docs, prototypes)
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all vectors."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", top_k.quantised("embedding").alias("impacts"))
    return top_k.top_k(vectors, vectors.where("vec_id % 20 = 0"))


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that each document loses because earlier documents have the same passages."""
    cut = passage_dedup.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families that each document's notices name."""
    docs = read_table(spark, data_dir, "documents")
    found = licenses.find_licenses(docs, licenses.train_notice_model(docs))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"),
                        F.array_sort(F.array_distinct("notices.family")).alias("families"),
                        F.coalesce(F.array_max("notices.probability"), F.lit(0.0))
                        .alias("probability"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's leaf and proof in the dataset's Merkle tree, and a check of both.

    The check plays a changed copy: in a seventh of the documents, chosen by doc_id, n_chars
    is one higher. Their leaves no longer lead to the root.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = read_table(spark, data_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    copied = [F.col("n_chars") + 1 if name == "n_chars" else name for name in fields]
    leaves = docs.select("doc_id", "lang", merkle.row_digest(fields).alias("leaf"),
                         F.when(changed, merkle.row_digest(copied)).alias("changed_leaf"))
    manifest = merkle.merkle_manifest(leaves, group="lang", order="doc_id").withColumn(
        "folded_root", merkle.folded(F.coalesce("changed_leaf", "leaf"), "proof"))
    return manifest.select("doc_id", "leaf", "subroot", "root",
                           merkle.proof_digest("proof").alias("proof_sha256"), "folded_root",
                           (F.col("folded_root") == F.col("root")).alias("verified"))


def token_counts_per_document(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                              limit: int = 2048) -> DataFrame:
    """Tokens of every document and whether they exceed a context of ``limit`` tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_counts.count_tokens(docs, os.path.join(folder, "word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def tokenizer_alignment(spark: SparkSession, data_dir: str,
                        tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies cover each document, and how usual their links are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_links.align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"),
                                    os.path.join(folder, "piece_bpe_32k.model")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
