"""Prepares a text corpus for training: filter, deduplicate, mix and tokenize.

``run`` applies the stages in order. Each stage's result is written as Parquet to the
shared work folder and reread as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlens.llm import bpe, line_dedup, mixing, near_dedup, quality
from retainlens.llm.tables import stored
from retainlens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality.rule_ledger(docs).where(~quality.fails("v1")).select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that ten or more documents share."""
    return line_dedup.drop_common_lines(docs).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates.

    The least doc_id stays, one without an id only if no other has one. Rows that repeat
    both doc_id and text count as one document, of which any row stays.
    """
    keyed = docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id",
                                             F.xxhash64("text").alias("text_key")))
    groups = near_dedup.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id").alias("_key")).distinct()
    return keyed.dropDuplicates(["_key"]).join(
        dropped.hint("shuffle_hash"), "_key", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws documents until each source has its share; some come twice, others not at all."""
    return mixing.mixture(mixing.mix_sources(docs)).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, checked by their decoded text's length."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode_documents(docs.select("doc_id", "source", "text"), file)
    return bpe.decode_documents(encoded, file).select(
        "doc_id", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        F.length("text").alias("n_decoded_chars"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("near dedup", keep_one_of_near_duplicates),
    ("source mix", mix_to_weights),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokenized corpus of the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
