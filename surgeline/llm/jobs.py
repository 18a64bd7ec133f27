"""The corpus operators over a folder of tables: each takes (spark, tables folder) and returns a DataFrame.

The folder holds ``documents.parquet`` (doc_id, text, source, ...) and, for the jobs that
need them, ``benchmark.parquet`` (item_id, text) and ``embeddings.parquet`` (vec_id, embedding). All jobs use the whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.llm import (
    benchmark_overlap,
    language_id,
    language_model,
    licenses,
    line_duplicates,
    mixing,
    near_duplicates,
    quality,
    secrets,
    token_store,
    whitening,
)
from surgeline.llm.tables import read

#: Id that ends a document in the token files.
END_ID = 1


def tokenizer_path() -> str:
    """The tokenizer of the token files, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document mentions."""
    return licenses.scan_licenses(read(spark, tables_dir, "documents"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents to token files, and list what the files hold for each document."""
    return token_store.tokenize(read(spark, tables_dir, "documents"), tokenizer_path(), END_ID)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and say whether the quality rules keep it."""
    return quality.measured_documents(read(spark, tables_dir, "documents"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    return benchmark_overlap.overlap_report(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, by shingles of four words."""
    return near_duplicates.group_documents(read(spark, tables_dir, "documents"), shingle_words=4)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of every document that repeat an earlier line of the corpus."""
    return line_duplicates.line_report(read(spark, tables_dir, "documents"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a language model of all documents."""
    return language_model.score_documents(read(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is used when the sources are mixed to their target weights."""
    return mixing.mix_plan(read(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document: counts by kind, and their places."""
    return secrets.secret_report(read(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    profiles = language_id.learn_profiles(docs.where(~held_out))
    return language_id.identify(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding; a deviation too large for a whole number is null."""
    whitened = whitening.whiten(read(spark, tables_dir, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
