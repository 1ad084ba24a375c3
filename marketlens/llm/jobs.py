"""The operators applied to whole tables: one function of (spark, tables_dir) per result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.llm import alignment, contamination, encoding, jaccard, language, licences, likelihood, quality, suffixes, wrappers
from marketlens.llm.graph import saved


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A tokenizer's file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document: count, digest of the ids, digest of the text decoded from them."""
    definition = tokenizer_file("byte_bpe_50k.json", tokenizers).read_text()
    encoded = encoding.encode_texts(table(spark, tables_dir, "documents"), definition)
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def count_document_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document against a context of 4,096, and the characters that fit into it."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers).read_bytes()
    return encoding.count_tokens(table(spark, tables_dir, "documents"), model, budget=4096)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from labelled documents outside the held-out quarter."""
    documents = table(spark, tables_dir, "documents")
    model = language.fit_languages(documents.where(~language.held_out("doc_id")))
    return language.predict_language(documents, model).select("doc_id", language.held_out("doc_id").alias("held_out"), "lang_pred", "score")


def link_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 or more on three-word shingles."""
    return jaccard.jaccard_components(table(spark, tables_dir, "documents"))


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of 50 words or more in documents that also stand elsewhere in the corpus."""
    return suffixes.repeated_passages(table(spark, tables_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold, word for word or slightly edited."""
    return contamination.find_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return quality.judge_quality(table(spark, tables_dir, "documents"))


def scan_document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licences.scan_licences(table(spark, tables_dir, "documents"))


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return wrappers.extract_main_text(table(spark, tables_dir, "pages"))


def score_document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from those outside the held-out seventh."""
    held_out = language.held_out("doc_id", folds=7)
    scored = likelihood.score_texts(table(spark, tables_dir, "documents"), learn=~held_out)
    return scored.select("doc_id", (~F.col("learned_from")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def align_document_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how well the corpus supports each link."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers).read_bytes()
    aligned = alignment.align_texts(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers).read_text(), model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    stored = saved(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links", "times"), "aligned")
    supported = alignment.link_support(stored, alignment.vocabulary_size(model))
    return supported.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
