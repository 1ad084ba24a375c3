"""A corpus from raw documents to token ids, in five stages over the ``documents`` table.

Each stage is a function of (spark, docs, tables_dir). Its result is written as
Parquet and read again as the next stage's ``docs``, so a lost executor costs a
part of one stage at most. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.llm import contamination, encoding, jaccard, language, suffixes
from marketlens.llm.graph import saved
from marketlens.llm.jobs import table, tokenizer_file


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; texts that are null or have no letter go, repeated rows stay.

    Where there are no labels to learn from, nothing can be told and all
    documents with a text stay.
    """
    model = language.fit_languages(docs)
    if not model[0]:
        return docs.where("text is not null")
    return language.identified(docs, model)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group linked by a similarity of 0.8 or more on five words.

    Rows that repeat an id stay or go together; an empty table gives none.
    """
    groups = jaccard.jaccard_components(docs, shingle_words=5, percent=80)
    kept = groups.where("component_id = doc_id").select(F.col("doc_id").alias("kept"))
    return docs.join(kept, docs["doc_id"] == kept["kept"], "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document holds; one that has nothing else goes."""
    cut = suffixes.cut_repeats(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, not even slightly edited; items as short as a word or two also stand in clean texts and don't count."""
    found = contamination.find_items(docs, table(spark, tables_dir, "benchmark"), least_chars=contamination.Q)
    leaks = found.select(F.col("doc_id").alias("leaked"))
    return docs.join(leaks, docs["doc_id"] == leaks["leaked"], "left_anti")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with the columns that say where it comes from."""
    ids = encoding.encode_texts(docs, tokenizer_file("byte_bpe_50k.json").read_text(), carry=["lang", "source"])
    return ids.select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("language_id", keep_identified),
    ("ngram_jaccard_join", keep_one_of_similar),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table in ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
