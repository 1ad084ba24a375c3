"""Passages that repeat anywhere in a corpus, found from suffixes at chosen positions.

Only suffixes at positions chosen by content count: of every ``WINDOW``
neighbouring runs of ``CORE`` words, the one with the smallest hash. A passage
of ``PASSAGE`` words holds such a position wherever it stands, so two copies
always share one. The passages that one position was chosen for make up its
stretch. Where all suffixes with the same core have the same stretch, all of its
passages are repeated; elsewhere each passage is looked up by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window, functions as F

from marketlens.llm.graph import saved
from marketlens.llm.texts import run_hashes, slices, span_hashes, text_bytes, words

#: Words of a passage that counts as repeated, of the core that two copies share.
PASSAGE, CORE = 50, 35
WINDOW = PASSAGE - CORE + 1


def chosen_positions(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every place among the words of all texts where a passage can start, the position chosen for it, and the hashes of all cores."""
    cores = run_hashes(hashes, CORE)
    if len(cores) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), cores
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.flatnonzero(text[:-PASSAGE + 1] == text[PASSAGE - 1:])
    return starts, sliding_window_view(cores, WINDOW)[starts].argmin(axis=1) + starts, cores


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chosen position its core, its stretch, and where the first and last passage of the stretch start."""
    for batch in slices(batches, "text"):
        found = words(batch["text"])
        starts, chosen, cores = chosen_positions(found.hashes, found.first)
        new = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]][:len(chosen)])
        low, high = starts[new], starts[np.r_[new[1:], len(starts)][:len(new)] - 1]
        text = np.searchsorted(found.first, low, side="right") - 1
        stretch = span_hashes(found.hashes, low, high + PASSAGE)
        yield pa.RecordBatch.from_arrays([pa.array(np.asarray(batch["doc"])[text]), pa.array(low - found.first[text]), pa.array(high - found.first[text]),
                                          pa.array(cores[chosen[new]].view(np.int64)), pa.array(stretch.view(np.int64))], ["doc", "low", "high", "core", "stretch"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash and place of each passage in the stretches given with a text."""
    for batch in slices(batches, "text"):
        found = words(batch["text"])
        rows = batch["stretches"].flatten()
        text = np.repeat(np.arange(len(batch)), np.diff(np.asarray(batch["stretches"].offsets)))
        low, high = (np.asarray(rows.field(i)) for i in range(2))
        n = high - low + 1
        text, start = np.repeat(text, n), np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        at = found.first[text] + start
        yield pa.RecordBatch.from_arrays([pa.array(np.asarray(batch["doc"])[text]), pa.array(start), pa.array(span_hashes(found.hashes, at, at + PASSAGE).view(np.int64))], ["doc", "start", "passage"])


def _united(spans: DataFrame) -> DataFrame:
    """Overlapping or touching spans (doc, start, end) of each document as one."""
    order = Window.partitionBy("doc").orderBy("start", "end")
    apart = F.coalesce(F.col("start") > F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    numbered = spans.distinct().withColumn("apart", apart).withColumn("passage", F.sum(F.col("apart").cast("long")).over(order))
    return numbered.groupBy("doc", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("passage")


def _repeats(docs: DataFrame) -> DataFrame:
    """Spans (doc, start, end in words) of repeated passages, with the first document that holds them."""
    chosen = docs.mapInArrow(_stretches, "doc long, low long, high long, core long, stretch long")
    common = chosen.groupBy("core").agg(F.count("*").alias("n"), F.min("doc").alias("first_doc"), (F.min("stretch") == F.max("stretch")).alias("alike"))
    # Stored first, so that the join is a stage of its own, in which Spark splits a core that very many documents share.
    common = saved(common.where("n > 1").drop("n"), "common-cores")
    shared = saved(chosen.drop("stretch").join(common, "core"), "shared-stretches")
    whole = shared.where("alike").select("doc", F.col("low").alias("start"), (F.col("high") + PASSAGE).alias("end"), "first_doc")

    mixed = shared.where("not alike").groupBy("doc").agg(F.collect_list(F.struct("low", "high")).alias("stretches"))
    passages = saved(docs.join(mixed, "doc").mapInArrow(_passages, "doc long, start long, passage long"), "passages")
    again = passages.groupBy("passage").agg(F.count("*").alias("n"), F.min("doc").alias("first_doc")).where("n > 1").drop("n")
    single = passages.join(saved(again, "common-passages"), "passage").select("doc", "start", (F.col("start") + PASSAGE).alias("end"), "first_doc")
    return saved(whole.union(single), "repeats")


def _rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text")).where("text is not null and doc is not null")


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages of ``PASSAGE`` words or more that stand in the corpus more than once.

    Words are runs of anything but ASCII white space, A-Z in lower case.
    Returns one row per maximal stretch of a document covered by repeated
    passages: the id column, ``start_word``, ``end_word`` (exclusive) and
    ``n_words``. Documents without any have no row, nor do null, empty or
    shorter texts; rows with equal ids count as one document. Passages are
    compared by 64-bit hashes, and every repeated one is found.
    """
    found = _united(_repeats(_rows(docs, id_column, text_column)).select("doc", "start", "end"))
    return found.select(F.col("doc").alias(id_column), F.col("start").alias("start_word"), F.col("end").alias("end_word"), (F.col("end") - F.col("start")).alias("n_words"))


def cut_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with every repeated passage kept only in the document of the smallest id that holds it.

    The words of later copies go with the white space after them; all other
    text and all columns stay as they are. Ids must be unique.
    """
    spans = _repeats(_rows(docs, id_column, text_column)).where("doc <> first_doc").select("doc", "start", "end")
    cuts = saved(_united(spans).groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts")), "cuts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = words(batch["text"])
            data, offsets = text_bytes(batch["text"])
            texts = []
            for i, spans in enumerate(batch["cuts"].to_pylist()):
                starts, at, parts = found.starts[found.first[i]:found.first[i + 1]], offsets[i], []
                for span in spans:
                    parts.append(data[at:starts[span["start"]]].tobytes())
                    at = starts[span["end"]] if span["end"] < len(starts) else offsets[i + 1]
                texts.append(b"".join([*parts, data[at:offsets[i + 1]].tobytes()]).decode())
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(texts, pa.string())], ["doc", "text"])

    key = F.col(id_column).cast("long")
    changed = docs.select(key.alias("doc"), F.col(text_column).alias("text")).join(cuts, "doc").mapInArrow(cut, "doc long, text string")
    changed = changed.select(F.col("doc").alias("_cut_id"), F.col("text").alias("_cut_text"))
    text = F.when(F.col("_cut_id").isNull(), F.col(text_column)).otherwise(F.col("_cut_text"))
    return docs.join(changed, key == F.col("_cut_id"), "left").withColumn(text_column, text).select(*docs.columns)
