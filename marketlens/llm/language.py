"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marketlens.llm.texts import mix, slices, text_bytes

ORDERS = (1, 2, 3)
UNDETERMINED = "und"


@lru_cache(1)
def _alphabet() -> tuple[np.ndarray, np.ndarray]:
    """For each code point below 0x40000, where letters end: what it counts as (0 between words), and whether it is a letter."""
    form, letter = np.zeros(0x40000, np.uint32), np.zeros(0x40000, bool)
    for i in range(len(form)):
        kind = unicodedata.category(chr(i))[0]
        letter[i] = kind == "L"
        if kind in "LM":
            form[i] = ord(low) if len(low := chr(i).lower()) == 1 else i
    return form, letter


def grams(texts: pa.Array, buckets: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The hashed n-grams that start at each character (one array per order, -1 where a text ends first),
    the n + 1 character offsets of the texts, and the number of letters of each text."""
    data, offsets = text_bytes(texts)
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    starts = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][offsets]
    form, letter = _alphabet()
    low = points < len(form)
    known = np.where(low, points, 0)
    letters = np.r_[0, np.cumsum(letter[known])][starts]
    points = form[known].astype(np.uint64)
    out, code = [], np.zeros(len(points), np.uint64)
    for n in range(1, max(ORDERS) + 1):
        code[:len(points) - n + 1] = code[:len(points) - n + 1] * np.uint64(0x110000) + points[n - 1:]
        if n in ORDERS:
            found = (mix(code + np.uint64(n)) % np.uint64(buckets)).astype(np.int64)
            for back in range(1, n):  # these would reach into the next text
                at = starts[1:] - back
                found[at[at >= starts[:-1]]] = -1
            out.append(found)
    return out, starts, np.diff(letters)


def fit_languages(docs: DataFrame, lang_column: str = "lang", text_column: str = "text", id_column: str = "doc_id",
                  texts_per_language: int = 5000, buckets: int = 1 << 16) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probability matrix (buckets x languages) from labelled texts.

    At most about ``texts_per_language`` texts of each language are learned
    from, chosen by a hash of their id; that bounds the work at any corpus
    size. Rows without a label or a text teach nothing. Without labels the
    lists are empty.
    """
    labelled = docs.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(id_column).cast("string").alias("id"), F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros((buckets, 0), np.float32)
    languages = sorted(sizes)
    share = F.element_at(F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, texts_per_language / sizes[k])))), F.col("lang"))
    sample = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), buckets), np.int64)
        for batch in slices(batches, "text"):
            found, starts, _ = grams(batch["text"], buckets)
            lang = np.repeat(np.searchsorted(languages, batch["lang"].to_pylist()), np.diff(starts))
            for codes in found:
                inside = codes >= 0
                totals += np.bincount(lang[inside] * buckets + codes[inside], minlength=totals.size).reshape(totals.shape)
        at, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(bucket), pa.array(totals[at, bucket])], ["lang", "bucket", "n"])

    counts = sample.select("lang", "text").mapInArrow(count, "lang long, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    totals = np.full((buckets, len(languages)), 0.5)
    np.add.at(totals, (counts["bucket"].to_numpy(), counts["lang"].to_numpy()), counts["n"].to_numpy())
    return languages, np.log(totals / totals.sum(axis=0)).astype(np.float32)


def _told(texts: pa.Array, languages: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language and probability of each text, by the log-probability ``table`` of a model."""
    table = np.vstack([table, np.zeros((1, table.shape[1]), np.float32)])  # -1 adds nothing
    found, starts, letters = grams(texts, len(table) - 1)
    some = np.flatnonzero((letters > 0) & bool(languages))
    lang, score = np.full(len(letters), UNDETERMINED, object), np.zeros(len(letters))
    if len(some):
        full = np.flatnonzero(np.diff(starts) > 0)
        sums = np.zeros((len(letters), len(languages)))
        for k in range(len(languages)):
            column = table[:, k]
            sums[full, k] = np.add.reduceat(sum(column[codes] for codes in found), starts[full], dtype=np.float64)
        sums = sums[some] / len(ORDERS)
        odds = np.exp(sums - sums.max(axis=1, keepdims=True))
        lang[some] = np.array(languages, object)[odds.argmax(axis=1)]
        score[some] = 1 / odds.sum(axis=1)
    return lang, score


def identified(docs: DataFrame, model: tuple[list[str], np.ndarray], text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text has a language that can be told.

    Texts that are null or have no letter go, and every text under a model
    without languages. Repeated rows stay. Rows are judged where they are read,
    so no text is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            lang, _ = _told(batch[text_column], *shared.value)
            yield batch.filter(pa.array(lang != UNDETERMINED, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def predict_language(docs: DataFrame, model: tuple[list[str], np.ndarray], id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """The most probable language of every whole text and its probability.

    Returns one row per row of ``docs``: the id column, ``lang_pred`` and
    ``score`` (0 to 1; the n-gram orders overlap, so their evidence is
    averaged). Texts that are null or have no letter are ``und`` with score 0,
    as is every text under a model without languages. Only the text is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            lang, score = _told(batch["text"], *shared.value)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(lang, pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)


def held_out(id_column: Column | str, folds: int = 4, fold: int = 2) -> Column:
    """Whether a row belongs to the fold that no model learns from, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(id_column).cast("string") if isinstance(id_column, str) else id_column), F.lit(folds)) == fold
