"""Whole texts to BPE token ids and back, and exact token counts with budgets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from marketlens.llm.bpe import ByteLevelBpe, PieceCounter
from marketlens.llm.texts import slices, worker_tool


def _whole(value: Column | str) -> Column:
    return F.coalesce(F.col(value) if isinstance(value, str) else value, F.lit(""))


def encode_texts(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text",
                 carry: Sequence[str] = ()) -> DataFrame:
    """Encode every text with a byte-level BPE tokenizer and decode the ids again.

    Returns one row per row of ``docs``: the id column, ``n_tokens``,
    ``token_ids`` (binary: little-endian unsigned 32-bit integers) and
    ``decoded``, and the columns named in ``carry``. Strings of special tokens
    inside a text become their ids.
    ``tokenizer_json`` is the text of the tokenizer's JSON file. A null or
    empty text has no tokens; repeated rows stay; other columns are left out.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_tool(ByteLevelBpe, definition.value)
        for batch in slices(batches, "text", tool=bpe):
            ids = [bpe.encode(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                 pa.array([bpe.decode(x) for x in ids], pa.string())], [*batch.schema.names[1:], "n_tokens", "token_ids", "decoded"])

    rows = docs.select(_whole(text_column).alias("text"), *(F.col(c).alias(f"c{i}") for i, c in enumerate([id_column, *carry])))
    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[1:]]
    encoded = rows.mapInArrow(encode, ", ".join([*kinds, "n_tokens long, token_ids binary, decoded string"]))
    return encoded.withColumnsRenamed({f"c{i}": c for i, c in enumerate([id_column, *carry])})


def count_tokens(docs: DataFrame, piece_model: bytes, budget: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Exact token counts under a SentencePiece BPE model, and where a token budget cuts each text.

    Returns one row per row of ``docs``: the id column, ``n_bytes`` (UTF-8),
    ``n_tokens`` of the whole text, ``over_limit`` (more than ``budget``
    tokens) and ``chars_within``, the length in characters of the longest
    prefix that has at most ``budget`` tokens. ``piece_model`` is the content
    of the model file. A null or empty text counts 0; repeated rows stay.
    """
    model = docs.sparkSession.sparkContext.broadcast(piece_model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_tool(PieceCounter, model.value)
        for batch in slices(batches, "text", tool=counter):
            found = [counter.count(text, budget) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pc.cast(pc.binary_length(batch["text"]), pa.int64()),
                 *(pa.array([x[i] for x in found], pa.int64()) for i in (0, 1))], ["id", "n_bytes", "n_tokens", "chars_within"])

    rows = docs.select(F.col(id_column).alias("id"), _whole(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long, chars_within long")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > budget).alias("over_limit"), "chars_within")
