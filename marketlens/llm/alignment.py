"""Tokens of two tokenizers aligned by the bytes that they cover.

The tokens of a text stand for bytes that spell it, so adding up their lengths
tells at which byte each token ends. The spans that the libraries report are
coarser: tokens that share a character of several bytes have the same span or none.

A single space between two words starts a new token in either tokenizer, so a
text is aligned chunk by chunk, and a chunk seen before is remembered.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketlens.llm.bpe import SINGLE_SPACE, WIDE_SPACE, byte_characters
from marketlens.llm.graph import saved
from marketlens.llm.tallies import Lookup, most_frequent, tallied
from marketlens.llm.texts import SLICE_BYTES, slices, worker_tool

#: Chunks, and links within them, remembered per Python worker; a full memory is emptied and refilled.
CHUNKS, LINKS = 300_000, 3_000_000


class Aligner:
    """Aligns a byte-level BPE tokenizer (A) with a SentencePiece model (B) that puts a space before the text."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already keeps every core busy
        self.a = Tokenizer.from_str(tokenizer_json)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        byte_of = {c: i for i, c in enumerate(byte_characters())}
        tokens = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode() for t in tokens]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in of], np.int64) for of in (self.a_bytes, self.b_bytes))
        ids = np.array([str(i) for i in range(max(len(tokens), len(pieces)))], object)
        self.inside, self.a_last, self.b_last = ids + ",", ids + "|", ids + ";"  # as they stand in the text of a group
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.links: list[bytes] = []
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of A and B, groups, 1 if the bytes differ
        self.n_links = 0

    def learn(self, chunks: list[str]) -> None:
        """Align chunks that were not seen before, all at once."""
        raw = [b" " + c.encode() for c in chunks]
        first = np.r_[0, np.cumsum([len(text) for text in raw])]  # where each chunk begins when they stand in a row
        a_ids = [x.ids for x in self.a.encode_batch_fast([" " + c for c in chunks], add_special_tokens=False)]
        b_ids = self.b.encode(chunks, num_threads=1)
        spelled = self._spelled(a_ids, self.a_bytes, raw) & self._spelled(b_ids, self.b_bytes, raw)
        a, n_a, a_ends = self._tokens(a_ids, self.a_sizes, spelled, first)
        b, n_b, b_ends = self._tokens(b_ids, self.b_sizes, spelled, first)

        both = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(both, a_ends), np.searchsorted(both, b_ends)
        places = np.empty(len(a) + len(b), object)  # ids of A, then ids of B, group by group
        a_last, b_last = both[a_group] == a_ends if len(a) else a, both[b_group] == b_ends if len(b) else b
        places[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = np.where(a_last, self.a_last[a], self.inside[a])
        places[np.arange(len(b)) + np.searchsorted(a_group, b_group, side="right")] = np.where(b_last, self.b_last[b], self.inside[b])
        parts, at = places.tolist(), np.r_[0, np.cumsum(n_a + n_b)].tolist()

        low = np.searchsorted(b_ends, np.r_[0, a_ends[:-1]], side="right")  # the first and last token of B on each of A
        n = np.searchsorted(b_ends, a_ends) - low + 1
        over = np.repeat(low - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum()) if len(a) else a
        links = (np.repeat(a, n) * len(self.b_bytes) + b[over]).tobytes()
        link_at = (8 * np.r_[0, np.cumsum(n)][np.r_[0, np.cumsum(n_a)]]).tolist()

        done = len(self.groups)
        self.known.update(zip(chunks, range(done, done + len(chunks))))
        self.groups += ["".join(parts[i:j])[:-1] for i, j in zip(at, at[1:])]
        self.links += [links[i:j] for i, j in zip(link_at, link_at[1:])]
        n_groups = np.diff(np.searchsorted(both, first, side="right"))
        self.sizes = np.vstack([self.sizes, np.stack([n_a, n_b, n_groups, ~spelled], axis=1)])
        self.n_links += len(links) // 8

    @staticmethod
    def _spelled(ids: list[list[int]], of: list[bytes], raw: list[bytes]) -> np.ndarray:
        """Whether the bytes of each chunk's tokens are those of the chunk."""
        return np.array([b"".join([of[i] for i in x]) == text for x, text in zip(ids, raw)], bool)

    @staticmethod
    def _tokens(ids: list[list[int]], sizes: np.ndarray, spelled: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of the chunks that are spelled by them, their number in each chunk and the byte where each token ends."""
        n = np.array([len(x) for x in ids])
        flat = np.fromiter(chain.from_iterable(ids), np.int64, n.sum())
        before = np.r_[0, np.cumsum(sizes[flat])]
        ends = before[1:] + np.repeat(first[:-1] - before[np.r_[0, np.cumsum(n)[:-1]]], n)
        kept = np.repeat(spelled, n)
        return flat[kept], n * spelled, ends[kept]

    def align(self, texts: list[str]) -> Iterator[tuple[np.ndarray, str, bytes]]:
        """For each text its tokens of A, of B and groups, the groups as text, and its links."""
        parts = [(SINGLE_SPACE.split(t) if WIDE_SPACE.search(t) else t.split(" ")) if t else [] for t in texts]
        if len(self.known) > CHUNKS or self.n_links > LINKS:
            self.forget()
        new = set().union(*parts).difference(self.known)
        if new:
            self.learn(list(new))
        for chunks in parts:
            at = list(map(self.known.__getitem__, chunks))
            sizes = self.sizes[at].sum(axis=0)
            if sizes[3] or not at:
                yield np.zeros(3, np.int64), "", b""
            else:
                yield sizes[:3], ";".join(map(self.groups.__getitem__, at)), b"".join(map(self.links.__getitem__, at))


def vocabulary_size(piece_model: bytes) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()


def align_texts(docs: DataFrame, tokenizer_json: str, piece_model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align the tokens that a byte-level BPE tokenizer (A) and a SentencePiece model (B) make of every whole text.

    Returns one row per row of ``docs``: the id column, ``n_a`` and ``n_b``
    (tokens), ``n_groups`` (the smallest stretches that end with a token in
    both), ``n_links`` (pairs of tokens whose bytes overlap), ``groups`` (token
    ids as ``a1,a2|b1;a3|b2``), and the distinct ``links`` (id in A times
    the size of B's vocabulary plus id in B) with their ``times``. A text that
    is null, empty or not spelled by its tokens has none. Repeated rows stay,
    other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_tool(Aligner, *shared.value)
        for batch in slices(batches, "text", limit=4 * SLICE_BYTES, tool=aligner):
            sizes, groups, links = zip(*aligner.align(batch["text"].to_pylist()))
            n_links = np.array([len(x) // 8 for x in links])
            text, link = np.repeat(np.arange(len(batch)), n_links), np.frombuffer(b"".join(links), np.int64)
            order = np.lexsort((link, text))
            text, link = text[order], link[order]
            new = np.flatnonzero(np.r_[True, (link[1:] != link[:-1]) | (text[1:] != text[:-1])]) if len(link) else order
            lists = pa.array(np.searchsorted(text[new], np.arange(len(batch) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *map(pa.array, np.array(sizes).T), pa.array(n_links), pa.array(groups, pa.string()),
                 pa.ListArray.from_arrays(lists, pa.array(link[new])), pa.ListArray.from_arrays(lists, pa.array(np.diff(np.r_[new, len(link)])))],
                ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"])

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    aligned = rows.mapInArrow(align, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<long>")
    return aligned.withColumnRenamed("id", id_column)


def link_support(aligned: DataFrame, b_size: int, at_hand: int = 1 << 18) -> DataFrame:
    """How well the corpus supports the links of each text.

    ``aligned`` has the columns ``links`` and ``times``; it is read more than
    once, so give a stored table. A link's count is the number of rows that
    hold it. Adds ``count_sum`` (counts of all links) and ``n_best`` (links
    whose count is the highest of their token in A, ties included) to the
    other columns. ``b_size`` is the size of B's vocabulary. The ``at_hand``
    most frequent links are looked up in the tasks, all others by a join.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in tallied(b["links"].flatten().to_numpy() for b in batches):
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

    counts = aligned.select("links").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    counts = saved(counts.withColumn("token", F.floor(F.col("key") / b_size)), "links")
    highest = counts.groupBy("token").agg(F.max("n").alias("most"))
    counts = counts.join(highest, "token").select("key", "n", (F.col("n") == F.col("most")).alias("best"))
    top = most_frequent(counts, at_hand)
    shared = aligned.sparkSession.sparkContext.broadcast(Lookup(top["key"], n=top["n"], best=top["best"]))
    kept = [f for f in aligned.schema.fields if f.name not in ("links", "times")]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            keys, times = batch["links"].flatten().to_numpy(), batch["times"].flatten().to_numpy()
            text = np.repeat(np.arange(len(batch)), batch["links"].value_lengths().to_numpy())
            at, there = table.find(keys)
            n, best = (np.where(there, table.values[v][at], 0) if len(table.keys) else np.zeros(len(keys)) for v in ("n", "best"))
            sums = [np.bincount(text, times * v, len(batch)).astype(np.int64) for v in (n, best)]
            lists = pa.array(np.searchsorted(text[~there], np.arange(len(batch) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(batch[f.name] for f in kept), *map(pa.array, sums), *(pa.ListArray.from_arrays(lists, pa.array(v[~there])) for v in (keys, times))],
                [*(f.name for f in kept), "count_sum", "n_best", "links", "times"])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
    summed = saved(aligned.mapInArrow(add_up, ", ".join([*kinds, "count_sum long, n_best long, links array<long>, times array<long>"]))
                   .withColumn("_row", F.monotonically_increasing_id()), "supported")
    rest = summed.select("_row", F.explode(F.arrays_zip("links", "times")).alias("l")).select("_row", F.col("l.links").alias("key"), F.col("l.times").alias("times"))
    more = rest.join(counts, "key").groupBy("_row").agg(
        F.sum(F.col("times") * F.col("n")).alias("_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"))
    return summed.join(more, "_row", "left").select(
        *(f.name for f in kept), (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"))
