"""Likelihood of texts under a hidden Markov language model learned from the corpus.

The model reads a text as a sequence of symbols. A frequent word is a symbol of
its own; all others share the symbol of their ending and are told apart by
their count within it. So the chain stays small at any size of the vocabulary,
while every word has its own probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marketlens.llm.graph import saved
from marketlens.llm.hidden_markov import Chain, expected_counts, log_likelihoods, stretches
from marketlens.llm.tallies import Lookup, most_frequent, tallied
from marketlens.llm.texts import LOWER, SLICE_BYTES, mix, slices, text_bytes, words

#: Word endings told apart; the lowest bits of a word's key name its ending.
ENDINGS = 1024
#: The key of the token that ends every text.
END = np.int64(-ENDINGS)
#: Symbols of a training stretch, and training stretches handled at once.
STRETCH, TOGETHER = 256, 1000


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key of every word (A-Z in lower case), and for each text its first word."""
    found = words(texts)
    data, _ = text_bytes(texts)
    ending = np.zeros(len(found.starts), np.uint64)
    for back in (1, 2, 3):
        at = found.ends - back
        ending = ending * np.uint64(256) + np.where(at >= found.starts, LOWER[data[np.maximum(at, 0)]], 0).astype(np.uint64) if len(at) else ending
    low = np.uint64(ENDINGS - 1)
    return ((found.hashes & ~low) | (mix(ending) & low)).view(np.int64), found.first


@dataclass
class Vocabulary:
    """What tasks know of the corpus: counts of its most frequent words, and sums for each ending."""

    words: Lookup  # n, and the symbol of words that have their own
    own: int
    tokens: int
    distinct: int
    ending_size: np.ndarray  # tokens and distinct words that share an ending's symbol, and one for new words
    share: np.ndarray  # of each symbol


def count_words(texts: DataFrame) -> DataFrame:
    """``key`` and ``n`` of every distinct word, and of the token that ends each text, in a frame with the column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (np.r_[word_keys(b["text"])[0], np.full(len(b), END)] for b in slices(batches, "text", limit=4 * SLICE_BYTES))
        for keys, n in tallied(parts):
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

    return texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame, own_words: int, at_hand: int) -> Vocabulary:
    """The bounded part of the word counts: ``at_hand`` words at most, of which ``own_words`` have their own symbol."""
    ending = F.col("key").bitwiseAND(F.lit(ENDINGS - 1)).alias("ending")
    sums = counts.where(F.col("key") != int(END)).groupBy(ending).agg(F.sum("n").alias("n"), F.count("n").alias("v")).toArrow()
    size = np.zeros((2, ENDINGS), np.int64)
    size[:, sums["ending"].to_numpy()] = sums["n"].to_numpy(), sums["v"].to_numpy()
    ends = counts.where(F.col("key") == int(END)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    top = most_frequent(counts.where(F.col("key") != int(END)), at_hand)
    key, n = top["key"], top["n"]
    own = min(own_words, len(key))
    symbol = np.where(np.arange(len(key)) < own, np.arange(1, len(key) + 1), own + 1 + (key & (ENDINGS - 1)))
    tokens, distinct = int(size[0].sum()) + ends, int(size[1].sum()) + bool(ends)
    np.subtract.at(size, (0, key[:own] & (ENDINGS - 1)), n[:own])
    np.subtract.at(size, (1, key[:own] & (ENDINGS - 1)), 1)
    share = np.r_[ends, n[:own], size[0]] + 1.0
    return Vocabulary(Lookup(np.r_[END, key], n=np.r_[ends, n], symbol=np.r_[0, symbol]), own, tokens, distinct, size.sum(axis=0) + 1, share / share.sum())


def as_symbols(texts: DataFrame, known: Vocabulary) -> DataFrame:
    """Each text as ``symbols`` (16 bits each), with what its words add to both scores.

    ``word_logs`` and ``symbol_logs`` sum log10(count + 1) of the words at
    hand, the latter of those without a symbol of their own, less the size of
    their endings. ``rare`` and ``times`` are the words that must be looked up
    by a join. All other columns stay.
    """
    shared = texts.sparkSession.sparkContext.broadcast(known)
    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in texts.schema.fields if f.name != "text"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in slices(batches, "text", limit=4 * SLICE_BYTES):
            found, first = word_keys(batch["text"])
            ends = first[1:] + np.arange(len(batch))  # the last place of each text, once every text has its end
            keys = np.full(len(found) + len(batch), END)
            inside = np.ones(len(keys), bool)
            inside[ends] = False
            keys[inside] = found
            text = np.repeat(np.arange(len(batch)), np.diff(first) + 1)
            at, there = table.words.find(keys)
            symbol = np.where(there, table.words.values["symbol"][at], table.own + 1 + (keys & (ENDINGS - 1)))
            symbol[ends] = 0
            n = np.where(there, table.words.values["n"][at], 0)
            log, shares = np.log10(n + 1.0), symbol > table.own
            size = np.log10(table.ending_size[np.where(shares, symbol - table.own - 1, 0)])
            rare = np.flatnonzero(~there)
            rare = rare[np.lexsort((keys[rare], text[rare]))]
            new = np.flatnonzero(np.r_[True, (np.diff(keys[rare]) != 0) | (np.diff(text[rare]) != 0)]) if len(rare) else rare
            lists = pa.array(np.searchsorted(text[rare[new]], np.arange(len(batch) + 1)), pa.int32())
            places = pa.array(np.r_[0, ends + 1] * 2, pa.int32())
            columns = {
                "n_tokens": np.diff(first) + 1,
                "n_known": np.bincount(text, n > 0, len(batch)).astype(np.int64),
                "word_logs": np.bincount(text, log, len(batch)),
                "symbol_logs": np.bincount(text, np.where(shares, log - size, 0), len(batch)),
                "symbols": pa.BinaryArray.from_buffers(pa.binary(), len(batch), [None, places.buffers()[1], pa.py_buffer(symbol.astype("<u2"))]),
                "rare": pa.ListArray.from_arrays(lists, pa.array(keys[rare[new]])),
                "times": pa.ListArray.from_arrays(lists, pa.array(np.diff(np.r_[new, len(rare)]), pa.int64())),
            }
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *map(pa.array, columns.values())], [*kept, *columns])

    return texts.mapInArrow(encode, ", ".join([
        *kinds, "n_tokens long, n_known long, word_logs double, symbol_logs double, symbols binary, rare array<long>, times array<long>"]))


def _sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = column.buffers()[2], np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1] // 2
    return np.frombuffer(data, "<u2", offsets[-1]).astype(np.int64), offsets.astype(np.int64)


def improved(chain: Chain, sequences: DataFrame, share: np.ndarray) -> Chain:
    """One round of Baum-Welch: expected counts of every task, added up over all of them."""
    shared, k = sequences.sparkSession.sparkContext.broadcast(chain), len(chain.start)
    names = [f"s{i}" for i in range(k)]

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = shared.value
        total = np.zeros((1 + k + chain.emit.shape[1], k))  # rows: start, steps from each state, symbols
        for batch in slices(batches, "symbols", limit=4 * SLICE_BYTES):
            symbols, first = _sequences(batch["symbols"])
            _, _, starts, lengths = stretches(first, STRETCH)
            for i in range(0, len(starts), TOGETHER):
                start, step, emit = expected_counts(chain, symbols, starts[i:i + TOGETHER], lengths[i:i + TOGETHER])
                total += np.vstack([start, step, emit.T])
        some = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some), *map(pa.array, total[some].T)], ["row", *names])

    kinds = ", ".join(["row long", *(f"{name} double" for name in names)])
    sums = sequences.select("symbols").mapInArrow(expect, kinds).groupBy("row").agg(*(F.sum(name).alias(name) for name in names)).toArrow()
    shared.unpersist()
    total = np.zeros((1 + k + len(share), k))
    total[sums["row"].to_numpy()] = np.stack([sums[name].to_numpy() for name in names], axis=1)
    return Chain.fitted(total[0], total[1:k + 1], total[k + 1:].T, share)


def score_texts(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text", states: int = 8, own_words: int = 8192,
                at_hand: int = 1 << 17, rounds: int = 2, first_rounds: int = 10) -> DataFrame:
    """The log10 probability of every whole text, learned from the texts where ``learn`` holds.

    Returns one row per row of ``docs``: the id column, ``learned_from``,
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (words by themselves, add-one counts) and
    ``score`` (the hidden Markov model). Word counts and every round of
    training, ``first_rounds`` and then ``rounds`` more, cover all texts to
    learn from. A null or empty text is its end only; where ``learn`` is null, a text is not learned from. With nothing to
    learn from, all words are equally new. Repeated rows stay, other columns
    are left out.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(learn, F.lit(False)).alias("learned_from"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    counts = saved(count_words(texts.where("learned_from")), "words")
    known = vocabulary(counts, own_words, at_hand)
    encoded = saved(as_symbols(texts, known), "symbols")

    rng = np.random.default_rng(0)
    noisy = known.share * np.exp(rng.normal(0, 1, (states, len(known.share))))
    chain = Chain(np.full(states, 1 / states), (np.eye(states) + 1 / states) / 2, noisy / noisy.sum(axis=1, keepdims=True))
    training = encoded.where("learned_from")
    for _ in range(first_rounds + rounds):
        chain = improved(chain, training, known.share)

    shared = docs.sparkSession.sparkContext.broadcast(chain)
    sent = ["row", "id", "learned_from", "n_tokens", "n_known", "word_logs", "symbol_logs"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "symbols", limit=4 * SLICE_BYTES):
            logs = log_likelihoods(shared.value, *_sequences(batch["symbols"])) / np.log(10)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in sent), pa.array(logs)], [*sent, "chain_log"])

    rows = encoded.select(*sent, "symbols")
    kinds = ", ".join([*(f"{c} {rows.schema[c].dataType.simpleString()}" for c in sent), "chain_log double"])
    scored = rows.mapInArrow(score, kinds)
    rare = encoded.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", F.col("w.rare").alias("key"), F.col("w.times").alias("times"))
    found = rare.join(counts, "key").groupBy("row").agg(
        F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs"))
    more_logs = F.coalesce("more_logs", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        F.col("id").alias(id_column), "learned_from", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("word_logs") + more_logs - F.col("n_tokens") * float(np.log10(known.tokens + known.distinct + 1))).alias("base_score"),
        (F.col("chain_log") + F.col("symbol_logs") + more_logs).alias("score"))
