"""Benchmark items found in documents although edited, by the q-gram lemma.

An item of m characters that a text holds with at most k edits shares at least
m + 1 - q - k * q of its q-grams with it, all on neighbouring diagonals (text
place minus item place). So shared q-grams are counted in overlapping bands of
diagonals, and only bands that reach this bound are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketlens.llm.tallies import tallied
from marketlens.llm.texts import mix, slices, text_bytes

#: Characters of a q-gram, and the edits allowed as a share of an item's length.
Q, EDIT_SHARE = 10, 0.06
#: Characters of benchmark text that one pass over the documents searches for.
BLOCK_CHARS = 20_000_000
#: Pairs of equal q-grams that are counted at once.
PAIRS = 2_000_000


def characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, A-Z in lower case and white space as blanks, and the n + 1 offsets of the texts."""
    data, offsets = text_bytes(texts)
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).copy()
    points[(points >= 65) & (points <= 90)] += 32
    points[(points >= 9) & (points <= 13)] = 32
    return points, np.r_[0, np.cumsum((data & 0xC0) != 0x80)][offsets]


def qgrams(points: np.ndarray, offsets: np.ndarray, q: int = Q) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of all q-grams that lie within one text."""
    if len(points) < q:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    values, code = points.astype(np.uint64), np.zeros(len(points) - q + 1, np.uint64)
    for i in range(q):
        code = code * np.uint64(0x9E3779B97F4A7C15) + values[i:len(code) + i]
    inside = np.ones(len(points), bool)
    for back in range(1, q):
        at = offsets[1:] - back
        inside[at[at >= 0]] = False
    at = np.flatnonzero(inside[:len(code)])
    return at, mix(code[at])


def in_word(points: np.ndarray) -> np.ndarray:
    """Whether each code point is a digit or a Latin letter, which blanks set apart from other words."""
    return ((points >= 48) & (points <= 57)) | ((points >= 97) & (points <= 122)) | ((points >= 0xC0) & (points < 0x250))


class Items:
    """A searchable block of benchmark items: their characters, edit budgets and sorted q-grams."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        self.ids = ids
        self.points, self.offsets = characters(texts)
        self.sizes = np.diff(self.offsets)
        self.edits = np.minimum((EDIT_SHARE * self.sizes).astype(np.int64), np.maximum(self.sizes - Q, 0) // Q)
        at, grams = qgrams(self.points, self.offsets)
        order = np.argsort(grams, kind="stable")
        self.grams, at = grams[order], at[order]
        self.item = np.searchsorted(self.offsets, at, side="right") - 1
        self.place = at - self.offsets[self.item]
        self.mask = np.zeros(1 << max(16, 4 + int(len(grams)).bit_length()), bool)
        self.mask[self._slot(grams)] = True

    def short(self, points: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text, item and the place behind it wherever an item under ``Q`` characters stands, not as a part of longer words."""
        word = np.r_[False, in_word(points), False]
        for size in np.unique(self.sizes[(self.sizes > 0) & (self.sizes < Q)]).tolist():
            some = np.flatnonzero(self.sizes == size)
            own, known = qgrams(self.points, self.offsets, size)
            known = known[np.searchsorted(own, self.offsets[some])]
            order = np.argsort(known, kind="stable")
            known, some = known[order], some[order]
            at, grams = qgrams(points, offsets, size)
            low, high = np.searchsorted(known, grams), np.searchsorted(known, grams, side="right")
            hit = high > low
            at, low, high = at[hit], low[hit], high[hit]
            text = np.searchsorted(offsets, at, side="right") - 1
            joined = (word[at] & word[at + 1] & (at > offsets[text])) | (word[at + size] & word[at + size + 1] & (at + size < offsets[text + 1]))
            for place, t, a, b in zip(*(x[~joined].tolist() for x in (at - offsets[text], text, low, high))):
                for item in some[a:b].tolist():
                    yield t, item, place + size

    def _slot(self, grams: np.ndarray) -> np.ndarray:
        return (grams & np.uint64(len(self.mask) - 1)).astype(np.int64)

    def bands(self, points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rows (text, item, band) with as many shared q-grams as the edit budget asks for."""
        at, grams = qgrams(points, offsets)
        some = self.mask[self._slot(grams)]
        at, grams = at[some], grams[some]
        low = np.searchsorted(self.grams, grams)
        n = np.searchsorted(self.grams, grams, side="right") - low
        ends, longest = np.cumsum(n), int(np.diff(offsets).max(initial=0) + self.sizes.max(initial=0)) + 2

        def portions() -> Iterator[np.ndarray]:
            """Codes of (text, item, band) for all pairs of equal q-grams, some of the text's at a time."""
            start = 0
            while start < len(at):
                stop = max(start + 1, int(np.searchsorted(ends, ends[start] - n[start] + PAIRS, side="right")))
                few = n[start:stop]
                index = np.repeat(low[start:stop] - np.r_[0, np.cumsum(few)[:-1]], few) + np.arange(few.sum())
                place = np.repeat(at[start:stop], few)
                text, item = np.searchsorted(offsets, place, side="right") - 1, self.item[index]
                band = (place - offsets[text] - self.place[index] + self.sizes[item]) // (self.edits[item] + 1)
                code = (text * len(self.sizes) + item) * longest + band + 1  # the band before may be -1
                yield np.r_[code, code - 1]
                start = stop

        totals = list(tallied(portions(), held=1 << 62))
        code, counts = totals[0] if totals else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        pair, band = np.divmod(code, longest)
        text, item = np.divmod(pair, len(self.sizes))
        enough = counts >= self.sizes[item] + 1 - Q - self.edits[item] * Q
        return np.stack([text, item, band - 1], axis=1)[enough]

    def aligned(self, text: np.ndarray, item: int, band: int) -> tuple[int, int] | None:
        """The fewest edits between the item and any part of the text within the band, and where that part ends."""
        sought, width = self.points[self.offsets[item]:self.offsets[item + 1]], int(self.edits[item]) + 1
        low = band * width - len(sought)
        around = np.zeros(len(sought) + 2 * width, np.uint32)  # the text from diagonal ``low`` on; 0 beyond its ends
        a, b = max(0, low), min(len(text), low + len(around))
        around[a - low:b - low] = text[a:b]
        steps = np.arange(2 * width)
        cost = np.zeros(2 * width, np.int64)
        for i, point in enumerate(sought):
            changed = cost + (around[i:i + 2 * width] != point)
            changed[:-1] = np.minimum(changed[:-1], cost[1:] + 1)
            cost = np.minimum.accumulate(changed - steps) + steps
        best = int(cost.argmin())
        return (int(cost[best]), low + best + len(sought)) if cost[best] <= self.edits[item] else None


def find_items(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text: str = "text", least_chars: int = 1) -> DataFrame:
    """Benchmark items that stand in documents with edits of at most ``EDIT_SHARE`` of their length.

    Upper and lower case A-Z and kinds of white space count as equal. Returns
    one row per document and item found: the id column, ``item_id``, ``edits``
    and ``end_char``, the place behind the item in the text. Null or empty
    texts and items match nothing, nor do items of white space or under
    ``least_chars`` characters. Items under 2 * ``Q`` characters are found
    without edits only, and those under ``Q`` only as whole words; an item
    listed twice is found under each id. The benchmark is searched for in
    blocks of about ``BLOCK_CHARS`` characters, so that each block fits in
    memory whatever its size; each takes one pass over the documents.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text).alias("text")).where((F.length("text") >= least_chars) & F.col("text").rlike(r"\S"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    rows = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text")).where("text is not null")
    kinds = f"doc {rows.schema['doc'].dataType.simpleString()}, item {items.schema['item'].dataType.simpleString()}, edits long, end_char long"
    found, blocks = spark.createDataFrame([], kinds), -(-size // BLOCK_CHARS)
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).toArrow().combine_chunks()
        columns = [block[c].combine_chunks() for c in ("item", "text")]
        found = found.union(rows.mapInArrow(_finder(spark.sparkContext.broadcast(columns)), kinds))
    return found.select(F.col("doc").alias(id_column), F.col("item").alias(item_column), "edits", "end_char")


def _finder(block):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(*block.value)
        for batch in slices(batches, "text"):
            points, offsets = characters(batch["text"])
            best: dict[tuple[int, int], tuple[int, int]] = {}
            whole: dict[tuple[int, int], int] = {}  # the band that holds an item without edits; later ones hold none better
            for text, item, band in items.bands(points, offsets).tolist():
                if band > whole.get((text, item), band):
                    continue
                if hit := items.aligned(points[offsets[text]:offsets[text + 1]], item, band):
                    best[text, item] = min(hit, best.get((text, item), hit))
                    if not hit[0]:
                        whole.setdefault((text, item), band + 1)
            for text, item, end in items.short(points, offsets):
                best[text, item] = min((0, end), best.get((text, item), (0, end)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc"].take(pa.array([t for t, _ in best], pa.int64())), items.ids.take(pa.array([i for _, i in best], pa.int64())),
                 *(pa.array([hit[i] for hit in best.values()], pa.int64()) for i in (0, 1))], ["doc", "item", "edits", "end_char"])

    return find
