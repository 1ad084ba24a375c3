"""Exact Jaccard join of documents on word shingles, by prefixes of grouped documents.

All shingles have one global order, rare ones first. Two sets with enough in
common share a shingle among their first few, so only sets that meet in such a
prefix are compared. Equal sets count once; sets of one size with one prefix
form a group, which is compared through its first member before the groups are
opened. Sets that are already linked, directly or not, are not compared again,
so a large group of copies costs about one comparison for each copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marketlens.llm.graph import connected_components, saved
from marketlens.llm.texts import shingle_spans, slices, span_hashes, words

#: Columns of a set's short sketch: for each of 256 classes of shingles, whether the set holds an odd number of them.
#: Its fine sketch has at least as many classes as the set has shingles.
SKETCH = [f"sketch{i}" for i in range(4)]

#: Shingles are counted in this many hashed buckets: a table of this size, not of the corpus's, orders them.
#: A shingle stands out from its bucket if about as many documents hold it as hold the bucket's others. Both grow
#: with the corpus, so passages that a fixed share of all documents hold are told from rare text at any size.
COUNT_BUCKETS = 1 << 22

#: The counts of this many buckets are added up in one row.
COUNTS_IN_ROW = 1 << 12


def _sets(texts: pa.Array, size: int, counts: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in their global order, and the n + 1 offsets of the texts in them.

    With ``counts``, the top 8 bits of a shingle's number hold how frequent its
    bucket is, on a logarithmic scale; the rest is its hash.
    """
    found = words(texts)
    starts, ends, text = shingle_spans(found, size)
    keys = span_hashes(found.hashes, starts, ends)
    if counts is not None:
        keys = (counts[(keys % np.uint64(len(counts))).astype(np.int64)].astype(np.uint64) << np.uint64(55)) | (keys >> np.uint64(9))
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    new = np.r_[True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])][:len(keys)]
    return keys[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _sketches(keys: np.ndarray, n: np.ndarray, longs: np.ndarray) -> np.ndarray:
    """A sketch of each set with ``n`` shingles: ``longs`` (a power of 2, or 0 for none) values of 64 classes each."""
    some = np.repeat(longs > 0, n)
    first = np.r_[0, np.cumsum(longs)] * 64
    classes = keys[some] & (np.repeat(longs * 64, n)[some] - 1).astype(np.uint64)
    odd = np.bincount(np.repeat(first[:-1], n)[some] + classes.astype(np.int64), minlength=first[-1]) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _differ(a: str, b: str) -> Column:
    """In how many classes two fine sketches differ; one of twice the length is first folded to that of the other."""
    def folded(x: str, other: str) -> str:
        half = f"cast(size({x}) / 2 as int)"
        return f"if(size({x}) > size({other}), zip_with(slice({x}, 1, {half}), slice({x}, {half} + 1, {half}), (u, v) -> u ^ v), {x})"

    return F.expr(f"aggregate(zip_with({folded(a, b)}, {folded(b, a)}, (u, v) -> bit_count(u ^ v)), 0, (total, x) -> total + x)")


def _list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.astype(np.int64), pa.int64()))


def _shingle_frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """For each bucket of shingles, the logarithm of its number of documents, in quarter steps."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNT_BUCKETS, np.uint32)
        for batch in slices(batches, "text"):
            keys, _ = _sets(batch["text"], size, None)
            np.add.at(total, (keys % np.uint64(COUNT_BUCKETS)).astype(np.int64), np.uint32(1))
        rows = total.reshape(-1, COUNTS_IN_ROW)
        most = rows.max(axis=1)
        some = np.flatnonzero(most)
        packed = [rows[i].astype(np.min_scalar_type(most[i])).tobytes() for i in some]
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(packed, pa.binary())], ["row", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(COUNTS_IN_ROW, np.int64)
        for packed in rows["counts"]:
            counts = packed.as_py()
            total += np.frombuffer(counts, f"u{len(counts) // COUNTS_IN_ROW}")
        steps = np.minimum(4 * np.log2(1 + total), 255).astype(np.uint8)
        return pa.table({"row": rows["row"][:1], "steps": pa.array([steps.tobytes()], pa.binary())})

    counted = docs.select("text").mapInArrow(count, "row long, counts binary").groupBy("row").applyInArrow(add, "row long, steps binary").toArrow()
    out = np.zeros((COUNT_BUCKETS // COUNTS_IN_ROW, COUNTS_IN_ROW), np.uint8)
    for row, steps in zip(counted["row"].to_pylist(), counted["steps"].to_pylist(), strict=True):
        out[row] = np.frombuffer(steps, np.uint8)
    return out.ravel()


def _may_match(n1: str, pos1: str, n2: str, pos2: str, percent: int) -> Column:
    """Sizes and places of a shared shingle that leave enough room for the common part."""
    return F.expr(f"100 * least({n1}, {n2}) >= {percent} * greatest({n1}, {n2}) and "
                  f"{100 + percent} * least({n1} - {pos1}, {n2} - {pos2}) >= {percent} * ({n1} + {n2})")


def jaccard_components(docs: DataFrame, shingle_words: int = 3, percent: int = 90, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A document's set holds its distinct runs of ``shingle_words`` words, or the
    whole sequence where it has fewer words. Returns one row per row of
    ``docs``: the id column (long), ``n_shingles`` and ``component_id``, the
    smallest id reachable over links. Documents without words (null, empty or
    white space) have 0 shingles and stand alone. Ids must be unique; rows with
    equal texts are linked. Shingles are compared by 55-bit hashes.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(_shingle_frequencies(docs, shingle_words))
    smallest = -(-percent // (100 - percent))  # smaller sets are similar enough only if they are equal

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, at = _sets(batch["text"], shingle_words, shared.value)
            n = np.diff(at)
            some = np.flatnonzero(n)
            sums = np.zeros((2, len(n)), np.uint64)
            if len(some):
                for k, values in enumerate((keys * np.uint64(0x9E3779B97F4A7C15) ^ (keys >> np.uint64(29)), keys * keys + (keys >> np.uint64(31)))):
                    sums[k, some] = np.add.reduceat(values, at[some])
            long = np.where(n >= smallest, n - (-(-percent * n // 100)) + 1, 0)
            offsets = np.r_[0, np.cumsum(long)]
            prefix = keys[np.repeat(at[:-1] - offsets[:-1], long) + np.arange(offsets[-1])]
            coarse = np.zeros((len(n), len(SKETCH)), np.int64)
            coarse[n >= smallest] = _sketches(keys, n, np.where(n >= smallest, len(SKETCH), 0)).reshape(-1, len(SKETCH))
            longs = np.where(n >= smallest, 1 << np.ceil(np.log2(np.maximum(n, 64) / 64)).astype(np.int64), 0)
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(n, pa.int64()), *(pa.array(s.view(np.int64)) for s in sums), _list_array(prefix, offsets),
                                              *map(pa.array, coarse.T.copy()), _list_array(_sketches(keys, n, longs), np.r_[0, np.cumsum(longs)])],
                                             ["doc", "n", "sum1", "sum2", "prefix", *SKETCH, "fine"])

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["doc"], _list_array(*_sets(batch["text"], shingle_words, shared.value))], ["doc", "shingles"])

    seen = saved(docs.mapInArrow(summarise, "doc long, n long, sum1 long, sum2 long, prefix array<long>, " + ", ".join(f"{c} long" for c in SKETCH) + ", fine array<long>"), "shingle-sets")
    equal = ["n", "sum1", "sum2"]
    distinct = saved(seen.where("n > 0").groupBy(*equal).agg(F.min("doc").alias("node"), F.count("*").alias("copies")), "distinct-sets")

    # Groups: sets of one size and prefix, known by their first member.
    starts = seen.where(f"n >= {smallest}").select(F.col("doc").alias("node"), "n", F.xxhash64("prefix").alias("start"), *SKETCH)
    nodes = saved(starts.join(distinct.select("node", "copies"), "node"), "nodes")
    groups = nodes.groupBy("n", "start").agg(F.min("node").alias("group"), F.count("*").alias("size")).where("size > 1")
    members = saved(nodes.join(groups, ["n", "start"]).where("node <> group").select("group", "node"), "group-members")

    # Only shingles at the start of two different sets matter; they are found before anything else is moved.
    postings = seen.select(F.col("doc").alias("node"), F.col("n").cast("int").alias("n"), "sum1", F.posexplode("prefix").alias("pos", "token"))
    common = postings.groupBy("token").agg(F.min("sum1").alias("low"), F.max("sum1").alias("high")).where("low < high").select("token")
    met = postings.drop("sum1").join(common, "token")
    met = saved(met.join(nodes.select("node", "copies").join(members.select("node"), "node", "left_anti"), "node"), "shared-shingles")

    # In each list of groups that share a shingle, all are compared with one: the set with the most copies.
    order = F.col("copies") * (1 << 32) + F.pmod(F.xxhash64("node"), F.lit(1 << 32))
    pivots = met.groupBy("token").agg(*(F.max_by(c, order).alias(f"pivot_{c}") for c in ("node", "n", "pos")))
    near = met.join(pivots, "token").where("node <> pivot_node").where(_may_match("n", "pos", "pivot_n", "pivot_pos", percent))
    near = near.select(F.col("pivot_node").alias("a"), F.col("node").alias("b")).union(members.select(F.col("group").alias("a"), F.col("node").alias("b")))

    def verified(pairs: DataFrame) -> DataFrame:
        """Of the pairs (a, b), those that are similar enough; texts are read again only for pairs whose sketches allow it.

        Each shingle that only one of two sets holds changes one bit between their sketches at most.
        The short sketches sort out most pairs, those that grow with the sets nearly all of the rest.
        """
        def allowed(differ: Column) -> Column:
            return (100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b"))

        pairs = pairs.distinct()
        for end in ("b", "a"):
            pairs = pairs.join(nodes.select(F.col("node").alias(end), F.col("n").alias(f"n_{end}"), *(F.col(c).alias(f"{c}_{end}") for c in SKETCH)), end)
        differ = sum((F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in SKETCH), F.lit(0))
        pairs = saved(pairs.where(allowed(differ)).select("a", "b", "n_a", "n_b"), "pairs")
        for end in ("b", "a"):
            pairs = pairs.join(seen.select(F.col("doc").alias(end), F.col("fine").alias(f"fine_{end}")), end)
        pairs = saved(pairs.where(allowed(_differ("fine_a", "fine_b"))).select("a", "b"), "pairs")
        if pairs.isEmpty():
            return pairs
        needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        sets = saved(docs.join(needed, docs["doc"] == needed["node"], "left_semi").mapInArrow(full_sets, "doc long, shingles array<long>"), "compared-sets")
        left = pairs.join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("of_b")), "b")
        both = left.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("of_a")), "a")
        common = F.size(F.array_intersect("of_a", "of_b"))
        return both.where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")

    links = saved(verified(near), "links")
    linked = saved(connected_components(links), "linked")

    # The rest: groups opened, and only sets compared that are not linked yet.
    opened = met.select("token", "pos", "n", F.col("node").alias("group")).join(members, "group", "left")
    opened = opened.select("token", "pos", "n", F.explode(F.array_distinct(F.array("group", F.coalesce("node", "group")))).alias("node")).distinct()
    opened = opened.join(linked, "node", "left").select("token", "pos", "n", "node", F.coalesce("component", "node").alias("part"))
    apart = opened.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("token")
    opened = saved(opened.join(apart, "token"), "not-linked")
    other = opened.select("token", *(F.col(c).alias(f"{c}2") for c in ("pos", "n", "node", "part")))
    rest = opened.join(other, "token").where("node < node2 and part <> part2").where(_may_match("n", "pos", "n2", "pos2", percent))
    more = saved(verified(rest.select(F.col("node").alias("a"), F.col("node2").alias("b"))), "links")
    if not more.isEmpty():
        linked = connected_components(links.union(more))

    whole = distinct.join(linked, "node", "left").select(*equal, F.coalesce("component", "node").alias("component_id"))
    return (seen.select("doc", *equal).join(whole, equal, "left")
            .select(F.col("doc").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id")))
