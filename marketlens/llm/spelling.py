"""Groups of spelling variants: words one edit apart, found by walking a trie of all words.

A word and a neighbour share at least half of their letters before or after the
edit. So every word is walked forwards and backwards, starting at its middle,
where few ways branch off. The trie is a table of edges with letters on them,
and a step is a join of all open states with that table.
Each edge also names the letters that can follow it, so most wrong ways end before they are taken.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from marketlens.llm.graph import saved
from marketlens.llm.texts import BYTE_VALUES, LOWER, slices, span_hashes, text_bytes

#: Distinct words that a task holds before it hands on their counts.
HELD = 100_000

#: The bytes of a-z, and the first byte of the letters U+00C0 to U+00FF, which have two.
PLAIN, FIRST_OF_TWO = np.isin(np.arange(256), np.arange(97, 123)), 0xC3


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes with A-Z in lower case, their offsets, and start and end of each run of letters.

    Letters are a-z and U+00C0 to U+00FF.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    two = data == FIRST_OF_TWO
    letter = PLAIN[data] | two
    letter[1:] |= two[:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(letter & (edge[:-1] | ~np.r_[False, letter[:-1]]))
    ends = np.flatnonzero(letter & (edge[1:] | ~np.r_[letter[1:], False])) + 1
    return data, offsets, starts, ends


def count_words(docs: DataFrame, text_column: str = "text", shortest: int = 6, least: int = 5) -> DataFrame:
    """Words of at least ``shortest`` letters that stand ``least`` times or more in the whole texts.

    Returns ``word`` (a run of letters, A-Z in lower case) and ``n``. Null and
    empty texts have no words; repeated rows count again.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

        for batch in slices(batches, "text", limit=500_000):
            data, _, starts, ends = letter_runs(batch["text"])
            points = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
            long = points[ends] - points[starts] >= shortest
            starts, ends = starts[long], ends[long]
            _, at, n = np.unique(span_hashes(BYTE_VALUES[data], starts, ends), return_index=True, return_counts=True)
            raw = data.tobytes()
            for a, b, times in zip(starts[at].tolist(), ends[at].tolist(), n.tolist()):
                total[raw[a:b].decode()] += times
            if len(total) > HELD:
                yield rows()
                total.clear()
        yield rows()

    found = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _trie(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edges of a trie of all words, read forwards and backwards, and the node in the middle of each word.

    A node is a beginning that several words continue differently, that is a
    word itself, or at which a walk starts; an edge carries all letters up to
    the next node. Only the part from the middle of the words on is built.
    """
    way = F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards")
    read = words.select("word", way).withColumn("letters", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")))
    size = F.length("letters")
    places = F.explode(F.expr("sequence((length(letters) - 1) div 2, length(letters))"))
    begun = read.withColumn("place", places).withColumns({
        "node": F.xxhash64("backwards", F.expr("left(letters, place)")),
        "next": F.expr("substring(letters, place + 1, 1)"), "middle": F.expr("place = length(letters) div 2")})
    same = Window.partitionBy("node")
    kept = begun.select("*", F.min("next").over(same).alias("low"), F.max("next").over(same).alias("high"), F.max("middle").over(same).alias("start"),
                        F.array_join(F.collect_set("next").over(same), "").alias("follow"))
    kept = kept.where("low <> high or low = '' or start")
    paths = saved(kept.groupBy("letters", "backwards").agg(F.array_sort(F.collect_list(F.struct("place", "node", "follow"))).alias("path")), "paths")
    step = F.explode(F.expr("transform(sequence(1, size(path) - 1), i -> struct(path[i - 1] as a, path[i] as b))")).alias("s")
    edges = paths.select("letters", step).select(
        F.col("s.a.node").alias("node"), F.expr("substring(letters, s.a.place + 1, s.b.place - s.a.place)").alias("label"),
        F.col("s.b.node").alias("child"), F.col("s.b.follow").alias("follow"), (F.col("s.b.place") == size).alias("ends"))
    middle = F.expr("filter(path, p -> p.place = length(letters) div 2)[0]")
    starts = paths.select("letters", "backwards", middle.alias("m")).select("letters", "backwards", F.col("m.place").alias("place"), F.col("m.node").alias("node"))
    return edges.groupBy("node", "label", "child", "follow").agg(F.max("ends").alias("ends")), starts


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (``word``, ``near``) of words that differ by one inserted, deleted or replaced letter.

    ``words`` has the column ``word`` with distinct words of three letters or more.
    """
    edges, starts = _trie(words)
    edges = saved(edges.withColumn("first", F.left("label", F.lit(1))), "edges")
    upcoming = F.expr("substring(letters, place + 1, 1)").alias("first")
    states = saved(starts.select("*", upcoming, F.expr("left(letters, place)").alias("trail"), F.lit(0).alias("edits")), "states")
    found = []
    # With an edit, an edge is passed by one letter of the word less, as many, or one more.
    lengths = F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("more")
    while not states.isEmpty():
        same = states.join(edges, ["node", "first"]).withColumns({"to": F.expr("place + length(label)"), "cost": F.lit(0)})
        same = same.where("substring(letters, place + 1, length(label)) = label")
        edited = states.where("edits = 0").drop("first").join(edges, "node").select("*", lengths).withColumns({"to": F.expr("place + length(label) + more"), "cost": F.lit(1)})
        edited = edited.where("to <= length(letters) and if(to = length(letters), ends, instr(follow, substring(letters, to + 1, 1)) > 0)"
                              " and levenshtein(substring(letters, place + 1, to - place), label) = 1")
        columns = ["letters", "backwards", F.col("to").alias("place"), F.col("child").alias("node"), F.concat("trail", "label").alias("trail"),
                   (F.col("edits") + F.col("cost")).alias("edits"), "ends"]
        states = saved(same.select(*columns).unionByName(edited.select(*columns)).withColumn("first", upcoming), "states")
        found.append(states.where("ends and length(letters) - place + edits = 1").select("letters", "backwards", "trail"))
        states = states.drop("ends").where("edits = 0 or place < length(letters)")
    if not found:
        return words.select("word", F.col("word").alias("near")).limit(0)
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)

    def forwards(name: str):
        return F.when(F.col("backwards"), F.reverse(name)).otherwise(F.col(name))

    return pairs.select(forwards("letters").alias("word"), forwards("trail").alias("near")).distinct()


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The usual form of each word, and the root that its chain of forms leads to.

    ``words`` has distinct ``word`` and their counts ``n``; rows without a word
    or count are left out. A word's form is the most frequent word one edit
    away (ties: first in code-point order) if it is at least ``ratio`` times as
    frequent. Returns ``word``, ``form``, ``root`` (the word itself if it has
    no form), ``n``, ``n_near`` (words one edit away) and ``form_n``.
    """
    words = saved(words.select("word", "n").dropna(), "words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near"))).alias("best")
    joined = words.join(near.groupBy("word").agg(F.count("near").alias("n_near"), best), "word", "left")
    usual = F.when(F.col("best.near_n") >= ratio * F.col("n"), F.col("best"))
    forms = saved(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), usual.alias("form")), "forms")
    roots = saved(forms.where("form is not null").select("word", F.col("form.near").alias("root")), "roots")
    while True:  # each round doubles the forms followed
        onward = saved(roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("onward")), "root", "left"), "roots")
        if onward.where("onward is not null").isEmpty():
            break
        roots = onward.select("word", F.coalesce("onward", "root").alias("root"))
    return forms.join(roots, "word", "left").select(
        "word", F.col("form.near").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("form.near_n").alias("form_n"))
