"""Quality rules for documents, and robust multivariate outliers by language and source.

Everything here is a DataFrame expression. The statistics of the documents of
one language and source are described by a minimum-covariance-determinant
estimate: the centre and covariance of the three quarters of the documents that
lie closest together, found by repeatedly re-fitting to the closest ones. A
document far from that centre by Mahalanobis distance is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from marketlens.llm.graph import saved

SPACE = r"[\x20\x09-\x0D]"
#: Words in a window that counts as repeated, and the limits of the plain rules.
RUN, FEWEST_WORDS, MOST_REPEATED_PERCENT = 8, 20, 30
#: Share of documents that an estimate rests on, and the factor that makes up for the covariance of the rest (four normal variables).
CORE_SHARE, CORE_FACTOR = 0.75, 1.487
#: Squared distance beyond which a document is an outlier: one in 100,000 under four normal variables.
FARTHEST = 28.5
REFITS = 4
#: Statistics that are compared, and the standard deviation assumed where a group's own is smaller, as where nearly all documents have no symbol.
SPREAD = {"word_length": 0.03, "symbols": 0.05, "repeated_lines": 0.05, "repeated_words": 0.05}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for the row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, run: int = RUN) -> Column:
    """How many words lie in windows of ``run`` words that the text holds twice or more (windows compared by 64-bit hashes)."""
    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - run)
        return F.when(F.size(w) >= run, F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(run)))))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(ordered, lambda s: F.transform(s, lambda x, k: F.when(
            (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]), x["i"])))
        places = F.sort_array(F.filter(again, lambda i: i.isNotNull()))
        new = let(places, lambda p: F.transform(p, lambda i, k: F.least(F.lit(run), F.coalesce(F.get(p, k + 1), i + run) - i)))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    count = let(hashes(words), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)))
    return F.coalesce(count, F.lit(0)).cast("long")


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
                    source_column: str = "source") -> DataFrame:
    """Counts of words, their characters, symbols, repeated lines and repeated words of each whole text."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("doc"), F.col(lang_column).alias("lang"), F.col(source_column).alias("source"), text.alias("text"),
                       F.filter(F.split(text, f"{SPACE}+"), lambda w: w != "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return rows.select(
        "doc", "lang", "source", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("again"))).alias("lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    ).select("*", F.col("lines.all").cast("long").alias("n_lines"), F.col("lines.again").cast("long").alias("n_dup_lines")).drop("lines")


def _distance(names: list[str]) -> Column:
    """The squared Mahalanobis distance of the columns ``names`` from the columns of their group's estimate.

    The covariance is split into a triangle times its transpose, row by row,
    and the differences are solved against the triangle.
    """
    cell, solved = {}, []
    for i, a in enumerate(names):
        for j, b in enumerate(names[:i + 1]):
            rest = F.col(f"cov_{b}_{a}")
            for k in range(j):
                rest = rest - cell[i, k] * cell[j, k]
            cell[i, j] = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / cell[j, j]
        value = F.col(a) - F.col(f"mean_{a}")
        for k in range(i):
            value = value - cell[i, k] * solved[k]
        solved.append(value / cell[i, i])
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def robust_distances(rows: DataFrame, groups: list[str], spread: dict[str, float]) -> DataFrame:
    """``rows`` with ``distance``, the squared robust distance of the columns in ``spread`` from their group's centre.

    Groups are formed by the columns ``groups``, null being a group of its own.
    The start is the median and the median deviation of each column; ``spread``
    is the least standard deviation assumed of each, so a column that is
    constant in a group, or a group of one row, does no harm. It takes the place
    of a smaller one and adds nothing to a larger one.
    """
    names = list(spread)
    keys = [F.col(g).eqNullSafe(F.col(f"of_{g}")) for g in groups]
    grouped = [F.col(g).alias(f"of_{g}") for g in groups]

    def at_least(variance: Column, name: str) -> Column:
        return F.greatest(variance, F.lit(spread[name] ** 2))

    def with_estimate(estimate: DataFrame) -> DataFrame:
        return rows.join(estimate, keys).select(*rows.columns, _distance(names).alias("distance"))

    middle = rows.groupBy(*grouped).agg(*(F.percentile_approx(n, 0.5, 10_000).alias(f"mean_{n}") for n in names))
    off = rows.join(middle, keys).groupBy(*(f"of_{g}" for g in groups)).agg(
        *(F.first(f"mean_{n}").alias(f"mean_{n}") for n in names),
        *((1.4826 * F.percentile_approx(F.abs(F.col(n) - F.col(f"mean_{n}")), 0.5, 10_000)).alias(f"off_{n}") for n in names))
    covariance = [(at_least(F.col(f"off_{a}") * F.col(f"off_{a}"), a) if a == b else F.lit(0.0)).alias(f"cov_{a}_{b}")
                  for i, a in enumerate(names) for b in names[i:]]
    estimate = saved(off.select(*(f"of_{g}" for g in groups), *(f"mean_{n}" for n in names), *covariance), "estimate")
    for _ in range(REFITS):
        near = with_estimate(estimate)
        limits = near.groupBy(*grouped).agg(F.percentile_approx("distance", CORE_SHARE, 10_000).alias("limit"))
        core = near.join(limits, keys).where("distance <= limit")
        fitted = core.groupBy(*(f"of_{g}" for g in groups)).agg(
            *(F.avg(n).alias(f"mean_{n}") for n in names),
            *((at_least(CORE_FACTOR * F.var_pop(a), a) if a == b else CORE_FACTOR * F.covar_pop(a, b)).alias(f"cov_{a}_{b}") for i, a in enumerate(names) for b in names[i:]))
        estimate = saved(fitted, "estimate")
    return with_estimate(estimate)


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
                  source_column: str = "source") -> DataFrame:
    """Base counts of every document and whether it is kept.

    Words are runs of anything but ASCII white space. ``base_failed`` documents
    have under 20 words or over 30 % of their words in repeated windows of
    eight. The others are ``kept`` unless their word length and their shares of
    symbols, repeated lines and repeated words lie far from those usual for
    their language and source. Null and empty texts count 0 everywhere and fail.
    Returns one row per row of ``docs``.
    """
    counts = saved(text_statistics(docs, id_column, text_column, lang_column, source_column), "text-statistics")
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counts = counts.withColumn("base_failed", failed)
    judged = counts.where("not base_failed").select(
        "*",
        F.log((F.col("word_chars") + 500) / (F.col("n_words") + 100)).alias("word_length"),  # short texts tend to five letters
        F.log1p(F.col("n_symbols") / F.col("n_words")).alias("symbols"),
        (F.col("n_dup_lines") / (F.col("n_lines") + 5)).alias("repeated_lines"),
        (F.col("n_repeat_words") / F.col("n_words")).alias("repeated_words"))
    judged = robust_distances(judged, ["lang", "source"], SPREAD).select(*counts.columns, (F.col("distance") <= FARTHEST).alias("kept"))
    both = judged.unionByName(counts.where("base_failed").withColumn("kept", F.lit(False)))
    return both.select(F.col("doc").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
