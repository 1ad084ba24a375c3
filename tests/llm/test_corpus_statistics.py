"""Likelihoods, spelling variants and token alignment on small rows made up for the tests, against plain versions."""

import math
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import alignment, likelihood, spelling
from marketlens.llm.hidden_markov import Chain, expected_counts, log_likelihoods

DOCS = "doc_id long, text string, n long, key string, row string, links string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n", "a", "A", "é ß", "tie tie tie", "tie tie tie", "▁ x", "a\tb  c\r\n", "👍🏽 日本", "<s> <|endoftext|>"]


def _docs(spark, texts):
    """Documents with the given texts; the other columns have names that operators use themselves."""
    return spark.createDataFrame([(i, t, None, "x", None, None) for i, t in enumerate(texts)], DOCS)


def _chain(states, symbols, seed=3):
    rng = np.random.default_rng(seed)
    start, step, emit = rng.random(states), rng.random((states, states)), rng.random((states, symbols))
    return Chain(start / start.sum(), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))


def _paths(chain, sequence):
    """Probability of every path of hidden states, by enumeration."""
    paths = {(): 1.0}
    for t, symbol in enumerate(sequence):
        paths = {(*path, k): p * (chain.step[path[-1], k] if t else chain.start[k]) * chain.emit[k, symbol] for path, p in paths.items() for k in range(len(chain.start))}
    return paths


def test_likelihood_and_expected_counts_equal_all_paths():
    chain, sequences = _chain(2, 4), [[0], [1, 2], [3, 0, 1, 1, 2, 0, 3]]
    symbols, first = np.array(sum(sequences, [])), np.r_[0, np.cumsum([len(s) for s in sequences])]
    paths = [_paths(chain, s) for s in sequences]
    for longest in (2, 3, 100):
        assert np.allclose(log_likelihoods(chain, symbols, first, longest), [math.log(sum(p.values())) for p in paths])
    start, step, emit = np.zeros(2), np.zeros((2, 2)), np.zeros((2, 4))
    for sequence, found in zip(sequences, paths):
        for path, p in found.items():
            p /= sum(found.values())
            start[path[0]] += p
            for a, b in zip(path, path[1:]):
                step[a, b] += p
            for state, symbol in zip(path, sequence):
                emit[state, symbol] += p
    for ours, plain in zip(expected_counts(chain, symbols, first[:-1], np.diff(first)), (start, step, emit)):
        assert np.allclose(ours, plain)


def test_expected_counts_of_improbable_steps_stay_finite():
    chain = Chain(np.array([1 - 1e-12, 1e-12]), np.array([[1 - 1e-12, 1e-12], [1e-12, 1 - 1e-12]]), np.array([[1e-9, 1.0], [1.0, 1e-9]]))
    symbols, first = np.arange(600) % 2, np.array([0, 257, 600])
    start, step, emit = expected_counts(chain, symbols, first[:-1], np.diff(first))
    assert np.allclose([start.sum(), step.sum()], [2, 598]) and np.allclose(emit.sum(axis=0), [300, 300])


def test_scores_of_texts(spark):
    rng = random.Random(4)
    kinds = [["sun", "rain", "wind", "snow"], ["loan", "bond", "fund", "stock"]]
    texts = [*ODD, *(" ".join(rng.choice(kinds[i % 2]) for _ in range(30)) for i in range(200)), "sun " * 30_000, "unseen word sun"]
    held_out = {i for i in range(len(texts)) if i % 7 == 2} | {len(texts) - 1}
    learn = ~F.col("doc_id").isin(*held_out)
    # Four words at hand only, so that most counts come through the join.
    rows = {r.doc_id: r for r in likelihood.score_texts(_docs(spark, texts), learn, states=3, own_words=3, at_hand=4, first_rounds=4).collect()}
    tokens = [[*WORD.findall((t or "").translate({i: i + 32 for i in range(65, 91)})), None] for t in texts]
    seen = Counter(w for i, t in enumerate(tokens) if i not in held_out for w in t)
    total = sum(seen.values())
    for i, t in enumerate(tokens):
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in t)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(t), sum(w in seen for w in t), total)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score < 0
    likelier = [rows[i].score > rows[i].base_score for i in held_out if 12 <= i < 212]
    assert sum(likelier) > 0.9 * len(likelier)  # topics last through a text, which words by themselves do not tell


def test_scores_without_texts_or_training(spark):
    assert likelihood.score_texts(_docs(spark, []), F.lit(True), first_rounds=1, rounds=1).count() == 0
    rows = likelihood.score_texts(_docs(spark, ["a b"]), F.lit(None).cast("boolean"), first_rounds=1, rounds=1).collect()
    assert (rows[0].n_tokens, rows[0].n_known, rows[0].train_tokens, rows[0].base_score) == (3, 0, 0, 0.0)


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def test_near_words_equal_all_pairs(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(4, 9))) for _ in range(300)} | {"a" * n for n in range(5, 20)} | {"long" * 500, "long" * 500 + "x"}
    found = {tuple(r) for r in spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert found == {(a, b) for a in words for b in words if _one_edit(a, b)}


def test_variants_lead_to_their_root(spark):
    counts = {"colour": 500, "colours": 60, "coloours": 5, "color": 100, "planet": 9, "plamet": 9, "single": 7}
    rows = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long")
    found = {r.word: (r.form, r.root, r.n_near, r.form_n) for r in spelling.group_variants(rows).collect()}
    assert found == {"colour": (None, "colour", 2, None), "colours": ("colour", "colour", 2, 500), "coloours": ("colours", "colour", 1, 60),
                     "color": ("colour", "colour", 1, 500), "planet": (None, "planet", 1, None), "plamet": (None, "plamet", 1, None), "single": (None, "single", 0, None)}
    assert spelling.group_variants(rows.limit(0)).count() == 0


def test_word_counts_of_whole_texts(spark):
    texts = [*ODD, "Straße-straße ÉCOLE École", "x" * 100_000, "straße2straße straße", "éçàèùâ " * 5, None]
    found = {r.word: r.n for r in spelling.count_words(_docs(spark, texts), least=1).collect()}
    plain = Counter(w.translate({i: i + 32 for i in range(65, 91)}) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 6)
    assert found == dict(plain) and found["straße"] == 5


def test_tokens_aligned_by_bytes(spark):
    folder = Path(os.environ["TOKENIZER_DIR"])
    definition, model = (folder / "byte_bpe_50k.json").read_text(), (folder / "piece_bpe_32k.model").read_bytes()
    texts = [*ODD, "naïve café 🏿", "word " * 20_000, "word" * 5_000]
    rows = alignment.align_texts(_docs(spark, texts), definition, model).collect()
    tools = alignment.Aligner(definition, model)
    holding, links_of = Counter(), {}
    for r in rows:
        text = " " + (texts[r.doc_id] or "")
        a, b = tools.a.encode(text, add_special_tokens=False).ids, tools.b.encode(text[1:])
        if text == " " or "▁" in text:
            assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.links) == (0, 0, 0, 0, "", [])
            continue
        groups = [[[int(i) for i in side.split(",")] for side in g.split("|")] for g in r.groups.split(";")]
        assert ([i for g in groups for i in g[0]], [i for g in groups for i in g[1]], len(groups)) == (a, b, r.n_groups)
        links = Counter()
        for left, right in groups:
            spans = []
            for ids, of in ((left, tools.a_bytes), (right, tools.b_bytes)):
                ends = np.cumsum([len(of[i]) for i in ids])
                spans.append(list(zip(ids, np.r_[0, ends[:-1]], ends)))
            assert b"".join(tools.a_bytes[i] for i in left) == b"".join(tools.b_bytes[i] for i in right)
            assert not {e for *_, e in spans[0][:-1]} & {e for *_, e in spans[1][:-1]}
            links.update(x * len(tools.b_bytes) + y for x, s, e in spans[0] for y, s2, e2 in spans[1] if s < e2 and s2 < e)
        assert dict(zip(r.links, r.times)) == links and r.n_links == links.total()
        links_of[r.doc_id] = links
        holding.update(links.keys())
    best = Counter()
    for link, n in holding.items():
        best[link // len(tools.b_bytes)] = max(best[link // len(tools.b_bytes)], n)
    stored = spark.createDataFrame([(r.doc_id, r.links, r.times) for r in rows], "doc_id long, links array<long>, times array<long>")
    for r in alignment.link_support(stored, len(tools.b_bytes), at_hand=5).collect():
        links = links_of.get(r.doc_id, {})
        assert r.count_sum == sum(holding[x] * n for x, n in links.items())
        assert r.n_best == sum(n for x, n in links.items() if holding[x] == best[x // len(tools.b_bytes)])
    assert alignment.align_texts(_docs(spark, []), definition, model).count() == 0
    assert alignment.link_support(stored.limit(0), len(tools.b_bytes)).count() == 0


def test_every_round_of_training_covers_all_texts(spark, monkeypatch):
    seen, improved = [], likelihood.improved

    def counting(chain, sequences, share):
        seen.append(sequences.count())
        return improved(chain, sequences, share)

    monkeypatch.setattr(likelihood, "improved", counting)
    docs = spark.range(7000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word w"), F.col("id") % 9).alias("text"))
    likelihood.score_texts(docs, F.col("doc_id") < 6500, states=2, own_words=3, at_hand=4, first_rounds=2, rounds=1)
    assert seen == [6500] * 3
