"""Each stage of the corpus pipeline on small documents made up for the test."""

import random

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t in enumerate(texts)], DOCS)


def _words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(7)) for _ in range(n)]


def _ids(docs):
    return sorted(r.doc_id for r in docs.collect())


def test_documents_without_a_language_go(spark):
    docs = _docs(spark, [None, "", "12 - 34", "plain words", "\U000E0067\U000E0062\U000F0000", "𠀀𠀁", "plain words"])
    kept = pipeline.keep_identified(spark, docs, "")
    assert _ids(kept) == [3, 5, 6] and kept.schema == docs.schema
    assert _ids(pipeline.keep_identified(spark, docs.limit(0), "")) == []


def test_one_of_similar_documents_stays(spark):
    base = _words(1, 100)
    docs = _docs(spark, [" ".join(base), " ".join([*base[:-1], "changed"]), " ".join(_words(2, 100)), None, " ".join(base)])
    assert _ids(pipeline.keep_one_of_similar(spark, docs, "")) == [0, 2, 3]
    assert _ids(pipeline.keep_one_of_similar(spark, docs.limit(0), "")) == []


def test_repeated_passages_are_cut_once(spark):
    passage, own = _words(3, 60), [_words(4 + i, 20) for i in range(2)]
    docs = _docs(spark, [" ".join([*own[0], *passage]), " ".join([*own[1], *passage]), " ".join(passage)])
    kept = {r.doc_id: (r.text.split(), r.n_chars == len(r.text)) for r in pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert kept == {0: ([*own[0], *passage], True), 1: (own[1], True)}


def test_documents_with_benchmark_items_go(spark, tmp_path):
    item = " ".join(_words(8, 25))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = _docs(spark, [" ".join([*_words(9, 30), item, *_words(10, 30)]), " ".join(_words(11, 80)), None])
    assert _ids(pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))) == [1, 2]


def test_texts_become_token_ids(spark):
    rows = {r.doc_id: r for r in pipeline.encode(spark, _docs(spark, ["one two", None]), "").collect()}
    assert (rows[0].n_tokens, len(rows[0].token_ids), rows[1].n_tokens) == (2, 8, 0)
