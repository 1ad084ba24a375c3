"""Corpus operators on small rows made up for the tests, against plain versions and the tokenizers' own libraries."""

import base64
import gzip
import hashlib
import os
import random
import re
import tracemalloc
import weakref
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import functions as F

from marketlens.llm import contamination, encoding, jaccard, language, licences, quality, suffixes, texts, warc, wrappers
from marketlens.llm.graph import connected_components
from tests.conftest import data_dir

DOCS = "doc_id long, text string, lang string, source string, n_tokens string, word string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _docs(spark, texts, lang="en"):
    """Documents with the given texts; two more columns have names that operators use themselves."""
    return spark.createDataFrame([(i, t, lang, None, "x", None) for i, t in enumerate(texts)], DOCS)


def _prose(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


ODD = [None, "", " \n", "a", "A", "é ß", "tie tie tie", "tie tie tie"]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 140)}}


def _shingles(text, size=3):
    w = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def _all_pairs(texts, size, percent):
    """Number of shingles and component of each text, every pair compared."""
    sets = [_shingles(t, size) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_jaccard_components_equal_all_pairs(spark):
    base, texts = _prose(1, 120), list(ODD)
    for i in range(25):
        copy = list(base)
        for k in range(i % 6):
            copy[random.Random(i * 10 + k).randrange(120)] = f"new{i}-{k}"
        texts.append(" ".join(copy))
    texts += [" ".join(_prose(50, 12)[:n]) for n in (11, 12)]  # 9 shingles within 10
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.jaccard_components(_docs(spark, texts)).collect()}
    expected = _all_pairs(texts, 3, 90)
    assert found == expected and expected[len(texts) - 1] == (10, len(texts) - 2)
    assert jaccard.jaccard_components(_docs(spark, [])).count() == 0


def test_smallest_similar_sets_of_five_words_are_linked(spark):
    texts = [" ".join(_prose(51, 9)[:n]) for n in (7, 8, 9)]  # 3, 4 and 5 shingles: 3 of 4 is too few, 4 of 5 enough
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.jaccard_components(_docs(spark, texts), shingle_words=5, percent=80).collect()}
    assert found == _all_pairs(texts, 5, 80) == {0: (3, 0), 1: (4, 1), 2: (5, 1)}


def test_passages_of_few_documents_rank_after_text_of_one_in_two_million_words(spark):
    passage = " ".join(_prose(52, 100))
    text = F.concat_ws(" ", F.expr("transform(sequence(1, 1000), k -> concat(id, '-', k))"), F.when(F.col("id") < 4, F.lit(passage)))
    docs = spark.range(2000).select(text.alias("text"))
    steps = jaccard._shingle_frequencies(docs, 3)
    shared, own = (jaccard._sets(pa.array([t]), 3, steps)[0] >> np.uint64(55) for t in (passage, " ".join(f"9-{k}" for k in range(1, 1001))))
    assert np.mean(shared > np.percentile(own, 95)) > 0.9


def test_repeated_passages_and_their_removal(spark):
    passage, own = _prose(2, 70), [_prose(10 + i, 40) for i in range(4)]
    texts = [*ODD, *(" ".join([*w, *passage, *w[::-1]]) for w in own[:3]), " ".join(own[3] + passage[:40])]
    docs = _docs(spark, texts)
    found = sorted((r.doc_id, r.start_word, r.end_word) for r in suffixes.repeated_passages(docs).collect())
    assert found == [(8, 40, 110), (9, 40, 110), (10, 40, 110)]
    cut = {r.doc_id: r.text for r in suffixes.cut_repeats(docs).collect()}
    assert cut == dict(enumerate(texts)) | {i: " ".join([*own[i - 8], *own[i - 8][::-1]]) for i in (9, 10)}
    assert suffixes.repeated_passages(_docs(spark, [])).count() == 0


def _repeated_words(texts):
    """The places of all words in runs of 50 that stand in the texts twice or more, every run compared."""
    runs = [(tuple(t[k:k + 50]), i, k) for i, t in enumerate(texts) for k in range(len(t) - 49)]
    times = Counter(run for run, _, _ in runs)
    return {(i, k + j) for run, i, k in runs if times[run] > 1 for j in range(50)}


def test_passages_are_found_among_many_that_share_their_middle(spark):
    middle, before, after = _prose(20, 36), _prose(21, 9), _prose(22, 9)
    texts = [[*_prose(400 + i, 30), *before[9 - i % 10:], *middle, *after[:i // 10], *_prose(600 + i, 30)] for i in range(100)]
    texts += [[*_prose(800 + i, 20), *before, *middle, *after, *_prose(810 + i, 20)] for i in range(2)]
    found = suffixes.repeated_passages(_docs(spark, map(" ".join, texts))).collect()
    assert {(r.doc_id, k) for r in found for k in range(r.start_word, r.end_word)} == _repeated_words(texts)


def test_text_after_and_before_a_repeated_passage_is_not_lost(spark):
    a, b, c = _prose(30, 60), _prose(31, 40), _prose(32, 40)
    texts = [[*_prose(33, 20), *a, *_prose(34, 20)], *([*_prose(35 + i, 20), *c, *a, *b, *_prose(40 + i, 20)] for i in range(2))]
    cut = [r.text.split() for r in suffixes.cut_repeats(_docs(spark, map(" ".join, texts))).orderBy("doc_id").collect()]
    assert cut[0] == texts[0] and cut[2] == texts[2][:20] + texts[2][-20:]
    assert cut[1] == [w for w in texts[1] if w not in a]


def test_edited_benchmark_items_are_found(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards quietly mix potions in the cellar."
    edited = item.replace("quick", "quikc").replace("seven ", "seven  ")
    far = item.replace("quick", "slow").replace("lazy", "eager").replace("wizards", "gardeners")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "short"), (4, item)], "item_id long, text string")
    docs = _docs(spark, [*ODD, f"x {item.upper()} y", f"Before\n{edited} after", far, item[:60]])
    found = {(r.doc_id, r.item_id): r.edits for r in contamination.find_items(docs, benchmark).collect()}
    assert found == {(8, 1): 0, (8, 4): 0, (9, 1): 3, (9, 4): 3}
    assert contamination.find_items(docs, benchmark.where("item_id = 2")).count() == 0


def test_language_of_held_out_texts(spark):
    sound = {"aa": "ka lo mi ", "bb": "ßtr schö üng "}
    rows = [(i, "".join(random.Random(i).choices(sound[k].split(" "), k=30)), k) for i in range(60) for k in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(rows + [(90, None, "aa"), (91, "12 !", "bb"), (92, "ka lo", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id % 3 > 0"))
    found = {r.doc_id: r for r in language.predict_language(docs, model).collect()}
    assert all(found[i].lang_pred == k for i, _, k in rows) and found[92].lang_pred == "aa"
    assert [found[i].lang_pred for i in (90, 91)] == ["und"] * 2 and all(0 <= r.score <= 1 for r in found.values())
    assert language.predict_language(docs, language.fit_languages(docs.where("lang is null"))).where("lang_pred <> 'und'").count() == 0


def test_tokens_equal_the_libraries(spark):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = [*ODD, "<|endoftext|> x<|endoftext|>", "  two  spaces\t\n\n end ", "ab" * 4000, " " * 999, "naïve 東京 🎉 a▁b \x00 don't", " ".join(_prose(3, 5000))]
    definition, model = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    plain, pieces = Tokenizer.from_file(definition), sentencepiece.SentencePieceProcessor(model_file=model)
    ids = {r.doc_id: r for r in encoding.encode_texts(_docs(spark, texts), open(definition).read()).collect()}
    counts = {r.doc_id: r for r in encoding.count_tokens(_docs(spark, texts), open(model, "rb").read(), budget=50).collect()}
    for i, text in enumerate(t or "" for t in texts):
        assert np.frombuffer(ids[i].token_ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
        assert ids[i].decoded == text
        assert counts[i].n_tokens == len(pieces.encode(text)) and counts[i].n_bytes == len(text.encode())
        within = counts[i].chars_within
        assert len(pieces.encode(text[:within])) <= 50 and (within == len(text) or len(pieces.encode(text[:within + 1])) > 50)


def test_quality_counts_and_outliers(spark):
    usual = [" ".join(_prose(100 + i, 60)) for i in range(40)]
    texts = [*ODD, *usual, " ".join(f"{w}###$$" for w in _prose(5, 60)), "one two three four five six seven eight nine " * 9, "l1 x\nl1 x\n \n" + usual[0]]
    found = {r.doc_id: r for r in quality.judge_quality(_docs(spark, texts)).collect()}
    for i, text in enumerate(t or "" for t in texts):
        w = WORD.findall(text)
        runs = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        again = {k + j for k in range(len(w) - 7) if runs[tuple(w[k:k + 8])] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert tuple(found[i])[1:6] == expected
    kept = {i for i, r in found.items() if r.kept}
    assert kept == {*range(8, 48), 50} and not found[48].base_failed and found[49].base_failed


def test_quality_verdict_agrees_with_labels(spark):
    documents, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet") for name in ("documents", "labels"))
    judged = quality.judge_quality(documents).where("not base_failed").join(labels, "doc_id")
    kept = {(r.quality, r.kept): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    assert kept[0, True] < 0.05 * (kept[0, True] + kept[0, False])
    assert kept.get((1, False), 0) < 0.005 * kept[1, True]


def test_many_repeated_words_alone_reject_a_document(spark):
    usual = [" ".join(_prose(300 + i, 100)) for i in range(40)]
    again = _prose(6, 14)
    text = " ".join([*again, *_prose(7, 72), *again])
    found = {r.doc_id: r for r in quality.judge_quality(_docs(spark, [*usual, text])).collect()}
    assert found[40].n_repeat_words == 28 and not found[40].base_failed
    assert [i for i, r in found.items() if not r.kept] == [40]


def test_licence_phrases_and_notices(spark):
    notice = licences.NOTICES["bsd"]
    texts = [*ODD, "Under the MIT License, or CC-BY (cc by).", "xx " * 333 + notice.title() + " yy" * 500, notice[:90]]
    found = {r.doc_id: tuple(r)[2:] for r in licences.scan_licences(_docs(spark, texts)).collect()}
    assert found[8] == (3, 2, 7, "cc-by,mit", "cc-by,mit", 1.0)
    assert found[9] == (0, None, None, "", "bsd", 1.0)
    assert all(found[i] == (0, None, None, "", "", 0.0) for i in (*range(8), 10))


def test_main_text_by_wrappers(spark):
    page = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><div class='menu'><a href=/>Home</a></div>"
            "<div id=content><h2>Head {0}</h2><p>One &amp; <b>two</b>\n three<p>Four<br>five {0}</div><div class=comments><p>me too</p></div></body>")
    pages = [(i, f"http://h.example/{i}", page.format(i)) for i in range(3)] + [(8, None, None), (9, "x", "plain text")]
    found = {r.page_id: r.text for r in wrappers.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Head {i}\nOne & two three\nFour five {i}" for i in range(3)}, 8: "", 9: "plain text"}


def test_inline_elements_formulas_and_titles_stay_in_the_text(spark):
    bodies = {
        "<article><header><h1>Title</h1></header><p>Body <a class=link href=/>linked</a> and <em id=x>more</em> end</p></article>": "Title\nBody linked and more end",
        "<article><p>See the <span class=share>share</span> price</p><p>If <math><mi>x</mi><mo>=</mo><mn>1</mn></math> then</article>": "See the share price\nIf x=1 then",
        "<header>Site</header><article><p>Text</p><div class=comments-area><p>me too</p></div><ul class=related-posts><li>Other</ul></article>": "Text",
        "<main>" + "<div>" * 70 + "<p>Deep text</p><nav><ul><li>Menu</ul></nav>" + "</div>" * 70 + "</main>": "Deep text",
    }
    pages = [(i, f"http://h{i}.example/", html) for i, html in enumerate(bodies)]
    found = {r.page_id: r.text for r in wrappers.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == dict(enumerate(bodies.values()))


def test_pages_of_one_host_with_and_without_an_article(spark):
    pages = [(1, "http://h.example/1", "<article><p>In an article</article><div class=box>Beside it</div>"), (2, "http://h.example/2", "<div class=content><p>Another template</div>"),
             (3, None, "<main>No host</main>"), (4, None, "<p>No host either")]
    found = {r.page_id: r.text for r in wrappers.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: "In an article", 2: "Another template", 3: "No host", 4: "No host either"}


def test_text_that_all_pages_of_a_host_share_is_left_out(spark):
    same = "The same long notice on every page of this host, " * 3
    page = ("<div class=site-nav><ul><li><a href=/>Home</a><li><a href=/a>About</a></ul></div><div class=c1><h1>Head {0}</h1><p>" + same + "{0}</p><p>Text {0}</p></div>"
            "<div class=c2><p>" + same + "</p></div><div class=c3><span class=x>More</span></div>")
    pages = [(i, f"http://h.example/{i}", page.format(i)) for i in range(4)] + [(8, "http://one.example/", page.format(8)), (9, "http://h.example/9", None)]
    pages += [(20 + i, f"http://copies.example/{i}", "<div class=ad>Advert %d</div><div class=c1><p>One text</div>" % i) for i in range(3)]
    found = {r.page_id: r.text for r in wrappers.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Head {i}\n{same}{i}\nText {i}" for i in range(4)) and found[9] == ""
    assert found[8].split("\n")[:2] == ["Home", "About"] and {found[20 + i] for i in range(3)} == {"One text"}


def test_derived_records_refer_to_their_source(spark):
    html = b"<title>Hi</title><p>Some <a href='/x'>text</a>"
    rows = [("<urn:uuid:1>", "http://a/", "2024-01-01T00:00:00Z", b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-A: b\r\n\r\n" + html),
            ("<urn:uuid:2>", "http://b/", None, b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG"), ("<urn:uuid:3>", None, None, None)]
    found = warc.derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, payload binary")).collect()
    assert sorted((r.refers_to[-2], r.warc_type) for r in found) == [("1", "conversion"), ("1", "metadata"), ("2", "metadata"), ("3", "conversion"), ("3", "metadata")]
    text = next(r for r in found if r.refers_to == "<urn:uuid:1>" and r.warc_type == "conversion")
    assert text.block == "Some text" and text.source_headers["x-a"] == "b" and text.source_digest == warc.digest(html)
    assert f"WARC-Refers-To: {text.refers_to}\r\n" in text.header and text.content_length == 9
    assert hashlib.sha1(html).digest() == base64.b32decode(text.source_digest[5:])


def test_packed_bodies_and_charsets_of_archived_responses():
    page = "<meta charset=windows-1251><p>Добрый день</p>".encode("cp1251")
    bare = zlib.compressobj(wbits=-15)
    chunked = b"5;x=y\r\n" + page[:5] + b"\r\n" + b"%X\r\n" % len(page[5:]) + page[5:] + b"\r\n0\r\n\r\n"
    for codings, body in (({}, page), ({"content-encoding": "gzip"}, gzip.compress(page[:9]) + gzip.compress(page[9:])),
                          ({"content-encoding": "gzip"}, page), ({"content-encoding": "deflate"}, zlib.compress(page)),
                          ({"content-encoding": "deflate"}, bare.compress(page) + bare.flush()),
                          ({"content-encoding": "zstd"}, zstandard.compress(page)), ({"transfer-encoding": "chunked"}, chunked),
                          ({"transfer-encoding": "chunked"}, page), ({"transfer-encoding": "gzip, chunked"}, b"%x\r\n" % len(gzip.compress(page)) + gzip.compress(page) + b"\r\n0\r\n\r\n")):
        assert warc.plain_body(codings, body) == page, codings
    assert warc.plain_body({"content-encoding": "br"}, page) is None and warc.plain_body({"content-encoding": "gzip"}, gzip.compress(b"")) == b""
    assert "Добрый день" in warc.decoded(page, "text/html")
    assert warc.decoded("é".encode("latin-1"), 'text/html; Charset="ISO-8859-1"') == "é"
    assert warc.decoded("\ufeffé".encode("utf-16"), "text/html").endswith("é") and warc.decoded("é".encode(), "text/html; charset=undefined") == "é"


def test_short_benchmark_items_are_found_as_whole_words(spark):
    items = ["Paris", "a b", " ", "", None, "北京大学", "paris", "x"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [*ODD, "comparison parish", "In PARIS, a  b", "paris", "我在北京大学学习", "été a b", "a bé", "x" * 50_000 + " x"]
    found = {(r.doc_id, r.item_id, r.edits, r.end_char) for r in contamination.find_items(_docs(spark, texts), benchmark).collect()}
    expected = set()
    for doc, text in enumerate(texts):
        for item, sought in enumerate(items):
            if text and sought and sought.strip():
                edge = r"[0-9a-z\u00C0-\u024F]"
                a, b = (f"(?<!{edge})", f"(?!{edge})") if sought.isascii() else ("", "")
                if hit := re.search(a + re.escape(sought.lower()) + b, text.lower()):
                    expected.add((doc, item, 0, hit.end()))
    assert found == expected and len({d for d, *_ in found}) >= 5
    assert contamination.find_items(_docs(spark, texts), benchmark, least_chars=10).count() == 0


def test_long_notices_are_found_wherever_they_stand(spark):
    notice = " ".join(f"term{i}" for i in range(450))
    texts = ["yy " * before + notice + " zz" * 700 for before in (0, 333, 799)] + [notice[:len(notice) // 2]]
    found = licences.scan_licences(_docs(spark, texts), notices=licences.NOTICES | {"long": notice}).orderBy("doc_id").collect()
    assert [r.labels for r in found] == ["long", "long", "long", ""]


def test_long_repetitive_texts_and_items_take_bounded_memory():
    import pyarrow as pa

    points, offsets = contamination.characters(pa.array(["-" * 100_000, "x" + "-" * 300, "-" * 90 + "x" + "-" * 309]))
    items = contamination.Items(pa.array([1, 2]), pa.array(["-" * 400, "abcdefghijklmno"]))
    tracemalloc.start()
    bands = items.bands(points, offsets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 400e6
    # The item and a text share all their q-grams on the diagonals where it fits, fewer at the ends.
    found = {(t, b) for t, i, b in bands.tolist() if i == 0}
    width = 25
    for text, size in ((0, 100_000),):
        expected = set()
        for band in range(-1, (size + 400) // width + 1):
            shared = sum(max(0, min(size - 10, d + 390) - max(0, d) + 1) for d in range(band * width - 400, (band + 2) * width - 400))
            if shared >= 400 + 1 - 10 - 24 * 10:
                expected.add((text, band))
        assert {x for x in found if x[0] == text} == expected


def test_a_worker_gives_up_a_tool_that_other_work_does_not_need():
    class Tool:
        """Stands for a tokenizer with the words that it remembers."""

    batch = pa.RecordBatch.from_arrays([pa.array(["a"])], ["text"])
    tool = texts.worker_tool(Tool)
    assert [b.num_rows for b in texts.slices([batch], "text", tool=tool)] == [1] and texts.worker_tool(Tool) is tool
    gone = weakref.ref(tool)
    del tool
    assert [b.num_rows for b in texts.slices([batch], "text")] == [1]
    assert gone() is None
