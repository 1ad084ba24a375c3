"""Main text of web pages, by wrappers inferred from all pages of a host.

A wrapper is a union-free regular expression over the blocks of a page: a tree
of elements, each of which stands once, is optional or repeats, with slots for
text. It starts as one page. Each further page is aligned with it: elements
that only one of them has become optional, runs that recur become one repeated
group, and texts that differ turn fixed text into a slot. Slots outside the
menus, headers, adverts and the like are the main text; text that is the same
on all pages belongs to the template, whatever its elements are called.
"""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketlens.llm.html import MAIN, Page, leaves_article
from marketlens.llm.texts import SLICE_BYTES, slices

#: The most elements in a group that is recognised as repeated.
GROUP = 4
#: Different pages that show a text to be fixed where every page has it, and where only some have it: two of many may be copies of one article.
FIXED, FIXED_OPTIONAL = 2, 3
#: Partial wrappers of a host are merged in this many parts first.
PARTS = 32


def _digest(texts: list[str]) -> str:
    return hashlib.blake2b("\n".join(texts).encode("utf-8", "replace"), digest_size=8).hexdigest()


def _aside(path: str) -> bool:
    in_main = False
    for name in path.split(">"):
        if leaves_article(name, in_main):
            return True
        in_main = in_main or not MAIN.isdisjoint(name.split("."))
    return False


def page_tree(page: Page) -> dict:
    """A page's wrapper of its own: nested elements, and where one holds text, ``text`` and ``pages``.

    ``text`` is a digest of all that the page has at this path, so a menu of
    several entries is one text; ``pages`` has a digest of the page without its
    menus and adverts, so copies of a page count once.
    """
    whole = defaultdict(list)
    for path, text in page.blocks:
        whole[path].append(text)
    digests = {path: _digest(texts) for path, texts in whole.items()}
    pages = [_digest([text for path, text in page.blocks if not _aside(path)])]
    root: dict = {"name": "", "times": "1", "inside": []}
    for path, text in page.blocks:
        at = root
        for name in path.split(">") if path else []:
            if not at["inside"] or at["inside"][-1]["name"] != name or "text" in at["inside"][-1] and at["inside"][-1]["name"].split(".")[0] in ("p", "li"):
                at["inside"].append({"name": name, "times": "1", "inside": []})
            at = at["inside"][-1]
        at["text"], at["pages"] = digests[path], pages
    return folded(root)


def folded(tree: dict) -> dict:
    """The tree with every run of equal groups of neighbours as one repeated group."""
    inside: list[dict] = []
    for child in map(folded, tree["inside"]):
        inside.append(child)
        for n in range(1, GROUP + 1):
            if len(inside) >= 2 * n and [x["name"] for x in inside[-n:]] == [x["name"] for x in inside[-2 * n:-n]]:
                last = [aligned(a, b) | {"times": "+"} for a, b in zip(inside[-2 * n:-n], inside[-n:])]
                inside[-2 * n:] = last
                break
    return tree | {"inside": inside}


def aligned(a: dict, b: dict) -> dict:
    """The wrapper that matches whatever one of two wrappers of the same element matches."""
    left, right = a["inside"], b["inside"]
    inside = []
    for kind, i, i2, j, j2 in SequenceMatcher(None, [x["name"] for x in left], [x["name"] for x in right], autojunk=False).get_opcodes():
        if kind == "equal":
            inside += [aligned(x, y) for x, y in zip(left[i:i2], right[j:j2])]
        else:
            inside += [x | {"times": "*" if x["times"] in "+*" else "?"} for x in left[i:i2] + right[j:j2]]
    times = a["times"] if a["times"] == b["times"] else "*" if {"*", "?"} & {a["times"], b["times"]} else "+"
    out = {"name": a["name"], "times": times, "inside": inside}
    if texts := [x for x in (a, b) if "text" in x]:
        out["text"] = texts[0]["text"] if texts[0]["text"] == texts[-1]["text"] else None
        out["pages"] = sorted({page for x in texts for page in x["pages"]})[:FIXED_OPTIONAL]
    return folded(out) if len({x["name"] for x in inside}) < len(inside) else out


def main_slots(wrapper: dict) -> tuple[set[str], set[str]]:
    """Paths of the wrapper's text slots that belong to the main text: those inside an article or main element, and the others.

    Of the others, places go whose whole text is the same on all pages that have them.
    """
    inner: set[str] = set()
    others: dict[str, list[tuple[dict, bool]]] = defaultdict(list)
    ahead = [(wrapper, "", False, False)]
    while ahead:
        node, path, main, optional = ahead.pop()
        marks = set(node["name"].split("."))
        if leaves_article(node["name"], main):
            continue
        path, main, optional = f"{path}>{node['name']}".strip(">"), main or bool(marks & MAIN), optional or node["times"] in "?*"
        if "text" in node and main:
            inner.add(path)
        elif "text" in node:
            others[path].append((node, optional))
        ahead += [(x, path, main, optional) for x in node["inside"]]

    def fixed(places: list[tuple[dict, bool]]) -> bool:
        texts, pages = {node["text"] for node, _ in places}, {page for node, _ in places for page in node["pages"]}
        return len(texts) == 1 and None not in texts and len(pages) >= (FIXED_OPTIONAL if all(optional for _, optional in places) else FIXED)

    return inner, {path for path, places in others.items() if not fixed(places)}


def main_text(page: Page, inner: set[str], others: set[str]) -> str:
    """The page's text in article and main elements, or in the other main slots where the page has none there."""
    text = [text for path, text in page.blocks if path in inner] or [text for path, text in page.blocks if path in others]
    return "\n".join(text)


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper per host for the pages of this task."""
    wrappers: dict[str, dict] = {}

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(wrappers, pa.string()), pa.array(map(json.dumps, wrappers.values()), pa.string())], ["host", "wrapper"])

    for batch in slices(batches, "html", limit=4 * SLICE_BYTES):
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            page = Page(html)
            if not page.blocks:
                continue
            tree = page_tree(page)
            wrappers[host] = aligned(wrappers[host], tree) if host in wrappers else tree
        if len(wrappers) > 5000:
            yield out()
            wrappers.clear()
    yield out()


def _merged(rows: pd.DataFrame) -> pd.DataFrame:
    trees = [json.loads(x) for x in sorted(set(rows["wrapper"]))]
    tree = trees[0]
    for other in trees[1:]:
        tree = aligned(tree, other)
    return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [json.dumps(tree)]})


def host_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper (JSON) per host from all rows (host, html); a large host's are merged in parts first."""
    partial = pages.mapInArrow(_infer, "host string, wrapper string").withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(PARTS)))
    for keys in (["host", "part"], ["host"]):
        partial = partial.groupBy(*keys).applyInPandas(_merged, "host string, wrapper string")
        partial = partial.withColumn("part", F.lit(0))
    return partial.select("host", "wrapper")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slots: dict[str, tuple[set[str], set[str]]] = {}
    for batch in slices(batches, "html", limit=4 * SLICE_BYTES):
        texts = []
        for html, wrapper in zip(batch["html"].to_pylist(), batch["wrapper"].to_pylist()):
            if wrapper not in slots:
                if len(slots) > 5000:
                    slots.clear()
                slots[wrapper] = main_slots(json.loads(wrapper)) if wrapper else (set(), set())
            texts.append(main_text(Page(html), *slots[wrapper]))
        yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())], ["id", "url", "text"])


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of every page, one line per block.

    Returns one row per row of ``pages``: the id and url columns, ``text`` and
    ``n_chars``. Menus, headers, footers, side bars, notices, adverts, forms,
    scripts, styles and comments are left out, and outside article and main
    elements also what is the same on all pages of a host; character references decoded and
    white space inside a block made one blank. Null or empty pages give an
    empty text. Pages without a readable host share one wrapper.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.coalesce(html_column, F.lit("")).alias("html"),
                        F.lower(F.coalesce(F.regexp_extract(url_column, r"^[^:/]*:?//(?:[^/@]*@)?([^/:?#]+)", 1), F.lit(""))).alias("host"))
    wrappers = host_wrappers(rows.select("host", "html"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.join(wrappers, "host", "left").select("id", "url", "html", "wrapper").mapInArrow(_extract, f"id {kind}, url string, text string")
    return found.select(F.col("id").alias(id_column), F.col("url").alias(url_column), "text", F.length("text").cast("long").alias("n_chars"))
