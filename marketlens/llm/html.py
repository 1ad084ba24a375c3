"""HTML pages as trees of block elements with their text, tolerant of missing end tags."""

from __future__ import annotations

import re
from html.parser import HTMLParser

#: Elements inside a line of text, formulas included; everything else begins and ends a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math q rp rt ruby s samp small span strike "
             "strong sub sup svg time tt u var wbr "
             "mi mn mo ms mtext mrow mfrac msqrt mroot msub msup msubsup munder mover munderover mtable mtr mtd semantics".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without text of the page.
SILENT = set("head title script style noscript template svg annotation iframe object canvas audio video select option textarea button".split())
#: Start tags that end an open element of the same kind, up to the element that may hold several.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDERS = set("ul ol dl table tbody thead tfoot article section main div aside nav header footer blockquote body form figure details".split())
#: Elements, and words in a class, id or role, that mark what isn't the article.
ASIDE = set("nav header footer aside form menu dialog address ad ads advert advertisement adverts banner sponsored promo sidebar comment comments "
            "comment-list respond cookie cookies consent notice popup modal newsletter subscribe breadcrumb breadcrumbs navigation navbar menubar "
            "complementary contentinfo search share social related widget pagination disqus legal copyright".split())
#: Words that say the same at the beginning of a longer name, as in comments-area or related-posts.
ASIDE_FIRST = set("comment comments related cookie cookies newsletter breadcrumb breadcrumbs sidebar menu nav navbar advert sponsored".split())
MAIN = {"article", "main"}
#: Elements nested deeper count as part of the one around them, unless they leave the article.
DEPTH = 60


def leaves_article(name: str, in_main: bool) -> bool:
    """Whether an element (its tag, class, id and role, joined by dots) isn't part of the article around it; an article's own header is."""
    tag, *marks = name.split(".")
    if tag in ASIDE and not (in_main and tag == "header"):
        return True
    return any(m in ASIDE or re.split("[-_]", m)[0] in ASIDE_FIRST for m in marks)


class Page(HTMLParser):
    """``blocks``: (path, text) of each block in page order; ``links``: targets; ``title``.

    A path lists the open block elements from the outside, each with its class,
    id and role, joined by ``>``. White space within a block is one blank.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []
        self.parts: list[str] = []
        self.blocks: list[tuple[str, str]] = []
        self.links: list[str] = []
        self.title = ""
        self.silent = 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append((">".join(name for _, name in self.open if name), text))
        self.parts = []

    def pop(self, at: int) -> None:
        self.end_block()
        for tag, _ in self.open[at:]:
            self.silent -= tag in SILENT
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        named = {k: v or "" for k, v in attrs}
        if tag == "a" and named.get("href"):
            self.links.append(named["href"])
        marks = " ".join(named.get(k, "") for k in ("class", "id", "role")).lower().split()
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            elif tag == "br":
                self.parts.append(" ")
            return
        if tag in INLINE and tag not in SILENT:
            return
        if tag == "body" and self.silent:  # a head without an end
            self.pop(next(i for i, (open_tag, _) in enumerate(self.open) if open_tag in SILENT))
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in SIBLINGS.get(tag, ()) or self.open[i][0] == "p" and tag in HOLDERS:
                self.pop(i)
                break
            if self.open[i][0] in HOLDERS:
                break
        if tag not in SILENT or tag not in INLINE:
            self.end_block()
        name = ".".join([tag, *marks]).replace(">", "")
        if len(self.open) >= DEPTH and (not leaves_article(name, True) or any(leaves_article(deep, True) for _, deep in self.open[DEPTH:] if deep)):
            name = ""
        self.open.append((tag, name))
        self.silent += tag in SILENT

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE and tag not in SILENT:
            return
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if at is not None:
            self.pop(at)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
        elif self.open[-1][0] == "title":
            self.title = " ".join((self.title + data).split())
