"""Main text of web pages by tag-path ratios.

Text is grouped by the path of block tags from the root to it.  For each path
the text length and the punctuation are summed and divided by the number of text
blocks.  Both ratios are laid out in page order, smoothed over neighbouring
blocks, and fused by multiplication.  Paths whose fused ratio passes a threshold
select the content, and with them everything else inside the element that holds
them: headings, short paragraphs, lists and tables of the article.  Page furniture
(menus, page headers and footers, sidebars, forms, adverts, notices, comments) is
left out, unless the article itself lies in an element that looks like it.

Defined results: null and empty pages, and pages without text, give an empty
string.  Character references are decoded, white space inside a block becomes one
space, and blocks are joined by an empty line.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lexiflow.llm.byte_bpe import slices, with_column

#: Elements without text to read.
SKIPPED = frozenset("audio button canvas datalist head iframe input math noscript object script select style svg template "
                    "textarea title video".split())
#: Elements around an article's text at most, never part of it.
AROUND = frozenset("aside dialog footer form menu nav".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Blocks that end an open paragraph.
CLOSES_P = frozenset("address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 "
                     "h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: An open element that the next of its kind ends, with the elements that shield it.
SIBLINGS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
            "option": ({"option"}, {"select"})}
#: Words in a class, id or role that mark page furniture.
FURNITURE = frozenset("ad ads adsense advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments "
                      "complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar "
                      "navigation newsletter notice notices pagination popup promo promoted promotion recommended related replies "
                      "reply respond share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar "
                      "widget".split())
PUNCTUATION = re.compile(r"[.,;:!?。,、;:!?؟،…]")
_WORDS = re.compile(r"[a-z]+")


def _hidden(attributes) -> bool:
    return any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attributes)


class PageBlocks(HTMLParser):
    """Collects the text blocks of a page, each with its path of block elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, skipped, number of the element
        self.furniture: set[tuple[str, int]] = set()
        self.blocks: list[tuple[tuple[tuple[str, int], ...], str]] = []
        self.parts: list[str] = []
        self.elements = 0

    def end_block(self):
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.blocks.append((tuple((tag, n) for tag, _, n in self.open if tag not in INLINE), text))

    def _furniture(self, tag: str, attributes) -> bool:
        if tag in AROUND:
            return True
        if tag == "header" and not {t for t, _, _ in self.open} & {"article", "main"}:
            return True
        if tag in ("html", "body", "article", "main"):
            return False
        marks = " ".join(v.lower() for k, v in attributes if v and k in ("class", "id", "role"))
        return bool(marks and FURNITURE.intersection(_WORDS.findall(marks))) or _hidden(attributes)

    def _close(self, at: int):
        if any(tag not in INLINE for tag, _, _ in self.open[at:]):
            self.end_block()
        del self.open[at:]

    def _close_last(self, tags, shields):
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in tags:
                return self._close(at)
            if self.open[at][0] in shields:
                return None

    def handle_starttag(self, tag, attrs):
        if tag == "br" or tag == "hr":
            self.parts.append(" ")
        if tag in CLOSES_P:
            self._close_last({"p"}, {"button", "td", "th", "table"})
        if tag in SIBLINGS:
            self._close_last(*SIBLINGS[tag])
        if tag not in INLINE:
            self.end_block()
        if tag not in VOID:
            self.elements += 1
            skipped = bool(self.open and self.open[-1][1]) or tag in SKIPPED or tag in INLINE and _hidden(attrs)
            self.open.append((tag, skipped, self.elements))
            if not skipped and tag not in INLINE and self._furniture(tag, attrs):
                self.furniture.add((tag, self.elements))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        shields = () if tag not in INLINE else {t for t, _, _ in self.open if t not in INLINE}
        self._close_last({tag}, shields)

    def handle_data(self, data):
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)


def _without_furniture(blocks, furniture):
    """The blocks outside ``furniture``; elements around the article don't count as such.

    A main element in furniture is the article, and so is the longest article
    element there, unless the text outside has a headline or an article and is
    longer.  On pages without either, it is the element that holds most of the
    text, or nearly all where a headline stands outside: long comments below a
    text are not the article.
    """
    held, around, free, outside = defaultdict(int), {}, 0, set()
    for path, text in blocks:
        for at in range(len(path) - 1, -1, -1):
            if path[at] in furniture or path[at][0] in ("article", "main"):
                held[path[at]] += len(text)
                around[path[at]] = path[: at + 1]
            if path[at] in furniture:
                break
        else:
            free += len(text)
            outside.update(tag for tag, _ in path)
    headed = not outside.isdisjoint(("h1", "h2", "article", "main"))
    inside = [e for e in held if not furniture.isdisjoint(around[e])]
    if found := [e for e in inside if e[0] == "main"] or [e for e in inside if e[0] == "article"]:
        article = max(found, key=held.get)
        holds = article[0] == "main" or not headed or held[article] > free
    else:
        article = max((e for e in inside if e[0] not in ("aside", "footer", "header", "menu", "nav")), key=held.get, default=None)
        holds = article and outside.isdisjoint(("article", "main")) and held[article] > (4 if headed else 1) * free
    if holds:
        furniture = furniture.difference(around[article])
    return [(path, text) for path, text in blocks if furniture.isdisjoint(path)]


def content_blocks(html: str, spread: int = 2, threshold: float = 0.5) -> list[str]:
    """The text blocks of the article in ``html``, in page order.

    ``spread`` is the number of neighbours smoothed over on each side, and a
    path is content when its fused ratio reaches ``threshold`` times the mean.
    """
    page = PageBlocks()
    page.feed(html)
    page.close()
    page.end_block()
    blocks = _without_furniture(page.blocks, page.furniture) if page.furniture else page.blocks
    if not blocks:
        return []
    paths = [tuple(tag for tag, _ in path) for path, _ in blocks]
    sums = defaultdict(lambda: np.zeros(3))
    for path, (_, text) in zip(paths, blocks):
        sums[path] += (len(text), len(PUNCTUATION.findall(text)), 1)
    ratios = np.array([(sums[p][0] / sums[p][2], 1 + sums[p][1] / sums[p][2]) for p in paths])
    kernel = np.exp(-0.5 * (np.arange(-spread, spread + 1) / max(1, spread / 2)) ** 2)
    share = np.convolve(np.ones(len(paths)), kernel, "full")[spread : spread + len(paths)]
    fused = np.prod([np.convolve(r, kernel, "full")[spread : spread + len(paths)] / share for r in ratios.T], axis=0)
    by_path = defaultdict(list)
    for path, value in zip(paths, fused):
        by_path[path].append(value)
    chosen = {path for path, values in by_path.items() if np.mean(values) >= threshold * fused.mean()}
    return [text for (path, text), inside in zip(blocks, _inside_content(blocks, paths, chosen)) if inside]


def _inside_content(blocks, paths, chosen) -> list[bool]:
    """Whether each block lies in the article: the element for it that holds most of the chosen text, or else
    the innermost one that holds all of it and the headline.
    """
    held, total = defaultdict(int), 0
    for (path, text), tags in zip(blocks, paths):
        if tags in chosen:
            total += len(text)
            for element in path:
                held[element] += len(text)
    article = next((e for path, _ in blocks for e in path if e[0] in ("article", "main") and 2 * held[e] > total), None)
    if article is None:
        first = next((i for i, tags in enumerate(paths) if tags in chosen), 0)
        # The headline is the last one of the highest rank up to where the text begins.
        headline = next(([i] for rank in ("h1", "h2") for i in range(first, -1, -1) if rank in paths[i]), [])
        around = commonprefix([blocks[i][0][:-1] for i in [*headline, *(i for i, tags in enumerate(paths) if tags in chosen)]])
        article = around[-1] if around else None
    return [article is None or article in path for path, _ in blocks]


def extract_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page."""
    schema = T.StructType([f for f in pages.schema.fields if f.name != text_column] + [T.StructField(text_column, T.StringType())])

    def run(batches):
        for batch in slices(batches):
            texts = ["\n\n".join(content_blocks(html or "")) for html in batch.column(html_column).to_pylist()]
            yield with_column(batch, text_column, pa.array(texts, pa.string()))

    return pages.mapInArrow(run, schema)
