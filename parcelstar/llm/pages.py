"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that each block of text becomes a line, and menus,
adverts and the like become empty lines. Text lengths summed over a sliding
window of lines surge where the article begins and dive where it ends; the
text between the two is the article. Where a page marks no article, text in
links doesn't count, and a change of the surrounding block leaves empty lines:
site names, menus and copyright lines then stay below the bar by themselves.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Lines in a window; what separates parts of a page leaves as many empty lines.
WINDOW = 3

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/a-zA-Z][^>]*(?:>|\Z)""", re.S | re.I)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""\bhidden\b|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_SPLIT = re.compile(r"[^a-z]+")
_SPACE = re.compile(r"\s+")

#: Elements that don't interrupt a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no article text.
ASIDE = frozenset("nav footer aside button menu dialog".split())
#: Words in the class, id or role of an element that holds no article text.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies consent disqus footer login menu modal nav navbar navigation newsletter notice popup promo "
    "promotion recommended related replies search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split())
#: Those of elements that often have more text than the article.
LONG_NAMES = frozenset("comment comments consent contentinfo cookie cookies disqus footer replies".split())
#: Classes that say what stands inside an element or beside it.
_LAYOUT = re.compile(r"(?<![\w-])(?:has|with|no|without)[-_][\w-]+")

#: Elements that end an open paragraph.
_END_P = frozenset("address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form h1 h2 "
                   "h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split())
#: What else an element ends where it begins.
_ENDS = {"li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",),
         "tbody": ("tr", "thead", "tbody"), "tfoot": ("tr", "thead", "tbody")}
#: Elements that a tag inside them can't end: for cells, list items and so on, and for all others.
_CELLS = frozenset("table td th caption".split())
_WITHIN = {**dict.fromkeys("td th tr thead tbody tfoot caption table".split(), frozenset(["table"])), "li": _CELLS | {"ul", "ol", "menu"},
           "dd": _CELLS | {"dl"}, "dt": _CELLS | {"dl"}, "p": _CELLS | {"button"},
           **dict.fromkeys("article main body html".split(), frozenset())}
#: Blocks that hold paragraphs.
_HOLDERS = frozenset("html body div section center form table tbody tr td article main".split())
#: The article's block has at least this share of the text.
MOST = 0.9
#: Characters outside links in a window that surely make it a part of an article; on pages of short texts, half of the fullest window does.
SURGE = 160
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


def _aside_kind(tag: str, attributes: str, in_article: bool) -> int:
    """0 for an element that may hold article text, 1 for one that doesn't unless it has most of the text, 2 for
    one that doesn't even then, and -1 for a comment marked up as an article."""
    if tag in ASIDE:
        return 2
    if tag in ("form", "header") and not (tag == "header" and in_article) or _HIDDEN.search(attributes):
        return 1
    if tag in ("main", "body", "html"):
        return 0
    kind = 0
    for name, value in _NAMED.findall(attributes):
        if name.lower() == "id" and tag in _HEADINGS:
            continue  # made from the heading's own words
        found = ASIDE_NAMES.intersection(_SPLIT.split(_LAYOUT.sub(" ", value.lower())))
        kind = max(kind, 2 if found & LONG_NAMES else 1 if found else 0)
    return -(kind == 2) if tag == "article" else kind


class _Outline:
    """The elements of a page in order, and its text: ``parts`` has an element's number with a piece of text,
    or None for a line's end, and whether it is in a link.

    Paragraphs, list items and cells without an end tag end where the next one begins.
    """

    def __init__(self, page: str):
        self.tags, self.parents, self.kinds, self.sizes, self.parts = ["html"], [0], [0], [0], []
        self.stack, self.open = [("html", 0)], Counter()
        at = 0
        for m in _TAG.finditer(page):
            self._text(page[at:m.start()])
            at, tag = m.end(), (m[3] or "").lower()
            if tag == "br":
                self._text(" ")
            elif tag and m[2]:
                self._line(tag)
                self._end(tag)
                self._line(tag)
            elif tag:
                self._begin(tag, m[4])
        self._text(page[at:])

    def _text(self, text: str) -> None:
        if text:
            self.parts.append((self.stack[-1][1], text, self.open["a"] > 0))
            if not self.open["a"]:  # menus are links
                self.sizes[self.stack[-1][1]] += len(text.strip())

    def _line(self, tag: str) -> None:
        if tag not in INLINE:
            self.parts.append((self.stack[-1][1], None, False))

    def _begin(self, tag: str, attributes: str) -> None:
        if tag in _END_P:
            self._end("p")
        for other in _ENDS.get(tag, ()):
            self._end(other)
        self._line(tag)
        if tag in VOID or attributes.endswith("/"):
            return
        number, kind = self.stack[-1][1], _aside_kind(tag, attributes, self.open["article"] + self.open["main"] > 0)
        if kind or tag not in INLINE:
            self.parents.append(number)
            number = len(self.tags)
            self.tags.append(tag)
            self.kinds.append(kind)
            self.sizes.append(0)
            self.parts.append((number, None, False))
        self.stack.append((tag, number))
        self.open[tag] += 1

    def _end(self, tag: str) -> None:
        if not self.open[tag]:
            return
        within = _WITHIN.get(tag, _CELLS)
        for k in range(len(self.stack) - 1, 0, -1):
            other = self.stack[k][0]
            if other == tag:
                self.open.subtract(t for t, _ in self.stack[k:])
                del self.stack[k:]
                return
            if other in within or (tag in INLINE and other not in INLINE and other != "p"):
                return

    def left_out(self) -> list[bool]:
        """Whether each element is left out: those that hold no article text, but for any around the article or most of the text."""
        n, kinds, parents = len(self.tags), self.kinds, self.parents
        plain = [True] * n  # outside all elements that may be left out
        for i in range(1, n):
            plain[i] = plain[parents[i]] and kinds[i] <= 0
        rest = sum(size for size, p in zip(self.sizes, plain) if p)
        sizes = self.sizes[:]  # text without that of comments and the like
        for i in range(n - 1, 0, -1):
            sizes[parents[i]] += sizes[i] if kinds[i] < 2 else 0
        around, known = {0}, False
        for tag in ("main", "article"):
            found = [i for i in range(n) if self.tags[i] == tag]
            if found:
                known, i = True, min(found, key=lambda i: (kinds[i] != 0, -sizes[i]))
                if tag == "main" or 2 * sizes[i] > rest:  # not just a teaser
                    while i not in around:
                        around.add(i)
                        i = parents[i]
        out = [False] * n
        for i in range(1, n):
            large = kinds[i] == 1 and not known and 2 * sizes[i] > sizes[0]
            out[i] = out[parents[i]] or (kinds[i] > 0 and i not in around and not large)
        return out

    def block(self, sizes: list[int]) -> int:
        """The smallest block with :data:`MOST` of the text, whose ``sizes`` are given by element."""
        sizes = sizes[:]
        for i in range(len(sizes) - 1, 0, -1):
            sizes[self.parents[i]] += sizes[i]
        return max(i for i, size in enumerate(sizes) if not i or self.tags[i] in _HOLDERS and size >= max(1, MOST * sizes[0]))

    def holder(self, i: int) -> int:
        """The block around or at an element."""
        while self.tags[i] not in _HOLDERS:
            i = self.parents[i]
        return i

    def within(self, block: int) -> list[bool]:
        """Whether each element is in ``block`` or in an article."""
        inside = [block == 0] + [False] * (len(self.tags) - 1)
        for i in range(1, len(inside)):
            inside[i] = i == block or self.tags[i] in ("article", "main") or inside[self.parents[i]]
        return inside


class _Line(NamedTuple):
    text: str
    plain: int  # characters outside links
    element: int


_EMPTY = _Line("", 0, 0)


def text_lines(outline: _Outline) -> list[_Line]:
    """The lines of text of a page, with :data:`WINDOW` empty ones where the article may begin or end.

    That is at the bounds of articles, and at elements that are left out, unless they stand among the article's paragraphs.
    """
    out = outline.left_out()
    inside = outline.within(outline.block([0 if o else s for o, s in zip(out, outline.sizes)]))
    article = [0] * len(out)  # the innermost one around each element
    for i in range(1, len(out)):
        article[i] = i if outline.tags[i] in ("article", "main") else article[outline.parents[i]]
    lines, line, at, skips = [], [], 0, False

    def end_line(gap: bool = False) -> None:
        if text := _SPACE.sub(" ", html.unescape("".join(t for _, t, _ in line))).strip():
            lines.append(_Line(text, sum(len(t.strip()) for _, t, linked in line if not linked), line[0][0]))
        line.clear()
        if gap:
            lines.extend([_EMPTY] * WINDOW)

    for number, text, linked in outline.parts:
        if out[number]:
            if not skips:
                end_line(gap=not inside[outline.parents[number]])
            skips = True
            continue
        skips = False
        if article[number] != at:
            end_line(gap=True)
            at = article[number]
        if text is None:
            end_line()
        else:
            line.append((number, text, linked))
    end_line()
    return lines


def _dense(lines: list[_Line], holders: list[int]) -> list[bool]:
    """Whether each line is in a window full of text. No window has text of two blocks."""
    spread = []  # numbers of lines, None for empty ones
    for i, holder in enumerate(holders):
        spread += [None] * (WINDOW - 1) * (i > 0 and holder != holders[i - 1]) + [i]
    lengths = [0 if i is None else lines[i].plain for i in spread]
    totals = [sum(lengths[k:k + WINDOW]) for k in range(len(spread))]
    bar, dense = min(SURGE, max(totals) / 2), [False] * len(lines)
    for k, total in enumerate(totals):
        if total >= bar:
            for i in spread[k:k + WINDOW]:
                if i is not None:
                    dense[i] = True
    return dense


def _unmarked_article(outline: _Outline, lines: list[_Line]) -> list[_Line]:
    """The article of a page that marks none: the block with most of the dense text.

    If that block has the first text of the page, the article begins where text surges, or at a heading before that and
    after any menu; if it has the last, the article ends with the last dense text and what follows in the same block.
    """
    lines = [x for x in lines if x.text]
    if not lines:
        return []
    holders = [outline.holder(x.element) for x in lines]
    dense, sizes = _dense(lines, holders), [0] * len(outline.tags)
    for line, holder, d in zip(lines, holders, dense):
        sizes[holder] += line.plain * d
    block = outline.block(sizes)
    inside = outline.within(block)
    if sum(inside[h] for h in holders) == 1:  # a paragraph
        inside = outline.within(outline.holder(outline.parents[block]))
    held = [i for i, h in enumerate(holders) if inside[h]]
    surges = [i for i in held if dense[i]]
    start, end = held[0], held[-1]
    if start == 0:
        start = surges[0]
        while start and holders[start - 1] == holders[start]:
            start -= 1
        i = start - 1
        while i >= 0 and lines[i].plain:
            start = i if outline.tags[lines[i].element] in _HEADINGS else start
            i -= 1
    if end == len(lines) - 1:
        end = surges[-1]
        while end + 1 < len(lines) and holders[end + 1] == holders[end]:
            end += 1
    return lines[start:end + 1]


def main_text(page: str | None) -> str:
    """The article of a page, a block to a line; empty if the page has no text."""
    outline = _Outline(page or "")
    lines = text_lines(outline)
    if not {"article", "main"}.intersection(outline.tags):
        return "\n".join(x.text for x in _unmarked_article(outline, lines))
    lengths = [len(x.text) for x in lines] + [0] * WINDOW
    best, total, start, held = (0, 0, 0), sum(lengths[:WINDOW]), None, 0
    for i in range(len(lines)):  # total: text in the window that begins at line i
        if lengths[i] and start is None:
            start, held = i, 0  # surge
        held += lengths[i]
        total += lengths[i + WINDOW] - lengths[i] if i + WINDOW < len(lengths) else -lengths[i]
        if start is not None and not total:
            best, start = max(best, (held, -start, i + 1)), None  # dive
    return "\n".join(x.text for x in lines[-best[1]:best[2]] if x.text)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` in place of the markup, and its length ``n_chars``.

    Null and empty pages have an empty text. Other columns stay as they are,
    but for earlier ones named ``text`` or ``n_chars``, which are replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x) for x in batch.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             [*kept, "text", "n_chars"])

    schema = pages.select(*kept).schema.add("text", "string").add("n_chars", "long")
    return pages.select(*kept, html_col).mapInArrow(run, schema)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html"))
