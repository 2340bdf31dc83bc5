"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one per block element. Elements that never hold
article text (menus, headers, footers, scripts, forms, adverts and the like)
leave blank lines. Text lengths are summed over a sliding window of lines: the
text surges where a window first holds some and dives where it holds none, and
all lines between the two are kept.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

#: Lines that a window spans.
WINDOW = 3
#: Without an article element, stretches with less text than this share of the
#: longest one are page furniture.
LEAST_SHARE = 0.25

RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
FURNITURE = RAW | {"nav", "header", "footer", "aside", "form", "head", "menu", "noscript", "template",
                   "svg", "math", "canvas", "object", "audio", "video", "button", "select", "dialog"}
FURNITURE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert",
                   "menu", "menubar", "form"}
#: Class and id names that mark furniture, alone or put together with each other
#: and with words of place and kind: "site-footer", but not "has-sidebar".
FURNITURE_WORDS = {
    "ad", "ads", "adsense", "advert", "advertisement", "adverts", "advertising", "banner", "breadcrumb",
    "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr",
    "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination",
    "pager", "popup", "promo", "promoted", "related", "share", "sharing", "sidebar", "skip", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
PLACE_WORDS = {
    "", "area", "article", "bar", "block", "bottom", "box", "buttons", "container", "entry", "form", "global",
    "inner", "item", "items", "left", "link", "links", "list", "main", "media", "outer", "page", "post", "posts",
    "primary", "right", "secondary", "section", "site", "slot", "thread", "top", "unit", "wrap", "wrapper"}
#: Furniture whose articles are not the page's own.
OTHER_TEXTS = {"aside", "comment", "comments", "complementary", "disqus", "promo", "promoted", "related", "sidebar",
               "sponsor", "sponsored", "widget"}
#: Elements that group text blocks.
CONTAINERS = {"html", "body", "div", "section", "td", "center", "article", "main"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em",
          "font", "i", "img", "input", "ins", "kbd", "label", "mark", "meta", "link", "nobr", "q", "rp", "rt",
          "ruby", "s", "samp", "small", "source", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
ARTICLE = {"article", "main"}

_MARKUP = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<[!?][^>]*+>?"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>?", re.S)
#: One attribute after the other, so that no value is taken for a name.
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"?|'([^']*+)'?|([^\s>]++)))?")
_NOT_SHOWN = re.compile(r"display\s*:\s*none")
_RAW_ENDS = {tag: re.compile(rf"</{tag}\b[^>]*>?", re.I) for tag in RAW}
_WORD_BREAK = re.compile(r"[^a-z]+")


def _furniture_names(tag: str, attributes: str) -> set[str]:
    """What marks an element as furniture; empty for others."""
    if tag in FURNITURE:
        return {tag}
    if not attributes or tag in ("html", "body") or tag in ARTICLE:
        return set()
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if (name == "hidden" or name == "aria-hidden" and value == "true"
                or name == "style" and _NOT_SHOWN.search(value)):
            return {"hidden"}
        if name == "role" and value in FURNITURE_ROLES:
            return {value}
        if name in ("class", "id"):
            for whole in value.split():
                words = set(_WORD_BREAK.split(whole))
                if words & FURNITURE_WORDS and words <= FURNITURE_WORDS | PLACE_WORDS:
                    return words & FURNITURE_WORDS
    return set()


class _Page:
    """The tags of a page, each with the text before it, and what to skip."""

    def __init__(self, page: str):
        #: Text before the tag, "/" of a closing tag, name, attributes.
        self.tags: list[tuple[str, str, str, str]] = []
        at = 0
        while found := _MARKUP.search(page, at):
            closing, tag = found[1] or "", (found[2] or "").lower()
            self.tags.append((page[at:found.start()], closing, tag, found[3] or ""))
            at = found.end()
            if tag in RAW and not closing:
                end = _RAW_ENDS[tag].search(page, at)
                at = end.end() if end else len(page)
        self.tags.append((page[at:], "", "", ""))

        self.ends: dict[int, int] = {}
        self.furniture: dict[int, set[str]] = {}
        #: Length of all text before each tag.
        self.lengths: list[int] = []
        opened: dict[str, list[int]] = {}
        length = 0
        for i, (text, closing, tag, attributes) in enumerate(self.tags):
            length += sum(map(len, text.split()))
            self.lengths.append(length)
            if not tag:
                continue
            if closing:
                if opened.get(tag):
                    self.ends[opened[tag].pop()] = i
                continue
            if names := _furniture_names(tag, attributes):
                self.furniture[i] = names
            if tag in RAW or tag in VOID or attributes.endswith("/"):
                self.ends[i] = i
            else:
                opened.setdefault(tag, []).append(i)
        self.articles = [i for i, (_, closing, tag, _) in enumerate(self.tags) if tag in ARTICLE and not closing]
        self.own_articles, skipped = [], -1
        for i in sorted({*self.furniture, *self.articles}):
            if i > skipped:
                if i in self.furniture:
                    skipped = self.ends.get(i, i)
                else:
                    self.own_articles.append(i)

    def skip_to(self, i: int) -> int | None:
        """The last tag to skip from furniture that begins at tag ``i``; None if
        the element stays.

        An element with most of the page's text stays, unless an article lies
        beside it. Articles end the skipping of forms, headers and the like,
        which some pages wrap around everything.
        """
        last = len(self.tags) - 1
        end = self.ends.get(i, last)
        if 2 * (self.lengths[end] - self.lengths[i]) > self.lengths[-1]:
            first = self.own_articles[0] if self.own_articles else i
            beside = first < i and self.ends.get(first, last) < i or self.own_articles and self.own_articles[-1] > end
            if not beside:
                return None
        if i not in self.ends or OTHER_TEXTS.isdisjoint(self.furniture[i]):
            k = bisect_right(self.articles, i)
            if k < len(self.articles) and self.articles[k] <= end:
                return self.articles[k] - 1
        return end


def page_lines(page: str) -> list[tuple[str, bool, bool]]:
    """Lines of a page as (text, inside an article element, only links).

    Furniture leaves a whole window of blank lines, but a single one inside an
    article or between text blocks of one parent, so that an advert does not end
    the text.
    """
    lines: list[tuple[str, bool, bool]] = []
    parts: list[str] = []
    plain = in_article = in_link = 0
    # Open containers, and whether a paragraph or the like is open in the last.
    parents, in_block = [-1, 0], False
    # Parents of the last line; of what was removed since, None for a full break.
    before: set[int] = set()
    removed: list[int | None] = []

    def close() -> None:
        nonlocal plain, before
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                # Text right inside a container is a block of it or of its parent.
                around = set(parents[-1:] if in_block else parents[-2:])
                if removed:
                    joined = in_article or all(p in before and p in around for p in removed)
                    lines.extend([("", False, False)] * (1 if joined else WINDOW))
                    removed.clear()
                lines.append((text, in_article > 0, not plain))
                before = around
            parts.clear()
            plain = 0

    whole = _Page(page)
    skipped = -1
    for i, (text, closing, tag, attributes) in enumerate(whole.tags):
        if i <= skipped:
            continue
        if text:
            parts.append(text)
            plain += not in_link and not text.isspace()
        if not tag:
            continue
        if i in whole.furniture and (end := whole.skip_to(i)) is not None:
            if tag in INLINE and tag not in FURNITURE:
                parts.append(" ")
            else:
                close()
                removed.append(parents[-1])
            skipped = end
            continue
        if tag in ARTICLE:
            close()
            if in_article <= (1 if closing else 0):
                removed.append(None)
            in_article = max(0, in_article + (-1 if closing else 1))
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            parts.append(" ")
        elif tag not in INLINE:
            close()
        if tag in CONTAINERS:
            in_block = False
            if not closing:
                parents.append(i + 1)
            elif len(parents) > 2:
                parents.pop()
        elif tag not in INLINE:
            in_block = not closing
    close()
    return lines


def main_text(page: str | None) -> str:
    """The article of one page, its blocks joined by line feeds."""
    lines = page_lines(page or "")
    has_article = any(inside for text, inside, _ in lines)
    weight = [len(text) if inside or not has_article and not links else 0 for text, inside, links in lines]
    window = sum(weight[:WINDOW])
    stretches, start = [], None
    for i in range(len(lines) + 1):
        if window and start is None:
            start = i
        elif not window and start is not None:
            stretches.append((start, i))
            start = None
        if i < len(lines):
            window += (weight[i + WINDOW] if i + WINDOW < len(lines) else 0) - weight[i]
    if start is not None:
        stretches.append((start, len(lines)))
    lengths = [sum(weight[a:b]) for a, b in stretches]
    least = 0 if has_article else LEAST_SHARE * max(lengths, default=0)
    kept = []
    for (a, b), length in zip(stretches, lengths):
        if length < least:
            continue
        while not weight[a]:
            a += 1
        while not weight[b - 1]:
            b -= 1
        kept += [text for text, inside, _ in lines[a:b] if text and (inside or not has_article)]
    return "\n".join(kept)


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Null, empty and markup-only pages give an empty text. Other columns are not
    read; repeated rows give repeated rows.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page) for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(text) for text in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(
        extract, "page_id long, url string, text string, n_chars long")
