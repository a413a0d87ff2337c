"""Text blocks of a web page and the tree of containers around them.

Everything here takes time in proportion to the page, however broken its markup is.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# Elements that hold no article text, wherever they stand.
SKIPPED = {"head", "script", "style", "noscript", "template", "nav", "footer", "aside", "form", "button", "select",
           "textarea", "iframe", "object", "svg", "canvas", "audio", "video", "dialog", "menu"}
# Words in a class, id or role that mark page furniture and reader comments, if no others but
# words for layout stand beside them. Otherwise they only raise a suspicion.
FURNITURE = {"ad", "ads", "adv", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
             "comment", "comments", "consent", "cookie", "cookies", "discussion", "disqus", "footer", "masthead", "menu",
             "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "pager", "popup", "promo",
             "promoted", "related", "replies", "respond", "share", "sharing", "sidebar", "social", "sponsor",
             "sponsored", "subscribe", "toolbar", "widget"}
LAYOUT = {"area", "bar", "block", "bottom", "box", "container", "inner", "item", "left", "list", "outer", "right", "section",
          "site", "slot", "top", "wrap", "wrapper"}
CONTAINERS = {"article", "body", "div", "main", "section", "td"}
BLOCKS = CONTAINERS | {"address", "blockquote", "caption", "center", "dd", "details", "dl", "dt", "fieldset", "figcaption",
                       "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "ol", "p",
                       "pre", "summary", "table", "tbody", "tfoot", "th", "thead", "tr", "ul"} | SKIPPED
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}
# A start tag of the key closes an open element of the values without an end tag of its own.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}

_START = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*+))")
_STOP = re.compile(r">|=\s*+([\"'])")
_ATTRIBUTE = re.compile(r"(?<![^\s=/])([^\s=/]++)\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]++))")
_NAMES = re.compile(r"[a-z]+")
_DIGITS = re.compile(r"\d+")
_HEADINGS = {"h1", "h2", "h3"}


@dataclass
class Page:
    """Blocks of text in order and the containers that hold them.

    Containers are numbered in order of their start; the first is the page itself. Two containers with
    one ``path`` have the same tags and classes from the page's root down to them.
    """

    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    in_heading: list[bool] = field(default_factory=list)
    owners: list[int] = field(default_factory=list)
    parents: list[int] = field(default_factory=lambda: [0])
    paths: list[int] = field(default_factory=lambda: [0])
    tags: list[str] = field(default_factory=lambda: [""])
    suspects: list[int] = field(default_factory=list)

    def totals(self, values: list[int]) -> list[int]:
        """Sum of a value of the blocks inside each container."""
        sums = [0] * len(self.parents)
        for owner, value in zip(self.owners, values):
            sums[owner] += value
        for i in range(len(sums) - 1, 0, -1):
            sums[self.parents[i]] += sums[i]
        return sums

    def spread(self, chosen: list[bool]) -> list[bool]:
        """Whether a container or any around it is chosen."""
        found = chosen[:1]
        for parent, own in zip(self.parents[1:], chosen[1:]):
            found.append(own or found[parent])
        return found

    def plain_chars(self) -> list[int]:
        """Characters of each block, less two for each one in a link."""
        return [max(0, len(text) - 2 * links) for text, links in zip(self.texts, self.link_chars)]

    def without(self, dropped: list[bool]) -> Page:
        kept = [i for i, owner in enumerate(self.owners) if not dropped[owner]]
        texts, links, headings, owners = ([c[i] for i in kept] for c in (self.texts, self.link_chars, self.in_heading, self.owners))
        return Page(texts, links, headings, owners, self.parents, self.paths, self.tags)


class _Tags:
    """Reads a page from tag to tag without reading any stretch twice."""

    def __init__(self, page: str) -> None:
        self.page, self.last_end, self.quotes = page, page.rfind(">"), True

    def after(self, at: int) -> tuple[int, int, bool, str, str] | None:
        """Begin and end of the next tag, whether it is an end tag, its name and attributes; comments have no name."""
        found = _START.search(self.page, at)
        if not found:
            return None
        begin, inside = found.span()
        if found[1]:
            end = self.page.find("-->", inside)
            return begin, end + 3 if end >= 0 else len(self.page), False, "", ""
        if inside > self.last_end:
            return None
        if not found[3]:
            return begin, self.page.find(">", inside) + 1, False, "", ""
        end = self._end(inside)
        return begin, end, bool(found[2]), found[3].lower(), self.page[inside:end - 1]

    def _end(self, inside: int) -> int:
        at = inside
        while self.quotes:
            stop = _STOP.search(self.page, at)
            if stop and not stop[1]:
                return stop.end()
            close = self.page.find(stop[1], stop.end()) if stop else -1
            self.quotes = close >= 0  # after a quote that never ends, all tags end at the next bracket
            at = close + 1
        return self.page.find(">", inside) + 1


def _names(attributes: str) -> tuple[str, set[str]]:
    """Generalised class names, with numbers made equal, and all words of class, id and role."""
    if "=" not in attributes:
        return "", set()
    found = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)}
    classes = ".".join(sorted(_DIGITS.sub("#", c) for c in found.get("class", "").lower().split()))
    return classes, set(_NAMES.findall(" ".join(found.get(k, "") for k in ("class", "id", "role")).lower()))


def read_page(page: str) -> Page:
    """Blocks of a page in order, without scripts, styles, menus and other page furniture.

    An element whose names only hint at furniture goes if it holds no more than half of the
    page's text outside links. A header outside an article goes unless it stands in a container of its own with
    a heading that is no link. Missing and stray end tags are tolerated.
    """
    found, tags, open_tags = Page(), _Tags(page), Counter()
    stack: list[tuple[str, bool, int]] = [("", False, 0)]  # tag, whether it is skipped, container
    pieces: list[str] = []
    links = at = 0
    in_link = False

    def end_block() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            found.texts.append(text)
            found.link_chars.append(links)
            found.in_heading.append(any(open_tags[h] for h in _HEADINGS))
            found.owners.append(stack[-1][2])
        pieces.clear()
        links = 0

    while at < len(page):
        tag = tags.after(at)
        until = tag[0] if tag else len(page)
        if until > at and not stack[-1][1]:
            pieces.append(page[at:until])
            links += (until - at) * in_link
        if not tag:
            break
        _, at, closes, name, attributes = tag
        if name == "a":
            in_link = not closes
        elif name == "br":
            pieces.append(" ")
        elif closes and name in BLOCKS:
            end_block()
            while open_tags[name]:
                last = stack.pop()[0]
                open_tags[last] -= 1
                if last == name:
                    break
        elif not closes and (name in BLOCKS or name in RAW):
            end_block()
            if name in RAW:
                end = re.compile(rf"</{re.escape(name)}\s*+>", re.I).search(page, at)
                at = end.end() if end else len(page)
                continue
            if stack[-1][0] == "p" or stack[-1][0] in CLOSES.get(name, ()):
                open_tags[stack.pop()[0]] -= 1
            if name in VOID:
                continue
            _, skipped, inside = stack[-1]
            classes, words = _names(attributes)
            marked = name not in ("body", "html") and words & FURNITURE
            skipped = skipped or name in SKIPPED or bool(marked) and words <= FURNITURE | LAYOUT
            page_header = name == "header" and not (open_tags["article"] or open_tags["main"])
            if not skipped and (name in CONTAINERS or marked or page_header):
                found.parents.append(inside)
                found.paths.append(xxhash.xxh64_intdigest(f"{name}.{classes}", found.paths[inside]) if name in CONTAINERS else found.paths[inside])
                found.tags.append(name)
                inside = len(found.parents) - 1
                if marked or page_header:
                    found.suspects.append(inside)
            stack.append((name, skipped, inside))
            open_tags[name] += 1
    end_block()
    return _without_suspects(found)


def _without_suspects(page: Page) -> Page:
    if not page.suspects:
        return page
    plain = page.plain_chars()
    chars, headings = page.totals(plain), page.totals([n * h for n, h in zip(plain, page.in_heading)])
    dropped = [False] * len(page.parents)
    for i in page.suspects:
        own_header = page.tags[i] == "header" and page.tags[page.parents[i]] not in ("", "body") and headings[i] > 0
        dropped[i] = 2 * chars[i] <= chars[0] and not own_header
    return page.without(page.spread(dropped))
