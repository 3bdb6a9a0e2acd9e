"""Extract the main text of web pages by composite text density.

For every element of a page, the density is its characters per tag, lowered
where many of its characters are links. An element's density sum adds up its
children's densities and is highest where long, link-poor paragraphs stand
side by side: around the article. The lowest density on the way from there to
the page's body is the threshold above which neighbouring parts belong to the
article too.

Class names such as "sidebar" or "comments" hint at other parts of a page, but
also occur on the wrappers of articles. They remove an element only where the
densest text lies outside it.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# A quote without its partner counts as any other character of a tag, and no tag reaches over the next one's start.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^\"<]*\"|'[^'<]*'|[\"'])*+)>", re.DOTALL)
_ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden|style)(?=[\s=/]|$)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.IGNORECASE)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_RAW = set("script style textarea title xmp iframe noembed noframes".split())
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
#: Start tags that end an open element of the listed kinds, which authors may leave open.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
#: Elements that never hold article text.
_ASIDE = set("head nav aside footer form script style noscript template svg button select textarea title iframe dialog menu "
             "object canvas math audio video xmp noembed noframes".split())
#: Words in an element's class, id or role that name other parts of a page.
_OTHER_WORDS = set(
    "ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notices alert popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs pagination pager "
    "sidebar aside widget footer masthead header topbar toolbar share sharing social related recommended newsletter "
    "subscribe subscription signup login search contentinfo complementary".split())
_COMMENT_WORDS = set("comment comments disqus respond replies reply discussion".split())
_REGION = {"article", "main"}
_OTHER, _COMMENTS = 1, 2


class Element:
    """An element of the page with its children (elements and texts) and its density."""

    __slots__ = ("tag", "parent", "parts", "aside", "named", "chars", "tags", "link_chars", "link_tags", "density", "sum")

    def __init__(self, tag: str, parent: Element | None, aside: bool = False, named: int = 0):
        self.tag, self.parent, self.aside, self.named = tag, parent, aside, named
        self.parts: list[Element | str] = []
        self.density = self.sum = 0.0


def _is_hidden(attributes: list[tuple[str, str]]) -> bool:
    return any(
        name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value)
        for name, value in attributes)


def _named(attributes: list[tuple[str, str]], in_region: bool) -> int:
    """Which other part of a page an element's names hint at; a header inside an article is the article's own."""
    words = {word for name, value in attributes if name in ("class", "id", "role") for word in re.split(r"[^a-z]+", value)}
    if _COMMENT_WORDS & words:
        return _COMMENTS
    return _OTHER if (_OTHER_WORDS - {"header"} if in_region else _OTHER_WORDS) & words else 0


def parse(page: str) -> Element:
    """The page's elements as a tree; unclosed and stray tags are tolerated, in time that grows with the page only."""
    root = at = Element("html", None)
    open_: Counter = Counter()  # tags of the elements around the current place
    place = 0

    def leave(to: Element) -> Element:
        """Close all elements up to and including ``to``."""
        inner = at
        while inner is not to.parent:
            open_[inner.tag] -= 1
            inner = inner.parent
        return inner

    while True:
        token = _TOKEN.search(page, place)
        if text := page[place:token.start() if token else len(page)]:
            at.parts.append(html.unescape(text))
        if not token:
            return root
        place = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if token[1]:
            if open_[tag]:
                to = at
                while to.tag != tag:
                    to = to.parent
                at = leave(to)
            continue
        if tag == "html":
            continue
        closed = _ENDS.get(tag) or (set() if tag in _INLINE else {"p"})
        if any(open_[other] for other in closed):
            to, last = at, None
            while to.parent and (to.tag in _INLINE or to.tag in closed):
                last = to if to.tag in closed else last
                to = to.parent
            at = leave(last) if last else at
        attributes = [(name.lower(), value.strip("\"'").lower()) for name, value in _ATTRIBUTE.findall(token[3])]
        in_region = any(open_[region] for region in _REGION)
        aside = tag in _ASIDE or tag == "header" and not in_region or tag != "body" and _is_hidden(attributes)
        element = Element(tag, at, aside, 0 if tag == "body" else _named(attributes, in_region))
        at.parts.append(element)
        if tag in _RAW:
            end = re.compile(f"</{tag}", re.IGNORECASE).search(page, place)
            place = end.start() if end else len(page)
        if tag not in _VOID:
            at = element
            open_[tag] += 1


def in_order(root: Element) -> list[Element]:
    """All elements outside the page's other parts, parents first."""
    out, open_ = [], [root]
    while open_:
        element = open_.pop()
        out.append(element)
        open_ += [x for x in reversed(element.parts) if isinstance(x, Element) and not x.aside]
    return out


def measure(root: Element) -> list[Element]:
    """Compute every element's density and density sum; returns the elements, parents first."""
    elements = in_order(root)
    for e in reversed(elements):
        e.chars = sum(len("".join(x.split())) for x in e.parts if isinstance(x, str))
        e.tags = e.link_chars = e.link_tags = 0
        for x in e.parts:
            if isinstance(x, Element) and not x.aside:
                e.chars += x.chars
                e.tags += x.tags + 1
                e.link_chars += x.link_chars
                e.link_tags += x.link_tags + (x.tag == "a")
        if e.tag == "a":
            e.link_chars = e.chars
    share = root.link_chars / max(root.chars, 1)
    for e in elements:
        tags, link_chars, link_tags = max(e.tags, 1), max(e.link_chars, 1), max(e.link_tags, 1)
        if e.chars:
            base = math.log(e.chars / max(e.chars - e.link_chars, 1) * e.link_chars + share * e.chars + math.e)
            e.density = e.chars / tags * max(math.log(e.chars / link_chars * tags / link_tags), 0) / math.log(max(base, 1) + math.e - 1)
    for e in elements:
        e.sum = sum(x.density for x in e.parts if isinstance(x, Element) and not x.aside)
    return elements


def path_to(element: Element | None) -> list[Element]:
    """An element and all that it lies in, innermost first."""
    path = []
    while element:
        path.append(element)
        element = element.parent
    return path


def densest(elements: list[Element]) -> Element:
    return max(elements, key=lambda e: (e.sum, e.density))


def set_aside(root: Element) -> None:
    """Leave out elements that are named like another part of a page, unless the article lies in them.

    Comments can be longer than what they are about. They are known from where
    the page's first heading, main or article element is not; every other part
    from where the densest text is not.
    """
    elements = in_order(root)
    opening = {e.tag: e for e in reversed(elements) if e.tag == "h1" or e.tag in _REGION}
    around = {id(e) for first in opening.values() for e in path_to(first)}
    for e in elements:
        e.aside = e.named == _COMMENTS and id(e) not in around
    around = {id(e) for e in path_to(densest(measure(root)))}
    for e in in_order(root):
        e.aside = e.named == _OTHER and id(e) not in around


def article(root: Element) -> Element:
    """The element that holds the article.

    Starts at the highest density sum, moves up to an enclosing article or main
    element, and else as long as a neighbour is as dense as the threshold.
    """
    set_aside(root)
    best = densest(measure(root))
    path = path_to(best)
    named = [e for e in path if e.tag in _REGION]
    if named:
        return named[-1]
    threshold = min(e.density for e in path)
    for e in path[:-1]:
        others = [x for x in e.parent.parts if isinstance(x, Element) and not x.aside and x is not e and x.tag not in _INLINE]
        if any(x.density >= threshold and x.chars for x in others):
            best = e.parent
    return best


def blocks(element: Element) -> list[str]:
    """The element's text blocks in page order, each with single spaces."""
    out: list[str] = []
    line: list[str] = []

    def end() -> None:
        if text := " ".join("".join(line).split()):
            out.append(text)
        line.clear()

    open_: list[Element | str | None] = [element]
    while open_:
        x = open_.pop()
        if x is None:
            end()
        elif isinstance(x, str):
            line.append(x)
        elif x.tag == "br":
            line.append(" ")
        elif not x.aside:
            if x.tag not in _INLINE:
                end()
                open_.append(None)
            open_ += reversed(x.parts)
    end()
    return out


def main_text(page: str | None) -> str:
    """The article of one page: its blocks joined by line feeds; empty for null, empty and textless pages."""
    return "\n".join(blocks(article(parse(page)))) if page else ""


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages`` has page_id, url and html. Returns page_id, url, text and n_chars
    (its code points), one row per row of ``pages``, repeated rows included.
    Null, empty and textless pages have an empty text; an empty table gives no
    rows, and other columns are left out.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
