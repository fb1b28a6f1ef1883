"""Main text of web pages by composite text density.

A page is read into its element tree. Every element's density is its characters per tag,
lowered by the share of characters and tags that belong to links. The element whose children
have the largest sum of densities holds the densest text, and the smallest density on the path
from it up to the body is the threshold for content. An article may be split over several
elements, so the main subtree is the one around the densest element and all others beside its
path that reach the threshold. What is inside that subtree but not part of the article by its
role (menus, asides, forms, adverts, comments) is left out. The headings of an article's own
header stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.llm.batches import pieces

# Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe xmp noembed noframes svg math".split())
# Elements within a line of text; every other element starts and ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Elements that are not part of an article.
ASIDE = frozenset("nav aside footer form button select dialog menu object canvas audio video fieldset input head header".split())
# Elements and names that always say what they hold; other marks may also stand on a wrapper around the whole page.
FIRM = frozenset("nav footer aside button select menu input head".split())
FIRM_WORDS = "comments?|disqus|respond|replies|reply"
# Names that do so unless the page has no other text to speak of, such as the page of a newsletter.
LIKELY_WORDS = (
    "ads?|advert\\w*|adsense|sponsor\\w*|promo\\w*|cookies?|consent|gdpr|related|recommend\\w*|newsletter|subscribe|signup"
)
ASIDE_WORDS = (
    "banner|notices?|alert|popup|modal|overlay|nav\\w*|menu|breadcrumbs?|side-?bar|widgets?|share|sharing|social|footer|header|masthead|"
    "toolbar|pagination|pager|login|search|complementary|contentinfo"
)


def names(words: str) -> re.Pattern[str]:
    """Whole class names, ids or roles that name one of the words, such as ``site-footer`` or ``sidebar-left``.

    Names like ``has-sidebar`` tell what a page looks like, not what the element holds.
    """
    parts = "area|section|box|bar|block|list|wrap|wrapper|container|links?|buttons?|content|inner|left|right|top|bottom|form|posts?|items?|unit|slot|text"
    return re.compile(rf"(?!(?:has|with|no|without|show|hide|is)[-_])(?:[^\W_]+[-_]+)*(?:{words})(?:[-_]*(?:{parts}|\d+))*", re.I)


FIRM_NAMES, LIKELY_NAMES, ASIDE_NAMES = names(FIRM_WORDS), names(LIKELY_WORDS), names(ASIDE_WORDS)
ARTICLE_HEADER = re.compile(r"(?:[^\W_]+[-_]+)*(?:post|entry|article|story|content)[-_]*header", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>][^\s>]*)))?")
NO_DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.I)
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z)|[^\s\"'>][^\s>]*)?)*+)(>|\Z)", re.S)
# Start tags that close an open element of these names.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
}
SCOPE = frozenset("ul ol dl table select body article section div main td th blockquote".split())
GAPS = re.compile(r"[ \t\n\r\f\v   -     　\x85]+")


class Element:
    """An element with its children and texts in page order, and its counts over the subtree."""

    __slots__ = ("aside", "chars", "density", "firm", "link_chars", "link_tags", "name", "parent", "parts", "tags", "titled", "total")

    def __init__(self, name: str, parent: Element | None, aside: bool, firm: int = 0, titled: bool = False):
        self.name, self.parent, self.aside, self.firm, self.titled = name, parent, aside, firm, titled
        self.parts: list[Element | str] = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.total = 0.0


def marks(attributes: str) -> tuple[bool, int, bool]:
    """Whether attributes mark an element as not part of an article, how firmly (0 to 2), and whether as an article's header."""
    aside, firm, titled = False, 0, False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role"):
            for word in value.split():
                firm = 2 if firm == 2 or FIRM_NAMES.fullmatch(word) else max(firm, int(bool(LIKELY_NAMES.fullmatch(word))))
                titled = titled or bool(ARTICLE_HEADER.fullmatch(word))
                aside = aside or word.lower() == "hidden" or bool(ASIDE_NAMES.fullmatch(word))
        elif name == "hidden":
            aside = aside or value.lower() != "until-found"
        elif name == "aria-hidden":
            aside = aside or value.lower() == "true"
        elif name == "style":
            aside = aside or bool(NO_DISPLAY.search(value))
    return aside or firm > 0, firm, titled


def free_article(root: Element) -> None:
    """Take the mark from an element with a likely name that holds most of a page's text outside links.

    A page with an article elsewhere keeps its marks, however short the article is.
    """
    order, stack = [], [(root, False, False)]
    while stack:
        node, linked, likely = stack.pop()
        linked, likely = linked or node.name == "a", likely or node.firm == 1
        if node.name in ("article", "main") and not likely:
            return
        order.append((node, 0 if linked else sum(len(p.strip()) for p in node.parts if isinstance(p, str))))
        stack.extend((p, linked, likely) for p in node.parts if not isinstance(p, str) and p.firm < 2)
    held = {id(node): own for node, own in order}
    for node, _ in reversed(order):
        if node.parent is not None:
            held[id(node.parent)] += held[id(node)]
    for node, _ in order:
        if node.firm == 1 and 2 * held[id(node)] > held[id(root)]:
            node.aside, node.firm = False, 0


def keep_wrappers(root: Element) -> None:
    """Take the mark from elements that hold most of the page's text outside links: they are wrappers, not asides."""
    order, stack = [], [(root, False)]
    while stack:
        node, linked = stack.pop()
        linked = linked or node.name == "a"
        order.append((node, 0 if linked else sum(len(p.strip()) for p in node.parts if isinstance(p, str))))
        stack.extend((p, linked) for p in node.parts if not isinstance(p, str) and not p.firm)
    held = {id(node): own for node, own in order}
    for node, _ in reversed(order):
        if node.parent is not None:
            held[id(node.parent)] += held[id(node)]
    for node, _ in order:
        if 2 * held[id(node)] > held[id(root)]:
            node.aside = False


def parse(html: str) -> Element:
    """Element tree of a page; unclosed and stray tags are handled as browsers do in the common cases."""
    root = Element("html", None, False)
    node, at, end, likely = root, 0, len(html), False
    while at < end:
        tag = TOKEN.search(html, at)
        text = html[at : tag.start() if tag else end]
        if text:
            node.parts.append(unescape(text) if "&" in text else text)
        if not tag:
            break
        at = tag.end()
        if tag[2] is None or not tag[4]:
            continue
        name = tag[2].lower()
        if tag[1]:
            up: Element | None = node
            while up is not None and up.name != name and not (name in INLINE and up.name not in INLINE):
                up = up.parent
            if up is not None and up.name == name and up.parent is not None:
                node = up.parent
            continue
        if name in ("html", "body") and node.name in ("html", "body"):
            if name == "body" and node.name == "html":
                node.parts.append(body := Element(name, node, False))
                node = body
            continue
        closed = CLOSES.get(name, {"p"} if name not in INLINE and name not in RAW else set())
        up = node
        while up is not None and up.name not in closed and up.name not in SCOPE:
            up = up.parent
        if up is not None and up.name in closed and up.parent is not None:
            node = up.parent
        attributes = tag[3]
        aside, firm, titled = marks(attributes) if attributes and name not in ("html", "body", "article", "main") else (False, 0, False)
        aside, firm = aside or name in ASIDE, 2 if name in FIRM else firm
        likely = likely or firm == 1
        if name in RAW:
            close = re.compile(rf"</{name}[\s/>]", re.I).search(html, at)
            at = close.start() if close else end
            node.parts.append(child := Element(name, node, True, 2))
            node = child
        else:
            node.parts.append(child := Element(name, node, aside, firm, aside and (titled or name == "header" and in_article(node))))
            if name not in VOID:
                node = child
    if likely:
        free_article(root)
    keep_wrappers(root)
    return root


def in_article(node: Element | None) -> bool:
    while node is not None and node.name != "article":
        node = node.parent
    return node is not None


def headings(header: Element) -> Iterator[Element]:
    """Headings in an article's header, in page order."""
    stack = [header]
    while stack:
        node = stack.pop()
        if node.name in HEADINGS:
            yield node
        elif node is header or not node.aside:
            stack.extend(p for p in reversed(node.parts) if not isinstance(p, str))


def measure(root: Element) -> list[Element]:
    """Fill in counts, densities and sums of child densities; elements in page order, asides left out.

    The factor for links grows with an element's size where it has none, so a page without links goes by characters per tag alone.
    """
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack.extend(p for p in reversed(node.parts) if not isinstance(p, str) and not p.aside)
    for node in reversed(order):
        node.chars += sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        if node.name == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent is not None:
            up = node.parent
            up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + 1
            up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags
    share = root.link_chars / max(root.chars, 1)
    for node in order:
        c, t, lc, lt = node.chars, max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
        if c and not root.link_tags:
            node.density = c / t
        elif c:
            base = log(c / max(c - node.link_chars, 1) * lc + share * c + e)
            node.density = c / t * log(max(c / lc * t / lt, 1.0)) / log(base)
        if node.parent is not None:
            node.parent.total += node.density
    return order


def main_element(root: Element) -> Element:
    """The subtree that holds the page's main text.

    From the densest element it widens to every element above it that has another child with
    content; lists of links beside the path are then marked as asides.
    """
    order = measure(root)
    best = main = max(order, key=lambda n: n.total)
    threshold, up = best.density, best
    while up is not None and up.name != "html":
        threshold, up = min(threshold, up.density), up.parent
    # A child has content if anything in it is dense enough: a section may hold short lines beside its paragraphs.
    densest = {id(n): n.density for n in order}
    for node in reversed(order):
        if node.parent is not None:
            densest[id(node.parent)] = max(densest[id(node.parent)], densest[id(node)])
    menus, beside, node = [], [], best
    while node.parent is not None:
        others = [p for p in node.parent.parts if not isinstance(p, str) and not p.aside and p is not node and p.chars]
        links = [p for p in others if p.name not in INLINE and p.link_tags > 1 and 2 * p.link_chars > p.chars]
        beside += links
        node = node.parent
        if any(densest[id(p)] >= threshold for p in others if p not in links):
            main, menus = node, [*beside]
    while main.parent is not None and (main.name in INLINE or main.name in ("p", "li", "blockquote", "pre", "h1", "h2", "h3")):
        main = main.parent
    for menu in menus:
        menu.aside = True
    return main


def blocks(element: Element) -> Iterator[str]:
    """Texts of the blocks below an element in page order, white space runs as one space."""
    line: list[str] = []

    def flush() -> Iterator[str]:
        text = GAPS.sub(" ", "".join(line)).strip(" ")
        line.clear()
        if text:
            yield text

    stack: list[Element | str | None] = [None, *reversed(element.parts)]
    while stack:
        part = stack.pop()
        if part is None:
            yield from flush()
        elif isinstance(part, str):
            line.append(part)
        elif part.name == "br":
            line.append(" ")
        elif part.name in INLINE and not part.aside:
            stack.extend(reversed(part.parts))
        else:
            yield from flush()
            if part.titled and part.aside:
                for heading in headings(part):
                    yield from blocks(heading)
            elif not part.aside:
                stack.append(None)
                stack.extend(reversed(part.parts))


def main_text(html: str | None) -> str:
    """Main text of a page; blocks are joined by an empty line. Empty if there is none."""
    if not html:
        return ""
    main = main_element(parse(html))
    # The article's header may stand beside the element that holds its text.
    found, node = list(blocks(main)), main
    while node.parent is not None and node.name != "article":
        before = node.parent.parts[: node.parent.parts.index(node)]
        titles = [h for p in before if not isinstance(p, str) and p.titled and p.aside for h in headings(p)]
        found, node = [text for h in titles for text in blocks(h)] + found, node.parent
    return "\n\n".join(found)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", url_col: str = "url") -> DataFrame:
    """(page_id, url, text) of every page; a null, empty or text-less page has an empty text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            texts = pa.array([main_text(h) for h in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    chosen = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html"))
    types = {f.name: f.dataType.simpleString() for f in chosen.schema}
    return chosen.mapInArrow(run, f"page_id {types['page_id']}, url {types['url']}, text string")
