"""Extract the main text of web pages by scoring the page's tree.

A page is read into a tree of elements. Every paragraph passes points for its length and its
commas to the elements around it, fully to the nearest and by half for each further one, and a
container's points are discounted by the share of its text that stands in links. The container
with most points is the article. Its siblings are kept if they score well themselves or are plain
headings and paragraphs. Menus, headers, footers, sidebars, notices, adverts, forms and comments
are recognized by their tags and class names and take no part; an element that surrounds the article is
kept also if it is named after what else it contains.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
         |(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^>"'])*+)>
         |[!?/][^>]*>)""", re.S | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup; it runs to their own end tag.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
# Elements that are never part of an article's text.
LEFT_OUT = frozenset("""script style textarea title noscript iframe xmp head nav header footer aside form button
    select option template dialog menu object svg canvas audio video""".split())
# Elements that begin and end a block of text.
BLOCK = frozenset("""address article blockquote body caption center dd details div dl dt fieldset figcaption figure
    h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
HEADING = frozenset("h1 h2 h3 h4 h5 h6".split())
# An opening tag of the key ends an open element of the value, unless a container lies between.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("html body main article section div table ul ol dl td th blockquote figure nav aside".split())
# Words in class, id or role that mark parts of a page beside its article.
BESIDE = frozenset("""ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner
    cookie cookies consent notice notification alert popup modal newsletter subscribe signup paywall nav navbar
    navigation menu breadcrumb breadcrumbs toolbar header masthead footer sidebar aside widget related recommended
    share sharing social comment comments disqus respond reply replies complementary contentinfo search login""".split())

# Those of them that can hold more text than the article.
COMMENTS = frozenset("comment comments disqus respond reply replies".split())


class Element:
    """A page element: its tag, its parent, and its child elements and strings in order."""

    __slots__ = ("tag", "parent", "children", "beside", "names", "points", "chars", "link_chars")

    def __init__(self, tag: str, parent: Element | None, beside: bool = False,
                 names: frozenset[str] = frozenset()):
        self.tag, self.parent, self.beside, self.names = tag, parent, beside, names
        self.children: list[Element | str] = []
        self.points = 0.0
        self.chars = self.link_chars = 0


def _beside_names(attributes: str) -> frozenset[str]:
    """The words in an element's class, id and role that mark parts beside an article."""
    words: set[str] = set()
    for found in _NAMES.finditer(attributes):
        words.update(re.split(r"[\s_-]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", found[found.lastindex or 1]).lower()))
    return BESIDE & words


def parse_page(html: str) -> Element:
    """The element tree of a page; missing and stray end tags are tolerated, as in browsers."""
    root = at = Element("html", None)
    pos, end, last = 0, len(html), html.rfind(">")
    # Open elements by tag: without an open one to end, there is no need to look for it.
    open_tags: Counter[str] = Counter()

    def leave(node: Element) -> Element:
        """Close everything up to and with this element."""
        inner = at
        while inner is not node:
            open_tags[inner.tag] -= 1
            inner = inner.parent
        open_tags[node.tag] -= 1
        return node.parent

    while pos < end:
        if pos > last and (pos := html.find("<!--", (start := pos))) < 0:
            # Nothing after the last ">" is a tag.
            at.children.append(unescape(html[start:]))
            break
        if pos > last and pos > start:
            at.children.append(unescape(html[start:pos]))
        found = _MARKUP.search(html, pos)
        text = html[pos:found.start() if found else end]
        if text:
            at.children.append(unescape(text))
        if not found:
            break
        pos = found.end()
        if not (tag := (found["tag"] or "").lower()):
            continue
        if found["end"]:
            node = at if open_tags[tag] else None
            while node and node.tag != tag and not (tag not in CONTAINERS and node.tag in CONTAINERS):
                node = node.parent
            if node and node.parent and node.tag == tag:
                at = leave(node)
            continue
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, pos)
            pos = close.end() if close else end
            continue
        if tag in ("html", "body") or tag in VOID:
            at.children.append(Element(tag, at) if tag in VOID else "")
            continue
        ends = CLOSES.get(tag, {"p"} if tag in BLOCK or tag in LEFT_OUT else ())
        node = at if any(open_tags[t] for t in ends) else None
        while node and node.tag not in ends and node.tag not in CONTAINERS:
            node = node.parent
        if node and node.parent and node.tag in ends:
            at = leave(node)
        child = Element(tag, at, tag in LEFT_OUT, _beside_names(found["attributes"]))
        at.children.append(child)
        at = child
        open_tags[tag] += 1
    _leave_out_named(root)
    return root


def _walk(root: Element) -> list[Element]:
    """All elements that may belong to an article, parents first."""
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        found.append(node)
        waiting.extend(c for c in reversed(node.children) if isinstance(c, Element) and not c.beside)
    return found


def _leave_out_named(root: Element) -> None:
    """Leave out elements by their names, unless they surround the article.

    Outermost articles and main elements stay, and so does what holds most of the page's text outside
    links, unless a marked article stands beside it. Comments can hold most text too: they are left out
    if a tenth as much text stands beside them.
    """
    elements = _walk(root)
    if not any(e.names for e in elements):
        return
    text, plain, marked = (dict.fromkeys(elements, 0) for _ in range(3))
    for node in reversed(elements):
        own = 0 if node.tag == "a" else sum(len(c.strip()) for c in node.children if isinstance(c, str))
        text[node] += own
        plain[node] += own
        marked[node] += node.tag in ("article", "main")
        if node.parent:
            text[node.parent] += text[node]
            if not node.names:
                plain[node.parent] += plain[node]
                marked[node.parent] += marked[node]
    # The nearest named element around each, and whether it is in an article or main element, or in an article.
    scope, inside, in_article = {root: root}, {root: False}, {root: False}
    for node in elements[1:]:
        around = node.parent
        node.beside = around.beside
        scope[node] = around if around.names else scope[around]
        in_article[node] = in_article[around] or around.tag == "article"
        inside[node] = inside[around] or around.tag in ("article", "main")
        if node.names and not (node.tag == "main" or node.tag == "article" and not in_article[node]):
            node.beside |= (text[node] * 2 <= text[root] or not inside[node] and marked[scope[node]] > 0
                            or not COMMENTS.isdisjoint(node.names) and plain[scope[node]] * 10 >= text[node])


def _score(elements: list[Element]) -> None:
    """Count each element's text and pass every paragraph's points to the elements around it."""
    for node in reversed(elements):
        own = [c for c in node.children if isinstance(c, str)]
        length = sum(len(" ".join(c.split())) for c in own)
        node.chars += length
        if node.tag == "a":
            node.link_chars = node.chars
        if node.parent:
            node.parent.chars += node.chars
            node.parent.link_chars += node.link_chars
    for node in elements:
        if node.tag not in ("p", "pre", "blockquote", "td", "li", "div", "section", "article", "html"):
            continue
        # Text directly in a container counts like a paragraph in it.
        inner = node.chars if node.tag in ("p", "pre") else sum(
            len(c.strip()) if isinstance(c, str) else c.chars if c.tag not in BLOCK and not c.beside else 0
            for c in node.children)
        if not inner:
            continue
        commas = sum(c.count(",") for c in node.children if isinstance(c, str))
        points = (1 + commas + min(inner / 100, 3)) * (1 - node.link_chars / max(node.chars, 1))
        around, share = node.parent if node.tag in ("p", "pre", "li", "td") else node, 1.0
        while around and share > 0.1:
            around.points += points * share
            around, share = around.parent, share / 2
    for node in elements:
        node.points *= 1 - node.link_chars / max(node.chars, 1)


def _blocks(node: Element) -> list[str]:
    """The text blocks below an element in page order, white space made single and trimmed."""
    blocks, parts = [], []

    def close() -> None:
        if text := " ".join("".join(parts).split()):
            blocks.append(text)
        parts.clear()

    waiting: list[Element | str | None] = [node]
    while waiting:
        item = waiting.pop()
        if item is None:
            close()
        elif isinstance(item, str):
            parts.append(item)
        elif item.tag == "br":
            parts.append(" ")
        elif not item.beside:
            if item.tag in BLOCK:
                close()
                waiting.append(None)
            waiting.extend(reversed(item.children))
    close()
    return blocks


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, joined by line feeds; empty if there is none."""
    root = parse_page(html)
    elements = _walk(root)
    _score(elements)
    candidates = [e for e in elements if e.tag in CONTAINERS]
    best = max(candidates, key=lambda e: e.points)
    # A marked article that surrounds the best container is the container that the page itself names.
    around = best
    while around:
        if around.tag in ("article", "main"):
            best = around
            break
        around = around.parent
    kept = [best]
    if best.parent and best.tag not in ("article", "main"):
        enough = best.points * 0.2
        kept = [c for c in best.parent.children if isinstance(c, Element) and not c.beside and (
            c is best or c.points >= enough
            or (c.tag in HEADING or c.tag == "p") and c.link_chars <= c.chars / 4)]
    return "\n".join(block for node in kept for block in _blocks(node))


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of each row's whole page and its length in code points (n_chars).

    A null or empty page, and a page without text, gives an empty string and 0. Existing columns of
    these names are replaced.
    """

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    found = pages.withColumn(into, texts(F.coalesce(F.col(html), F.lit(""))))
    return found.withColumn("n_chars", F.char_length(into).cast("long"))
