"""Main text of web pages by composite text density.

The density of a node is its characters per tag, lowered where much of the
text is link text. The densities of a node's children are summed, and the
subtree with the largest sum is the article. Parts beside it are taken in
when they are at least as dense as the sparsest node between the article
and the body. Menus, headers, footers, sidebars, notices, adverts, forms
and reader comments are recognised by element and class name and left out
before densities are computed, so that a short article isn't outweighed.
One that holds most of the text, such as a form around the whole page, is
judged by density like any other part.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.corpus import corpus_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr math mfrac mi mn mo mrow ms msqrt msub msubsup msup mtext".split())
#: Elements that never hold article text.
SKIPPED = frozenset(
    "audio button canvas embed head iframe input noscript object script select style svg template textarea title "
    "video".split())
#: Elements that are mostly parts around an article.
BESIDE = frozenset("aside dialog footer form menu nav".split())
#: Words of class names, ids and roles that mark the parts around an article.
SURROUNDINGS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer disqus footer form login menu modal nav navbar navigation newsletter notice "
    "notices pager pagination popup promo promotion related search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split())
#: Class names and ids of page footers and reader comments, which are left out however long they are.
NEVER_TEXT = frozenset("comment comments comment-list comments-area disqus_thread footer page-footer site-footer".split())
#: Words that mark a page header, but not the heading inside an article.
HEADERS = frozenset(("header", "masthead"))
#: Block elements that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main menu nav ol p pre section table ul".split())
#: An open element that a new one of the same group ends, up to the nearest of its containers.
SIBLINGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr", "td", "th"), ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "option": (("option",), ("select",)),
}


class Node:
    __slots__ = ("tag", "parent", "parts", "skipped", "chars", "link_chars", "tags", "link_tags", "density", "total",
                 "hidden", "plain")

    def __init__(self, tag: str, parent: Node | None, skipped: bool = False, hidden: bool = False):
        self.tag, self.parent, self.skipped, self.hidden = tag, parent, skipped or hidden, hidden
        self.parts: list[Node | str] = []  # in page order


class PageTree(HTMLParser):
    """Builds the element tree, closing elements that pages leave open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.node = Node("body", None)

    def _close_to(self, names: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        node = self.node
        while node.parent is not None and node.tag not in within:
            if node.tag in names:
                self.node = node.parent
                return
            node = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in ENDS_PARAGRAPH:
            self._close_to(("p",), ("article", "div", "section", "td", "li", "blockquote"))
        elif tag in SIBLINGS:
            self._close_to(*SIBLINGS[tag])
        node = Node(tag, self.node, self._is_surrounding(tag, attrs), self._is_hidden(tag, attrs))
        self.node.parts.append(node)
        if tag not in VOID:
            self.node = node

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._close_to((tag,))

    def handle_data(self, data: str) -> None:
        self.node.parts.append(data)

    @staticmethod
    def _is_hidden(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        return tag in SKIPPED or tag == "footer" or any(
            name in ("class", "id") and value and not NEVER_TEXT.isdisjoint(value.lower().split())
            or name == "hidden" or name == "aria-hidden" and value == "true"
            or name == "style" and value and re.search(r"display\s*:\s*none", value) for name, value in attrs)

    def _is_surrounding(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in BESIDE:
            return True
        in_article = self._inside("article")
        if tag == "header" and not in_article:
            return True
        for name, value in attrs:
            if name in ("class", "id", "role") and value and tag != "article":
                words = set(re.split(r"[^a-z]+", value.lower()))
                if words & SURROUNDINGS or words & HEADERS and not in_article:
                    return True
            if name in ("class", "id") and value and tag == "article" and "comment" in value.lower():
                return True
        return False

    def _inside(self, tag: str) -> bool:
        node = self.node
        while node is not None:
            if node.tag == tag:
                return True
            node = node.parent
        return False


def _in_order(root: Node) -> list[Node]:
    """The kept nodes below ``root`` and itself, parents first."""
    nodes = [root]
    for node in nodes:
        nodes.extend(part for part in node.parts if isinstance(part, Node) and not part.skipped)
    return nodes


def _outermost_skipped(root: Node) -> list[Node]:
    """The skipped nodes below ``root`` that lie in no other; hidden ones are left out."""
    found, waiting = [], [root]
    for node in waiting:
        for part in node.parts:
            if isinstance(part, Node) and not part.hidden:
                (found if part.skipped else waiting).append(part)
    return found


def _restore_large_parts(root: Node) -> None:
    """Keep skipped parts after all that hold more than twice the unlinked text outside of all skipped parts.

    A page that marks its article outside of them needs none.
    """
    nodes = [root]
    for node in nodes:
        nodes.extend(part for part in node.parts if isinstance(part, Node) and not part.hidden)
    for node in reversed(nodes):
        node.plain = 0 if node.tag == "a" else sum(
            len("".join(part.split())) if isinstance(part, str) else 0 if part.hidden else part.plain for part in node.parts)
    skipped = _outermost_skipped(root)
    outside = root.plain - sum(node.plain for node in skipped)
    while skipped and not any(node.tag == "article" and node.plain for node in _in_order(root)):
        # Small notices beside a large part stay out.
        least = max(2 * outside, max(node.plain for node in skipped) / 2)
        large = [node for node in skipped if node.plain > least]
        if not large:
            return
        skipped = [node for node in skipped if node.plain <= least]
        for node in large:
            node.skipped = False
            inner = _outermost_skipped(node)
            outside += node.plain - sum(part.plain for part in inner)
            skipped += inner


def _measure(root: Node) -> list[Node]:
    """Set densities and their sums on every kept node; returns the nodes, parents first."""
    nodes = _in_order(root)
    for node in reversed(nodes):
        node.chars = sum(len("".join(part.split())) for part in node.parts if isinstance(part, str))
        node.tags, node.link_tags, node.link_chars = 1, 0, 0
        for part in node.parts:
            if isinstance(part, Node) and not part.skipped:
                node.chars += part.chars
                node.tags += part.tags
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags
    share = root.link_chars / max(root.chars, 1)
    for node in nodes:
        plain = node.chars - node.link_chars
        base = math.log(node.chars / max(plain, 1) * node.link_chars + share * node.chars + math.e)
        value = node.chars / max(node.link_chars, 1) * node.tags / max(node.link_tags, 1)
        node.density = node.chars / node.tags * (math.log(value) / base if value > 1 else 0.0)
    for node in nodes:
        blocks = [p for p in node.parts if isinstance(p, Node) and not p.skipped and p.tag not in INLINE]
        # A block without blocks inside is one run of text and stands for itself.
        node.total = sum(p.density for p in blocks) if blocks else node.density
    return nodes


def _article(root: Node) -> list[Node]:
    """The subtrees that make up the main text, in page order."""
    blocks = [node for node in _measure(root) if node.tag not in INLINE and node.chars]
    if not blocks:
        return []
    best = max(blocks, key=lambda node: node.total)  # the outermost of equals
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    stories = [node for node in path if node.tag == "article"]
    if stories:
        return [stories[-1]]
    threshold = min(node.density for node in path)
    taken = {id(best)}
    for node in path[1:]:
        for part in node.parts:
            if isinstance(part, Node) and not part.skipped and part.chars and part not in path:
                heading = node is best.parent and re.fullmatch("h[1-6]|header", part.tag)
                if heading or part.density >= threshold and part.tag not in INLINE:
                    taken.add(id(part))
    return [node for node in _document_order(root) if id(node) in taken]


def _document_order(root: Node) -> Iterator[Node]:
    waiting = [root]
    while waiting:
        node = waiting.pop()
        yield node
        waiting.extend(part for part in reversed(node.parts) if isinstance(part, Node) and not part.skipped)


def _blocks(root: Node) -> Iterator[str]:
    """The text of each block below ``root``, white space not yet collapsed."""
    text: list[str] = []
    waiting: list[Node | str | None] = [root]
    while waiting:
        part = waiting.pop()
        if part is None:
            yield "".join(text)
            text = []
        elif isinstance(part, str):
            text.append(part)
        elif part.tag == "br":
            text.append(" ")
        elif not part.skipped:
            if part.tag in INLINE:
                waiting.extend(reversed(part.parts))
            else:
                waiting.extend((None, *reversed(part.parts), None))
    yield "".join(text)


def main_text(html: str | None) -> str:
    """The article of one page; empty for a null, empty or textless page."""
    if not html:
        return ""
    page = PageTree()
    page.feed(html)
    page.close()
    _restore_large_parts(page.root)
    blocks = (" ".join(block.split()) for part in _article(page.root) for block in _blocks(part))
    return "\n\n".join(block for block in blocks if block)


def extract_main_text(pages: DataFrame, html: str = "html", output: str = "text") -> DataFrame:
    """Add the main text of each page to ``pages`` as column ``output``; a column of that name is replaced.

    Every page is parsed whole and alone, so a null, empty or broken page
    yields what text it has (perhaps none) and never affects another.
    """
    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None)

    return pages.withColumn(output, extracted(F.col(html).cast("string")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = extract_main_text(corpus_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
