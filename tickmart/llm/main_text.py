"""Extract the main text of web pages by composite text density.

A node's density is its characters per tag, lowered where many of the characters are
link text. Summed over a node's children, densities are highest for the element
that holds the paragraphs of the article. The lowest density between that element
and the body is the page's threshold: other parts that reach it hold content too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# elements that never hold the article
ASIDE = frozenset(
    "aside button canvas datalist dialog embed footer form frame head iframe input link map menu meta nav noframes noscript object "
    "option script select style svg template textarea title video audio".split()
)
ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
# words of class names and ids that mark such elements in pages without semantic tags
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header "
    "masthead menu modal nav navbar navigation newsletter notice popup promo promoted related replies share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# their content is not markup
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
_TAG = re.compile(r"""<(/?)([A-Za-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_LOOSE_TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*)([^>]*)(?:>|$)")
_ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_KEEPS_OWN_HEADER = frozenset(("article", "main"))
# an opening tag on the left ends an open element on the right
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("article aside body div dl footer header html main nav ol section table td th ul".split())


class Node:
    __slots__ = ("tag", "parent", "children", "chars", "tags", "link_chars", "link_tags", "aside", "density", "total")

    def __init__(self, tag: str, parent: Node | None, aside: bool = False):
        self.tag, self.parent, self.aside = tag, parent, aside
        self.children: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def is_aside(tag: str, attrs: str, within: Node) -> bool:
    """Whether an element is a menu, header, advert, form or another part beside the article."""
    if tag in ASIDE:
        return True
    if tag == "header":  # an article's own header holds its title
        while within:
            if within.tag in _KEEPS_OWN_HEADER:
                return False
            within = within.parent
        return True
    if tag in ("html", "body", *_KEEPS_OWN_HEADER):
        return False
    for name, *values in _ATTRIBUTE.findall(attrs):
        name, value = name.lower(), "".join(values)
        if name in ("hidden", "aria-hidden") and value != "false" or name == "role" and value in ASIDE_ROLES:
            return True
        if name in ("class", "id") and not ASIDE_NAMES.isdisjoint(w.lower() for w in _NAME_WORDS.findall(value)):
            return True
    return False


class Page:
    """The tree of a page, however its tags are closed."""

    def __init__(self, html: str):
        self.root = self.at = Node("html", None)
        self.open: Counter[str] = Counter()
        self._read(html)

    def _read(self, html: str) -> None:
        at, tag_pattern = 0, _TAG
        while (mark := html.find("<", at)) >= 0:
            self._text(html[at:mark])
            found = tag_pattern.match(html, mark)
            if not found and tag_pattern is _TAG and html[mark + 1 : mark + 3].strip("/")[:1].isalpha():
                tag_pattern = _LOOSE_TAG  # a quote is never closed, so quotes mean nothing from here on
                found = tag_pattern.match(html, mark)
            if found:
                closes, tag, attrs = found.groups()
                tag, at = tag.lower(), found.end()
                if closes:
                    self._close(tag)
                elif tag in RAW:
                    end = re.compile(f"</{tag}[^>]*>?", re.IGNORECASE).search(html, at)
                    at = end.end() if end else len(html)
                else:
                    self._open(tag, attrs)
            elif html[mark + 1 : mark + 2] in ("!", "?", "/"):
                end = "-->" if html.startswith("<!--", mark) else ">"
                at = html.find(end, mark + 2)
                at = len(html) if at < 0 else at + len(end)
            else:
                self._text("<")
                at = mark + 1
        self._text(html[at:])

    def _open(self, tag: str, attrs: str) -> None:
        if tag == "html" or tag == "body" and self.at is self.root:
            return
        if tag not in INLINE:
            self._end({"p"})
        if tag in _ENDS:
            self._end(_ENDS[tag])
        node = Node(tag, self.at, self.at.aside or is_aside(tag, attrs, self.at))
        self.at.children.append(node)
        if tag not in VOID and not attrs.endswith("/"):
            self.at = node
            self.open[tag] += 1

    def _close(self, tag: str) -> None:
        if tag not in VOID:
            self._end({tag}, frozenset() if tag in _SCOPES else _SCOPES)

    def _text(self, text: str) -> None:
        if text and not self.at.aside:
            self.at.children.append(unescape(text) if "&" in text else text)

    def _end(self, tags: set[str], scopes: frozenset[str] = _SCOPES) -> None:
        """Close the nearest open element of ``tags`` and all inside it, unless a scope lies between."""
        if not any(self.open[t] for t in tags):
            return
        node = self.at
        while node.tag not in tags:
            if node.tag in scopes:
                return
            node = node.parent
        while self.at is not node.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def handle_data(self, data):
        if not self.at.aside:
            self.at.children.append(data)


def in_order(root: Node) -> list[Node]:
    """Every element from the root down; parents come before their children."""
    nodes = [root]
    for node in nodes:
        nodes.extend(c for c in node.children if isinstance(c, Node) and not c.aside)
    return nodes


def measure(root: Node) -> list[Node]:
    """Set the density of every element and the sum over its children."""
    nodes = in_order(root)
    for node in reversed(nodes):
        node.chars += sum(len("".join(c.split())) for c in node.children if isinstance(c, str))
        if node.tag == "a":
            node.link_chars = node.chars
        if up := node.parent:
            up.chars += node.chars
            up.link_chars += node.link_chars
            up.tags += node.tags + (node.tag != "br")
            up.link_tags += node.link_tags + (node.tag == "a")
    page_links = root.link_chars / max(root.chars, 1)
    for node in nodes:
        c, t, linked, link_tags = node.chars, max(node.tags, 1), node.link_chars, max(node.link_tags, 1)
        if c:
            plain = max(c - linked, 1)
            base = math.log(c * linked / plain + page_links * c + math.e)
            node.density = c / t * max(math.log(c * t / (max(linked, 1) * link_tags)), 0) / math.log(max(base, 1) + math.e - 1)
        if node.parent:
            node.parent.total += node.density
    return nodes


def content(root: Node) -> set[Node]:
    """The elements that hold the page's main text with all that is in them."""
    nodes = measure(root)
    best = max(nodes, key=lambda n: n.total)  # of equal ones the outermost
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold, above = min(n.density for n in path), set(path[1:])
    found, waiting = {best}, [root]
    while waiting:
        node = waiting.pop()
        if node in above or node.density < threshold:
            waiting.extend(c for c in node.children if isinstance(c, Node) and not c.aside and c is not best)
        else:
            found.add(node)
    return found


def blocks(root: Node, kept: set[Node]) -> Iterator[str]:
    """The text of each block inside ``kept``, in page order, with white space as single spaces."""
    text: list[str] = []
    waiting: list[tuple[Node | str | None, bool]] = [(root, root in kept)]
    while waiting:
        node, inside = waiting.pop()
        if isinstance(node, str):
            if inside:
                text.append(node)
        elif node is None or node.tag not in INLINE:
            if line := " ".join("".join(text).split()):
                yield line
            text = []
        elif node.tag == "br":
            text.append(" ")
        if isinstance(node, Node) and not node.aside:
            if node.tag not in INLINE:
                waiting.append((None, False))
            waiting.extend((c, inside or isinstance(c, Node) and c in kept) for c in reversed(node.children))
    if line := " ".join("".join(text).split()):
        yield line


def main_text(html: str | None) -> str:
    """The main text of one page, a line for each block; empty if there is none."""
    if not html:
        return ""
    root = Page(html).root
    return "\n".join(blocks(root, content(root)))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row.

    A null page is empty and has an empty text; repeated rows are extracted each, ids and
    addresses may be null, and other columns play no part.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = pa.array([main_text(h.as_py()) for h in b["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([b["page_id"], b["url"], texts], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html")
    return rows.mapInArrow(read, rows.drop("html").withColumn("text", F.lit("")).schema)


def main_text_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every crawled page and its length."""
    pages = extract(spark.read.parquet(f"{base_dir}/pages.parquet"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))
