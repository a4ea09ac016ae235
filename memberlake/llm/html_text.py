"""Main text of web pages, found by composite text density.

Body text has many characters for each tag and few of them in links; menus, lists of links and
adverts do not.  Each element gets that density, each parent the sum of its children's, and the
parent with the highest sum holds the article.  Page furniture is left out before: elements such as
``nav``, and those with names like ``class="cookie-notice"`` whose density agrees.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Elements that end at once, and elements whose text is never part of the page.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style noscript template head title svg math iframe object canvas audio video".split())

#: Elements that can stand in a head; any other one ends it.
IN_HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Elements and name parts (in class, id and role) of page furniture.
FURNITURE = frozenset("nav aside footer button select textarea dialog menu".split())
FURNITURE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent
    gdpr notice popup modal overlay newsletter subscribe subscription signup login sidebar menu nav navbar navigation
    breadcrumb breadcrumbs pagination pager toolbar masthead header footer related recommended recommendations share sharing social widget search contentinfo complementary alert""".split()
)

#: Name parts of readers' comments, which are as dense as an article.
COMMENT_NAMES = frozenset("comment comments disqus replies reply respond".split())

#: Text inside these runs on; all other elements start and end a block.
INLINE = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small span
    strike strong sub sup time tt u var wbr""".split()
)

#: Opening one of these ends an open element of the given kinds (within the nearest of the last).
_P = "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
CLOSES: dict[str, tuple[frozenset, frozenset]] = {
    **{tag: (frozenset(["p"]), frozenset("td th table button object".split())) for tag in _P},
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "tr": (frozenset(["tr", "td", "th"]), frozenset(["table"])),
    "td": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "th": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "option": (frozenset(["option"]), frozenset(["select"])),
}


class Node:
    """An element: its parts in page order (texts and elements) and the counts below it."""

    __slots__ = ("tag", "parent", "parts", "left_out", "names", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, left_out: bool = False):
        self.tag, self.parent, self.parts, self.left_out = tag, parent, [], left_out
        self.names: frozenset = frozenset()  # the sets of furniture names that it has a part of
        self.clear()

    def clear(self) -> None:
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class Tree(HTMLParser):
    """Builds the elements of a page, mending missing end tags as browsers do."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("html", None)
        self.nodes = [self.root]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self._end_head(anywhere=tag == "body")
        if tag in ("html", "body"):
            return
        if tag in VOID:
            if tag not in INLINE:
                self.open.parts.append(" ")
            return
        if tag in CLOSES:
            kinds, within = CLOSES[tag]
            node, last = self.open, None
            while node.parent is not None and node.tag not in within:
                if node.tag in kinds:
                    last = node
                    if tag != "tr":
                        break
                node = node.parent
            if last is not None:
                self.open = last.parent
        node = Node(tag, self.open, self._left_out(tag, attrs))
        node.names = self._names(tag, attrs)
        self.open.parts.append(node)
        self.nodes.append(node)
        self.open = node

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        node = self.open
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.open = node.parent

    def handle_data(self, data: str) -> None:
        if self.open.tag == "head" and data.strip():
            self._end_head()
        self.open.parts.append(data)

    def _end_head(self, anywhere: bool = False) -> None:
        """Closes an open head, whose end tag may be missing; ``anywhere``: also from inside its elements."""
        node = self.open
        while anywhere and node is not None and node.tag != "head":
            node = node.parent
        if node is not None and node.tag == "head":
            self.open = node.parent

    def _within(self, *tags: str) -> bool:
        node = self.open
        while node is not None and node.tag not in tags:
            node = node.parent
        return node is not None

    def _left_out(self, tag: str, attrs: list) -> bool:
        if tag in UNSEEN or tag in FURNITURE:
            return True
        if tag == "header":  # an article's own header holds its title
            return not self._within("article", "main")
        if tag == "label":
            return self._within("form")
        return tag not in ("article", "main") and any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)

    def _names(self, tag: str, attrs: list) -> frozenset:
        if tag in HEADINGS:  # their ids are often made from their texts
            return frozenset()
        parts = {x for k, v in attrs if k in ("class", "id", "role") and v for x in re.split(r"[^a-z]+", v.lower())}
        if not COMMENT_NAMES.isdisjoint(parts):
            return COMMENT_NAMES
        if tag in ("article", "main"):
            return frozenset()
        return FURNITURE_NAMES if tag == "form" or not FURNITURE_NAMES.isdisjoint(parts) else frozenset()


def leave_out_furniture(tree: Tree) -> None:
    """Leaves out elements that their names call furniture, as far as the page's text agrees.

    An element with most of the text stays, unless the page marks its article elsewhere.  Of the
    others, comments and what lies beside a marked article go, and the rest if it is less dense
    than the whole page: the text of a short page is no denser than an advert.
    """
    _pass_down(tree)
    measure(tree)
    if not any(x.names for x in tree.nodes):
        return
    marked = [x for x in tree.nodes if x.tag in ("article", "main") and x.chars and not x.left_out and not x.names]
    marked = [x for x in marked if x.tag == "article"] or marked
    around, inside = set(), {id(x) for x in marked}
    for node in marked:
        while node is not None and id(node) not in around:
            around.add(id(node))
            node = node.parent
    page = tree.root
    for node in tree.nodes:
        if id(node.parent) in inside:
            inside.add(id(node))
        if node.names and not node.left_out:
            if 2 * node.chars > page.chars and (id(node) in around or id(node) in inside or not marked):
                continue
            beside = marked and id(node) not in around and id(node) not in inside
            node.left_out = bool(beside) or node.names is COMMENT_NAMES or node.density < page.density
    _pass_down(tree)
    measure(tree)


def _pass_down(tree: Tree) -> None:
    """What lies in left-out elements goes with them; parents come first."""
    for node in tree.nodes:
        if node.parent is not None and node.parent.left_out:
            node.left_out = True


def measure(tree: Tree) -> None:
    """Counts characters and tags from the leaves up, then sets densities and their sums."""
    for node in tree.nodes:
        node.clear()
    for node in reversed(tree.nodes):
        if node.left_out:
            continue
        node.chars += sum(len(x.strip()) for x in node.parts if isinstance(x, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent is not None:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    body = tree.root
    share = body.link_chars / max(body.chars, 1)
    for node in tree.nodes:
        if node.chars and not node.left_out:
            c, t, lc, lt = node.chars, max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
            base = log(c / max(c - node.link_chars, 1) * node.link_chars + share * c + e)
            node.density = max(c / t * log(max(c / lc * t / lt, 1.0)) / max(log(base), 1.0), 0.0)
            if node.parent is not None:
                node.parent.total += node.density


def article(tree: Tree) -> list[Node]:
    """The elements that hold the article, in page order.

    The element with the highest sum of densities leads to it; an ``article`` or else ``main``
    around it is taken whole.  The lowest density on the way from that element up to the body is
    the threshold, and elements beside that way belong to the article if they reach it (or are
    main headings).
    """
    seen = [x for x in tree.nodes if not x.left_out]
    best = max(seen, key=lambda x: x.total)
    if not best.chars or not best.total:
        return [tree.root]
    path, node = [], best
    while node is not None:
        path.append(node)
        node = node.parent
    threshold = min(x.density for x in path)
    headings = ("h1", "h2")
    for kind in ("article", "main"):
        if found := [i for i, x in enumerate(path) if x.tag == kind]:
            path, headings = path[found[-1] :], ("h1",)
            best = path[0]
            break
    kept: list[Node] = []
    for above, below in zip(reversed(path), [*reversed(path[:-1]), None]):
        if below is None:
            break
        for part in above.parts:
            if isinstance(part, Node) and part is not below and not part.left_out and (part.density >= threshold > 0 or part.tag in headings):
                kept.append(part)
    order = {id(x): i for i, x in enumerate(tree.nodes)}
    return sorted([*kept, best], key=lambda x: order[id(x)])


def text_of(nodes: list[Node]) -> str:
    """All text in page order, white space and block edges as single spaces."""
    out: list[str] = []
    stack: list[Node | str] = list(reversed(nodes))
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            out.append(part)
        elif not part.left_out:
            edge = [] if part.tag in INLINE else [" "]
            out += edge
            stack += edge
            stack += reversed(part.parts)
    return " ".join("".join(out).split())


def main_text(html: str | None) -> str:
    """The article of a page; empty for NULL, empty and textless pages."""
    if not html:
        return ""
    tree = Tree(html)
    leave_out_furniture(tree)
    return text_of(article(tree))


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replaces the ``html`` column by ``text`` (the article) and ``n_chars`` (its code points)."""
    pages = pages.drop("text", "n_chars")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(x.as_py()) for x in batch.column(html)]
            kept = [(name, column) for name, column in zip(batch.schema.names, batch.columns) if name != html]
            columns = [*(c for _, c in kept), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*(n for n, _ in kept), "text", "n_chars"])

    fields = [f for f in pages.schema.fields if f.name != html]
    return pages.mapInArrow(texts, StructType([*fields, StructField("text", StringType()), StructField("n_chars", LongType())]))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every page."""
    return extract(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html"))
