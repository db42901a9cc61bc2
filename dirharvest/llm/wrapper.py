"""Main text of web pages by wrapper induction.

Pages of one host share a template. Their element trees are aligned by simple tree matching into one wrapper per host, whose
nodes remember on how many pages they occurred and whether their text ever changed. Nodes with constant text are template;
the smallest node that holds the changing text, menus and the like aside, is the slot that the host fills with its
articles. A page's text is what stands in that slot, without the nodes there whose text is the same on every page.

Like siblings are one node. Children of a node thus differ in kind, and the best match of two trees pairs equal kinds from the top
down: a node is known by the kinds on the way to it, its place. Spark can then align any number of pages by grouping
their nodes by place, and a wrapper grows with the variety of a host's pages, not with their number, length or depth.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirharvest.llm.staging import staged

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time "
                   "tt u var wbr".split())
# An element of the key's kind ends when one of the value's kinds starts inside it.
ENDED_BY = {
    "p": frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
                   "menu nav ol p pre section table ul".split()),
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "option": {"option"}, "head": {"body"},
}
SCOPES = frozenset("article aside body div footer header main nav ol section table td ul".split())
# Elements that never hold article text.
NOT_TEXT = frozenset("aside button dialog footer form head iframe menu nav noscript object script select style svg template "
                     "textarea title".split())
# Of these and of elements marked by name, some hold the whole page.
MAY_HOLD_ARTICLE = frozenset(["form"])
ARTICLE = frozenset("article main".split())
# Parts of a text, as opposed to containers that may hold a whole one.
TEXT_BLOCKS = frozenset("address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hgroup hr li ol p pre "
                        "summary tfoot th thead ul".split())
# Words in class, id or role that mark what is not part of an article.
NOT_ARTICLE_WORDS = frozenset(
    "ad ads advert advertisement alert breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "dialog disqus footer form login menu modal nav navbar navigation newsletter notice notices popup promo promoted related "
    "search share sharing sidebar social sponsor sponsored subscribe widget".split())
PAGE_HEADER_WORDS = frozenset("banner header masthead".split())
MOST_OF = 0.9
# A node is template if its text never changes and it is on all pages that have the node around it, this many at least.
SEVERAL = 3
# Nodes that a task gathers before it hands them on.
MOST_NODES = 200_000
WORD = re.compile(r"[a-z]+")
NODE_TYPES = ("host string, place long, above long, tag string, boilerplate boolean, chars long, pages long, changed boolean, "
              "digest long, texts array<long>, keys array<long>")
NODE_COLUMNS = [column.split()[0] for column in NODE_TYPES.split(", ")]


@dataclass
class Element:
    tag: str
    words: frozenset = frozenset()
    parts: list = field(default_factory=list)  # texts and elements in page order
    place: int = 0  # hash of the kinds from the page down to here, set by ``outline``
    own: int = 0  # hash of the place and the text outside of inner blocks, set by ``outline``; 0 without text

    @property
    def kind(self) -> str:
        return " ".join([self.tag, *sorted(self.words)])

    def is_boilerplate(self, in_article: bool) -> bool:
        if self.tag in NOT_TEXT or self.words & NOT_ARTICLE_WORDS:
            return self.tag not in ("html", "body")
        return not in_article and self.tag not in ("html", "body", *ARTICLE) and (
            self.tag == "header" or bool(self.words & PAGE_HEADER_WORDS))


class PageReader(HTMLParser):
    """Builds the element tree of a page; elements left open end where HTML lets them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("page")
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if tag in ENDED_BY.get(self.open[depth].tag, ()):
                del self.open[depth:]
                break
            if self.open[depth].tag in SCOPES:
                break
        named = " ".join(value.lower() for name, value in attrs if name in ("class", "id", "role") and value)
        element = Element(tag, frozenset(WORD.findall(named)) if named else frozenset())
        self.open[-1].parts.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                break
            if tag in INLINE and self.open[depth].tag not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def read_page(html: str | None) -> Element:
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    return reader.root


def text_of(element: Element, in_article: bool = False, misjudged: frozenset = frozenset(),
            constant: frozenset = frozenset()) -> str:
    """The element's text without boilerplate inside it; white space runs are one space, blocks are parted by one.

    At the places in ``misjudged`` the host's wrapper overrules what an element's name says. Own
    texts in ``constant`` are left out."""
    pieces: list[str] = []
    # a stack and not recursion: pages can nest deeper than Python may call
    waiting: list = [(element, in_article or element.tag in ARTICLE)]
    while waiting:
        part, inside = waiting.pop()
        if isinstance(part, str):
            pieces.append(part)
            continue
        if part is not element and part.is_boilerplate(inside) != (part.place in misjudged):
            pieces.append(" ")
            continue
        inside = inside or part.tag in ARTICLE
        edge = [] if part.tag in INLINE else [(" ", inside)]
        parts = part.parts
        if part.own in constant:
            parts = [child for child in parts if isinstance(child, Element) and child.tag not in INLINE]
        waiting += edge + [(child, inside) for child in reversed(parts)] + edge
    return " ".join("".join(pieces).split())


@dataclass
class Node:
    """A wrapper node: its ``place`` and that of the node ``above``, the ``pages`` it occurred on, the characters of its own text on
    all of them, the hash of that text while it is constant (else None) with the hashes of its ``texts``, and up to
    ``SEVERAL`` keys of pages that have it."""

    place: int
    above: int
    tag: str
    boilerplate: bool
    chars: int
    digest: int | None
    texts: list[int]
    keys: set[int]
    pages: int = 1
    children: list["Node"] = field(default_factory=list)

    def take(self, other: "Node") -> None:
        """Aligns another page's node with this one."""
        self.chars += other.chars
        self.pages += other.pages
        self.digest = self.digest if self.digest == other.digest else None
        if len(self.keys) < SEVERAL:
            self.keys |= other.keys


def outline(page: Element, key: int = 0) -> tuple[dict[int, Node], dict[int, list[Element]]]:
    """The nodes of a page by place, parents first, with the text of inline elements as their own, and the elements at each place.

    Copies of a page share its ``key`` and count once where texts are compared."""
    nodes: dict[int, Node] = {}
    elements: dict[int, list[Element]] = {}
    waiting = [(page, 0, False)]
    while waiting:
        element, above, in_article = waiting.pop()
        inside = in_article or element.tag in ARTICLE
        element.place = place = xxhash.xxh64_intdigest(element.kind, above) >> 1
        own, blocks = [], []
        for part in element.parts:
            if isinstance(part, str):
                own.append(part)
            elif part.tag in INLINE:
                own.append(text_of(part, inside))
            else:
                blocks.append((part, place, inside))
        waiting += reversed(blocks)
        text = " ".join("".join(own).split())
        element.own = xxhash.xxh64_intdigest(text, place) >> 1 | 1 if text else 0
        texts = [element.own] if text else []
        elements.setdefault(place, []).append(element)
        if (node := nodes.get(place)) is None:
            nodes[place] = Node(place, above, element.tag, element.is_boilerplate(in_article), len(text), element.own, texts, {key})
        else:
            node.chars += len(text)
            node.digest = xxhash.xxh64_intdigest(f"{node.digest} {element.own}") >> 1
            node.texts += texts
    return nodes, elements


def align(wrapper: dict[int, Node], page: dict[int, Node]) -> None:
    """Adds a page's nodes to a wrapper, which uses them up."""
    for place, node in page.items():
        if place in wrapper:
            wrapper[place].take(node)
        else:
            wrapper[place] = node


@dataclass
class Rules:
    """Where a host's pages hold their text: the place of the ``slot``, places that are boilerplate though their names do not say
    so or the reverse, and hashes of ``constant`` texts."""

    slot: int
    misjudged: frozenset
    constant: frozenset


class Amounts:
    """Characters of text, or only of changing text, in each node and below."""

    def __init__(self, order: list[Node], changing: bool):
        self.unnamed: dict[int, int] = {}  # whatever the names of the elements
        self.in_articles: dict[int, int] = {}  # in article elements, whatever their names
        self.in_plain_articles: dict[int, int] = {}  # the same without elements marked as boilerplate
        self.plain: dict[int, int] = {}  # without elements marked as boilerplate
        self.holds_article: dict[int, bool] = {}
        for node in reversed(order):
            below, p = node.children, node.place
            own = node.chars if node.digest is None or not changing else 0
            never = node.tag in NOT_TEXT - MAY_HOLD_ARTICLE
            article = node.tag in ARTICLE
            self.unnamed[p] = 0 if never else own + sum(self.unnamed[c.place] for c in below)
            self.in_articles[p] = self.unnamed[p] if article or never else sum(self.in_articles[c.place] for c in below)
            self.in_plain_articles[p] = (0 if node.boilerplate or never else self.unnamed[p] if article
                                         else sum(self.in_plain_articles[c.place] for c in below))
            self.plain[p] = 0 if node.boilerplate else own + sum(self.plain[c.place] for c in below)
            self.holds_article[p] = not node.boilerplate and (article or any(self.holds_article[c.place] for c in below))


def parents_first(nodes: dict[int, Node]) -> list[Node]:
    """Links all nodes to their children and lists them, each after the one above it."""
    for node in nodes.values():
        node.children = []
    order = []
    for place in sorted(nodes):  # the same order whatever the pages were read in
        above = nodes.get(nodes[place].above)
        (above.children if above else order).append(nodes[place])
    for node in order:
        order += node.children
    return order


def overrule_names(root: Node, amounts: Amounts) -> set[int]:
    """Places of nodes that are marked as boilerplate but hold the articles; their marks are cleared.

    Such a node holds more text in article elements than all unmarked ones do, or most of the text in the page or article
    around it.
    """
    cleared, scopes = set(), [root]
    while scopes:
        scope = scopes.pop()
        articles = sum(amounts.in_plain_articles[c.place] for c in scope.children)
        least = (MOST_OF if articles else 0.5) * amounts.unnamed[scope.place]
        waiting = list(scope.children)
        while waiting:
            node = waiting.pop()
            if node.boilerplate and node.tag not in NOT_TEXT - MAY_HOLD_ARTICLE and (
                    amounts.in_articles[node.place] > articles or amounts.unnamed[node.place] > least):
                node.boilerplate = False
                cleared.add(node.place)
            if not node.boilerplate:
                (scopes if node.tag in ARTICLE else waiting).extend([node] if node.tag in ARTICLE else node.children)
    return cleared


def beside_articles(slot: Node, amounts: Amounts) -> set[int]:
    """Places of containers that stand beside the articles in ``slot``, such as lists of other stories.

    There are none unless the articles hold more text than they do.
    """
    found, waiting = set(), [slot]
    while waiting:
        node = waiting.pop()
        holding = [c for c in node.children if amounts.holds_article[c.place]]
        others = [c for c in node.children if not (c.boilerplate or amounts.holds_article[c.place] or c.tag in TEXT_BLOCKS)]
        if node.tag != "article" and sum(amounts.plain[c.place] for c in holding) > sum(amounts.plain[c.place] for c in others):
            found.update(c.place for c in others)
            waiting += holding
    return found


def content_slot(root: Node, amounts: Amounts) -> Node:
    """The node that holds at least ``MOST_OF`` of the text.

    It is a container, never one block of a text. Unless the way leads to an article element, it ends where counted text stands
    beside the next container, such as the heading above a body.
    """
    node, least = root, max(MOST_OF * amounts.plain[root.place], 1)
    while node.children and node.tag not in ARTICLE:
        below = max(node.children, key=lambda c: amounts.plain[c.place])
        beside = amounts.plain[node.place] - sum(amounts.plain[c.place] for c in node.children if c.tag not in TEXT_BLOCKS)
        if amounts.plain[below.place] < least or below.tag in TEXT_BLOCKS or (beside and not amounts.holds_article[below.place]):
            break
        node = below
    return node


def constant_texts(slot: Node) -> set[int]:
    """Hashes of the texts of template nodes, in ``slot`` and below.

    Like siblings are one node: a paragraph that every page repeats among changing ones of its kind is part of the article, and so
    is a quotation that some pages share.
    """
    found, waiting = set(), [(slot, slot.pages)]
    while waiting:
        node, around = waiting.pop()
        if node.digest is not None and node.pages == around and len(node.keys) >= SEVERAL:
            found.update(node.texts)
        waiting += [(c, node.pages) for c in node.children]
    return found


def rules_of(wrapper: dict[int, Node]) -> Rules:
    """The rules of a finished wrapper. When no text changes, as on a host with one page, all text counts."""
    order = parents_first(wrapper)
    changing = Amounts(order, changing=True).plain[order[0].place] > 0
    misjudged = overrule_names(order[0], Amounts(order, changing))
    amounts = Amounts(order, changing)
    if not amounts.plain[order[0].place]:
        amounts = Amounts(order, changing=False)
    slot = content_slot(order[0], amounts)
    # a place whose mark was cleared and that stands beside the articles is boilerplate after all
    return Rules(slot.place, frozenset(beside_articles(slot, amounts) ^ misjudged), frozenset(constant_texts(slot)))


def extract(html: str | None, rules: Rules | None) -> str:
    """The text in the slot that ``rules`` name; a page without that slot is its own wrapper.

    A page of nothing but constant texts is a copy of others and keeps them.
    """
    nodes, elements = outline(read_page(html))

    def read(rules: Rules) -> str:
        found = elements.get(rules.slot, [])
        whole = (" ".join(filter(None, (text_of(slot, False, rules.misjudged, constant) for slot in found)))
                 for constant in (rules.constant, frozenset()))
        return next(filter(None, whole), "")

    return rules and read(rules) or read(rules_of(nodes))


def host(url: Column) -> Column:
    """The URL's host in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def induce(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The rules of every host: ``host``, ``slot``, ``misjudged``, ``constant``."""
    def nodes_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[str, dict[int, Node]] = {}

        def gathered() -> pd.DataFrame:
            rows = [(name, n.place, n.above, n.tag, n.boilerplate, n.chars, n.pages, n.digest is None, n.digest or 0, n.texts, list(n.keys))
                    for name, wrapper in wrappers.items() for n in wrapper.values()]
            return pd.DataFrame(rows, columns=NODE_COLUMNS)

        size = 0
        for batch in batches:
            for name, url, html in zip(batch["host"], batch["url"], batch["html"]):
                wrapper = wrappers.setdefault(name, {})
                size -= len(wrapper)
                align(wrapper, outline(read_page(html), xxhash.xxh64_intdigest(url or html or "") >> 1)[0])
                size += len(wrapper)
                if size > MOST_NODES:
                    yield gathered()
                    wrappers.clear()
                    size = 0
        if wrappers:
            yield gathered()

    def rules(nodes: pd.DataFrame) -> pd.DataFrame:
        wrapper = {n.place: Node(n.place, n.above, n.tag, n.boilerplate, n.chars, n.digest if n.constant else None, list(n.texts),
                                 set(n.keys), n.pages) for n in nodes.itertuples()}
        found = rules_of(wrapper)
        return pd.DataFrame([(nodes["host"].iloc[0], found.slot, list(found.misjudged), list(found.constant))],
                            columns=["host", "slot", "misjudged", "constant"])

    named = pages.select(host(F.col(url_column)).alias("host"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    aligned = named.mapInPandas(nodes_of, NODE_TYPES).groupBy("host", "place").agg(
        *[F.any_value(c).alias(c) for c in ("above", "tag", "boilerplate")], F.sum("chars").alias("chars"), F.sum("pages").alias("pages"),
        (~F.max("changed") & (F.min("digest") == F.max("digest"))).alias("constant"), F.min("digest").alias("digest"),
        F.min("texts").alias("texts"), F.slice(F.array_distinct(F.flatten(F.collect_set("keys"))), 1, SEVERAL).alias("keys"))
    return aligned.groupBy("host").applyInPandas(rules, "host string, slot long, misjudged array<long>, constant array<long>")


def main_texts(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of every page: id, url, ``text``, ``n_chars`` (code points).

    Null and empty pages, and pages with nothing but boilerplate, give an empty text. Pages whose URL names no host share a
    wrapper. Repeated rows are read one by one, null ids are kept, and other columns are ignored.
    """
    @F.pandas_udf("string")
    def of_pages(pages: pd.Series, slots: pd.Series, misjudged: pd.Series, constant: pd.Series) -> pd.Series:
        return pd.Series([extract(html, Rules(int(slot), frozenset(wrong), frozenset(same)))
                          for html, slot, wrong, same in zip(pages, slots, misjudged, constant)], dtype=object)

    rules = staged(induce(pages, url_column, html_column), "wrappers")
    named = pages.select(F.col(id_column), F.col(url_column), F.col(html_column).alias("html_"), host(F.col(url_column)).alias("host_"))
    joined = named.join(rules, F.col("host_") == F.col("host"), "left")
    found = joined.select(id_column, url_column, of_pages.asNondeterministic()("html_", "slot", "misjudged", "constant").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
