"""Reading the directory's HTML pages inside Arrow-batched UDFs.

Spark's ``xpath`` functions need well-formed XML, and the site's pages are not (unclosed tags, entities,
markup inside scripts). ``read_pages`` tokenises Arrow batches of page bodies with the standard library's
``html.parser`` inside ``mapInArrow`` and returns only raw text arrays and label/value pairs; every rule on
those texts (trimming, splitting, defaults, rejections) is a native expression in ``operators.extract``.

``mapInArrow`` is an opaque, deterministic plan node: filters on its output are not pushed into it (so a
reject filter never makes Spark read a page twice) and identical sub-plans can share one exchange.

Tree building follows the lenient rules of the ``html.parser`` tree builders: an end tag closes the
nearest open element of that name and is ignored when none is open; void elements never open. On the hierarchy
page, whose list items and paragraphs may lack end tags, the next item or block also ends them, as browsers do.

Most of a page is plain markup, which one regular expression splits at a fraction of the cost of ``html.parser``. That reads
the rest of the page from the first markup on that is not plain.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

_STR = StringType()
_STRS = ArrayType(StringType())

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# elements whose start ends an open paragraph, and elements that shield what is open outside them
_ENDS_PARAGRAPH = frozenset("address article aside blockquote dd div dl dt fieldset footer form h1 h2 h3 h4 h5 h6 header hr "
                            "li main nav ol p pre section table ul".split())
_SCOPES = frozenset(("button", "table", "td", "th"))

# Text up to the next tag, an end tag, a start tag with quoted attributes, or else all that is left. Elements whose content is
# no markup are not plain.
_MARKUP = re.compile(r"""
    ([^<]+)(?=<)
    | </([a-z][a-z0-9]*)>
    | <(?!(?:script|style|textarea|title|iframe|noembed|noframes|noscript|plaintext|xmp)\b)
      ([a-z][a-z0-9]*) ((?:[ \n]+[a-z-]+="[^"<>&]*")*) [ ]*(/?)>
    | (.+)""", re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE)
_ATTRIBUTE = re.compile(r'([a-z-]+)="([^"]*)"', re.ASCII | re.IGNORECASE)


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {}, None)
        self._open = self.root

    def feed(self, page):
        for text, end, start, attributes, closed, rest in _MARKUP.findall(page):
            if text:
                self.handle_data(unescape(text))
            elif end:
                self.handle_endtag(end.lower())
            elif start:
                attrs = [(name.lower(), value) for name, value in _ATTRIBUTE.findall(attributes)]
                (self.handle_startendtag if closed else self.handle_starttag)(start.lower(), attrs)
            else:
                super().feed(rest)

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, dict(attrs), self._open)
        self._open.children.append(node)
        if tag not in _VOID:
            self._open = node

    def handle_startendtag(self, tag, attrs):
        self._open.children.append(_Node(tag, dict(attrs), self._open))

    def handle_endtag(self, tag):
        node = self._open
        while node is not self.root and node.tag != tag:
            node = node.parent
        if node is not self.root:
            self._open = node.parent

    def handle_data(self, data):
        self._open.children.append(data)


class _BlockTreeBuilder(_TreeBuilder):
    """Also ends an open ``li`` at the next one of the same list, and an open ``p`` at the next block."""

    def handle_starttag(self, tag, attrs):
        if tag in _ENDS_PARAGRAPH:
            self._end("p", _SCOPES)
        if tag == "li":
            self._end("li", _SCOPES | {"ul", "ol"})
        super().handle_starttag(tag, attrs)

    def _end(self, tag, scopes):
        node = self._open
        while node is not self.root and node.tag != tag and node.tag not in scopes:
            node = node.parent
        if node.tag == tag:
            self._open = node.parent


def parse_page(body: str, tree_builder=_TreeBuilder) -> _Node:
    builder = tree_builder()
    builder.feed(body)
    builder.close()
    return builder.root


def elements(node):
    """Descendant elements in document order (the node itself excluded)."""
    stack = node.children[::-1]
    while stack:
        n = stack.pop()
        if not isinstance(n, str):
            yield n
            stack += n.children[::-1]


def _strings(node):
    """Descendant text nodes in document order."""
    stack = node.children[::-1]
    while stack:
        n = stack.pop()
        if isinstance(n, str):
            yield n
        else:
            stack += n.children[::-1]


def text_of(node) -> str:
    return "".join(_strings(node))


def _first(node, tag):
    for n in elements(node):
        if n.tag == tag:
            return n
    return None


def _has_class(node, name) -> bool:
    return name in (node.attrs.get("class") or "").split()


def _next_element(node):
    siblings = node.parent.children
    idx = next(i for i, c in enumerate(siblings) if c is node)
    for c in siblings[idx + 1:]:
        if not isinstance(c, str):
            return c
    return None


def _map_bodies(values: pa.Array, reader, out_type: pa.DataType, tree_builder) -> pa.Array:
    out = []
    for body in values.to_pylist():
        out.append(None if body is None else reader(parse_page(body, tree_builder)))
    return pa.array(out, type=out_type)


# --- municipality page: headings and building names ------------------------------------------------

_LISTING = pa.struct([("headings", pa.list_(pa.string())), ("spans", pa.list_(pa.string()))])


def _read_listing(root):
    headings, spans = [], []
    for n in elements(root):
        if n.tag == "h4":
            headings.append(text_of(n))
        elif n.tag == "span":
            spans.append(text_of(n))
    return {"headings": headings, "spans": spans}



# --- hierarchy page: region blocks and their list items --------------------------------------------

_BLOCKS = pa.list_(pa.struct([
    ("paragraphs", pa.list_(pa.string())),
    ("n_paragraphs", pa.int32()),
    ("items", pa.list_(pa.string())),
]))


def _read_blocks(root):
    blocks = []
    for div in elements(root):
        if div.tag != "div" or "background" not in (div.attrs.get("style") or ""):
            continue
        paragraphs = [n for n in elements(div) if n.tag == "p"]
        following = _next_element(div)
        items = None if following is None else [text_of(n) for n in elements(following) if n.tag == "li"]
        blocks.append({
            "paragraphs": [text_of(p) for p in paragraphs[:3]],
            "n_paragraphs": len(paragraphs),
            "items": items,
        })
    return blocks



# --- building and sector pages: title, hidden building id, labelled fields ------------------------

_RECORD = pa.struct([
    ("building_name", pa.string()),
    ("sector_title", pa.string()),
    ("building_code", pa.string()),
    ("terms", pa.list_(pa.struct([("term", pa.string()), ("span", pa.string()), ("definition", pa.string())]))),
    ("entries", pa.list_(pa.struct([("label", pa.string()), ("value", pa.string())]))),
])


def _read_record(root):
    building_name = sector_title = building_code = None
    terms, entries = [], []
    first_dd = {}  # parent -> (span text, definition text) of its first dd; shared by the parent's dt

    def dd_texts(parent):
        key = id(parent)
        if key not in first_dd:
            dd = _first(parent, "dd")
            span = None if dd is None else _first(dd, "span")
            first_dd[key] = (None if span is None else text_of(span), None if dd is None else text_of(dd))
        return first_dd[key]

    for n in elements(root):
        tag = n.tag
        if tag == "h3" and building_name is None and n.attrs.get("id") == "imovelNome":
            building_name = text_of(n)
        elif tag == "h2" and sector_title is None and _has_class(n, "setortitle"):
            sector_title = text_of(n)
        elif tag == "input" and building_code is None and n.attrs.get("id") == "hdCodigoImovel":
            building_code = n.attrs.get("value")
        elif tag == "dt":
            span, definition = dd_texts(n.parent)
            terms.append({"term": text_of(n), "span": span, "definition": definition})
        elif tag == "dl" and _has_class(n, "dl-lista-telefonica"):
            dt, dd = _first(n, "dt"), _first(n, "dd")
            if dt is not None and dd is not None:
                entries.append({"label": text_of(dt), "value": "".join(s.strip() for s in _strings(dd))})
    return {"building_name": building_name, "sector_title": sector_title, "building_code": building_code,
            "terms": terms, "entries": entries}



# --- the readers as a plan step -----------------------------------------------------------------------

LISTING_TYPE = StructType([StructField("headings", _STRS), StructField("spans", _STRS)])
BLOCKS_TYPE = ArrayType(StructType([StructField("paragraphs", _STRS), StructField("n_paragraphs", IntegerType()),
                                    StructField("items", _STRS)]))
RECORD_TYPE = StructType([
    StructField("building_name", _STR), StructField("sector_title", _STR), StructField("building_code", _STR),
    StructField("terms", ArrayType(StructType([StructField("term", _STR), StructField("span", _STR),
                                               StructField("definition", _STR)]))),
    StructField("entries", ArrayType(StructType([StructField("label", _STR), StructField("value", _STR)]))),
])

# kind -> (reader, Arrow type, Spark type, tree builder). "listing": every h4 and span text of a municipality page;
# "hierarchy": per div whose style mentions 'background', its first three p texts, its number of p and
# the li texts of the element right after it (NULL when none follows); "record": building and sector page
# fields - h3#imovelNome, h2.setortitle, input#hdCodigoImovel's value, per dt its text with the first
# span and the text of the first dd under its parent, and per dl.dl-lista-telefonica its dt text with
# the text nodes of its dd, each stripped and joined with nothing.
READERS = {
    "listing": (_read_listing, _LISTING, LISTING_TYPE, _TreeBuilder),
    "hierarchy": (_read_blocks, _BLOCKS, BLOCKS_TYPE, _BlockTreeBuilder),
    "record": (_read_record, _RECORD, RECORD_TYPE, _TreeBuilder),
}


def read_pages(df: DataFrame, kind: str, alias: str, body: str = "body") -> DataFrame:
    """Replace the ``body`` column of ``df`` by the parsed page (``kind`` of ``READERS``) named ``alias``."""
    reader, arrow_type, spark_type, tree_builder = READERS[kind]
    keep = [f for f in df.schema.fields if f.name != body]
    names = [f.name for f in keep]
    schema = StructType(keep + [StructField(alias, spark_type)])

    def run(batches):
        for batch in batches:
            parsed = _map_bodies(batch.column(body), reader, arrow_type, tree_builder)
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + [parsed], names=names + [alias])

    return df.mapInArrow(run, schema)
