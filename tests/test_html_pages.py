"""Reading pages, on markup that is made up for the tests."""

import random
from html.parser import HTMLParser

from dirharvest.functions import html

PIECES = ["<p>", "</p>", '<DIV class="a b">', "</div>", "<br/>", "<br />", '<input value="7" ID="x">', "<input value='7'>", "<a href=x>",
          "&amp;", "&am", "&", "&lt;b", "<", "< ", ">", "a", "é \n", "<!-- x -->", "<!--", "-->", "<!doctype html>", "<script>", "</script>",
          "<style>", "</style>", "<title>", "</title>", "<textarea>", "</textarea>", "<x-y>", '<p x="', '"', "<p/ >", "</ p>", "</p >", "<?x>",
          "<![CDATA[", "]]>", '<a b="1"c="2">', '<a b="1" b="2">', '<a b="&lt;">', "<ſ>", '<a ſ="1">', "<p\t>", "\x00", "</>", "<plaintext>",
          "<li>", "<noscript>", "<scripts>", '<h3 id="">', '<a b="1\n2">']


class LibraryOnly(html._TreeBuilder):
    feed = HTMLParser.feed


def tree(node):
    return node if isinstance(node, str) else (node.tag, node.attrs, [tree(c) for c in node.children])


def test_plain_and_odd_markup_give_the_tree_of_the_standard_parser():
    choose = random.Random(1)
    pages = ["", *PIECES] + ["".join(choose.choices(PIECES, k=choose.randint(2, 9))) for _ in range(20000)]
    for page in pages:
        assert tree(html.parse_page(page)) == tree(html.parse_page(page, LibraryOnly)), page


def test_plain_pages_are_split_without_the_standard_parser(monkeypatch):
    def fail(self, data):
        raise AssertionError(f"not plain: {data}")
    monkeypatch.setattr(HTMLParser, "feed", fail)
    root = html.parse_page('<h3 id="imovelNome">F&oacute;rum</h3>\n<dl class="a"><dt>Fax</dt><dd><span>1;</span><br/></dd></dl>')
    assert [n.tag for n in html.elements(root)] == ["h3", "dl", "dt", "dd", "span", "br"]
    assert html.text_of(root) == "Fórum\nFax1;"
