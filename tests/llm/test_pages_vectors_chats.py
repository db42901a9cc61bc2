"""Page texts, embedding groups, chat texts and components on small made-up tables, odd rows included."""

import random

import numpy as np
import pytest

from dirharvest.llm import chat, vectors, wrapper
from dirharvest.llm.components import connected_components

PAGE = ("<html><head><title>T</title></head><body><nav><ul><li>Home<li>News</ul></nav><div class='ad'>Buy {n}!</div>{main}"
        "<form>Mail <input></form><div id='comments'>Nice, says {n}</div><footer>&copy; site {n}</footer></body></html>")


def test_main_texts(spark):
    article = "<article><h1>Head {n}</h1><p><b>Bold&amp;<br><p>in<i>line</i> \n text {n}</p><script>x='</p>'</script></article>"
    plain = "<div class='text'><p>Story {n} goes on</p></div><div>Same on every page</div>"
    rows = [(i, f"http://a.example/{i}", PAGE.format(n=i, main=article.format(n=i)), 1) for i in range(6)]
    rows += [(10 + i, f"https://b.example:80/{i}", PAGE.format(n=i, main=plain.format(n=i)), 1) for i in range(6)]
    rows += [(20, None, None, 1), (21, "no url", "", 1), (22, "http://c.example", PAGE.format(n=1, main=article.format(n=1)), 1), (None, None, "<p>x", 1)]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string, path int")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in wrapper.main_texts(pages).collect()}
    for i in range(6):
        text = f"Head {i} Bold& inline text {i}"
        assert found[i] == (text, len(text)) and found[10 + i][0] == f"Story {i} goes on"
    assert found[20] == found[21] == ("", 0) and found[22][0] == "Head 1 Bold& inline text 1" and found[None][0] == "x"
    assert wrapper.main_texts(pages.limit(0)).count() == 0


def extracted(made: list[str]) -> list[str]:
    """Main texts of the pages of one host."""
    aligned = {}
    for key, html in enumerate(made):
        wrapper.align(aligned, wrapper.outline(wrapper.read_page(html), key)[0])
    rules = wrapper.rules_of(aligned)
    return [wrapper.extract(html, rules) for html in made]


def texts_of(main: str, pages: int = 5) -> list[str]:
    """Main texts of made-up pages of one host that fill ``main`` with their number."""
    made = [PAGE.format(n=i, main=main.replace("{n}", str(i))) for i in range(pages)]
    return extracted(made)


@pytest.mark.parametrize("pages", [1, 5])
@pytest.mark.parametrize("body", ["{}", "<div class='body'>{}</div>"])
def test_blocks_beside_the_paragraphs_stay(pages, body):
    paragraphs = "<p>" + "Long text {n}. " * 40 + "</p><p>More {n}</p>"
    main = "<div class='post'><h1>Head {n}</h1>" + body.format(paragraphs + "<ul><li>Item {n}</ul><blockquote>Quote {n}</blockquote>") + "</div>"
    assert texts_of(main, pages) == [f"Head {i} " + f"Long text {i}. " * 40 + f"More {i} Item {i} Quote {i}" for i in range(pages)]


@pytest.mark.parametrize("pages", [1, 5])
@pytest.mark.parametrize("main", [
    "<div class='layout with-sidebar'>{}<div class='sidebar'>Links {{n}}</div></div>",
    "<div class='layout with-sidebar'><article>{}</article><div class='sidebar'>Links {{n}}</div></div>",
    "<article class='post comments-open'>{}<div class='share'>Send {{n}}</div></article>",
    "<article><div class='text share-on'>{}</div></article><div class='related'><article>Other {{n}}</article></div>"])
def test_one_word_in_a_name_hides_no_article(main, pages):
    found = texts_of(main.format("<h1>Head {n}</h1><p>" + "Text {n}. " * 20 + "</p>"), pages)
    assert found == [f"Head {i} " + (f"Text {i}. " * 20).strip() for i in range(pages)]


@pytest.mark.parametrize("main", [
    "<main><h1>Head {n}</h1><article>{}</article><section>More stories <p>Other {n}</p></section></main>",
    "<article><h1>Head {n}</h1>{}<div>Call us <b>now</b></div></article>",
    "<div class='post'><h1>Head {n}</h1>{}<div>Call us <b>now</b></div></div>"])
def test_constant_texts_and_other_stories_go(main):
    found = texts_of(main.replace("{}", "<p>Text {n}</p><p class='hint'>Write to us.</p><ul><li>Item {n}</ul>"))
    assert found == [f"Head {i} Text {i} Item {i}" for i in range(5)]


def test_headlines_and_quotations_that_some_pages_share_stay():
    heads = ["Daily briefing"] * 4 + ["Storm", "Harvest"]
    quotes = ["<blockquote>Ask first.</blockquote>"] * 4 + [""] * 2
    found = extracted([f"<article><h1>{h}</h1>{q}<p>Text {i}</p><div>Call us</div></article>" for i, (h, q) in enumerate(zip(heads, quotes))])
    assert found == [f"{h} Ask first. Text {i}" if q else f"{h} Text {i}" for i, (h, q) in enumerate(zip(heads, quotes))]


def test_deep_and_long_pages():
    deep = ["<div>" * 3000 + f"<p>Text {i}" for i in range(3)]
    assert extracted(deep) == ["Text 0", "Text 1", "Text 2"]
    blocks = [" ".join(f"<h2>Part {i} {k}</h2><p>Text {i} {k}</p><div class='note'>Note {i}{k}</div>" for k in range(7000)) for i in range(2)]
    assert [len(text.split()) for text in extracted([f"<div class='post'>{b}</div>" for b in blocks])] == [7000 * 8] * 2


def matched(a: tuple, b: tuple) -> int:
    """Nodes that simple tree matching pairs in two trees (kind, children): children keep their order."""
    if a[0] != b[0]:
        return 0
    best = [[0] * (len(b[1]) + 1) for _ in range(len(a[1]) + 1)]
    for i, x in enumerate(a[1], 1):
        for j, y in enumerate(b[1], 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + matched(x, y))
    return 1 + best[-1][-1]


def test_places_pair_as_many_nodes_as_tree_matching():
    rng = random.Random(4)

    def tree(kind: str, depth: int) -> tuple:
        kinds = sorted(rng.sample(["div", "h2", "section", "table", "ul"], rng.randint(0, 4) if depth else 0))
        return kind, [tree(k, depth - 1) for k in kinds]

    def html(node: tuple) -> str:
        return f"<{node[0]}>{''.join(map(html, node[1]))}</{node[0]}>"

    for _ in range(200):
        a, b = tree("body", 3), tree("body", 3)
        places = [set(wrapper.outline(wrapper.read_page(html(t)))[0]) for t in (a, b)]
        assert len(places[0] & places[1]) == matched(a, b) + 1  # and the page itself


def test_copies_of_one_page_keep_their_text():
    assert texts_of("<article><h1>Head</h1><p>Text</p></article>") == ["Head Text"] * 5


def test_embedding_groups_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    made = np.concatenate([centres + rng.normal(size=centres.shape) * s for s in (0, 0.1, 0.2, 0.3)] + [np.repeat(centres[:1], 90, 0)])
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(made)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, [], 0), (905, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, vec int")
    found = {r["vec_id"]: r for r in vectors.near_duplicates(table).collect()}
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9 - 1e-12
    root = np.arange(len(made))
    while (new := np.where(linked, root, len(made)).min(axis=1)).tolist() != root.tolist():
        root = new
    assert [found[i]["n_links"] for i in range(len(made))] == (linked.sum(axis=1) - 1).tolist()
    assert [found[i]["component_id"] for i in range(len(made))] == root.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, *_ in odd)
    assert vectors.near_duplicates(table.limit(0)).count() == 0


def test_a_dense_cluster_of_embeddings(spark):
    rng = np.random.default_rng(3)
    made = np.concatenate([rng.normal(size=16) + rng.normal(size=(3000, 16)) * 0.2, rng.normal(size=(500, 16))])
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<double>")
    found = vectors.near_duplicates(table).orderBy("vec_id").toPandas()
    assert found["n_links"].tolist() == (linked.sum(axis=1) - 1).tolist()
    root = vectors.joined(np.arange(len(made)), *np.nonzero(linked))
    assert found["component_id"].tolist() == root.tolist()


@pytest.mark.parametrize("part_turns", [2, 1000])
def test_only_maximal_conversations_stay(spark, part_turns):
    hello, reply, more = ("user", "hello"), ("assistant", "hi"), ("user", None)
    chats = {1: [hello, reply], 2: [hello, reply, more, reply, hello], 3: [hello], 4: [reply, hello], 5: [reply, hello], 6: [(None, "x")],
             None: [hello, hello]}
    rows = [(c, t, r, x, 0) for c, turns in chats.items() for t, (r, x) in enumerate(turns)]
    table = spark.createDataFrame([*rows, rows[0]], "conv_id long, turn int, role string, text string, place int")
    texts, copies = {}, {}
    for r in sorted(chat.format_chats(table, part_turns).collect(), key=lambda r: r["part"]):
        texts[r["conv_id"]] = texts.get(r["conv_id"], "") + r["text"]
        copies[r["conv_id"]] = r["n_copies"]
    render = lambda turns: "".join(f"<|im_start|>{r or 'unknown'}\n{x or ''}<|im_end|>\n" for r, x in turns)
    assert texts == {c: render(chats[c]) for c in (2, 4, 6, None)} and copies[4] == 2
    assert chat.format_chats(table.limit(0), part_turns).count() == 0


def test_chats_equal_brute_force(spark):
    """Made-up turns; a third of the rows have no id and no turn number."""
    rng = random.Random(5)
    rows = [(rng.randrange(60), turn, rng.choice("ab"), rng.choice(["x", "y", None])) for _ in range(70) for turn in range(rng.randint(1, 5))]
    rows += [(None, None, "a", f"{i:03}") for i in range(len(rows) // 2)]
    chats = {}
    for c, *turn in set(rows):
        chats.setdefault(c, []).append(tuple(turn))
    said = {c: [(r, x) for _, r, x in sorted(turns, key=lambda t: [(v is not None, "" if v is None else str(v)) for v in t])]
            for c, turns in chats.items()}
    maximal = {}
    for c, turns in said.items():
        if not any(len(other) > len(turns) and other[:len(turns)] == turns for other in said.values()):
            maximal.setdefault(tuple(turns), []).append(c)
    expected = {(min(ids, key=lambda c: (c is None, c or 0)), len(ids)): list(turns) for turns, ids in maximal.items()}
    found = {}
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    for r in sorted(chat.format_chats(table, 7).collect(), key=lambda r: r["part"]):
        found[r["conv_id"], r["n_copies"]] = found.get((r["conv_id"], r["n_copies"]), "") + r["text"]
    assert found == {k: "".join(f"<|im_start|>{r}\n{x or ''}<|im_end|>\n" for r, x in turns) for k, turns in expected.items()}


def test_components_equal_union_find(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)] + [(1, 1), (5, None)]
    root = {n: n for pair in links for n in pair if n is not None}
    for _ in root:
        for a, b in links:
            if b is not None:
                root[a] = root[b] = min(root[a], root[b])
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: r for n, r in root.items() if n != r}
