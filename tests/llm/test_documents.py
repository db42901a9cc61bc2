"""Document operators against brute force on small texts, odd rows included. All texts are made up for the tests."""

import random
import re
from collections import defaultdict
from heapq import heappop

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dirharvest.llm import bpe, edits, language, packing, quality, repetition, simhash, stages, tokens

SCHEMA = "doc_id long, text string, score string, row int, judged int, found string"
BASE = " ".join(f"word{i}" for i in range(300))
TEXTS = [None, "", " \t\n", "one", "One", "one two", BASE, BASE, BASE.replace("word7 ", "other "), "a a a a a a a a a a a a",
         "x<|endoftext|> y  \n\n z w é ñ 12345 !!", "Zwei\x1cdrei vier fünf", BASE + " " + BASE, "aaaaaaaaaaaaaaaaaaaaaaa" * 40,
         "same line here\nsame line here\nother # $ line"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with column names that the operators use themselves, a null id and a repeated row."""
    rows = [(i, t, "s", i, 1, None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None), rows[5]], SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.read_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_str(vocabulary)


def test_fingerprints_follow_their_definition():
    for text in TEXTS:
        words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0d]+", text or "")]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 3) % (1 << 64) == bits


@pytest.mark.parametrize("shared", [None, 1, 2, 5])
def test_grid_join_finds_every_near_fingerprint(spark, shared):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values):
        values.add(v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    found = {(r["a"], r["b"]) for r in simhash.fingerprint_links(table, 3, shared).collect()}
    assert found == {(a, b) for a in signed for b in signed if a < b and bin((a ^ b) % (1 << 64)).count("1") <= 3}


def test_larger_tables_get_smaller_cells():
    shared = [simhash.cheapest_blocks(10 ** n, 3) for n in range(13)]
    assert shared == sorted(shared) and shared[0] < shared[6] < shared[12]


def test_groups_and_their_representatives(docs, empty):
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert groups[0] == groups[1] == groups[2] == 0  # no words: one fingerprint
    assert groups[3] == groups[4] == 3 and groups[6] == groups[7] == 6
    kept = stages.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and set(ids) == {i for i, c in groups.items() if i == c}
    assert simhash.near_duplicates(empty).count() == 0 and stages.keep_one_per_group(empty).count() == 0


def test_rows_without_an_id_of_their_own_stay(spark):
    x, y, *others = [" ".join(f"{name}{i}" for i in range(40)) for name in "xyabc"]
    rows = [(5, x), (3, x), (5, y), (9, y), *[(None, text) for text in others], (None, x), (7, others[0])]
    kept = stages.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(3, x), (5, y), (7, others[0]), (None, others[1]), (None, others[2])]))


def test_every_token_is_packed_once(docs, empty, vocabulary, library):
    window = 64
    pieces = packing.pack(docs.where("doc_id IS NOT NULL").distinct(), vocabulary, window=window, pool_size=4).toPandas()
    for i, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = pieces[pieces.doc_id == i].sort_values("start")
        assert (own.doc_tokens == len(ids)).all() and own.length.sum() == len(ids)
        assert list(own.start) == [0, *np.cumsum(own.length)[:-1]]
        import zlib
        assert [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(own.start, own.length)] == list(own.ids_crc32)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]]
        total = int(sequence.length.sum())
        assert total == window or total & (total - 1) == 0
    assert packing.pack(empty, vocabulary).count() == 0


def test_best_fill_is_the_best():
    rng = random.Random(5)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(rng.randint(1, 5))}
        space, sums = rng.randint(1, 60), {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        used = packing.best_fill(sorted(counts), counts, space)
        assert all(n <= counts[length] for length, n in used.items())
        assert sum(length * n for length, n in used.items()) == max(s for s in sums if s <= space)


def test_round_trip_equals_the_library(docs, vocabulary, library):
    rows = docs.select("text", bpe.token_ids(F.col("text"), vocabulary).alias("ids"), bpe.round_trip(F.col("text"), vocabulary).alias("trip"))
    import hashlib
    for r in rows.collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert list(r["ids"]) == ids and r["trip"]["n_tokens"] == len(ids)
        assert r["trip"]["decoded_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest()


def test_many_ranks_are_merged_in_few_steps(monkeypatch, vocabulary, library):
    rng, steps = random.Random(19), []
    words = list({"".join(rng.choice("abcdefghilmnorstuéß") for _ in range(rng.randint(1, 12))) for _ in range(4000)})
    monkeypatch.setattr(bpe, "heappop", lambda waiting: steps.append(1) or heappop(waiting))
    ids, sizes = bpe.merges_of(vocabulary).encode(words)
    expected = [e.ids for e in library.encode_batch(words, add_special_tokens=False)]
    assert ids.tolist() == [i for some in expected for i in some] and sizes.tolist() == list(map(len, expected))
    assert len(steps) < 1000


def test_listed_characters_split_as_their_classes_do(vocabulary):
    rng, merges = random.Random(23), bpe.merges_of(vocabulary)
    every = [chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000]
    rng.shuffle(every)
    texts = ["".join(every), " ".join(every), *("".join(rng.choice("aé  \t\n\x1c\x85\xa0'stdmrevl1²½漢_!") for _ in range(60)) for _ in range(3000))]
    for text in texts:
        assert merges.common_words.findall(text) == merges.words.findall(text)
    assert merges.pre_tokens("a \U00010400\U0001d7d8b") == ["a", " \U00010400", "\U0001d7d8", "b"]


def test_repetition_equals_brute_force():
    rng = random.Random(7)
    texts = TEXTS + [" ".join(rng.choice("ab") for _ in range(rng.randint(0, 60))) for _ in range(60)]
    for text, row in zip(texts, repetition.measure(texts, 10)):
        words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
        covered = {}
        for size in (5, 10):
            at = defaultdict(list)
            for i in range(len(words) - size + 1):
                at[tuple(words[i:i + size])].append(i)
            covered[size] = len({j for starts in at.values() if len(starts) > 1 for i in starts for j in range(i, i + size)})
        longest = 0
        while len(words) - longest > len({tuple(words[i:i + longest + 1]) for i in range(len(words) - longest)}):
            longest += 1
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0d]", line)]
        assert list(row) == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                             len(lines) - len(set(lines)), covered[5], covered[10], longest]


def test_repetition_verdicts(docs, empty):
    rows = {r["doc_id"]: r for r in repetition.judge(docs).collect()}
    assert rows[6]["kept"] and not rows[0]["kept"] and rows[14]["n_dup_lines"] == 1
    assert rows[12]["base_failed"] and rows[12]["longest_repeat"] == 300
    assert repetition.judge(empty).count() == 0


def test_edits_keep_the_count_exact(vocabulary):
    rng = random.Random(11)
    for text in filter(None, TEXTS):
        tree, now = edits.TokenTree.build(text, vocabulary), text
        for _ in range(25):
            start, length = rng.randrange(len(now) + 1), rng.choice([0, 1, 3, 600])
            new = rng.choice(["", " ", "\n ", "a", " b c", "'s", "12"])
            tree.edit(start, length, new)
            now = now[:start] + new + now[start + length:]
            assert tree.tokens == len(bpe.encode(now, vocabulary)) and "".join(tree.runs) == now


def test_redaction_counts(spark, docs, vocabulary):
    # a made-up address and key
    text = f"Write to jane@example.com or 10.0.0.1 with {'ab' * 20} today."
    row = edits.count_after_redaction(spark.createDataFrame([(1, text)], "doc_id long, text string"), vocabulary).first()
    assert (row["n_edits"], row["n_tokens_after"]) == (3, len(bpe.encode("Write to [email] or [address] with [key] today.", vocabulary)))
    assert edits.count_after_redaction(docs, vocabulary).count() == docs.count()


def _invented(rng, parts, n=40):
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_languages_are_told_apart(spark, docs):
    rng = random.Random(13)
    kinds = {"aa": ["the", "ing", "er", "th"], "bb": ["eau", "ou", "que", "é"], "cc": ["sch", "ung", "keit", "ü"]}
    rows = [(i, _invented(rng, kinds[k]), k) for i in range(200) for k in kinds]
    made = spark.createDataFrame([*rows, (1, None, "aa"), (2, "text", None)], "doc_id long, text string, lang string")
    trees = language.train(made.where("doc_id < 100"), docs_per_language=50)
    held = made.where("doc_id >= 100").select("lang", language.predict(F.col("text"), trees).alias("p")).collect()
    assert np.mean([r["lang"] == r["p"]["lang_pred"] and 0 <= r["p"]["score"] <= 1 for r in held]) > 0.98
    odd = {r["doc_id"]: r["p"]["lang_pred"] for r in docs.select("doc_id", language.predict(F.col("text"), trees).alias("p")).collect()}
    assert odd[0] == odd[1] == odd[2] == "und" and odd[3] != "und"
    kept = stages.keep_identified(docs, trees)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3
    nothing = language.train(made.where("doc_id < 0"))
    assert made.select(language.predict(F.col("text"), nothing).alias("p")).where("p.lang_pred <> 'und'").count() == 0


def test_quality_is_learned(spark, docs):
    rng = random.Random(17)
    rows = [(2 * i, _invented(rng, ["ab", "cd", "ef"]), 1) for i in range(150)]
    rows += [(2 * i + 1, _invented(rng, ["AB!!", "$$", "CD#"]), 0) for i in range(150)]
    made = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(made.drop("quality"), made.where("doc_id < 200").select("doc_id", "quality"))
    held = made.where("doc_id >= 200").select("quality", quality.score(F.col("text"), model).alias("p")).collect()
    assert np.mean([(r["p"] >= 0.7) == r["quality"] for r in held]) > 0.95
    scores = [r["p"] for r in docs.select(quality.score(F.col("text"), model).alias("p")).collect()]
    assert all(0 <= p <= 1 for p in scores) and stages.keep_good(docs, model).columns == docs.columns
    blank = quality.train(made.drop("quality"), made.where("doc_id < 0").select("doc_id", "quality"))
    assert docs.select(quality.score(F.col("text"), blank).alias("p")).where("p <> 0.5").count() == 0


def test_a_very_long_run_of_spaces(spark, vocabulary, library):
    text = "one" + " " * 2_000_000 + "two"
    expected = library.encode(text, add_special_tokens=False).ids
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert bpe.encode(text, vocabulary).tolist() == expected
    assert edits.count_after_redaction(docs, vocabulary).first()["n_tokens"] == len(expected)
    packed = packing.pack(docs, vocabulary).agg(F.sum("length"), F.max("doc_tokens")).first()
    assert tuple(packed) == (len(expected) + 1, len(expected) + 1)


def test_kept_trees_follow_edits(docs, vocabulary):
    trees = docs.select("doc_id", "text", edits.token_tree(F.col("text"), vocabulary).alias("tree"), edits.redactions(F.col("text")).alias("edits"))
    change = F.array(F.struct(F.lit(1).alias("start"), F.lit(2).alias("length"), F.lit("new text").alias("text")))
    found = trees.select("text", F.col("tree.tokens")[1].alias("before"), F.size("edits").alias("redacted"),
                         edits.edited_tree(F.col("tree"), change, vocabulary).alias("tree")).collect()
    for row in found:
        old = row["text"] or ""
        new = old[:1] + "new text" + old[3:]
        assert row["before"] == len(bpe.encode(old, vocabulary)) and row["redacted"] == len(edits.find_redactions(old))
        assert ("".join(row["tree"]["runs"]), row["tree"]["tokens"][1]) == (new, len(bpe.encode(new, vocabulary)))


def test_redactions_without_overlaps():
    text = "a@1.2.3.4.example.org 10.0.0.1 " + "ab" * 20 + "@example.org 5.6.7.8"
    found = [(e["start"], text[e["start"]:e["start"] + e["length"]], e["text"]) for e in edits.find_redactions(text)]
    assert [f[1:] for f in found] == [("a@1.2.3.4.example.org", "[email]"), ("10.0.0.1", "[address]"), ("ab" * 20 + "@example.org", "[email]"),
                                      ("5.6.7.8", "[address]")]
