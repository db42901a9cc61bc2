"""Manifest proofs, repeated passages and whitening against brute force on small rows that are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from dirharvest.llm import manifest, passages, whitening


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


# --- manifest ---------------------------------------------------------------------------------------------

def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest("".join(found[-1][i:i + 16])) for i in range(0, len(found[-1]), 16)])
    return found


def siblings(tree, at):
    out = ""
    for nodes in tree[:-1]:
        first = at // 16 * 16
        out += "".join(node for i, node in enumerate(nodes[first:first + 16], first) if i != at)
        at //= 16
    return out


@pytest.fixture(scope="module")
def sourced(spark):
    """Groups of 1, 16, 17 and 300 rows, one without a name, and a column named like a result."""
    sizes = {None: 17, "": 1, "é": 16, "b": 300, "a": 2}
    rows = [(i * 7 % 401, source, f"text {source} {i}", "mine") for source, n in sizes.items() for i in range(n)]
    return spark.createDataFrame([*rows, (None, "a", None, "mine")], "id long, source string, text string, root string")


def test_leaf_digests_tell_nulls_from_texts(spark):
    row = spark.createDataFrame([(12, None, "né")], "a long, b string, c string").select(manifest.leaf_digest("a", "b", "c")).first()
    assert row[0] == digest("2:12-3:né")


def test_proofs_equal_a_tree_built_by_hand(sourced):
    leaves = sourced.withColumn("leaf", manifest.leaf_digest("id", "text"))
    found = manifest.prove(leaves, "source", "id").select(
        "*", manifest.path_digest("path").alias("proof"), manifest.fold("leaf", "path").alias("folded")).collect()
    groups = {}
    for row in leaves.collect():
        groups.setdefault(row["source"], []).append((row["id"] is not None, row["id"] or 0, row["leaf"]))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: levels([leaf for *_, leaf in sorted(groups[name])]) for name in names}
    top = levels([trees[name][-1][0] for name in names])
    assert len(found) == 337
    for row in found:
        tree = trees[row["source"]]
        proof = siblings(tree, tree[0].index(row["leaf"])) + siblings(top, names.index(row["source"]))
        assert (row["subroot"], row["root"], row["proof"]) == (tree[-1][0], top[-1][0], digest(proof))
        assert row["folded"] == row["root"]


def test_changed_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "s", "x"), (1, "s", "x"), (2, "s", "y")], "id long, source string, leaf string")
    proven = manifest.prove(rows, "source", "id").withColumn("leaf", F.when(F.col("id") == 2, "z").otherwise(F.col("leaf")))
    found = proven.select("id", (manifest.fold("leaf", "path") == F.col("root")).alias("same")).collect()
    assert sorted(map(tuple, found)) == [(1, True), (1, True), (2, False)]
    lone = manifest.prove(rows.where("id = 2"), "source", "id").first()
    assert (lone["root"], lone["subroot"], lone["path"]) == ("y", "y", [])
    assert manifest.prove(rows.where("id = 3"), "source", "id").collect() == []


# --- repeated passages ------------------------------------------------------------------------------------

def without_repeats(texts, least):
    """Every window compared with every other one."""
    words = [re.findall(r"[^\x20\x09-\x0d]+", text or "") for text in texts]
    places = {}
    for doc, of_text in enumerate(words):
        for i in range(len(of_text) - least + 1):
            places.setdefault(tuple(of_text[i:i + least]), []).append((doc, i))
    gone = {(doc, i + k) for found in places.values() if len(found) > 1 for doc, i in found for k in range(least)}
    return [(" ".join(w for i, w in enumerate(of_text) if (doc, i) not in gone), len(of_text)) for doc, of_text in enumerate(words)]


@pytest.mark.parametrize("least", [2, 5, 8])
def test_removed_passages_equal_brute_force(spark, least):
    rng = random.Random(least)
    stock = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 14))) for _ in range(12)]
    texts = [rng.choice((" ", "\n", "\t ")).join(rng.choices(stock, k=rng.randint(0, 3)) + rng.choices("uvwxyz", k=3)) for _ in range(80)]
    texts += [None, "", " \n", "a a a a a a a a a a a a", "x\x1cy z", texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, "k", i) for i, t in enumerate(texts)], "id long, text string, kept string, key long")
    found = passages.remove_repeats(docs, least, "id").orderBy("id").collect()
    assert [(r["kept"]["text"], r["kept"]["n_words"]) for r in found] == without_repeats(texts, least)
    assert [r["key"] for r in found] == list(range(len(texts)))
    for r in found:
        spans = [(s["start"], s["end"]) for s in r["kept"]["removed"]]
        assert all(a < b for a, b in spans) and all(one[1] < two[0] for one, two in zip(spans, spans[1:]))


def test_long_texts_are_read_in_pieces_of_whole_words(spark, monkeypatch):
    monkeypatch.setattr(passages, "BYTES_AT_ONCE", 16)
    text = "one  two\nthreethreethreethreethree " * 5 + "end"
    assert [word for words in passages.pieces(text) for word in words] == text.encode().split()
    assert len(passages.word_hashes(text)) == 16 and len(passages.word_hashes(None)) == 0


def test_a_passage_in_most_documents_and_an_empty_table(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    docs = spark.range(3000).select(F.col("id"), F.concat(F.lit("start"), "id", F.lit(f" {passage} end"), "id").alias("text"))
    found = passages.remove_repeats(docs, id_column="id").select("id", "kept.text").collect()
    assert sorted(map(tuple, found)) == [(i, f"start{i} end{i}") for i in range(3000)]
    assert passages.remove_repeats(docs.where("id < 0"), id_column="id").collect() == []


# --- whitening --------------------------------------------------------------------------------------------

def test_factor_and_rotations_give_the_eigenvectors():
    rng = np.random.default_rng(1)
    for size, rank in ((7, 7), (8, 8), (9, 4), (1, 1)):
        half = rng.normal(size=(size, rank)) * 10.0 ** np.arange(rank)[::-1].clip(0, 4)
        matrix = half @ half.T
        factor = whitening.cholesky(matrix)
        columns = whitening.orthogonal_columns(factor)
        assert factor.shape == (size, rank)
        assert np.allclose(factor @ factor.T, matrix, rtol=1e-9, atol=1e-9 * matrix.max())
        assert np.allclose((columns ** 2).sum(0), np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-9, atol=1e-12 * matrix.max())


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(200, 5)) * [50, 40, 30, 20, 10]).astype(int) + 100_000
    odd = [(900, None), (901, []), (902, [1, None, 3, 4, 5]), (903, [1, 2])]
    rows = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "id long, v array<long>")
    found = whitening.whiten(rows.repartition(3), "id", "v", most=3).toPandas()
    found = found.sort_values(["id", "component"])
    centred = vectors - vectors.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / 200)
    expected = centred @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert np.allclose(np.abs(found["whitened"].to_numpy().reshape(200, 3)), np.abs(expected), atol=1e-9)
    assert np.allclose(found["explained"][:3], values[::-1][:3] / values.sum())
    assert found["identity_error"].max() < 1e-9 and set(found["n"]) == {200}
    exact = [sum(int(d) ** 2 for d in 200 * v - vectors.sum(0)) for v in vectors]
    assert [int(d) for d in found["deviation"][found["component"] == 1]] == exact


def test_vectors_without_spread_have_no_components(spark):
    rows = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "id long, v array<long>")
    assert whitening.whiten(rows, "id", "v").collect() == []
    assert whitening.whiten(rows.where("id > 2"), "id", "v").collect() == []


def test_deviations_stay_exact_beyond_64_bits():
    model = whitening.Whitening(10 ** 10, np.array([10 ** 15, 10 ** 15]), np.eye(2), np.ones(2), 2.0)
    assert int(whitening.deviations(np.array([[100_700, 100_000]]), model)[0]) == (7 * 10 ** 12) ** 2
