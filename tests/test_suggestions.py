"""Spelling suggestions and the fewest search terms against brute force over all pairs and prefixes."""

import random

from dirharvest.operators.suggestions import near_keys, suggest_corrections
from dirharvest.operators.terms import fewest_search_terms
from dirharvest.plans import jobs

from conftest import data_dir

CORRECTIONS = "correction_id long, set_name string, position int, wrong string, fixed string"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_near_keys_finds_every_pair(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choices("abç", k=draw.randint(0, 7))) for _ in range(300)]
    keys, known = sorted(set(texts[:150])), sorted(set(texts[150:]))
    left = spark.createDataFrame([(k,) for k in keys], "_key string")
    right = spark.createDataFrame([(k,) for k in known], "_known string")
    for distance in (0, 1, 2, 3):
        got = [tuple(r) for r in near_keys(left, right, distance).collect()]
        assert len(got) == len(set(got))
        assert set(got) == {(a, b, edits(a, b)) for a in keys for b in known if edits(a, b) <= distance}


def test_suggestions(spark):
    # made-up spellings
    names = [("Florínia",), ("Florínia",), ("ITU",), ("Itu",), ("Lugar Nenhum",), ("",), (None,), ("Bada",)]
    registry = [("Florínea",), ("Itu",), ("Bade",), ("Badi",), ("Badeee",), (None,)]
    rules = [(1, "municipality", 2, "Florínia", "later"), (2, "municipality", 1, "Florínia", "Florínea")]
    got = suggest_corrections(spark.createDataFrame(names, "name string"), spark.createDataFrame(registry, "name string"),
                              spark.createDataFrame(rules, CORRECTIONS))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("Florínia", "Florínea", 1, "Florínea"), ("ITU", "Itu", 0, None), ("Lugar Nenhum", None, None, None),
        ("Bada", "Bade", 1, None), ("Bada", "Badi", 1, None)], key=str)


def brute_terms(names, most):
    found = set()
    for name in names:
        if len(name) >= 3:
            fitting = [p for k in range(3, len(name) + 1) if (p := name[:k]) == p.strip()
                       and sum(n.startswith(p) for n in names) <= most]
            term = fitting[0] if fitting else name
            n = sum(other.startswith(term) for other in names)
            found.add((term, n, n <= most))
    return found


def test_fewest_search_terms(spark):
    few = ["Itu", "Santa", "Santos", "Santo André", "It", "Sá "]
    table = spark.createDataFrame([(n,) for n in [*few, "Itu", None]], "name string")
    assert {tuple(r) for r in fewest_search_terms(table, "name", 2).collect()} == brute_terms(few, 2)
    assert {tuple(r) for r in fewest_search_terms(table, "name", 0).collect()} == brute_terms(few, 0)

    folder = data_dir("sf0.01")
    names = {r["municipio_nome"] for r in jobs.registry_scan(spark, folder).collect()} - {None}
    rows = [tuple(r) for r in jobs.fewest_search_terms(spark, folder).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_terms(names, 10)
