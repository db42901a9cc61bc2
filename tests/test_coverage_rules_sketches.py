"""Estimates of unseen ids, learned spelling rules and daily key sketches, on rows that are made up for the tests."""

import datetime
import random

import pytest

from dirharvest.operators import coverage, monitor, rules


def test_a_population_of_known_size(spark):
    """Each of 2,000 ids is found by each of 50 searches with a probability of 3 %, so about 440 are never found."""
    rng = random.Random(4)
    found = [("a", search, i) for search in range(50) for i in range(2000) if rng.random() < 0.03]
    odd = [("b", 1, 7), ("b", 2, 7), ("b", 1, 7), ("c", 1, None), (None, 1, 1)]
    table = spark.createDataFrame(found + odd, "kind string, search int, id int")
    rows = {r["kind"]: r for r in coverage.unseen_ids(table, "kind", "search", "id").collect()}
    a = rows.pop("a")
    assert a["ids"] == len({i for *_, i in found}) and a["ids"] < a["low"] < a["estimated"] < a["high"]
    assert a["low"] <= 2000 <= a["high"] and abs(a["estimated"] - 2000) < 100
    assert [tuple(r) for r in rows.values()] == [("b", 2, 1, 0, 1, 1, 1, 1)]


@pytest.mark.parametrize("wrong, fixed, parts", [
    ("Sao", "São", [("a", "ã")]), ("dOeste", "d'Oeste", [("", "'")]), ("Belas", "Bela", [("s", "")]), ("", "ab", [("", "ab")]),
    ("kitten", "sitting", [("k", "s"), ("e", "i"), ("", "g")]), ("same", "same", []), ("ab", "", [("ab", "")])])
def test_replaced_parts(wrong, fixed, parts):
    assert [(wrong[i:k], fixed[j:m]) for i, k, j, m in rules.replaced_parts(wrong, fixed)] == parts


def test_rules_with_their_exceptions(spark):
    pairs = [("Sao Bento", "São Bento"), ("Sao Lino", "São Lino"), ("Sao Lino", "São Lino"), ("Vila Sao", "Vila São"), ("Ritas", "Rita"),
             ("Beloos", "Beloo"), ("Same", "Same"), (None, "x"), ("x", None), ("Unico", "Único")]
    names = ["São Bento", "Rita", "Pedras", "Campos", "Campos", "Santa Rita", "Jose", None]
    found = rules.learn_rules(spark.createDataFrame(pairs, "wrong string, fixed string"), spark.createDataFrame([(n,) for n in names], "name string"))
    rows = {tuple(r) for r in found.collect()}
    assert {(w, f) for w, f, *_ in rows} == {("ao", "ão"), ("s$", "$")}
    for wrong, _, support, exceptions in rows:
        assert support == len({p for p in pairs if None not in p and p[0] != p[1] and wrong in f"^{p[0]}$"})
        assert exceptions == len({n for n in names if n and wrong in f"^{n}$"})
    assert rules.learn_rules(found.limit(0).select("wrong", "fixed"), found.select("wrong")).count() == 0


def test_sketches_answer_any_period(spark):
    rng, start = random.Random(6), datetime.datetime(2024, 1, 1)
    rows = [(rng.choice("ab"), str(int(rng.paretovariate(0.4)) % 9000), start + datetime.timedelta(hours=rng.randrange(24 * 50))) for _ in range(20000)]
    sketches = monitor.daily_key_sketches(spark.createDataFrame(rows, "endpoint string, key string, fetched_at timestamp_ntz"))

    def exact(endpoint, first, last):
        return len({k for e, k, at in rows if e == endpoint and first <= at.date() <= last})

    day = lambda n: (start + datetime.timedelta(days=n)).date()
    for first, last in ((0, 49), (3, 3), (10, 25)):
        found = {r["endpoint"]: r["keys"] for r in monitor.distinct_keys_between(sketches, day(first), day(last)).collect()}
        assert found == {e: pytest.approx(exact(e, day(first), day(last)), rel=0.03) for e in "ab"}
    recent = {(r["endpoint"], r["day"]): r for r in monitor.recent_distinct_keys(sketches, (1, 7)).collect()}
    assert len(recent) == 100
    for (endpoint, at), r in recent.items():
        assert [r["keys_1d"], r["keys_7d"]] == [pytest.approx(exact(endpoint, at - datetime.timedelta(days=n), at), rel=0.03) for n in (0, 6)]
