"""Substring correction sets: an ordered fold of literal replacements, whatever the size of the set."""

from dirharvest.operators import corrections as C

from helpers import spark_bag

SCHEMA = "correction_id long, set_name string, position int, wrong string, fixed string"


def _fold(text, rules):
    for wrong, fixed in rules:
        if wrong:  # an empty wrong text matches nothing
            text = text.replace(wrong, fixed)
    return text


def _check(spark, rules, texts):
    corrections = spark.createDataFrame(rules, SCHEMA)
    items = spark.createDataFrame([(t,) for t in texts], "item string")
    ordered = [(r[3], r[4]) for r in sorted((r for r in rules if r[1] == "district"), key=lambda r: (r[2], r[0]))]
    expected = {(t, None if t is None else _fold(t, ordered)) for t in texts}
    assert set(spark_bag(C.apply_substring_set(items, "item", "fixed", corrections, "district"))) == expected


def test_rules_chain_in_position_order(spark):
    # a later rule matches what an earlier one wrote; two share a position
    _check(spark, [(1, "district", 3, "ab", "b"), (2, "district", 1, "aa", "a"), (3, "district", 2, "a", "ab"),
                   (4, "district", 2, "’", "'"), (5, "district", 4, "bb", "c"), (6, "other", 1, "c", "z"),
                   (7, "district", 5, "x", ""), (8, "district", 6, "", "never")],
           ["aaa", "D’Oeste", "xaxb", "", None, "cab"])


def test_a_large_set_applies_whole(spark):
    rules = [(i, "district", i, f"<{i}>", f"<{i + 1}>") for i in range(5000)]
    _check(spark, rules, ["<0>", "<4999> and <17>", "none", None])


def test_an_empty_set_changes_nothing(spark):
    _check(spark, [(1, "other", 1, "a", "b")], ["a", None])
