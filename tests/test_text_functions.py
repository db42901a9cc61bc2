"""Column functions against the documented examples and against plain Python on generated text."""

import re
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dirharvest.functions import text as T
from dirharvest.functions.unicode import ascii_fold, nfkd, strip_accents
from dirharvest.operators.ordering import sort_by_nfkd


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def apply(spark, values, expr):
    df = one_column(spark, values).select("s", expr.alias("out"))
    return {r["s"]: r["out"] for r in df.collect()}


def test_trim_removes_unicode_white_space(spark):
    values = ["  a b  ", "\tx\n", " y ", "\x1cz\x1f", "   ", "k\n"]
    got = apply(spark, values, T.trim_ws("s"))
    assert got == {v: v.strip() for v in values}


def test_trim_takes_every_white_space_character_and_no_other(spark):
    values = [None, "", *(f"{c}a{c}b{c}" for c in map(chr, range(1, 0x3100)))]
    assert apply(spark, values, T.trim_ws("s")) == {v: v and v.strip() for v in values}


def test_trim_needs_no_regular_expression(spark):
    plan = one_column(spark, ["a"]).select(T.trim_ws("s"))._jdf.queryExecution().analyzed().toString()
    assert "trim(" in plan and "regexp" not in plan


def test_collapse_whitespace_examples(spark):
    got = apply(spark, ["a\t\tb", "a\tb", "a  b", "x"], T.collapse_whitespace("s"))
    assert got == {"a\t\tb": "a b", "a\tb": "a\tb", "a  b": "a b", "x": "x"}


def test_digits_to_id_examples(spark):
    got = apply(spark, ["52ª CJ", "Capital", "a1b2", "99999999999999999999 CJ"], T.digits_to_id("s"))
    assert got == {"52ª CJ": 52, "Capital": 0, "a1b2": 12, "99999999999999999999 CJ": None}


def test_between_parentheses_examples(spark):
    got = apply(spark, ["a (b) (c)", "abc", "a) (b", ""], T.between_parentheses("s"))
    assert got == {"a (b) (c)": "b", "abc": "ab", "a) (b": "", "": ""}


def test_split_title_example(spark):
    code, name, full = T.split_title("s")
    row = one_column(spark, ["1ª RAJ – Serra-Alta"]).select(code, name, full).first()
    assert tuple(row) == ("1ª RAJ", "Serra", "1ª RAJ - Serra-Alta")
    row = one_column(spark, ["Capital"]).select(*T.split_title("s")).first()
    assert tuple(row) == ("Capital", None, "Capital")


def test_split_last_keeps_hyphenated_names(spark):
    before, after = T.split_last("s")
    rows = one_column(spark, ["Serra-Alta - 52ª CJ", "Embu-Mirim - 3ª CJ", "Sem hífen", "a – b"]).select(
        "s", before, after).collect()
    got = {r[0]: (r[1], r[2]) for r in rows}
    assert got == {"Serra-Alta - 52ª CJ": ("Serra-Alta", "52ª CJ"), "Embu-Mirim - 3ª CJ": ("Embu-Mirim", "3ª CJ"),
                   "Sem hífen": (None, None), "a – b": (None, None)}


def test_label_value(spark):
    got = apply(spark, ["Juiz Diretor: Ana Cunha", "sem rótulo", "a: (b) :c", "x:"], T.label_value("s"))
    assert got == {"Juiz Diretor: Ana Cunha": "Ana Cunha", "sem rótulo": None, "a: (b) :c": "b", "x:": ""}


def test_strip_terminators(spark):
    one = apply(spark, ["a;;", "x; ", "b", ";"], T.strip_one_terminator("s"))
    every = apply(spark, ["a;;", "x; ", "b", ";"], T.strip_all_terminators("s"))
    assert one == {"a;;": "a;", "x; ": "x; ", "b": "b", ";": ""}
    assert every == {"a;;": "a", "x; ": "x; ", "b": "b", ";": ""}


def test_split_address_example_and_extra_part(spark):
    parts = T.split_address("s")
    df = one_column(spark, ["Rua Um, 10 - Centro - CEP 01000-000 - Vale Azul - SP",
                            "Rua Dois - CEP 02000-000 - Vila - SP - Brasil", "Sem cep"])
    rows = {r["s"]: r for r in df.select("s", *[parts[k].alias(k) for k in parts]).collect()}
    first = rows["Rua Um, 10 - Centro - CEP 01000-000 - Vale Azul - SP"]
    assert (first.lougradouro, first.cep, first.municipio, first.uf, first.parts) == (
        "Rua Um, 10 - Centro", "01000-000", "Vale Azul", "SP", 3)
    assert rows["Rua Dois - CEP 02000-000 - Vila - SP - Brasil"].parts == 4
    none = rows["Sem cep"]
    assert (none.lougradouro, none.cep, none.municipio, none.uf, none.parts) == ("Sem cep", None, None, None, 0)


def test_first_number_uses_the_dot_only(spark):
    got = apply(spark, ["72.5 km", "12,5 km", "1.234 km", "Não Informado", "km 3."], T.first_number("s"))
    assert got == {"72.5 km": 72.5, "12,5 km": 12.0, "1.234 km": 1.234, "Não Informado": None, "km 3.": 3.0}


def test_to_integer_is_strict(spark):
    got = apply(spark, ["7", " 8 ", "3 varas", "", "dois", "+4", "-2", "1.0", "99999999999999999999"],
                T.to_integer("s"))
    assert got == {"7": 7, " 8 ": 8, "3 varas": None, "": None, "dois": None, "+4": 4, "-2": -2, "1.0": None,
                   "99999999999999999999": None}


def test_split_sector_label(spark):
    setor, unidade = T.split_sector_label("s")
    rows = one_column(spark, ["3ª Vara Cível|Fórum de X", "sem pipe", "a | b|c"]).select("s", setor, unidade).collect()
    got = {r[0]: (r[1], r[2]) for r in rows}
    assert got == {"3ª Vara Cível|Fórum de X": ("3ª Vara Cível", "Fórum de X"), "sem pipe": ("sem pipe", None),
                   "a | b|c": ("a ", " b")}


def test_unicode_folding_examples(spark):
    df = one_column(spark, ["1ª São D’Oeste", "Fórum", None])
    rows = df.select("s", ascii_fold("s").alias("a"), strip_accents("s").alias("b")).collect()
    got = {r[0]: (r[1], r[2]) for r in rows}
    assert got == {"1ª São D’Oeste": ("1a Sao DOeste", "1ª Sao D’Oeste"), "Fórum": ("Forum", "Forum"),
                   None: (None, None)}


def test_sort_by_nfkd_is_code_point_order_of_the_decomposition(spark):
    df = one_column(spark, ["Bananal", "Águas", "Avaré", "Zé", "Açaí"]).withColumnRenamed("s", "name")
    ranked = sort_by_nfkd(df, "name").collect()
    assert [r["name"] for r in sorted(ranked, key=lambda r: r["rank"])] == ["Açaí", "Avaré", "Águas", "Bananal", "Zé"]
    assert sorted(r["rank"] for r in ranked) == [1, 2, 3, 4, 5]


def test_positions_span_many_partitions(spark):
    from dirharvest.operators.ordering import with_position
    df = spark.range(0, 5000, 1, 16).select((F.col("id") * 7919 % 5000).alias("v")).repartition(16)
    ranked = with_position(df, [F.col("v")]).collect()
    assert sorted((r["v"], r["rank"]) for r in ranked) == [(v, v + 1) for v in range(5000)]


# Generated text: letters, accents, separators and the white-space characters the rules care about.
TEXT = st.text(alphabet=st.sampled_from(list("ab -–;:()|.,0123456789ÁéçªD’'\t\n \x1c ")), max_size=20)


@settings(max_examples=40, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=15))
def test_text_rules_match_python(spark, values):
    df = one_column(spark, values).select(
        "s", T.trim_ws("s").alias("trim"), T.collapse_whitespace("s").alias("collapse"),
        T.between_parentheses("s").alias("paren"), T.strip_all_terminators("s").alias("strip"),
        T.first_number("s").alias("num"), nfkd("s").alias("nfkd"))
    for r in df.collect():
        s = r["s"]
        assert r["trim"] == s.strip()
        assert r["collapse"] == re.sub(r"[\s\x1c-\x1f]{2,}", " ", s)
        i, j = s.find("("), s.find(")")
        assert r["paren"] == s[i + 1 if i >= 0 else 0: j if j >= 0 else len(s) - 1]
        assert r["strip"] == s.rstrip(";")
        m = re.search(r"([0-9]+(?:\.[0-9]+)?)", s)
        assert r["num"] == (float(m.group(1)) if m else None)
        assert r["nfkd"] == unicodedata.normalize("NFKD", s)


@pytest.mark.parametrize("value", ["Estrela D’Oeste", "Estrela dOeste", "Estrela d'Oeste", "  ESTRELA D´OESTE "])
def test_match_key_folds_spelling(spark, value):
    from dirharvest.operators.reconcile import match_key
    assert one_column(spark, [value]).select(match_key("s")).first()[0] == "estrela doeste"
