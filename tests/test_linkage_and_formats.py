"""Links of building names and the inventory of answer formats, on rows that are made up for the tests."""

import datetime

import pandas as pd
import pytest

from dirharvest.functions.formats import answer_items
from dirharvest.operators import linkage, ordering
from dirharvest.plans import jobs

from conftest import data_dir
from helpers import bag, spark_bag

KINDS = ("Fórum", "Anexo Fiscal", "Colégio Recursal", "Juizado Especial")
TOWNS = ("Itaverde", "Monte Claro", "Porto Belo", "Rio Manso", "Serra Alta", "Vale Azul")


@pytest.fixture(scope="module")
def linked(spark):
    """Every kind of building in every town, one without a known town, two that can't be told apart and odd names."""
    places = [(10 * t + k, f"{kind} de {town}", t) for t, town in enumerate(TOWNS) for k, kind in enumerate(KINDS)]
    buildings = [*places, (100, "Posto de Ilha Funda", None), (101, "Posto", 5), (102, "Posto", 5), (103, None, 1)]
    wrong = [(t, name.replace("i", "x", 1) if i % 2 else name) for i, name, t in places]
    names = [*wrong, (2, "Posto de Ilha Funda"), (5, "Posto"), (3, "Creche Nova"), (3, ""), (3, None), (4, "Fórum de Itaverde")]
    corrections = spark.createDataFrame([], "correction_id long, set_name string, position int, wrong string, fixed string")
    found = linkage.link_building_names(spark.createDataFrame([*names, names[0]], "id_municipio_tjsp long, imovel string"),
                                        spark.createDataFrame(buildings, "id_imovel long, imovel string, id_municipio_tjsp long"), corrections)
    rows = {(r["id_municipio_tjsp"], r["imovel"]): (r["id_imovel"], r["probability"]) for r in found.collect()}
    assert len(rows) == len(names) == found.count()
    return rows, {name: place[0] for name, place in zip(wrong, places)}


def test_names_with_a_wrong_letter_keep_their_building(linked):
    rows, expected = linked
    assert {name: rows[name][0] for name in expected} == expected
    assert all(0.5 < rows[name][1] <= 1 for name in expected)


def test_names_without_a_likely_building_stay_open(linked):
    rows, _ = linked
    assert rows[2, "Posto de Ilha Funda"][0] == 100
    assert {rows[name] for name in ((5, "Posto"), (3, "Creche Nova"), (3, ""), (3, None))} == {(None, None)}


def test_more_different_letters_never_speak_for_a_link():
    odds = linkage.match_weights({(0, 1, True): 500, (1, 1, False): 3, (3, 1, False): 300, (3, 1, True): 30, (8, 0, False): 4000,
                                  (8, 1, True): 70, (0, None, True): 40})
    assert odds[0, 1] > 1 > odds[8, 1] > odds[8, 0] and odds[1, 1] >= odds[3, 1] and odds[0, None] > 1


def test_items_of_answers():
    assert answer_items('[{"Codigo": 7}, {"codigo": null, "x": [true, "a"]}]') == [
        "$:array", "$[].Codigo:number", "$[].codigo:null", "$[].x:array", "$[].x[]:boolean", "$[].x[]:string", "$[]:object"]
    assert answer_items('"listaVazia"') == ["$:string"] and answer_items("") == answer_items("NaN") == []
    assert answer_items('<H3 id="imovelNome" class="">x</h3><dl class="a b"><dt> E&ccedil;a <b>1</b></dt><br/>') == [
        "b", "br", "dl.a b", "dt", "dt=Eça 1", "h3#imovelNome"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_formats_equal_brute_force(spark, scale):
    folder = data_dir(scale)
    log = pd.read_parquet(f"{folder}/responses.parquet").drop_duplicates("fetch_id")
    log = log[(log["status"] == 200) & log["body"].notna()]
    expected = []
    for endpoint, rows in log.groupby("endpoint"):
        times = {}
        for at, body in zip(rows["fetched_at"], rows["body"]):
            for item in answer_items(body):
                times.setdefault(item, []).append(at)
        expected += [(endpoint, item, len(at), min(at).to_pydatetime(), max(at).to_pydatetime(), int((rows["fetched_at"] < min(at)).sum()),
                      int((rows["fetched_at"] > max(at)).sum())) for item, at in times.items()]
    assert spark_bag(jobs.answer_formats(spark, folder)) == bag(expected)


def test_running_totals_of_a_hot_group(spark):
    start = datetime.datetime(2026, 1, 1)
    rows = [("hot", start + datetime.timedelta(minutes=i), i % 3) for i in range(500)] + [("cold", start, 5)]
    found = ordering.with_running_total(spark.createDataFrame(rows, "g string, at timestamp_ntz, n long").repartition(7), "g", "at", "n")
    total, expected = 0, [("cold", start, 5, 5)]
    for g, at, n in rows[:500]:
        total += n
        expected.append((g, at, n, total))
    assert spark_bag(found.select("g", "at", "n", "total")) == bag(expected)
