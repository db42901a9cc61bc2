"""What several pages state about one sector, building or district, on small tables that are made up for the tests."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from dirharvest import config
from dirharvest.operators import agreement, buildings, placement, summary, terms
from dirharvest.operators.responses import latest_at
from dirharvest.plans import hierarchy, jobs
from dirharvest.sources.http import RESPONSE_SCHEMA

from conftest import data_dir
from helpers import bag, spark_bag
from test_extraction import PLACEHOLDER, T0, building_page


def log(spark, *rows):
    """A response log of (endpoint, key, body), each row fetched a minute after the one before it."""
    return spark.createDataFrame([(i, "run-a", endpoint, key, 503 if body is None else 200, body, None, T0 + datetime.timedelta(minutes=i))
                                  for i, (endpoint, key, body) in enumerate(rows)], RESPONSE_SCHEMA)


# --- sectors in buildings ---------------------------------------------------------------------------------

def test_sectors_with_conflicting_sources(spark):
    def pairs(*rows):
        return spark.createDataFrame(rows, "id_setor long, id_imovel long")
    placed = placement.place_sectors(pairs((1, 10), (2, 20), (3, 30), (3, 30), (6, None)), pairs((1, 11), (2, 21), (4, 41), (4, 40)),
                                     pairs((1, 11), (5, 51), (5, 50), (2, 19)))
    chosen = {(r["id_setor"], r["id_imovel"]): (r["chosen"], r["conflict"]) for r in placed.collect()}
    assert chosen == {
        (1, 10): (False, True), (1, 11): (True, True),  # two sources against the sector's own page
        (2, 20): (True, True), (2, 21): (False, True), (2, 19): (False, True),  # one source each: its own page counts most
        (3, 30): (True, False), (4, 40): (True, True), (4, 41): (False, True), (5, 50): (True, True), (5, 51): (False, True)}


def test_newest_list_of_a_building_counts(spark):
    lists = config.SECTORS_OF_BUILDING
    older = log(spark, (lists, "7", '[{"Codigo": 1}]'), (lists, "8", '"listaVazia"'), (lists, "9", "<html>manutenção</html>"),
                (lists, "x", '[{"Codigo": 5}]'))
    newer = log(spark, (lists, "0", '[]'), (lists, " 7", '[{"Codigo": "2"}, {"Codigo": 3}, {"Codigo": "?"}, 4]'), (lists, "7", None))
    found, bad = placement.listed_sectors(older, newer)
    assert spark_bag(found) == bag([(2, 7), (3, 7)])
    assert spark_bag(bad.select("key", "reason")) == bag([("9", "not json"), (" 7", "bad code"), (" 7", "bad code")])


# --- merged buildings -------------------------------------------------------------------------------------

def test_merged_building_pages(spark):
    page, listed = config.BUILDING_PAGE, config.BUILDING_LIST_PAGE
    responses = log(spark, (page, "1", building_page("Antigo")), (page, "1", building_page("Fórum", {"fax": "1", "cj": "2ª CJ"})),
                    (page, "2", building_page()), (page, "3", PLACEHOLDER), (page, "4", building_page(fields={"num_varas": "dois"})),
                    (page, "5", building_page(fields={"tensao_eletrica": "110 V"})))
    answers = log(spark, (listed, "9", None), (listed, " 1", building_page(None)), (listed, "4", building_page()),
                  (listed, "3", building_page(drop=("fax",))), (listed, "0", None), (listed, "5", building_page(fields={"email": "Não Informado"})))
    fields = buildings.page_fields(responses, answers)
    merged = {r["id_imovel"]: r for r in buildings.merge_pages(fields).collect()}
    assert {i: r["n_pages"] for i, r in merged.items()} == {1: 2, 2: 1, 4: 1, 5: 2}
    # both pages are as old: the directory search gives the record, and the building page what that lacks
    assert (merged[1]["imovel"], merged[1]["fax"], merged[1]["cj"], merged[1]["differs"]) == ("Fórum", "1", "1ª CJ", ["cj"])
    assert (merged[5]["email"], merged[5]["tensao_eletrica"], merged[5]["differs"]) == ("forum@example.org", "220 V", ["tensao_eletrica"])
    assert merged[2]["differs"] == []
    assert spark_bag(buildings.page_rejects(fields)) == bag([(page, "4", "clean", "bad count"), (listed, "3", "parse", "missing field")])


# --- next searches ----------------------------------------------------------------------------------------

def test_asking_the_next_terms_finds_every_name(spark):
    names = ["Alto", "Alto Mar", "Alto Rio", "Altair", "Alva", "Álvares", "Amparo", "Ana Dias", "Ana Dora", "Anapurus", "Bela", "Bela Vista", "B"]
    # the whole names in the first searches show the letters that the others don't have
    asked, new = {}, ["A", "B", "Á", "Zz", "Amparo", "Anapurus", "Ana Dias"]
    for _ in range(12):
        asked |= {term: [n for n in sorted(names) if n.startswith(term)][:3] for term in new}
        responses = log(spark, (config.MUNICIPALITY_SEARCH, "A", "[]"), (config.BUILDING_SEARCH, "A", "<p>manutenção</p>"), *[
            (config.MUNICIPALITY_SEARCH, f" {term}", json.dumps([{"Codigo": 1, "Descricao": n} for n in found]) if found else '"listaVazia"')
            for term, found in asked.items()])
        planned = terms.next_search_terms(terms.search_answers(responses), max_hits=3).collect()
        assert all(r["term"] not in asked and len(asked[r["cut_term"]]) == 3 for r in planned)
        new = [r["term"] for r in planned]
        if not new:
            break
    assert new == [] and {n for found in asked.values() for n in found} == set(names)


# --- districts --------------------------------------------------------------------------------------------

def test_districts_in_several_circuits_or_regions(spark):
    circuits = spark.createDataFrame([(1, 10), (2, 10), (3, 11)], "id_cj long, id_raj long")
    listed = spark.createDataFrame([("Mar", 1), ("Rio", 2), ("Rio", 3), ("Capital", 0)], "comarca_tjsp string, id_cj long")
    pages = spark.createDataFrame([("Mar", "2ª CJ"), ("Rio", "2ª CJ"), ("Capital", "Capital"), ("Mar", "sem"), ("", "4"), (None, "4")],
                                  "comarca_tjsp string, cj string")
    places = spark.createDataFrame([("Mar", "10ª RAJ"), ("Rio", "11ª RAJ"), ("Capital", "RAJ")], "comarca_tjsp string, raj string")
    found = agreement.hierarchy_conflicts(agreement.district_claims(listed, circuits, pages, places))
    assert spark_bag(found) == bag([
        ("circuit", "Mar", 1, ["hierarchy"]), ("circuit", "Mar", 2, ["building"]), ("circuit", "Rio", 2, ["building", "hierarchy"]),
        ("circuit", "Rio", 3, ["hierarchy"]), ("region", "Rio", 10, ["hierarchy"]), ("region", "Rio", 11, ["hierarchy", "municipality"])])


# --- changes of the directory -----------------------------------------------------------------------------

@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_changes_turn_the_older_directory_into_the_newer_one(spark, scale):
    folder = data_dir(scale)
    middle = datetime.datetime(2026, 6, 20)
    start, end = datetime.datetime(2000, 1, 1), datetime.datetime(2100, 1, 1)

    def changes(since, until):
        rows = jobs.directory_changes(spark, folder, since, until).collect()
        return {side: bag(r[1:] for r in rows if r[0] == side) for side in ("added", "removed")}

    now = spark_bag(jobs.court_directory(spark, folder))
    first, second = changes(start, middle), changes(middle, end)
    # before the first fetch, only the registry is known, and that alone gives no row
    assert first["removed"] == {} and first["added"] - second["removed"] + second["added"] == now
    assert changes(end, middle) == {"added": second["removed"], "removed": second["added"]}


def test_latest_responses_at_several_moments(spark):
    rows = log(spark, ("e", "a", "1"), ("e", "a", "2"), ("e", "b", "1"), ("e", "a", "3"), ("e", "a", None), ("e", None, "1"), ("e", "c", "1"))
    rows = rows.unionByName(rows)  # written twice by retried writes
    early, late = F.col("fetch_id") <= 2, F.col("fetch_id") <= 5
    found = latest_at(rows, {"early": early, "late": late, "never": F.lit(None).cast("boolean")})
    assert spark_bag(found.select("key", "body", "early", "late", "never")) == bag([
        ("a", "2", True, False, False), ("a", "3", False, True, False), ("b", "1", True, True, False), (None, "1", False, True, False)])
    assert spark_bag(latest_at(rows, {"late": late}).select("key", "body", "late")) == bag([("a", "3", True), ("b", "1", True), (None, "1", True)])


def test_latest_responses_at_one_moment_move_once(spark):
    plan = latest_at(log(spark, ("e", "a", "1")), {"now": F.lit(True)})._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Window [") == 1 and "Aggregate" not in plan


def test_equal_tables_have_no_changes(spark):
    old = spark.createDataFrame([(1, None), (2, "x")], "a int, b string")
    assert summary.table_changes(old, old).collect() == []
    assert spark_bag(summary.table_changes(old, old.where("a = 1"))) == bag([("removed", 2, "x")])


def test_changed_rows_are_found_by_their_values(spark):
    old = spark.createDataFrame([(None, None), (1, None), (2, "x"), (2, None)], "a int, b string")
    new = spark.createDataFrame([(None, None), (1, ""), (2, "x"), (None, "x")], "a int, b string")
    found = summary.table_changes(old, new)
    assert spark_bag(found) == bag([("removed", 1, None), ("removed", 2, None), ("added", 1, ""), ("added", None, "x")])
    assert "SortAggregate" not in found._jdf.queryExecution().sparkPlan().toString()


def test_pages_are_cleaned_once_for_both_moments(spark, monkeypatch):
    cleaned = []
    monkeypatch.setattr(hierarchy, "typed_buildings", lambda *args: cleaned.append(args) or buildings.typed_buildings(*args))
    jobs.directory_changes(spark, data_dir("sf0.001"), datetime.datetime(2026, 6, 20))
    assert len(cleaned) == 1


def test_buildings_look_up_towns_in_a_written_catalog(spark, monkeypatch):
    plans = []

    def build(sectors, buildings, *others):
        plans.append(buildings._jdf.queryExecution().optimizedPlan().toString())
        return spark.createDataFrame([(1,)], "a int")
    monkeypatch.setattr(summary, "court_directory", build)
    jobs.court_directory(spark, data_dir("sf0.001"))
    assert len(plans) == 1 and "from_json" not in plans[0]
