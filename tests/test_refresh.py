"""Refresh runs, JSON bodies, check options and resumed runs, on small made-up harvests."""

import os
import tempfile
from datetime import datetime, timedelta

import pytest

from dirharvest import config
from dirharvest.operators import clean, extract, requests
from dirharvest.plans import jobs
from dirharvest.sources.http import UrlTransport

from conftest import data_dir

LOG = "fetch_id long, run_id string, endpoint string, key string, status int, body string, error string, fetched_at timestamp_ntz"
QUEUE = "request_id long, endpoint string, key string, payload string, run_id string, enqueued_at timestamp_ntz"
DAY = datetime(2024, 5, 1)


def fake_site():
    """A made-up site that answers everything but the key 'Bad'; local, so that it travels to the workers whole."""
    def answer(endpoint, path, key, method, body):
        return (500, None, "HTTP 500") if key == "Bad" else (200, "[]", None)
    return answer


@pytest.fixture
def harvest(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    search = config.MUNICIPALITY_SEARCH
    spark.createDataFrame([(1, "r1", search, " Old", 200, "[]", None, datetime(2024, 4, 1)),
                           (2, "r1", search, "New ", 200, "[]", None, DAY)], LOG).write.parquet(f"{folder}/responses.parquet")
    spark.createDataFrame([(i, search, key, None, "r1", DAY) for i, key in enumerate(["Old", "New", "Bad"])],
                          QUEUE).write.parquet(f"{folder}/crawl_queue.parquet")
    spark.createDataFrame([("r1", DAY, None, "stopped", "*")], "run_id string, started_at timestamp_ntz, ended_at timestamp_ntz, "
                          "state string, scope string").write.parquet(f"{folder}/crawl_runs.parquet")
    spark.createDataFrame([], "correction_id long, set_name string, position int, wrong string, fixed string"
                          ).write.parquet(f"{folder}/corrections.parquet")
    return folder


def outcomes(df):
    return {r["key"]: r["outcome"] for r in df.collect()}


def test_a_second_run_asks_only_for_what_failed(spark, harvest):
    log = os.path.join(harvest, "log")
    # the site's answers carry today's time and become the newest, so the second run allows a large age
    first = jobs.refresh_responses(spark, harvest, log, transport=fake_site())
    assert outcomes(first) == {"Old": "fetched", "New": "reused", "Bad": "failed"}
    second = jobs.refresh_responses(spark, harvest, log, transport=fake_site(), max_age=timedelta(days=20000))
    assert outcomes(second) == {"Old": "reused", "New": "reused", "Bad": "failed"}


def test_nothing_is_sent_without_a_site(spark, harvest):
    assert outcomes(jobs.refresh_responses(spark, harvest)) == {"Old": "not sent", "New": "reused", "Bad": "not sent"}
    assert UrlTransport()(config.MUNICIPALITY_SEARCH, "x", "k", "POST", "{}") == (None, None, "no site set")


def test_hits_are_judged_one_by_one(spark):
    bodies = {"object": '{"Codigo": 5, "Descricao": "X"}', "error": '{"error":"x"}', "numbers": "[1,2]",
              "mixed": ' [{"Codigo": "7", "Descricao": " Y "}, {"Descricao": "Z"}]', "none": '"listaVazia"', "page": "<html>"}
    rows = spark.createDataFrame([("e", k, b) for k, b in bodies.items()], "endpoint string, key string, body string")
    hits, bad = extract.parse_hits(rows)
    assert [(r["key"], r["id"], r["name"]) for r in hits.collect()] == [("mixed", 7, "Y")]
    assert {(r["key"], r["reason"]) for r in bad.collect()} == {
        ("object", "not json"), ("error", "not json"), ("page", "not json"), ("numbers", "bad code"), ("mixed", "bad code")}


def test_a_registry_page_without_a_status_is_no_success(spark):
    log = spark.createDataFrame([(1, "r", config.REGISTRY, "35?page=1", None, "[]", None, DAY)], LOG)
    assert extract.registry_keys_without_success(log).count() == 1


def test_equality_is_by_value_and_type(spark):
    df = spark.createDataFrame([(1, "1"), (2, None)], "n long, t string")
    assert clean.filter_equals(df, "n", 1).count() == 1
    assert clean.filter_equals(df, "n", "1").count() == 0
    assert clean.filter_equals(df, "t", 1).count() == 0


def test_a_key_of_two_stopped_runs_counts_for_both(spark):
    runs = spark.createDataFrame([("a", "stopped"), ("b", "failed"), ("c", "done")], "run_id string, state string")
    queue = spark.createDataFrame([(1, config.MUNICIPALITY_SEARCH, "Abc", None, "a", DAY),
                                   (2, config.MUNICIPALITY_SEARCH, "Abc", None, "b", DAY)], QUEUE)
    left = requests.resumed_runs(queue, runs, spark.createDataFrame([], LOG))
    assert {(r["run_id"], r["to_resume"]) for r in left.collect()} == {("a", 1), ("b", 1)}


def test_checks_fail_only_when_asked(spark):
    folder = data_dir("sf0.001")
    actual = jobs.check_row_count(spark, folder).first()["actual"]
    assert jobs.check_row_count(spark, folder, expected=actual, strict=True).first()["ok"]
    assert not jobs.check_row_count(spark, folder, expected=actual + 1).first()["ok"]
    with pytest.raises(RuntimeError):
        jobs.check_row_count(spark, folder, expected=actual + 1, strict=True)
    if jobs.unmatched_keys(spark, folder).count():
        with pytest.raises(RuntimeError):
            jobs.unmatched_keys(spark, folder, fail=True)


def test_summary_counts_a_building_once_per_group(spark):
    from dirharvest.operators.summary import hierarchy_summary
    directory = spark.createDataFrame(
        [(1, 10, 3, 100, 7, 5, 1), (2, 10, 3, 100, 7, 5, 1), (3, 11, None, 101, 8, 5, 1), (None, None, None, 102, None, None, None)],
        "id_setor long, id_imovel long, num_varas_instaladas long, id_municipio_tjsp long, id_comarca_ibge long, id_cj long, id_raj long")
    rows = {(r["level"], r["id_raj"], r["id_cj"], r["id_comarca_ibge"]): tuple(r[4:]) for r in hierarchy_summary(directory).collect()}
    assert rows[("total", None, None, None)] == (3, 2, 3, 3)
    assert rows[("district", 1, 5, 7)] == (1, 1, 3, 2)
    assert rows[("district", 1, 5, 8)] == (1, 1, 0, 1)
    assert rows[("region", None, None, None)] == (1, 0, 0, 0)
    assert len(rows) == 3 + 2 + 2 + 1
    nothing = hierarchy_summary(directory.limit(0)).collect()
    assert [tuple(r) for r in nothing] == [("total", None, None, None, 0, 0, 0, 0)]
