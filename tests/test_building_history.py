"""Versions of building records on made-up pages (all names, phones and addresses are invented)."""

import datetime

import pytest
from pyspark.sql import functions as F

from dirharvest import config
from dirharvest.operators.buildings import building_history
from dirharvest.plans import jobs
from dirharvest.sources.http import RESPONSE_SCHEMA

from conftest import data_dir
from helpers import spark_bag
from test_extraction import PLACEHOLDER, T0, building_page


def _log(spark, pages):
    rows = [(i, "run-a", config.BUILDING_PAGE, key, 200, body, None, T0 + datetime.timedelta(hours=hour))
            for i, (key, hour, body) in enumerate(pages)]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def _versions(history):
    hours = [((F.unix_timestamp(F.col(c).cast("timestamp")) - F.unix_timestamp(F.lit(T0))) / 3600).cast("int")
             for c in ("valid_from", "valid_to")]
    return sorted(tuple(r) for r in history.select("id_imovel", "version", *hours, "imovel").collect())


def test_versions_span_equal_pages_and_end_at_placeholders(spark):
    old, new = building_page("Velho"), building_page("Novo")
    pages = [("1", 5, new), ("1", 0, old), (" 1", 1, old), ("1", 2, building_page("Outro", drop=("fax",))), ("1", 3, old),
             ("1", 7, PLACEHOLDER), ("1", 8, PLACEHOLDER), ("1", 9, new),
             ("2", 0, PLACEHOLDER), ("2", 4, old), ("3", 0, building_page(fields={"num_varas": "dois"}))]
    log = _log(spark, pages)
    got = _versions(building_history(log.unionByName(log)))
    assert got == [(1, 1, 0, 5, "Velho"), (1, 2, 5, 7, "Novo"), (1, 3, 9, None, "Novo"), (2, 1, 4, None, "Velho")]


def test_a_building_fetched_all_the_time(spark):
    pages = [("7", hour, building_page(f"Nome {hour // 50}")) for hour in range(400)]
    got = _versions(building_history(_log(spark, pages).repartition(5)))
    assert got == [(7, i + 1, 50 * i, 50 * (i + 1) if i < 7 else None, f"Nome {i}") for i in range(8)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_open_versions_are_the_latest_records(spark, scale):
    """A building whose newest page is a good record shows that record in its last version."""
    folder = data_dir(scale)
    history = jobs.building_history(spark, folder)
    now = jobs.building_details(spark, folder)
    last = history.where("valid_to IS NULL").select(*now.columns)
    assert not spark_bag(now) - spark_bag(last)
