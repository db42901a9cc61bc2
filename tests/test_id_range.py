"""The untried id ranges against a brute-force computation over the same tables."""

import pandas as pd
import pytest

from dirharvest import config
from dirharvest.operators.requests import id_range_scan
from dirharvest.plans import jobs
from dirharvest.sources.http import RESPONSE_SCHEMA

from conftest import data_dir

SEARCHES = {config.BUILDING_PAGE: config.BUILDING_SEARCH, config.SECTOR_PAGE: config.SECTOR_SEARCH}


def _ids(frame):
    out = set()
    for endpoint, key in zip(frame["endpoint"], frame["key"]):
        if endpoint in SEARCHES and key is not None:
            k = key.strip()
            if k and k.isascii() and k.isdigit() and int(k) > 0:
                out.add((endpoint, int(k)))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_id_range_scan_matches_brute_force(spark, scale):
    folder = data_dir(scale)
    queue = pd.read_parquet(f"{folder}/crawl_queue.parquet")
    log = pd.read_parquet(f"{folder}/responses.parquet")
    planned = _ids(queue)
    fetched = _ids(log[(log["status"] == 200) & log["body"].notna()])
    pages = {search: page for page, search in SEARCHES.items()}
    named = {(pages[r["endpoint"]], r["id"]) for r in jobs.autocomplete_hits(spark, folder).collect()
             if r["endpoint"] in pages and r["id"] > 0}
    last = {}
    for endpoint, i in planned | fetched | named:
        last[endpoint] = max(last.get(endpoint, 0), i)
    expected = set()
    for endpoint, top in last.items():
        free = [i for i in range(1, top + 2) if i == top + 1 or (endpoint, i) in planned | fetched]
        for before, after in zip([0, *free], free):
            if after - before > 1:
                expected.add((endpoint, before + 1, after - 1, after - before - 1))

    got = jobs.id_range_scan(spark, folder)
    assert got.columns == ["endpoint", "first_id", "last_id", "n_ids"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected


def test_one_huge_id_adds_one_range(spark):
    keys = ["2", " 3", "9223372036854775807", "5000000", "x", "99999999999999999999"]
    queue = spark.createDataFrame([(config.BUILDING_PAGE, k) for k in keys], "endpoint string, key string")
    hits = spark.createDataFrame([(config.SECTOR_SEARCH, 4)], "endpoint string, id long")
    rows = {tuple(r) for r in id_range_scan(queue, spark.createDataFrame([], RESPONSE_SCHEMA), hits, SEARCHES).collect()}
    top = 9223372036854775807
    assert rows == {(config.BUILDING_PAGE, 1, 1, 1), (config.BUILDING_PAGE, 4, 4999999, 4999996),
                    (config.BUILDING_PAGE, 5000001, top - 1, top - 5000001), (config.SECTOR_PAGE, 1, 4, 4)}
