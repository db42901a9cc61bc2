"""Unfetched search terms against a brute-force computation over the same tables."""

import pandas as pd
import pytest

from dirharvest import config
from dirharvest.plans import jobs

from conftest import data_dir


def _valid(endpoint, key):
    if key is None:
        return False
    k = key.strip()
    if k == "":
        return False
    if endpoint in config.ID_ENDPOINTS or endpoint.startswith(config.ID_ENDPOINT_PREFIX):
        return k.isascii() and k.isdigit() and k.strip("0") != ""
    if endpoint == config.MUNICIPALITY_SEARCH:
        return len(k) >= config.MIN_SEARCH_TERM
    return True


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unfetched_search_terms_matches_brute_force(spark, scale):
    folder = data_dir(scale)
    queue = pd.read_parquet(f"{folder}/crawl_queue.parquet")
    log = pd.read_parquet(f"{folder}/responses.parquet")
    planned = {(e, k.strip()) for e, k in zip(queue["endpoint"], queue["key"]) if _valid(e, k)}
    ok = log[(log["status"] == 200) & log["body"].notna()]
    fetched = {(e, k.strip()) for e, k in zip(ok["endpoint"], ok["key"])}
    generated = ({(config.MUNICIPALITY_SEARCH, r["term"]) for r in jobs.name_prefix_terms(spark, folder).collect()}
                 | {(config.BUILDING_SEARCH, r["term"]) for r in jobs.word_prefix_terms(spark, folder).collect()})
    expected = {(e, t, (e, t) in planned, (e, t) in fetched) for e, t in generated
                if (e, t) not in planned or (e, t) not in fetched}

    got = jobs.unfetched_search_terms(spark, folder)
    assert got.columns == ["endpoint", "term", "planned", "fetched"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected
