"""The fetch stage of the reject report against a brute-force pass over the response log."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dirharvest.plans import jobs

from conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fetch_rejects_match_brute_force(spark, scale):
    folder = data_dir(scale)
    log = pd.read_parquet(f"{folder}/responses.parquet")
    expected = set()
    for (endpoint, key), attempts in log.groupby(["endpoint", "key"], dropna=False):
        ok = (attempts["status"] == 200) & attempts["body"].notna()
        if ok.any():
            continue
        newest = attempts.sort_values(["fetched_at", "fetch_id"]).iloc[-1]
        if newest["error"] is not None and not pd.isna(newest["error"]):
            reason = newest["error"]
        elif pd.isna(newest["status"]):
            reason = None
        else:
            reason = f"HTTP {int(newest['status'])}"
        expected.add((endpoint, key, "fetch", reason))

    got = jobs.rejected_records(spark, folder).where(F.col("stage") == "fetch")
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected
