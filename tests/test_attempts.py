"""Monitoring and planning over the written attempts table: the same results, without reading the response log."""

import os
import tempfile

import pytest

from dirharvest.plans import jobs

from conftest import data_dir
from helpers import spark_bag

NARROW_JOBS = ("fetch_status_daily", "crawl_run_report", "pending_requests", "resume_stopped_run", "body_changes")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_read_the_written_attempts(spark, scale):
    folder = data_dir(scale)
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "attempts")
    before = {name: spark_bag(getattr(jobs, name)(spark, folder)) for name in NARROW_JOBS}
    jobs.fetch_attempts(spark, folder, path)
    spark.conf.set("spark.dirharvest.attempts", path)
    try:
        for name in NARROW_JOBS:
            rows = getattr(jobs, name)(spark, folder)
            assert not [f for f in rows.inputFiles() if "responses.parquet" in f]
            assert spark_bag(rows) == before[name]
        with pytest.raises(ValueError, match="made from"):
            jobs.fetch_status_daily(spark, data_dir("sf0.001"))
    finally:
        spark.conf.unset("spark.dirharvest.attempts")
