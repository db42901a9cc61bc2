"""CSV round trip, the fetcher with an in-process fake transport, and stream restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dirharvest.plans import jobs
from dirharvest.sources.http import fetch_into
from dirharvest.streaming import responses as S

from conftest import data_dir
from helpers import spark_bag


def test_csv_jobs_return_their_input(spark):
    folder = data_dir("sf0.01")
    assert spark_bag(jobs.csv_sink(spark, folder)) == spark_bag(spark.read.parquet(f"{folder}/corrections.parquet"))
    assert spark_bag(jobs.csv_scan(spark, folder)) == spark_bag(jobs.building_catalog(spark, folder))


def test_fetch_logs_failures_and_goes_on(spark):
    class FakeSite:
        """In-process stand-in for the remote site: answers keys ending in 7 with HTTP 500, others with JSON.

        Defined inside the test so that it is shipped to the workers by value."""

        def __call__(self, endpoint, path, key, method, body):
            if key.endswith("7"):
                return 500, None, "HTTP 500 Internal Server Error"
            return 200, f'{{"path": "{path}", "method": "{method}", "sent": {body or "null"}}}', None

    folder = data_dir("sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "responses")
    queue = spark.read.parquet(f"{folder}/crawl_queue.parquet")
    from dirharvest.operators.requests import build_requests, valid_keys
    planned = build_requests(valid_keys(queue))
    got = fetch_into(planned, out, "run-test", FakeSite(), partitions=3, threads=4)
    assert got.count() == planned.count()
    assert got.select("fetch_id").distinct().count() == planned.count()
    assert got.where(F.col("key").endswith("7")).where(F.col("status") != 500).count() == 0
    assert got.where(~F.col("key").endswith("7")).where(F.col("body").isNull()).count() == 0
    again = fetch_into(planned.limit(5), out, "run-test-2", FakeSite(), partitions=1)
    assert again.count() == 5 and spark.read.parquet(out).count() == planned.count() + 5


def _split_log(folder, parts):
    """Write the response log as several files in stored order, to feed a stream."""
    table = pq.read_table(f"{folder}/responses.parquet")
    target = tempfile.mkdtemp(prefix="run-")
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(target, f"part-{i:03d}.parquet"))
    return target


@pytest.mark.parametrize("compact_every", [0, 2])
def test_stream_restart_gives_the_batch_result(spark, compact_every):
    folder = data_dir("sf0.01")
    source = _split_log(folder, 6)
    hold = tempfile.mkdtemp(prefix="run-")
    later = sorted(os.listdir(source))[3:]
    for name in later:  # the second half arrives after a restart
        os.rename(os.path.join(source, name), os.path.join(hold, name))
    work = tempfile.mkdtemp(prefix="run-")
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    S.start(spark, source, out, checkpoint, max_files_per_trigger=1, compact_every=compact_every).awaitTermination()
    for name in later:
        os.rename(os.path.join(hold, name), os.path.join(source, name))
    S.start(spark, source, out, checkpoint, max_files_per_trigger=2, compact_every=compact_every).awaitTermination()
    S.start(spark, source, out, checkpoint, compact_every=compact_every).awaitTermination()  # nothing new
    if compact_every:
        assert S._newest_base(spark, out) == 3  # batches 0-2, then 3 and 4: bases through 1 and 3

    latest = spark_bag(jobs.latest_responses(spark, folder))
    assert spark_bag(S.resolved_latest(spark, out)) == latest
    S.fold(spark, out)
    table = spark.read.parquet(os.path.join(out, "base", f"through={S._newest_base(spark, out)}", "latest"))
    assert spark_bag(table) == latest and spark_bag(S.resolved_latest(spark, out)) == latest
    corrections = spark.read.parquet(f"{folder}/corrections.parquet")
    assert spark_bag(S.resolved_rejects(spark, out, corrections)) == spark_bag(jobs.rejected_records(spark, folder))
