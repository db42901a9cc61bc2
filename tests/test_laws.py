"""Laws the jobs must keep on the table sets, and brute-force checks of the skew-safe operators."""

import datetime
import random

from pyspark.sql import functions as F

from dirharvest.operators import requests as Rq
from dirharvest.operators.responses import body_changes, latest_responses
from dirharvest.plans import jobs
from dirharvest.plans.publish import sql_views
from dirharvest.sources.http import RESPONSE_SCHEMA

from conftest import data_dir
from helpers import spark_bag


def test_body_changes_with_a_hot_key_split_over_partitions(spark):
    """One key holds most rows; range slicing must give the same pairs as a single ordered pass."""
    rnd = random.Random(7)
    t0 = datetime.datetime(2026, 1, 1)
    rows, fid = [], 0
    for key, n in (("hot", 3000), ("a", 40), ("b", 1), ("c", 25)):
        for i in range(n):
            fid += 1
            ts = t0 + datetime.timedelta(seconds=rnd.randrange(0, 400))  # many equal timestamps
            status = 200 if rnd.random() > 0.1 else 503
            body = rnd.choice(["x", "y", "y", "z"]) if status == 200 else None
            rows.append((fid, "r", "E", key, status, body, None, ts))
    rows += rows[:50]  # whole-row copies
    log = spark.createDataFrame(rows, RESPONSE_SCHEMA).repartition(7)
    got = spark_bag(body_changes(log, partitions=13))

    ok = sorted({r for r in rows if r[4] == 200 and r[5] is not None}, key=lambda r: (r[3], r[7], r[0]))
    want = []
    for prev, cur in zip(ok, ok[1:]):
        if prev[3] == cur[3] and prev[5] != cur[5]:
            want.append(("E", cur[3], prev[0], cur[0], cur[7]))
    from helpers import bag
    assert got == bag(want)


def test_latest_has_one_row_per_key_from_the_log(spark):
    folder = data_dir("sf0.01")
    latest = jobs.latest_responses(spark, folder)
    assert latest.groupBy("endpoint", "key").count().where("count > 1").count() == 0
    log = spark.read.parquet(f"{folder}/responses.parquet").select(*latest.columns)
    assert latest.join(log, latest.columns, "left_anti").count() == 0


def test_distinct_rows_counts_fetch_ids(spark):
    folder = data_dir("odd")
    assert jobs.distinct_rows(spark, folder).count() == \
        spark.read.parquet(f"{folder}/responses.parquet").select("fetch_id").distinct().count()


def test_fetch_status_daily_sums_to_distinct_rows(spark):
    folder = data_dir("sf0.01")
    total = jobs.fetch_status_daily(spark, folder).agg(F.sum("attempts")).first()[0]
    assert total == jobs.distinct_rows(spark, folder).count()


def test_pending_requests_laws(spark):
    folder = data_dir("sf0.01")
    queue = spark.read.parquet(f"{folder}/crawl_queue.parquet")
    log = spark.read.parquet(f"{folder}/responses.parquet")
    valid = Rq.valid_keys(queue).count()
    assert Rq.pending_requests(queue, log, max_age=datetime.timedelta(0)).count() == valid
    early = Rq.pending_requests(queue, log, as_of=datetime.datetime(2026, 6, 1)).count()
    late = Rq.pending_requests(queue, log, as_of=datetime.datetime(2027, 1, 1)).count()
    assert late >= early


def test_resume_is_idempotent_once_requests_succeed(spark):
    folder = data_dir("sf0.01")
    queue = spark.read.parquet(f"{folder}/crawl_queue.parquet")
    runs = spark.read.parquet(f"{folder}/crawl_runs.parquet")
    log = spark.read.parquet(f"{folder}/responses.parquet")
    todo = Rq.resume_stopped_run(queue, runs, log)
    assert todo.count() > 0
    answered = todo.select(F.lit(10**12).cast("long").alias("fetch_id"), F.lit("resume").alias("run_id"), "endpoint",
                           "key", F.lit(200).alias("status"), F.lit("[]").alias("body"),
                           F.lit(None).cast("string").alias("error"),
                           F.lit(datetime.datetime(2027, 1, 1)).cast("timestamp_ntz").alias("fetched_at"))
    assert Rq.resume_stopped_run(queue, runs, log.unionByName(answered)).count() == 0


def test_join_by_name_keeps_every_left_name(spark):
    folder = data_dir("sf0.01")
    left = jobs.municipality_details(spark, folder).select("comarca_tjsp").distinct().count()
    assert jobs.join_by_name(spark, folder).select("comarca_tjsp").distinct().count() == left


def test_dimension_in_sql_equals_dataframe_version(spark):
    folder = data_dir("sf0.01")
    assert spark_bag(sql_views(spark, folder)) == spark_bag(jobs.dim_municipality(spark, folder))
    for statement, job in (("df_comarca", jobs.dim_district), ("df_imovel", jobs.dim_building)):
        assert spark_bag(sql_views(spark, folder, statement)) == spark_bag(job(spark, folder))


def test_ascii_fold_and_strip_accents_laws(spark):
    folder = data_dir("sf0.01")
    folded = jobs.ascii_fold(spark, folder)
    assert folded.where(~F.col("folded").rlike(r"^[\x00-\x7f]*$")).count() == 0
    from dirharvest.functions.unicode import ascii_fold, strip_accents
    assert folded.where(ascii_fold("folded") != F.col("folded")).count() == 0
    stripped = jobs.strip_accents(spark, folder)
    assert stripped.where(strip_accents("stripped") != F.col("stripped")).count() == 0
