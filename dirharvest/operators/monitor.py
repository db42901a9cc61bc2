"""Crawl monitoring: attempts per day and outcome, per-run report, distinct keys per endpoint.

All of these are plain grouped aggregates with map-side partial aggregation, so a hot key or a run with
most of the rows only costs one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirharvest.operators.ordering import with_running_total
from dirharvest.operators.responses import attempts

# 2^14 registers of a sketch give a standard error of 0.8 %
SKETCH_SIZE = 14


def outcome() -> Column:
    """Outcome of an attempt: 'ok' for status 200 with a body, 'timeout' for a NULL status, else 'http_<status>'."""
    return (F.when(F.col("ok"), F.lit("ok"))
            .when(F.col("status").isNull(), F.lit("timeout"))
            .otherwise(F.concat(F.lit("http_"), F.col("status").cast("string"))))


def _attempts(responses: DataFrame, *columns) -> DataFrame:
    """One row per fetch attempt, narrow columns only. Whole-row copies share a fetch_id and every column,
    so a distinct over the narrow projection (a hash aggregate) removes exactly the copies."""
    return attempts(responses).select("fetch_id", *columns).distinct()


def fetch_status_daily(responses: DataFrame) -> DataFrame:
    """Attempts and distinct keys per (UTC day of fetched_at, endpoint, outcome)."""
    rows = _attempts(responses, "endpoint", "key", "fetched_at", outcome().alias("outcome"))
    return (rows.groupBy(F.to_date("fetched_at").alias("day"), "endpoint", "outcome")
            .agg(F.count("*").alias("attempts"), F.count_distinct("key").alias("keys")))


def crawl_run_report(responses: DataFrame, queue: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: attempts, successes, failures, keys fetched, keys planned, planned keys never fetched by
    any run (exact match; NULL keys are never fetched) and attempts stored before the run began."""
    rows = _attempts(responses, "run_id", "endpoint", "key", "fetched_at", "ok")
    starts = runs.select("run_id", F.col("started_at").alias("_started"))
    per_run = (rows.join(starts, "run_id", "left")
               .groupBy("run_id")
               .agg(F.count("*").alias("attempts"),
                    F.sum(F.col("ok").cast("long")).alias("successes"),
                    F.count_distinct("endpoint", "key").alias("keys_fetched"),
                    F.sum((F.col("fetched_at") < F.col("_started")).cast("long")).alias("late_rows")))

    pairs = queue.select("run_id", "endpoint", "key").distinct()
    fetched = responses.select("endpoint", "key").distinct()
    unfetched = pairs.join(fetched, (pairs["endpoint"] == fetched["endpoint"]) & (pairs["key"] == fetched["key"]),
                           "left_anti")
    planned = pairs.groupBy("run_id").agg(F.count("*").alias("planned"))
    missing = unfetched.groupBy("run_id").agg(F.count("*").alias("unfetched"))

    zero = F.lit(0).cast("long")
    return (runs.select("run_id", "state", "started_at", "ended_at")
            .join(per_run, "run_id", "left")
            .join(planned, "run_id", "left")
            .join(missing, "run_id", "left")
            .select("run_id", "state", "started_at", "ended_at",
                    F.coalesce("attempts", zero).alias("attempts"),
                    F.coalesce("successes", zero).alias("successes"),
                    (F.coalesce("attempts", zero) - F.coalesce("successes", zero)).alias("failures"),
                    F.coalesce("keys_fetched", zero).alias("keys_fetched"),
                    F.coalesce("planned", zero).alias("planned"),
                    F.coalesce("unfetched", zero).alias("unfetched"),
                    F.coalesce("late_rows", zero).alias("late_rows")))


def count_distinct_values(queue: DataFrame, group: str = "endpoint", column: str = "key") -> DataFrame:
    """Per ``group``: exact distinct values of ``column`` as stored (a NULL counts as one more value) and
    the row count."""
    return (queue.groupBy(group)
            .agg((F.count_distinct(column) + F.max(F.col(column).isNull().cast("long"))).alias("n_keys"),
                 F.count("*").alias("n_rows")))


def daily_key_sketches(responses: DataFrame) -> DataFrame:
    """A sketch of the keys asked for on each day (UTC) at each endpoint: some kilobytes, however many keys there were.

    Sketches of several days merge into one of the whole time, so the log is read once for all periods. Copies of an attempt
    change nothing.
    """
    return responses.groupBy("endpoint", F.to_date("fetched_at").alias("day")).agg(F.hll_sketch_agg("key", SKETCH_SIZE).alias("keys"))


def distinct_keys_between(sketches: DataFrame, first, last) -> DataFrame:
    """Per endpoint, about how many distinct keys were asked for from day ``first`` to ``last``, both included. The error is
    below 2 % in 95 of 100 cases."""
    days = sketches.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.groupBy("endpoint").agg(F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("keys"))


def recent_distinct_keys(sketches: DataFrame, periods: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per endpoint and day on which anything was asked for there: about how many distinct keys the last so many days saw,
    the day included (``keys_1d`` and so on), within the error of ``distinct_keys_between``."""
    ahead = F.posexplode(F.sequence("day", F.date_add("day", max(periods) - 1))).alias("age", "day")
    spread = sketches.select("endpoint", "keys", ahead).join(sketches.select("endpoint", "day"), ["endpoint", "day"])
    return spread.groupBy("endpoint", "day").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("keys")))).alias(f"keys_{n}d") for n in periods])


def answer_formats(answers: DataFrame) -> DataFrame:
    """When each field, label and element of each endpoint's answers was seen, given ``endpoint``, ``fetched_at``, ``fetch_id`` and
    the ``items`` of every successful response; copies of a response count once.

    ``rows_before`` and ``rows_after`` count the endpoint's answers before an item first came and after it last did. Many
    before mean that it is new, many after that it is gone, so a changed format shows before extraction breaks.
    """
    rows = answers.dropDuplicates(["fetch_id"])
    items = rows.select("endpoint", "fetched_at", F.explode("items").alias("item")).groupBy("endpoint", "item").agg(
        F.count("*").alias("answers"), F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"))
    times = with_running_total(rows.groupBy("endpoint", "fetched_at").agg(F.count("*").alias("n")), "endpoint", "fetched_at", "n")
    first = times.select("endpoint", F.col("fetched_at").alias("first_at"), (F.col("total") - F.col("n")).alias("rows_before"))
    last = times.select("endpoint", F.col("fetched_at").alias("last_at"), F.col("total").alias("until_last"))
    rows_in_all = times.groupBy("endpoint").agg(F.max("total").alias("in_all"))
    return (items.join(first, ["endpoint", "first_at"]).join(last, ["endpoint", "last_at"]).join(rows_in_all, "endpoint")
            .select("endpoint", "item", "answers", "first_at", "last_at", "rows_before",
                    (F.col("in_all") - F.col("until_last")).alias("rows_after")))
