"""Operators over the response log: the latest successful response per key, deduplication and change
detection.

The log can hold one very hot key (an autocomplete term fetched again and again), so nothing here
collects a whole (endpoint, key) group into one task: the latest view keeps a per-partition top-1 before
the shuffle, and change detection range-partitions the ordered log and stitches partition boundaries.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LATEST_COLUMNS = ("endpoint", "key", "fetch_id", "run_id", "status", "body", "fetched_at")


def is_success(status: str = "status", body: str = "body") -> Column:
    """A fetch is successful when the status is 200 and a body came back; never NULL, so a missing status
    counts as a failure in aggregates too."""
    return F.coalesce((F.col(status) == 200) & F.col(body).isNotNull(), F.lit(False))


def attempts(log: DataFrame) -> DataFrame:
    """The response log without its bodies: whether each fetch was ``ok``, and the ``digest`` of its body (SHA-256).

    Monitoring and planning read only this. Written once as a table, it saves them from reading every body again; a log
    that is already in this form is returned as it is.
    """
    if "ok" in log.columns:
        return log
    return log.select("fetch_id", "run_id", "endpoint", "key", "fetched_at", "status", is_success().alias("ok"),
                      F.sha2(F.col("body"), 256).alias("digest"))


def successful(responses: DataFrame) -> DataFrame:
    return responses.where(is_success())


def latest_responses(responses: DataFrame, endpoints=None) -> DataFrame:
    """Newest successful response per (endpoint, key): greatest fetched_at, then greatest fetch_id.

    Keys compare exactly as stored. ``endpoints`` restricts the log first (pushed to the scan). The
    ``row_number() = 1`` filter is planned as a partial window-group limit, so each map task ships at most
    one row per key: a hot key costs one row per map partition in the shuffle, not its whole history.
    """
    rows = responses
    if endpoints is not None:
        rows = rows.where(F.col("endpoint").isin(list(endpoints)))
    rows = rows.where(is_success())
    order = Window.partitionBy("endpoint", "key").orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
    return (rows.withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") == 1)
            .select(*LATEST_COLUMNS))


def latest_at(responses: DataFrame, moments: dict[str, Column]) -> DataFrame:
    """The latest responses at several moments, each a condition on the rows that count. A response that is the latest at more
    than one is one row; a flag named after each moment tells where it is.

    Of the rows of a key that count at the same moments only the newest can be the latest at any of them, so few rows of a key
    are left to compare, however often it was fetched."""
    counts = {name: F.coalesce(condition, F.lit(False)) for name, condition in moments.items()}
    rows = successful(responses).select(*LATEST_COLUMNS, *[counted.alias(name) for name, counted in counts.items()])
    order = Window.partitionBy("endpoint", "key", *moments).orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
    newest = (rows.where(reduce(or_, map(F.col, moments))).withColumn("_rank", F.row_number().over(order))
              .where(F.col("_rank") == 1).drop("_rank"))
    if len(moments) == 1:
        return newest
    fetch, of_key = F.struct("fetched_at", "fetch_id"), Window.partitionBy("endpoint", "key")
    flags = [(F.col(name) & (fetch == F.max(F.when(F.col(name), fetch)).over(of_key))).alias(name) for name in moments]
    return newest.select(*LATEST_COLUMNS, *flags).where(reduce(or_, map(F.col, moments)))


def distinct_rows(responses: DataFrame) -> DataFrame:
    """Whole-row deduplication (NULL equal to NULL): copies written twice by retried writes go."""
    return responses.distinct()


def body_changes(responses: DataFrame, partitions: int | None = None) -> DataFrame:
    """Consecutive successful fetches of the same (endpoint, key) whose bodies differ.

    Fetches are ordered by (fetched_at, fetch_id). Bodies are compared by their SHA-256 digests, computed before any
    shuffle, so only ~100-byte rows move.
    """
    rows = attempts(responses).where("ok").select("endpoint", "key", "fetched_at", "fetch_id", "digest")
    changes = changed_rows(rows, ["endpoint", "key"], partitions).where(F.col("prev_fetch_id").isNotNull())
    return changes.select("endpoint", "key", "prev_fetch_id", "fetch_id", "fetched_at")


def changed_rows(rows: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Rows whose ``digest`` differs from that of the row before them with the same ``keys``, and each key's first row.

    Rows are ordered by (fetched_at, fetch_id); ``prev_fetch_id`` names the row before, NULL for a first row. Whole-row
    copies sit next to each other in that order with equal digests, so they need no separate deduplication.

    Skew: the ordered rows are range-partitioned on (keys, fetched_at, fetch_id), which splits a hot key over many
    partitions ("slices"). One window over (slice, keys) finds the changes inside each slice (``lag``) and marks each
    slice's first and last rows. Each row then takes its roles ("change", "end") and a second window groups rows by
    (keys, slice) for changes but by keys alone for slice ends, of which a key has at most two per slice: there ``lag``
    pairs the last row of one slice with the first row of the next.
    """
    order = ["fetched_at", "fetch_id"]
    ranged = (rows.repartitionByRange(partitions, *keys, *order) if partitions else rows.repartitionByRange(*keys, *order))
    inner = Window.partitionBy("_slice", *keys).orderBy(*order)
    marked = (ranged.withColumn("_slice", F.spark_partition_id())
              .withColumn("_prev_id", F.lag("fetch_id").over(inner))
              .withColumn("_prev_digest", F.lag("digest").over(inner))
              .withColumn("_next_id", F.lead("fetch_id").over(inner)))
    is_change = F.col("_prev_id").isNotNull() & (F.col("_prev_digest") != F.col("digest"))
    is_end = F.col("_prev_id").isNull() | F.col("_next_id").isNull()
    roles = F.array_compact(F.array(F.when(is_change, F.lit("change")), F.when(is_end, F.lit("end"))))
    cast = marked.select("*", F.explode(roles).alias("_role"))
    cast = cast.withColumn("_group", F.when(F.col("_role") == "end", F.lit(-1)).otherwise(F.col("_slice")))

    across = Window.partitionBy(*keys, "_group").orderBy("_slice", *order)
    stitched = (cast.withColumn("_before_id", F.lag("fetch_id").over(across))
                .withColumn("_before_digest", F.lag("digest").over(across)))
    starts_slice = (F.col("_role") == "end") & F.col("_prev_id").isNull()
    differs = F.col("_before_id").isNull() | (F.col("_before_digest") != F.col("digest"))
    chosen = stitched.where((F.col("_role") == "change") | (starts_slice & differs))
    previous = F.when(F.col("_role") == "change", F.col("_prev_id")).otherwise(F.col("_before_id"))
    return chosen.select(*rows.columns, previous.alias("prev_fetch_id"))
