"""The latest responses and the rejects, maintained while responses arrive as a stream.

Design: a file-source stream of response rows feeds a ``foreachBatch`` sink. Each micro-batch is reduced
to two small partial results, both keyed by (endpoint, key):

* ``latest``    the batch's newest successful row per key;
* ``attempts``  whether the batch holds a success for the key, and its newest attempt with its reason.

Each is written to ``<out>/<part>/batch=<id>``, overwriting that one folder, so a batch replayed after a
restart (the checkpoint's offset log gives it the same id and rows) replaces its own output: no loss, no
double counting. Both reductions are associative (a maximum by (fetched_at, fetch_id), an "any"), so the
final tables are the same reductions over all partial results, whatever the order or lateness of rows.
No watermark is used: a late row is never dropped.

Compaction keeps reads bounded on a long-running stream: every ``compact_every`` batches the sink folds
the newest base and the batches after it into ``<out>/base/through=<id>`` and then appends that id to the
manifest table ``<out>/bases``. Readers take the newest base in the manifest plus only the batch folders
after it (a partition filter, so older folders are not read). A base is listed only after it is written,
a replayed batch rewrites its own base, and a base is never rewritten from itself.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dirharvest.operators.quality import rejected_records
from dirharvest.operators.responses import LATEST_COLUMNS, is_success, latest_responses
from dirharvest.plans.hierarchy import Hierarchy
from dirharvest.sources.http import RESPONSE_SCHEMA
from dirharvest.sources.tables import Harvest


def _reason():
    return F.coalesce(F.col("error"), F.concat(F.lit("HTTP "), F.col("status").cast("string")))


class PartialResults:
    """The ``foreachBatch`` sink: writes each micro-batch's partial results under ``out`` and compacts
    them every ``compact_every`` batches (0: never)."""

    def __init__(self, out: str, compact_every: int = 20):
        self.out = out
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            latest_responses(batch).write.mode("overwrite").parquet(
                os.path.join(self.out, "latest", f"batch={batch_id}"))
            _attempts(batch).write.mode("overwrite").parquet(
                os.path.join(self.out, "attempts", f"batch={batch_id}"))
        finally:
            batch.unpersist()
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            compact(batch.sparkSession, self.out, batch_id)


def _attempts(rows: DataFrame) -> DataFrame:
    """Per (endpoint, key): any success, the newest attempt and its reason."""
    return (rows.groupBy("endpoint", "key")
            .agg(F.max(is_success().cast("int")).alias("any_ok"),
                 F.max(F.struct("fetched_at", "fetch_id")).alias("newest"),
                 F.max_by(_reason(), F.struct("fetched_at", "fetch_id")).alias("reason")))


def _merge_attempts(parts: DataFrame) -> DataFrame:
    """Attempt summaries of several batches (or bases) merged into one per (endpoint, key)."""
    return (parts.groupBy("endpoint", "key")
            .agg(F.max("any_ok").alias("any_ok"), F.max("newest").alias("newest"),
                 F.max_by("reason", "newest").alias("reason")))


def response_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Response rows of the Parquet files under ``source``, as a stream in file order."""
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True,
          max_files_per_trigger: int | None = None, compact_every: int = 20) -> StreamingQuery:
    """Start the stream from ``source`` into ``out``; progress is kept in ``checkpoint``."""
    writer = (response_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(PartialResults(out, compact_every)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


_LATEST_SCHEMA = "endpoint string, key string, fetch_id long, run_id string, status int, body string, fetched_at timestamp_ntz"
_ATTEMPT_SCHEMA = ("endpoint string, key string, any_ok int, newest struct<fetched_at:timestamp_ntz,fetch_id:long>, "
                   "reason string")
_SCHEMAS = {"latest": _LATEST_SCHEMA, "attempts": _ATTEMPT_SCHEMA}


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise


def _newest_base(spark: SparkSession, out: str) -> int | None:
    """The batch id of the newest listed base (one scalar), or None before the first compaction."""
    manifest = _read_or_none(spark, os.path.join(out, "bases"))
    return None if manifest is None else manifest.agg(F.max("through")).first()[0]


def _state(spark: SparkSession, out: str, part: str, through: int | None = None) -> DataFrame:
    """Partial results of ``part`` up to batch ``through`` (all when None): the newest base at or before it
    plus the batch folders after that base."""
    base_id = _newest_base(spark, out)
    if base_id is not None and through is not None and base_id > through:
        base_id = None  # the newest base is past ``through``: the batch folders alone give the state
    batches = _read_or_none(spark, os.path.join(out, part))
    rows = spark.createDataFrame([], _SCHEMAS[part])
    if batches is not None:
        if base_id is not None:
            batches = batches.where(F.col("batch") > base_id)
        if through is not None:
            batches = batches.where(F.col("batch") <= through)
        rows = batches.drop("batch")
    if base_id is not None:
        rows = spark.read.parquet(os.path.join(out, "base", f"through={base_id}", part)).unionByName(rows)
    return rows


def compact(spark: SparkSession, out: str, through: int) -> None:
    """Fold the newest base and the batches after it, up to ``through``, into a new base and list it."""
    base_id = _newest_base(spark, out)
    if base_id is not None and base_id >= through:
        return  # already compacted (a replayed batch): never rewrite a base from itself
    target = os.path.join(out, "base", f"through={through}")
    latest_responses(_state(spark, out, "latest", through)).select(*LATEST_COLUMNS).write.mode(
        "overwrite").parquet(os.path.join(target, "latest"))
    _merge_attempts(_state(spark, out, "attempts", through)).write.mode("overwrite").parquet(
        os.path.join(target, "attempts"))
    spark.createDataFrame([(through,)], "through long").write.mode("append").parquet(os.path.join(out, "bases"))


def fold(spark: SparkSession, out: str) -> None:
    """Bring the base tables up to date with every batch so far: one row per key, ready to read."""
    batches = _read_or_none(spark, os.path.join(out, "attempts"))
    newest = None if batches is None else batches.agg(F.max("batch")).first()[0]
    if newest is not None:
        compact(spark, out, newest)


def resolved_latest(spark: SparkSession, out: str) -> DataFrame:
    """The latest successful response per (endpoint, key) over every batch written so far."""
    return latest_responses(_state(spark, out, "latest")).select(*LATEST_COLUMNS)


def resolved_fetch_failures(spark: SparkSession, out: str) -> DataFrame:
    """Keys without any success over every batch so far, with the reason of their newest attempt."""
    merged = _merge_attempts(_state(spark, out, "attempts"))
    return merged.where(F.col("any_ok") == 0).select("endpoint", "key", F.lit("fetch").alias("stage"), "reason")


def resolved_rejects(spark: SparkSession, out: str, corrections: DataFrame) -> DataFrame:
    """Fetch, parse and cleaning rejects over every batch so far (as ``rejected_records`` over the log).

    The resolved latest view is written once, partitioned by endpoint, into a new folder under ``out``, so
    each page type reads only its own folder instead of resolving the batches again.
    """
    path = os.path.join(out, "resolved", f"latest-{uuid.uuid4().hex[:12]}")
    resolved_latest(spark, out).write.mode("overwrite").partitionBy("endpoint").parquet(path)
    empty = spark.createDataFrame([], RESPONSE_SCHEMA)
    h = Hierarchy(Harvest(responses=empty, crawl_queue=empty, crawl_runs=empty, corrections=corrections),
                  latest=spark.read.parquet(path))
    return rejected_records([resolved_fetch_failures(spark, out), *h.page_rejects])
