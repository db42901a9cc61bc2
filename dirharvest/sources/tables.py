"""The harvest's input tables, read from a folder of Parquet files.

* ``responses``    one row per fetch attempt of one (endpoint, key): status, body or error, fetch time.
* ``building_answers``  further attempts to fetch what the site says about single buildings, with the same columns.
* ``crawl_queue``  one row per planned request.
* ``crawl_runs``   one row per crawl run, with its state.
* ``corrections``  hand-kept spelling fixes, in named sets, ordered by position.

``attempts``, the log without its bodies, is read from the table that the setting ``spark.dirharvest.attempts`` names, if
it is set, and else worked out from ``responses``. Such a table serves only the folder that it was made from.

Reads are lazy: filters on ``endpoint`` and column selections reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dirharvest.operators import responses as log

CRAWL_TABLES = ("responses", "crawl_queue", "crawl_runs", "corrections")
TABLES = (*CRAWL_TABLES, "building_answers")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def of_folder(attempts: DataFrame, folder: str) -> DataFrame:
    """``attempts`` marked with the folder it was made from; the mark is kept in the written table's schema."""
    return attempts.withMetadata("fetch_id", {"folder": folder.rstrip("/")})


def _written_attempts(spark: SparkSession, path: str, folder: str) -> DataFrame:
    attempts = spark.read.parquet(path)
    source = attempts.schema["fetch_id"].metadata.get("folder")
    if source != folder.rstrip("/"):
        raise ValueError(f"spark.dirharvest.attempts names a table made from {source}, not from {folder}")
    return attempts


@dataclass
class Harvest:
    """The input tables of one harvest."""

    responses: DataFrame
    crawl_queue: DataFrame
    crawl_runs: DataFrame
    corrections: DataFrame
    written_attempts: DataFrame | None = None
    folder: str | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Harvest":
        written = spark.conf.get("spark.dirharvest.attempts", None)
        return cls(**{name: read_table(spark, folder, name) for name in CRAWL_TABLES}, folder=folder,
                   written_attempts=_written_attempts(spark, written, folder) if written else None)

    @property
    def building_answers(self) -> DataFrame:
        """Read only by the jobs on buildings, so that the others run on a harvest without this table."""
        return read_table(self.responses.sparkSession, self.folder, "building_answers")

    @property
    def attempts(self) -> DataFrame:
        return log.attempts(self.responses) if self.written_attempts is None else self.written_attempts
