"""Data-quality checks: failed fetches, row-count check and join misses, reported as tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirharvest.operators.responses import is_success


def fetch_failures(responses: DataFrame) -> DataFrame:
    """(endpoint, key) pairs without any successful attempt, stage 'fetch'; the reason is the error of
    the newest attempt (greatest fetched_at, then fetch_id), or 'HTTP <status>' when it has none.

    One grouped aggregate with partial aggregation: a hot key sends one partial row per map task.
    """
    reason = F.coalesce(F.col("error"), F.concat(F.lit("HTTP "), F.col("status").cast("string")))
    per_key = (responses.select("endpoint", "key", "fetched_at", "fetch_id", is_success().alias("_ok"),
                                reason.alias("_reason"))
               .groupBy("endpoint", "key")
               .agg(F.max(F.col("_ok").cast("int")).alias("_any_ok"),
                    F.max_by("_reason", F.struct("fetched_at", "fetch_id")).alias("reason")))
    return per_key.where(F.col("_any_ok") == 0).select("endpoint", "key", F.lit("fetch").alias("stage"), "reason")


def rejected_records(parts: list[DataFrame]) -> DataFrame:
    """Union of reject tables, one row per distinct (endpoint, key, stage, reason)."""
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()


def check_row_count(table: DataFrame, table_name: str, expected) -> DataFrame:
    """One report row: table_name, expected, actual row count, ok. ``expected`` is an int or a Column
    (e.g. a scalar subquery). A global aggregate always yields one row, also for an empty table."""
    exp = expected if not isinstance(expected, int) else F.lit(expected)
    return table.agg(F.count("*").alias("actual")).select(
        F.lit(table_name).alias("table_name"), exp.cast("long").alias("expected"), "actual",
        (F.col("actual") == exp.cast("long")).alias("ok"))


def enforce_row_count(report: DataFrame) -> None:
    """Strict mode: fail when the report row says the count differs."""
    row = report.first()
    if row is None or not row["ok"]:
        raise RuntimeError(f"row count check failed: {row.asDict() if row else 'no report row'}")


def unmatched_keys(registry_misses: DataFrame, scraped_misses: DataFrame, building_misses: DataFrame,
                   seat_misses: DataFrame) -> DataFrame:
    """Rows that found no join partner, one per distinct (check, id, value)."""
    parts = [
        registry_misses.select(F.lit("registry").alias("check"), F.col("id_municipio_ibge").alias("id"),
                               F.col("municipio_tjsp_corrigido").alias("value")),
        scraped_misses.select(F.lit("scraped").alias("check"), F.col("id_municipio_tjsp").alias("id"),
                              F.col("municipio_tjsp_corrigido").alias("value")),
        building_misses.select(F.lit("building_town").alias("check"), F.col("id_imovel").alias("id"),
                               F.col("endereco_municipio").alias("value")),
        seat_misses.select(F.lit("district_seat").alias("check"), F.col("id_municipio_tjsp").alias("id"),
                           F.col("comarca_tjsp").alias("value")),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()


def fail_on_rows(df: DataFrame, what: str) -> None:
    """Job option: fail when ``df`` has any row."""
    if not df.isEmpty():
        raise RuntimeError(f"{what}: found rows without a join partner")
