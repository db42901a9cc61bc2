"""Orderings: id sorts with NULLs last, code-point sort of the NFKD form, positions and head/tail slices.

``with_position`` numbers rows in a global order without a single-partition window: the data is range
partitioned, sorted and checkpointed, each partition is numbered locally, and a per-partition offset (one
row per partition, so bounded by the partition count) is added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dirharvest.functions.unicode import nfkd


def sort_by_id(df: DataFrame, id_column: str, *ties: str) -> DataFrame:
    """Ascending ``id_column`` with NULLs last, then ``ties`` ascending."""
    return df.orderBy(F.col(id_column).asc_nulls_last(), *[F.col(t).asc_nulls_last() for t in ties])


def with_position(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Adds ``name``: the 1-based position of each row in ``order`` (ties must be broken by ``order``)."""
    # written once to the checkpoint folder: both passes below read the same sorted partitions, and
    # the input plan (with any UDF in it) runs once
    ranged = df.orderBy(*order).checkpoint(eager=True)
    local = ranged.select("*", F.spark_partition_id().alias("_part"),
                          F.monotonically_increasing_id().alias("_mono"))
    # monotonically_increasing_id is (partition << 33) + row number inside the partition
    local = local.withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    sizes = local.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_offset") + F.col("_local") + 1).drop("_part", "_mono", "_local", "_offset")


def sort_by_nfkd(df: DataFrame, column: str) -> DataFrame:
    """Rows ordered by the code points of the NFKD form of ``column``, ties by the original's code points,
    with their 1-based ``rank``."""
    keyed = df.withColumn("_nfkd", nfkd(column))
    ranked = with_position(keyed, [F.col("_nfkd").asc_nulls_last(), F.col(column).asc_nulls_last()])
    return ranked.orderBy("rank").drop("_nfkd")


def head_tail(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """First and last ``n`` rows of ``df`` in ``order`` (ascending, NULLs last), tagged 'head' / 'tail'.

    Each slice is a distributed top-n (TakeOrderedAndProject); a row can be in both."""
    asc = [F.col(c).asc_nulls_last() for c in order]
    desc = [F.col(c).desc_nulls_first() for c in order]
    head = df.orderBy(*asc).limit(n).select(F.lit("head").alias("end"), "*")
    tail = df.orderBy(*desc).limit(n).select(F.lit("tail").alias("end"), "*")
    return head.unionByName(tail)


def with_running_total(df: DataFrame, group: str, order: str, value: str, name: str = "total") -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows of the same ``group`` up to each row by ``order``, which must be unique
    in its group. A group with most of the rows is spread over many range partitions, like the rows of ``with_position``."""
    ranged = df.repartitionByRange(group, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    parts = ranged.groupBy(group, "_part").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = F.sum(value).over(Window.partitionBy("_part", group).orderBy(order))
    return ranged.withColumn("_inside", inside).join(parts, [group, "_part"]).withColumn(
        name, F.col("_before") + F.col("_inside")).drop("_part", "_before", "_inside")
