"""Connected components of a link table, by alternating star contraction.

Every round rewires each node's links to the smallest node it can see, first towards larger neighbours and
then towards smaller ones. Both steps are a partial minimum per node and an equi-join, so a hub node never
meets in one task, and neither links nor components pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirharvest.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``links`` (two columns of one orderable type).

    ``root`` is the smallest node reachable. Links with a null end, links of a node to itself and repeated
    links change nothing; a node without a link to another node is not returned.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    pairs = staged(pairs.where("node > root").distinct(), "links")
    before = None
    while True:
        pairs = staged(_to_smallest(_to_smallest(pairs, larger=True), larger=False), "links")
        # a star forest is a fixed point of both steps
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs
        before = now


def _to_smallest(pairs: DataFrame, larger: bool) -> DataFrame:
    """Links each node's larger (or smaller) neighbours to the smallest node in its neighbourhood."""
    both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
    near = both if larger else pairs
    smallest = near.groupBy("node").agg(F.min("root").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    moved = near.where("root > node") if larger else near
    moved = moved.join(smallest, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    if not larger:
        moved = moved.unionByName(smallest.select("node", F.col("least").alias("root")))
    return moved.where("node > root").distinct()
