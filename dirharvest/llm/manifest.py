"""Merkle manifest of a dataset: one digest for all rows, and for every row a proof that it belongs to it.

Rows are leaves. Each group of rows (say, one data source) has its own tree, whose root is a leaf of the tree over all
groups. Up to ``ARITY`` neighbouring nodes form a run, and the digest of a run is their parent.

Proofs come from pointer jumping. Every node above the leaves points to its parent and holds the siblings that stand
between them. Joining that table with itself doubles the distance of all pointers and appends the siblings on the
way, so a tree of d levels takes about log2(d) joins, whatever its size. Leaves stay in their runs meanwhile, where their
own siblings are, and take the finished path of their parent at the end.

Everything is made of built-in functions. Rows are numbered by range partitions, so a group with most of the rows is
spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dirharvest.llm.staging import staged

ARITY = 16
ALL_GROUPS = "*"
PATH_TYPE = "array<struct<before:string,after:string>>"


def leaf_digest(*columns) -> Column:
    """SHA-256 (lowercase hex) of a row's columns: each ``-`` if null, else its length in bytes, ``:`` and its text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def path_digest(path: str) -> Column:
    """SHA-256 of a proof: all siblings of its path, from the leaf up, each level from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def fold(leaf: str, path: str) -> Column:
    """The root that a leaf's digest leads to along a path. It equals the manifest's root only for an unchanged row."""
    return F.aggregate(path, F.col(leaf), lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def prove(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` (root of the row's group), ``root`` and ``path``, the row's proof.

    Leaves ascend by ``order`` in their group, and groups by their text, both with nulls first; rows with an equal ``order``
    ascend by digest, so the result doesn't depend on how the table is stored. While a tree has several nodes, each run
    of ``ARITY`` (the last one may be shorter) becomes the digest of its nodes, joined. Repeated rows are leaves of their
    own, with equal digests. An empty table gives an empty result. Columns of ``rows`` named like the three new ones are
    replaced; all others stay.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = _numbered(staged(rows.select(tree.alias("tree"), F.col(order).alias("place"), F.col(leaf).alias("digest"),
                                          F.struct("*").alias("row")), "leaves"))
    runs = staged(_runs(leaves, "row"), "leaf-runs")

    nodes = runs.select("node", "tree", F.col("run").alias("position"), "digest", "size")
    links, subroots, levels = _raise(nodes, level=2)
    tops = _numbered(subroots.select(F.lit(ALL_GROUPS).alias("tree"), F.col("tree").alias("place"), "digest", "node"))
    upper_links, roots, upper_levels = _raise(tops.select("node", "tree", "position", "digest", "size"), level=1)
    found = roots.select("digest").first()

    # a group's root starts its path in the upper tree, if there is one, and tells the nodes below it their subroot
    starts = subroots.select("node", F.col("digest").alias("subroot")).join(upper_links.drop("subroot"), "node", "left")
    starts = starts.select("node", "up", F.coalesce("path", F.array().cast(PATH_TYPE)).alias("path"), "subroot")
    inner = upper_links.join(subroots.select("node"), "node", "left_anti")
    paths = _jump(links.unionByName(starts).unionByName(inner), levels + upper_levels)

    own = F.when(F.col("of") > 1, F.array(_siblings())).otherwise(F.array().cast(PATH_TYPE))
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    placed = runs.select("node", "of", "members").join(paths, "node").select(
        "subroot", "path", "members", "of", F.posexplode("members").alias("at", "member"))
    return placed.select(*[F.col("member.item")[c].alias(c) for c in kept], "subroot",
                         F.lit(found["digest"] if found else None).cast("string").alias("root"),
                         F.concat(own, "path").alias("path"))


def _joined(members: Column) -> Column:
    return F.array_join(F.transform(members, lambda m: m["digest"]), "")


def _siblings() -> Column:
    """The digests before and after the member ``at`` of a run's ``members``."""
    return F.struct(_joined(F.slice("members", F.lit(1), F.col("at"))).alias("before"),
                    _joined(F.slice("members", F.col("at") + 2, F.lit(ARITY))).alias("after"))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``position`` (from 0) in their ``tree`` by ``place`` and digest, and the tree's ``size``.

    Range partitions split a large tree into slices. Rows are numbered inside them; the rows of earlier slices are added.
    """
    order = (F.col("place").asc_nulls_first(), F.col("digest"))
    sliced = staged(rows.repartitionByRange("tree", *order).withColumn("slice", F.spark_partition_id()), "slices")
    counts = sliced.groupBy("tree", "slice").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("tree").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("tree", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                           F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    inside = F.row_number().over(Window.partitionBy("tree", "slice").orderBy(*order))
    return (sliced.withColumn("inside", inside).join(counts, ["tree", "slice"])
            .withColumn("position", F.col("before") + F.col("inside") - 1).drop("slice", "inside", "before"))


def _runs(nodes: DataFrame, item: str, level: int = 1) -> DataFrame:
    """Runs of neighbouring nodes: their ``members`` (with the column ``item`` of each), how many nodes the tree has now
    (``of``) and above (``size``), and the parent, its ``node`` id and ``digest``. A lone node is its own parent."""
    run = nodes.groupBy("tree", F.floor(F.col("position") / ARITY).alias("run")).agg(
        F.collect_list(F.struct("position", "digest", F.col(item).alias("item"))).alias("members"), F.max("size").alias("of"))
    # only positions are compared, so the rows may hold columns of any type
    runs = run.withColumn("members", F.array_sort("members", lambda a, b: (a["position"] - b["position"]).cast("int")))
    digest = F.when(F.col("of") > 1, F.sha2(_joined(F.col("members")), 256)).otherwise(F.col("members")[0]["digest"])
    return runs.select("tree", "run", "members", "of", F.ceil(F.col("of") / ARITY).alias("size"), digest.alias("digest"),
                       F.concat_ws("/", F.lit(level), "run", "tree").alias("node"))


def _raise(nodes: DataFrame, level: int) -> tuple[DataFrame, DataFrame, int]:
    """Builds trees up to their roots: the links of all nodes to their parents, the roots and the number of levels."""
    session = nodes.sparkSession
    links = [session.createDataFrame([], f"node string, up string, path {PATH_TYPE}, subroot string")]
    roots, levels = [nodes.where("size = 1").select("node", "tree", "digest")], 0
    while not (nodes := nodes.where("size > 1")).isEmpty():
        runs = staged(_runs(nodes, "node", level + levels), "node-runs")
        steps = runs.select(F.col("node").alias("up"), "members", F.posexplode("members").alias("at", "member"))
        links.append(steps.select(F.col("member.item").alias("node"), "up", F.array(_siblings()).alias("path"),
                                  F.lit(None).cast("string").alias("subroot")))
        nodes = runs.select("node", "tree", F.col("run").alias("position"), "digest", "size")
        roots.append(nodes.where("size = 1").select("node", "tree", "digest"))
        levels += 1
    return reduce(DataFrame.unionByName, links), reduce(DataFrame.unionByName, roots), levels


def _jump(links: DataFrame, levels: int) -> DataFrame:
    """The ``path`` of every node to the root, and the ``subroot`` on it. Each join doubles the distance covered."""
    for _ in range(max(levels - 1, 0).bit_length()):
        links = staged(links, "pointers")
        above = links.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("rest"),
                             F.col("subroot").alias("found"))
        links = links.join(above, "up", "left").select(
            "node", F.col("next").alias("up"), F.concat("path", F.coalesce("rest", F.array().cast(PATH_TYPE))).alias("path"),
            F.coalesce("subroot", "found").alias("subroot"))
    return staged(links, "paths")
