"""Near-duplicate embeddings, found with one small-world graph per shard.

Equal vectors are one class and enter a graph once. Every shard is searched for every vector: a task gets one shard's
graph and another shard's vectors. The beam widens until, for a sample of the vectors, it finds the nearest neighbours that a
comparison with the whole shard finds. Vectors whose results all lie above the threshold, as in a dense cluster, may have
more links than the beam holds, so they are compared with the whole shard. Links are verified in double
precision and counted block by block; what leaves the task is a count per vector and a spanning forest, not the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirharvest.llm.components import connected_components
from dirharvest.llm.hnsw import DEGREE, Graph
from dirharvest.llm.staging import staged

FIRST_BEAM = 32
WIDEST_BEAM = 256
AUDITED = 128
AUDITED_NEIGHBOURS = 1
QUERIES_AT_ONCE = 4096
COMPARED_AT_ONCE = 1 << 22
# Enough for several tasks to share the work on a small table; more would only add searches.
LEAST_SHARDS = 4
# float32 similarities this far below the threshold are still verified
ROUNDING = 1e-5
FOUND = pa.schema([("vec", pa.int64()), ("n", pa.int64()), ("root", pa.int64())])


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _graph_rows(shard: pa.Table) -> pa.Table:
    """The shard's vectors in the graph's order, each with its links on every level it belongs to."""
    vectors = shard["vector"].combine_chunks()
    order = np.random.default_rng(0).permutation(np.argsort(shard["vec"].to_numpy()))
    graph = Graph.build(_unit(_matrix(vectors, len(vectors[0]))[order]).astype(np.float32))
    links = [np.concatenate([level[node] for level, size in zip(graph.links, graph.sizes) if node < size])
             for node in range(len(order))]
    return pa.table({"shard": shard["shard"], "vec": shard["vec"].take(order), "node": np.arange(len(order)),
                     "vector": vectors.take(pa.array(order)), "copies": shard["copies"].take(order),
                     "links": pa.array(links, pa.list_(pa.int32()))})


def _read_graph(rows: pa.Table, vectors: np.ndarray) -> Graph:
    links = rows["links"].combine_chunks()
    starts, flat = links.offsets.to_numpy(), links.flatten().to_numpy()
    levels = np.diff(starts) // DEGREE
    sizes = [int((levels > level).sum()) for level in range(levels.max())]
    found = [flat[starts[:size, None] - starts[0] + level * DEGREE + np.arange(DEGREE)] for level, size in enumerate(sizes)]
    return Graph(vectors.astype(np.float32), sizes, found)


def audited_beam(graph: Graph, queries: np.ndarray, own: np.ndarray, recall: float) -> int:
    """The beam that finds the share ``recall`` of the nearest neighbours of sampled queries, each query counting alike.

    ``own`` is the node of each query itself, or -1: finding it proves nothing. More than ``WIDEST_BEAM`` means that no beam will do.
    """
    sample = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))
    most = min(AUDITED_NEIGHBOURS, len(graph.vectors) - 1)
    if most < 1:
        return FIRST_BEAM
    similar = queries[sample] @ graph.vectors.T
    similar[own[sample] >= 0, own[sample][own[sample] >= 0]] = -2
    least = np.partition(similar, -most, axis=1)[:, -most] - ROUNDING
    beam = FIRST_BEAM
    while beam <= WIDEST_BEAM:
        nodes, near = graph.search(queries[sample], min(beam, len(graph.vectors)))
        found = ((near >= least[:, None]) & (nodes != own[sample][:, None])).sum(axis=1)
        if np.minimum(found / most, 1).mean() >= recall:
            break
        beam *= 2
    return beam


def similar_pairs(graph: Graph, queries: np.ndarray, own: np.ndarray, least: float,
                  recall: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of pairs with a similarity of ``least`` or more: queries, nodes and similarities. Each pair comes once."""
    size, beam = len(graph.vectors), audited_beam(graph, queries, own, recall)
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        waiting = np.arange(at, min(at + QUERIES_AT_ONCE, len(queries)))
        if beam <= min(WIDEST_BEAM, size):
            nodes, similar = graph.search(queries[waiting], beam)
            full = similar[:, -1] >= least
            row, place = np.nonzero((similar >= least) & ~full[:, None])
            yield waiting[row], nodes[row, place], similar[row, place]
            waiting = waiting[full]
        step = max(1, COMPARED_AT_ONCE // size)
        for some in (waiting[i:i + step] for i in range(0, len(waiting), step)):
            similar = queries[some] @ graph.vectors.T
            row, node = np.nonzero(similar >= least)
            yield some[row], node, similar[row, node]


def joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The forest ``root``, in which each number has the smallest one linked to it, with links from ``a`` to ``b`` added."""
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
    return root


def near_duplicates(rows: DataFrame, least: float = 0.9, recall: float = 0.9, shard_rows: int = 250_000,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each vector's number of links and group: id, ``n_links``, ``component_id``, ``kept``.

    Vectors are linked when their cosine is ``least`` or more. ``component_id`` is the smallest id reachable, and
    ``kept`` marks the vector that has it. Vectors that are null, empty or zero, or hold a null or non-finite component,
    link with nothing, as do vectors of different lengths with each other. Repeated rows are vectors like any other. A row
    with a null id links with nothing. Other columns are ignored.

    Different vectors under one id count as one: each shows the links of all of them.

    A shard holds at most about ``shard_rows`` vectors, which bounds a task's memory, and there are at least ``LEAST_SHARDS``.
    """
    vector = F.col("vector")
    valid = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf)) & F.exists(vector, lambda x: x != 0)
    given = rows.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    given = staged(given.withColumn("valid", F.coalesce(valid & F.col("id").isNotNull(), F.lit(False))), "vectors")
    classes = given.where("valid").groupBy("vector").agg(F.min("id").alias("vec"), F.count("*").alias("copies"))
    classes = staged(classes, "vector-classes")
    # vectors of one length share shards
    sizes = {r["width"]: r["count"] for r in classes.groupBy(F.size("vector").alias("width")).count().collect()}
    shards = {width: max(LEAST_SHARDS, math.ceil(count / shard_rows)) for width, count in sizes.items()}
    count = F.lit(1)
    for width, n in shards.items():
        count = F.when(F.size("vector") == width, n).otherwise(count)
    sharded = classes.withColumn("shard", F.struct(F.size("vector").alias("width"), F.pmod(F.xxhash64("vec"), count).cast("int").alias("number")))
    sharded = sharded.withColumn("shard", F.concat_ws("/", "shard.width", "shard.number"))
    schema = "shard string, vec long, node long, vector array<double>, copies long, links array<int>"
    graphs = staged(sharded.groupBy("shard").applyInArrow(_graph_rows, schema), "vector-graphs")
    width, others = F.split("shard", "/")[0], F.sequence(F.lit(0), count - 1)
    every = F.explode(F.transform(others, lambda n: F.concat_ws("/", width, n)))

    def link(graph_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        if not graph_rows.num_rows or not query_rows.num_rows:
            return FOUND.empty_table()
        graph_rows = graph_rows.sort_by("node")
        length = len(graph_rows["vector"][0])
        nodes, queries = (_unit(_matrix(t["vector"].combine_chunks(), length)) for t in (graph_rows, query_rows))
        ids, node_ids, copies = query_rows["vec"].to_numpy(), graph_rows["vec"].to_numpy(), graph_rows["copies"].to_numpy()
        every_id, number = np.unique(np.concatenate([ids, node_ids]), return_inverse=True)
        node_of = np.full(len(every_id), -1)
        node_of[number[len(ids):]] = np.arange(len(node_ids))
        own, links, root = node_of[number[:len(ids)]], np.zeros(len(ids)), np.arange(len(every_id))
        for query, node, similar in similar_pairs(_read_graph(graph_rows, nodes), queries.astype(np.float32), own, least - ROUNDING, recall):
            sure = own[query] != node
            close = np.flatnonzero(sure & (similar < least + ROUNDING))
            for some in (close[i:i + 65536] for i in range(0, len(close), 65536)):
                sure[some] = np.einsum("ij,ij->i", queries[query[some]], nodes[node[some]]) >= least
            query, node = query[sure], node[sure]
            links += np.bincount(query, copies[node], len(ids))
            root = joined(root, number[query], number[len(ids) + node])
        links = links.astype(np.int64)
        linked = np.flatnonzero(root != np.arange(len(root)))
        counted = np.flatnonzero(links)
        return pa.table([np.concatenate([ids[counted], every_id[linked]]),
                         np.concatenate([links[counted], np.zeros(len(linked), np.int64)]),
                         np.concatenate([ids[counted], every_id[root[linked]]])], schema=FOUND)

    left = graphs.select("shard", "vec", "node", "vector", "copies", "links", every.alias("other"))
    right = graphs.select("vec", "vector", F.col("shard").alias("other"), every.alias("shard"))
    found = staged(left.groupBy("shard", "other").cogroup(right.groupBy("shard", "other")).applyInArrow(
        link, "vec long, n long, root long"), "vector-links")
    counts = found.groupBy("vec").agg(F.sum("n").alias("n"))
    roots = connected_components(found.select("vec", "root")).withColumnRenamed("node", "vec")
    named = classes.join(counts, "vec", "left").join(roots, "vec", "left").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "vec").alias("component_id"))
    linked = given.where("valid").join(named, "vector").select("id", "n_links", "component_id")
    alone = given.where("NOT valid").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(id_column), "n_links", "component_id",
                                            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
