"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEW_LINKS = 1 << 20


def spanning_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of links a - b, and the smallest node that each one reaches."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            break
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one task, told with one link per node: to the smallest node reached, which links to itself.

    Memory stays at a million links.
    """
    a = b = np.zeros(0, np.int64)
    for batch in batches:
        a, b = np.append(a, batch.column(0).to_numpy()), np.append(b, batch.column(1).to_numpy())
        if len(a) > FEW_LINKS:
            a, b = spanning_roots(a, b)
            if len(a) >= FEW_LINKS // 2:
                yield pa.RecordBatch.from_arrays([a, b], ["a", "b"])
                a = b = np.zeros(0, np.int64)
    a, b = spanning_roots(a, b)
    yield pa.RecordBatch.from_arrays([a, b], ["a", "b"])


def _star(links: DataFrame, upward: bool) -> DataFrame:
    """Hang the larger (`upward`) or the smaller neighbours of each node below its smallest neighbour, itself included."""
    seen = links.union(links.select("b", "a")) if upward else links
    least = seen.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = seen.join(least, "a")
    if upward:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least).where("a <> b").distinct()


def components(links: DataFrame, few: int = FEW_LINKS) -> DataFrame:
    """Smallest node reachable from each node: columns node, root, for every node of `links` (columns a, b, as long).

    Every task first joins the links that it holds. While over `few` links are left, each round hangs the neighbours of
    every node below the smallest of them, first the larger ones and then the smaller ones, so that paths halve. The few
    links then left, or links that already form stars, are finished at once. Each round is checkpointed. A link from a
    node to itself is a node on its own; null ends aren't allowed.
    """
    columns = F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b")
    edges = links.select(*columns).mapInArrow(_contract, "a long, b long").checkpoint()
    if edges.count() <= few:
        return edges.coalesce(1).mapInArrow(_contract, "a long, b long").withColumnsRenamed({"a": "node", "b": "root"})
    alone, edges = edges.where("a = b"), edges.where("a <> b")
    while edges.count() > few:
        edges = _star(_star(edges, upward=True), upward=False).checkpoint()
        inner = edges.select("a").intersect(edges.select("b"))
        if inner.isEmpty() and edges.groupBy("a").count().where("count > 1").isEmpty():
            break
    else:
        edges = edges.coalesce(1).mapInArrow(_contract, "a long, b long")
    every = edges.union(edges.select("b", "b")).union(alone)
    return every.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
