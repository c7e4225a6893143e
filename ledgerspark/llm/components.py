"""Connected components of a graph of document ids, by alternating star joins.

First each task joins what its own links connect, a bounded number of links at a time. Links that
fit into one such part are done with that. Otherwise each further step hangs the neighbours of a node on the smallest id that the node knows, until every
component is a star around its smallest id. Steps are aggregates and joins over the links, so a
node with a third of all links is spread over tasks like any skewed join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import staged


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang larger neighbours (`large`), or else smaller ones and the node itself, on the smallest."""
    down = links.select("a", "b")
    around = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else down
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    hung = around.join(least, "a")
    if large:
        moved = hung.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return moved.filter("a > b").distinct()


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of some links, and the smallest node that it reaches through them."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return nodes, nodes[root]
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root = root[root]


def _joined(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """node, component within each run of about `most` links."""
    held, n = [], 0

    def joined() -> pa.RecordBatch:
        found = _roots(*(np.concatenate([batch.column(i).to_numpy() for batch in held]) for i in range(2)))
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["node", "component"])

    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= most:
            yield joined()
            held, n = [], 0
    if held:
        yield joined()


def connected_components(links: DataFrame, most: int = 1 << 20) -> DataFrame:
    """node, component (smallest id reachable) of every node with a link to another. `links`: a, b.

    A task joins about `most` links at a time.
    """
    links = staged(links.select("a", "b").filter("a != b"), "links")
    parts = -(-links.count() // most)
    joined = links.coalesce(max(1, parts)).mapInArrow(lambda batches: _joined(batches, most), "node long, component long")
    if parts <= 1:
        return joined
    links, mark = staged(joined.filter("node > component").toDF("a", "b").distinct(), "links"), None
    while True:
        links = staged(_star(_star(links, True), False), "links")
        seen = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
