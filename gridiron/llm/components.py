"""Connected components of a graph of links, by union-find in rounds."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.frames import stored


def forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over a task's links: each node with the smallest it is linked to there."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        above = parent.setdefault(node, node)
        while above != parent[above]:
            parent[above] = parent[parent[above]]
            above = parent[above]
        parent[node] = above
        return above

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = [node for node in parent if root(node) != node]
    for at in range(0, len(nodes), 10_000):
        part = nodes[at:at + 10_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int64()), pa.array([parent[node] for node in part], pa.int64())], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    ``links`` has integer columns a and b. Each round turns every task's links into a
    forest and points each node and its roots to the smallest of these; it ends when every
    node has one root and no root has another. Nodes without links aren't listed.
    """
    links = stored(links.select("a", "b").mapInArrow(forests, "a long, b long"), "links")
    while True:
        # a > b in every link: point all of a node's smaller neighbours to the smallest.
        lowest = links.groupBy("a").agg(F.min("b").alias("lowest"), F.max("b").alias("highest"))
        joined = links.join(lowest, "a")
        moved = joined.where("b > lowest").select(F.col("b").alias("a"), F.col("lowest").alias("b"))
        # A node that is a root to some and has a root itself passes that one on.
        stars = stored(lowest.select("a", F.col("lowest").alias("b")).unionAll(moved).distinct(), "links")
        above = stars.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("above"))
        raised = stored(stars.join(above, "b", "left").select(
            "a", F.coalesce("above", "b").alias("b"), F.col("above").isNotNull().alias("moved")), "links")
        several = raised.groupBy("a").agg(F.count_distinct("b").alias("n"), F.max("moved").alias("moved"))
        if not several.where("n > 1 or moved").limit(1).count():
            return raised.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                raised.select("b", "b")).distinct()
        links = raised.select("a", "b")
