"""Connected components of links between documents, without a task that holds a whole component."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stationlake.llm import tables


def _least_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the given links that is not the least of its component, and that least node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, other = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[one], root[other])
        lower = root.copy()
        np.minimum.at(lower, root[one], low)
        np.minimum.at(lower, root[other], low)
        while not np.array_equal(lower, lower[lower]):
            lower = lower[lower]
        if np.array_equal(lower, root):
            below = root != np.arange(len(nodes))
            return nodes[below], nodes[root[below]]
        root = lower


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the links of one task into trees of depth one: memory follows their nodes, not their number."""
    node, root = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        a, b = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        node, root = _least_reachable(np.concatenate([node, a]), np.concatenate([root, b]))
    if len(node):
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(root)], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """Least node that each node of the links reaches: node, component.

    ``links`` holds two columns of node ids; nodes that are the least of their
    component have no row.  Each task first joins its own links into trees.
    Then, in every round, the nodes below a root that has lower ones itself move
    to the least of these, and all links of a node meet in one task, which joins
    them again.  A node has at most one link from each task, a move makes no new
    links, and the join by roots can be split at any row, so no task grows with a
    component.
    """

    def written(edges: DataFrame) -> tuple[DataFrame, tuple]:
        seen = Observation()
        edges = edges.observe(seen, F.count("*").alias("links"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hash"))
        edges = tables.staged(edges, "component-links")
        return edges, (seen.get["links"], seen.get["hash"])

    edges, state = written(links.toDF("a", "b").where("a != b").mapInArrow(_trees, "a long, b long"))
    before = None
    while state != before and state[0]:
        lower = edges.toDF("b", "lower").groupBy("b").agg(F.min("lower").alias("lower")).hint("merge")
        moved = edges.join(lower, "b", "left").select("a", F.coalesce("lower", "b").alias("b"))
        before = state
        edges, state = written(moved.repartition("a").mapInArrow(_trees, "a long, b long"))
    return edges.toDF("node", "component").distinct()
