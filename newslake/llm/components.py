"""Connected components of an edge table.

Each task first joins the edges that it holds into stars: every node points to the smallest node
it reaches there. As many tasks run as the edges need, so a small table is done after this step.
Otherwise alternating star contractions join what lies in different tasks. They are aggregates and
joins over the edges, so a node with a large share of all edges collapses in the map-side
aggregate, and no component is ever held by one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.session import checkpoint_root

#: Edges that one task joins; about 100 bytes of its memory each.
TASK_EDGES = 1 << 20


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of some edges, and the smallest node that it reaches over them."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    least = np.arange(len(nodes))
    while True:
        before = least.copy()
        low = np.minimum(before[x], before[y])
        for end in (x, y, before[x], before[y]):
            np.minimum.at(least, end, low)
        least = least[least]
        if np.array_equal(least, before):
            return nodes, nodes[least]


def _join_held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, waiting = [], 0
    for batch in batches:
        held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
        waiting += len(batch)
        if waiting > TASK_EDGES:
            held, waiting = [_stars(*map(np.concatenate, zip(*held, strict=True)))], 0
    if held:
        node, component = _stars(*map(np.concatenate, zip(*held, strict=True)))
        yield pa.RecordBatch.from_pydict({"a": pa.array(node, pa.int64()), "b": pa.array(component, pa.int64())})


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(edges: DataFrame, task_edges: int = TASK_EDGES) -> DataFrame:
    """``(node, component)`` for each node of ``edges(a, b)``; the component is its smallest node.

    Large star: each node sends its larger neighbours to its smallest one. Small star: each
    node sends itself and its smaller neighbours to the smallest of these. The edges end as
    one star per component. An edge from a node to itself joins nothing and is left out. An empty
    table gives an empty result. The result is checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a <> b").select("a", "b")
    before = (edges.count(), None)
    while True:
        tasks = -(-before[0] // task_edges) or 1
        stars = edges.coalesce(tasks).mapInArrow(_join_held, "a long, b long").checkpoint()
        if tasks == 1:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        near = _both_ways(stars.where("a <> b"))
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        edges = (near.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = (edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))).distinct().checkpoint())
        after = _state(edges)
        if after == before:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())).checkpoint()
        before = after
