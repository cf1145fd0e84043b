"""Connected components by recursive edge contraction within partitions of bounded size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepress.llm.frames import count_blocks, materialize_with_metrics
from tidepress.operators.joins import Lookup
from tidepress.session import materialize, get_rows_per_task


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Map each `node` in the edges `(a, b)` to its `component`, identified by a member node.

    Each task contracts the edges in its partition. A node with different roots in different
    partitions connects those roots, and the smaller graph of roots is contracted recursively.
    """
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    edges, metrics = materialize_with_metrics(edges.select(*endpoints).distinct())
    num_partitions = count_blocks(
        metrics["rows"], get_rows_per_task(edges.sparkSession)
    )
    # Choose roots by a new pseudorandom priority at each level so that long chains shrink quickly.
    with_priority = edges.select(
        "a",
        "b",
        *(
            F.xxhash64(F.lit(level), endpoint).alias(f"draw_{endpoint}")
            for endpoint in "ab"
        ),
    )
    local_roots = materialize(
        with_priority.repartition(num_partitions).mapInArrow(
            _contract_edges, "node bigint, root bigint, draw bigint"
        )
    )
    if num_partitions == 1:
        return local_roots.selectExpr("node", "root AS component")

    chosen_roots = local_roots.groupBy("node").agg(
        F.min_by("root", "draw").alias("chosen")
    )
    root_edges = local_roots.join(chosen_roots, "node").filter("root != chosen")
    root_components = connected_components(
        root_edges.selectExpr("root AS a", "chosen AS b"), level + 1
    )
    joined = Lookup(
        root_components.selectExpr("node AS chosen", "component"), "chosen"
    ).join(chosen_roots)
    return materialize(
        joined.select("node", F.coalesce("component", "chosen").alias("component"))
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition, mapping each node to the connected node with lowest `draw`."""
    if not (batches := list(batches)):
        return
    a, b, priority_a, priority_b = (
        column.to_numpy() for column in pa.Table.from_batches(batches)
    )
    priorities, first_idx, inverse = np.unique(
        [priority_a, priority_b], return_index=True, return_inverse=True
    )
    nodes = np.concatenate([a, b])[first_idx]
    parent = np.arange(len(priorities))
    roots = inverse.reshape(2, -1)
    while (roots := roots[:, roots[0] != roots[1]]).size:
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots = parent[roots]
    yield pa.record_batch(
        {"node": nodes, "root": nodes[parent], "draw": priorities[parent]}
    )
