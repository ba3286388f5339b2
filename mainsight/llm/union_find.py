"""Connected components of a document graph, computed with union-find."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mainsight.llm.tasks import ship_library
from mainsight.operators.core.components import connected_components
from mainsight.session import materialize_as_table

EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `(node, component)` for every node in `edges` except each component's root, its minimum ID.

    `edges` should be materialized, with endpoint columns `one` and `other`. The edges are counted and partitioned
    evenly, regardless of node degree. Each task reduces its partition to a forest of depth one. Multiple forests are
    merged by star contraction, which also avoids collecting a whole component in one task.
    """
    ship_library(edges.sparkSession)
    edges = edges.select("one", "other")
    n_tasks = -(-edges.count() // edges_per_task)
    partitioned_edges = (
        edges.repartition(n_tasks, "one", "other") if n_tasks > 1 else edges.coalesce(1)
    )
    forests = partitioned_edges.mapInArrow(
        _build_spanning_forest, "node long, component long"
    )
    return (
        connected_components(forests, "node", "component")
        if n_tasks > 1
        else materialize_as_table(forests)
    )


def find_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node in each node's component, alternating vectorized union and path compression steps."""
    parents = np.arange(n_nodes)
    while (roots_differ := parents[src] != parents[dst]).any():
        src = parents[src[roots_differ]]
        dst = parents[dst[roots_differ]]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents


def _build_spanning_forest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.column_stack([batch["one"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints).ravel(), return_inverse=True
        )
        roots = nodes[find_roots(len(nodes), node_indices[0::2], node_indices[1::2])]
        yield pa.record_batch(
            {"node": nodes[roots != nodes], "component": roots[roots != nodes]}
        )
