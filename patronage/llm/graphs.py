"""Connected components in two phases: locally within the task that produced the edges, then globally across tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import Batches, Columns, map_batches
from patronage.operators.components import connected_components


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node, given edges from ``src`` to ``dst``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def find_global_roots(
    local_roots: DataFrame, max_edges_per_task: int = 500_000
) -> DataFrame:
    """Merge materialized per-task ``node``, ``root`` pairs into global components. Each component's smallest node is omitted.

    If there are no more edges than one task would contract in an iteration of ``connected_components`` anyway, they are
    resolved in a single task with no further iterations.
    """
    edges = local_roots.select("node", "root").filter(F.col("node") != F.col("root"))
    if edges.count() <= max_edges_per_task:
        return map_batches(edges.repartition(1), _contract_edges, edges.schema)
    return connected_components(
        edges.withColumn("graph", F.lit(0)), "graph", "node", "root"
    ).drop("graph")


def _contract_edges(batches: Batches) -> Iterator[Columns]:
    if edge_batches := list(batches):
        endpoints = [
            column.to_numpy(zero_copy_only=False)
            for column in pa.concat_batches(edge_batches).columns
        ]
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        roots = find_local_roots(len(nodes), *node_indices.reshape(2, -1))
        is_non_root = roots != np.arange(len(nodes))
        yield nodes[is_non_root], nodes[roots[is_non_root]]
