"""Connected components for graphs of any diameter and component size.

The large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014), reduce every component to a star around its smallest node in a logarithmic number of iterations
without increasing the edge count. Each step is an aggregation and a join, so the neighbors of a high-degree
node are never collected in one task. Between iterations, each partition's edges are also contracted locally.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import skew_join
from patronage.workspace import StagingArea

# 500,000 edges at the default Arrow batch size.
BATCHES_IN_MEMORY = 50


def connected_components(
    df: DataFrame, graph_col: str, src_col: str, dst_col: str
) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    Components are computed independently for each value of ``graph_col``.
    """
    edges = df.where(F.col(src_col) != F.col(dst_col)).select(
        F.col(graph_col).alias("graph"),
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    with StagingArea(df.sparkSession) as stage:
        edges = stage(_contract_within_partitions(edges))
        while not _is_star_forest(edges):
            previous, edges = edges, stage(
                _contract_within_partitions(_small_star(_large_star(edges)))
            )
            stage.release(previous)
        return stage.keep(edges).withColumnRenamed("graph", graph_col)


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbor of its smaller endpoint."""
    min_neighbors = edges.groupBy("graph", F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined = skew_join(edges, min_neighbors, ["graph", "root"], "left")
    return joined.select("graph", "node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("graph", "node").agg(F.min("root").alias("smallest"))
    new_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = skew_join(edges, min_neighbors, ["graph", "node"])
    return joined.select(
        "graph", new_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.select(
        "graph", F.posexplode(F.array("node", "root")).alias("side", "end")
    )
    degrees = endpoints.groupBy("graph", "end").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees.where((F.col("side") == 0) & (F.col("edges") > 1)).isEmpty()


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Rebalance the edges, then replace those in each partition with stars that preserve connectivity.

    The helpers are nested so that they are pickled by value and executors do not need this package installed.
    """

    def build_stars(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        endpoints = edges_pdf.melt(
            id_vars="graph", value_vars=["node", "root"], value_name="name"
        )
        by_node = endpoints.groupby(["graph", "name"], sort=True)
        nodes = by_node.size().index.to_frame(index=False)
        src, dst = by_node.ngroup().to_numpy().reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        stars = pd.DataFrame(
            {
                "graph": nodes["graph"],
                "node": nodes["name"],
                "root": nodes["name"].to_numpy()[root],
            }
        )
        return stars[root != np.arange(len(nodes))]

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while buffered := list(islice(batches, BATCHES_IN_MEMORY)):
            yield build_stars(pd.concat(buffered))

    return edges.hint("rebalance", "graph", "root").mapInPandas(
        contract_partition, edges.schema
    )
