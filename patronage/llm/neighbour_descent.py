"""Near-duplicate detection for embeddings using NN-descent (Dong, Charikar and Li, 2011).

Each distinct vector is a node with a list of its nearest neighbours found so far. Each pass runs a *local join*: it
groups nodes by join key, compares the nodes within each group and merges the results into the neighbour lists.
There are two kinds of join key:

* A sample of each node's neighbours, which brings neighbours of neighbours together. All nodes sample in the
  same pseudo-random order, so nodes with similar lists get the same keys.
* The leaves of new random projection trees, which initialize the graph and bridge disconnected components.

A list that contains only links (neighbours at or above the threshold) doubles in capacity, so links are never evicted.
A group too large for one task is split into blocks, which are compared pairwise. Passes repeat until almost no new
links are found and an audit against brute-force search meets the target recall.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    mix64,
    segment_sum,
    to_list_array,
)
from patronage.llm.batches import (
    DEFAULT_SLICE_SIZE,
    Batches,
    Columns,
    with_arrow_columns,
    map_batches,
    map_groups,
    slice_batches,
    find_run_offsets,
)
from patronage.llm.graphs import find_global_roots, find_local_roots
from patronage.llm.vectors import cosines, is_valid_vector, to_matrix, rescale_rows
from patronage.operators.joins import skew_join
from patronage.workspace import StagingArea, materialize

_NEIGHBOUR_LIST_SCHEMA = (
    "node long, neighbours array<long>, cosines array<double>, weights array<long>"
)
_GRAPH_SCHEMA = f"{_NEIGHBOUR_LIST_SCHEMA}, links int, linked_vectors long"
_NODES_PER_AUDIT_STEP = 2048


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings. Two vectors are linked if their cosine similarity is at least ``threshold``.

    Neighbour lists have an initial capacity of ``neighbours``. In each pass, a node is joined on ``sampled`` of its
    neighbours and on one leaf (about ``leaf_rows`` nodes) from each of ``trees`` trees. A task compares two blocks of
    ``block_rows`` rows. The search converges when audited recall reaches ``recall`` for both sparsely and densely
    linked nodes, and at most a fraction ``1 - recall`` of the linked nodes gained a link in the last pass. Otherwise
    it stops with a warning after ``max_passes``.

    The audit samples ``probes`` nodes at a time until ``linked_probes`` of them have at least one but fewer than
    ``neighbours`` links, or no nodes remain. The rarer such nodes are, the closer it gets to an all-pairs comparison.
    """

    threshold: float = 0.98
    neighbours: int = 8
    sampled: int = 3
    trees: int = 3
    leaf_rows: int = 512
    block_rows: int = 1024
    recall: float = 0.995
    probes: int = 2048
    max_passes: int = 30
    seed: int = 0
    linked_probes: int = 200


@dataclass
class _Stratum:
    """One stratum of the audit sample: exact link counts by node (``links``) and the total sample size (``drawn``)."""

    links: dict[int, int] = field(default_factory=dict)
    drawn: int = 0

    def recall(self, found_counts: dict[int, int]) -> float:
        return float(
            np.mean(
                [
                    min(found_counts.get(node, 0) / exact_count, 1)
                    for node, exact_count in self.links.items()
                ]
            )
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame, descent: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Find near-duplicate ``embeddings`` (vec_id, embedding, label) within each label by cosine similarity.

    Returns one row per vec_id with n_links (the number of other directly linked vectors), component_id (the smallest
    id in its connected component), kept (whether that id is its own) and audited_recall (the same in all rows, and
    null if there are no links between distinct vectors to measure). Similarities are computed in double precision,
    and pairs below the threshold are never linked.

    Rows with a null id or label are never linked, nor are vectors that are null, zero or have null or non-finite
    components. Vectors of different dimensions are not compared. For duplicate ids, the greatest valid row is used.
    """
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_valid_vector("embedding")
    )
    point = F.max(F.when(is_valid, F.struct("label", "embedding"))).alias("point")
    with StagingArea(embeddings.sparkSession) as stage:
        vectors = stage(
            embeddings.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(point)
        )
        grouped_by_point = vectors.filter(F.col("point").isNotNull()).groupBy("point")
        points = stage(
            grouped_by_point.agg(
                F.min("vec_id").alias("node"), F.count("*").alias("copies")
            )
        )
        graph, recall = _run_nn_descent(
            stage(_build_nodes(points, descent)), descent, stage
        )

        linked_nodes = graph.filter(F.col("links") > 0)
        edges = linked_nodes.select(
            "node", F.slice("neighbours", 1, F.col("links")).alias("neighbours")
        )
        roots = find_global_roots(
            stage(map_batches(edges, _to_star_edges, "node long, root long"))
        )
        point_links = points.join(
            linked_nodes.select("node", "linked_vectors"), "node", "left"
        ).join(roots, "node", "left")
        n_links = F.zeroifnull("linked_vectors") + F.coalesce("copies", F.lit(1)) - 1
        component_id = F.coalesce("root", "node", "vec_id")
        return materialize(
            skew_join(
                vectors, point_links.filter(n_links > 0), ["point"], "left"
            ).select(
                "vec_id",
                n_links.alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
                F.lit(recall).cast("double").alias("audited_recall"),
            )
        )


def _build_nodes(points: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Return node, copies, vector, ``space`` (one id per label and dimension) and the tree ``depth`` for that space."""
    vector = F.col("point.embedding")
    nodes = points.select(
        "node",
        "copies",
        vector.alias("vector"),
        "point.label",
        F.size(vector).alias("length"),
    )
    depth = F.greatest(F.ceil(F.log2(F.count("*") / descent.leaf_rows)), F.lit(0))
    spaces = nodes.groupBy("label", "length").agg(
        F.min("node").alias("space"), depth.alias("depth")
    )
    return skew_join(nodes, spaces, ["label", "length"]).drop("label", "length")


def _run_nn_descent(
    nodes: DataFrame, descent: NNDescentConfig, stage: StagingArea
) -> tuple[DataFrame, float | None]:
    """The final lists, each with its links first, and their audited recall."""
    strata = _build_audit_sample(nodes, descent)
    probe_ids = [node for stratum in strata for node in stratum.links]
    weights = [len(stratum.links) / stratum.drawn for stratum in strata]
    initial_nodes = nodes.withColumns(
        {"hosts": F.array().cast("array<long>"), "bar": F.lit(None).cast("double")}
    )
    graph = stage(
        _merge_neighbours(_run_local_join(initial_nodes, descent, 0, stage), descent)
    )
    # A full list with no links only accepts candidates that are closer than its last entry.
    similarity_cutoff = F.when(
        F.col("links") == 0, F.get("cosines", descent.neighbours - 1)
    ).alias("bar")
    for number in range(1, max(descent.max_passes, 1) + 1):
        keyed_nodes = nodes.join(
            graph.select(
                "node",
                _sample_join_keys(descent, number).alias("hosts"),
                similarity_cutoff,
            ),
            "node",
            "left",
        )
        candidates = _run_local_join(keyed_nodes, descent, number, stage)
        previous_graph = graph
        graph = stage(
            _merge_neighbours(
                candidates.unionByName(graph.select(*candidates.columns)), descent
            )
        )
        stage.release(previous_graph)

        probe_entry = F.when(F.col("node").isin(probe_ids), F.struct("node", "links"))
        num_improved, num_linked, found_counts = graph.agg(
            F.count_if("gained"),
            F.count_if(F.col("links") > 0),
            F.map_from_entries(F.collect_list(probe_entry)),
        ).first()
        recalls = [stratum.recall(found_counts) for stratum in strata]
        recall = float(np.average(recalls, weights=weights)) if strata else None
        if (
            all(stratum_recall >= descent.recall for stratum_recall in recalls)
            and num_improved <= (1 - descent.recall) * num_linked
        ):
            return graph, recall
    recall_summary = f"as low as {min(recalls):.3f}" if strata else "unknown"
    warnings.warn(
        f"the neighbour graph has not settled; its audited recall is {recall_summary}",
        stacklevel=3,
    )
    return graph, recall


def _sample_join_keys(descent: NNDescentConfig, number: int) -> Column:
    """Return a node's join keys for pass ``number``: a sample of its neighbours plus its own id."""
    salt = F.lit([descent.seed, number])
    hashed_neighbours = F.transform(
        "neighbours", lambda node: F.struct(F.xxhash64(salt, node), node.alias("id"))
    )
    return F.array_append(
        F.slice(F.sort_array(hashed_neighbours), 1, descent.sampled)["id"],
        F.col("node"),
    )


def _assign_leaves(
    descent: NNDescentConfig,
    number: int,
    vectors: pa.Array,
    spaces: pa.Array,
    depths: pa.Array,
) -> Columns:
    """Assign each vector to one leaf per new tree, based on its side of each of ``depth`` random hyperplanes."""
    dims = vectors.value_lengths().to_numpy()
    depths = depths.to_numpy()
    leaves = mix64(
        mix64(spaces.to_numpy())[:, None] + np.arange(descent.trees, dtype=np.uint64)
    )
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = rescale_rows(to_matrix(vectors.take(rows)))
        rng = np.random.default_rng([descent.seed, number])
        for level in range(depths[rows].max()):
            is_above = (matrix @ rng.standard_normal((dim, descent.trees)) > 0) & (
                depths[rows, None] > level
            )
            leaves[rows] ^= is_above.astype(np.uint64) << np.uint64(level)
    return [
        to_list_array(
            leaves.ravel().view(np.int64), np.arange(len(vectors) + 1) * descent.trees
        )
    ]


def _run_local_join(
    nodes: DataFrame, descent: NNDescentConfig, number: int, stage: StagingArea
) -> DataFrame:
    """Return candidate lists per node and join key: its links and nearest neighbours above its cutoff (``bar``)."""
    with_leaves = with_arrow_columns(
        nodes,
        ["vector", "space", "depth"],
        partial(_assign_leaves, descent, number),
        "leaves array<long>",
    )
    join_keys = F.concat("leaves", F.coalesce("hosts", F.array())).alias("meetings")
    similarity_cutoff = F.coalesce("bar", F.lit(-np.inf)).alias("bar")
    exploded = stage(
        with_leaves.select("node", "copies", "vector", similarity_cutoff, join_keys)
    ).withColumn("meeting", F.explode("meetings"))
    block_counts = exploded.groupBy("meeting").agg(
        F.ceil(F.count("*") / descent.block_rows).alias("blocks")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    replicated = skew_join(
        exploded, stage(block_counts.filter(F.col("blocks") > 1)), ["meeting"], "left"
    ).select(
        "meeting",
        "node",
        "copies",
        "vector",
        "bar",
        F.pmod(F.xxhash64("node"), num_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other"),
    )
    cells = replicated.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    candidates = map_groups(
        cells.drop("other"),
        ["meeting", "low", "high"],
        partial(_compare_within_cells, descent),
        _NEIGHBOUR_LIST_SCHEMA,
    )
    return candidates.withColumn("links", F.lit(0))


def _compare_within_cells(
    descent: NNDescentConfig, batch: pa.RecordBatch, cells: np.ndarray
) -> Iterator[Columns]:
    nodes, copies, block, low, high = (
        batch[name].to_numpy() for name in ("node", "copies", "block", "low", "high")
    )
    values, offsets = from_list_array(batch["vector"])
    cutoffs = batch["bar"].to_numpy()
    buffer = []
    num_buffered = 0
    for start, end in pairwise(cells):
        if end - start > 1:
            matrix = rescale_rows(
                values[offsets[start] : offsets[end]]
                .astype(np.float64)
                .reshape(end - start, -1)
            )
            sides = (nodes if low[start] == high[start] else block)[start:end]
            is_candidate = sides[:, None] != sides
            similarities = np.where(is_candidate, cosines(matrix, matrix), -np.inf)
            is_candidate &= similarities > cutoffs[start:end, None]
            if end - start > descent.neighbours:
                kth_similarity = np.partition(
                    similarities, -descent.neighbours, axis=1
                )[:, -descent.neighbours, None]
                is_candidate &= similarities >= np.minimum(
                    kth_similarity, descent.threshold
                )
            src, dst = np.nonzero(is_candidate)
            buffer.append((start + src, start + dst, similarities[is_candidate]))
            num_buffered += len(src)
        if num_buffered > DEFAULT_SLICE_SIZE // 4 or num_buffered and end == len(batch):
            src, dst, similarities = map(np.concatenate, zip(*buffer))
            list_offsets = find_run_offsets(src)
            yield nodes[src[list_offsets[:-1]]], *(
                to_list_array(column, list_offsets)
                for column in (nodes[dst], similarities, copies[dst])
            )
            buffer, num_buffered = [], 0


def _merge_neighbours(
    neighbour_lists: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Merge into one neighbour list per node, nearest first, with its link count and whether that grew (``gained``)."""

    def merge_groups(
        batch: pa.RecordBatch, group_offsets: np.ndarray
    ) -> Iterator[Columns]:
        for start, end in pairwise(
            find_run_offsets(
                from_list_array(batch["neighbours"])[1][group_offsets[1:]]
                // (DEFAULT_SLICE_SIZE // 4)
            )
        ):
            chunk = batch.slice(
                group_offsets[start], group_offsets[end] - group_offsets[start]
            )
            yield _merge_neighbour_batch(
                chunk, group_offsets[start : end + 1] - group_offsets[start], descent
            )

    return map_groups(
        neighbour_lists, ["node"], merge_groups, f"{_GRAPH_SCHEMA}, gained boolean"
    )


def _merge_neighbour_batch(
    batch: pa.RecordBatch, group_offsets: np.ndarray, descent: NNDescentConfig
) -> Columns:
    neighbours, offsets = from_list_array(batch["neighbours"])
    similarities, weights = (
        batch[name].flatten().to_numpy() for name in ("cosines", "weights")
    )
    group_ids = get_parent_indices(offsets[group_offsets])
    order = np.lexsort([-similarities, neighbours, group_ids])
    order = order[find_run_offsets(group_ids[order], neighbours[order])[:-1]]
    order = order[np.lexsort([-similarities[order], group_ids[order]])]
    starts = find_run_offsets(group_ids[order])
    is_link = similarities[order] >= descent.threshold
    link_counts = segment_sum(is_link, starts).astype(np.int32)

    capacity = np.full(len(link_counts), descent.neighbours)
    while (saturated := link_counts >= capacity).any():
        capacity[saturated] *= 2
    lengths = np.minimum(np.diff(starts), capacity)
    top_indices = order[concat_ranges(starts[:-1], lengths)]
    return (
        batch["node"].take(group_offsets[:-1]),
        *(
            to_list_array(column[top_indices], lengths_to_offsets(lengths))
            for column in (neighbours, similarities, weights)
        ),
        link_counts,
        segment_sum(is_link * weights[order], starts).astype(np.int64),
        link_counts > segment_sum(batch["links"].to_numpy(), group_offsets),
    )


def _build_audit_sample(nodes: DataFrame, descent: NNDescentConfig) -> list[_Stratum]:
    """Sample probe nodes, stratified by link count so that a dense cluster cannot mask missed pairs elsewhere."""
    sparse_stratum = _Stratum()
    dense_stratum = _Stratum()
    for probe_block in _iter_probe_blocks(nodes, descent):
        exact_counts = _count_exact_links(nodes, probe_block, descent)
        for stratum, is_dense in ((sparse_stratum, False), (dense_stratum, True)):
            if len(stratum.links) < descent.linked_probes:
                stratum.links |= {
                    node: n
                    for node, n in exact_counts.items()
                    if (n >= descent.neighbours) == is_dense
                }
                stratum.drawn += len(probe_block)
        if len(sparse_stratum.links) >= descent.linked_probes:
            break
    return [stratum for stratum in (sparse_stratum, dense_stratum) if stratum.links]


def _iter_probe_blocks(
    nodes: DataFrame, descent: NNDescentConfig
) -> Iterator[pa.Table]:
    """Yield all nodes in pseudo-random order, in blocks of ``probes`` rows."""
    remaining = hashed_nodes = nodes.withColumn(
        "lot", F.xxhash64(F.lit(descent.seed), "node")
    )
    while (
        probe_block := remaining.orderBy("lot", "node")
        .limit(descent.probes)
        .toArrow()
        .combine_chunks()
    ):
        yield probe_block
        last_hash, last_node = (
            F.lit(probe_block[name][-1].as_py()).cast("long").alias(name)
            for name in ("lot", "node")
        )
        remaining = hashed_nodes.filter(
            F.struct("lot", "node") > F.struct(last_hash, last_node)
        )


def _count_exact_links(
    nodes: DataFrame, probe_block: pa.Table, descent: NNDescentConfig
) -> dict[int, int]:
    """Count each probe's links by brute-force comparison with every node, omitting probes that have none."""
    broadcast_probes = nodes.sparkSession.sparkContext.broadcast(probe_block)

    def count_links(batches: Batches) -> Iterator[Columns]:
        probes = broadcast_probes.value
        probe_ids = probes["node"].to_numpy()
        spaces = probes["space"].to_numpy()
        link_counts = np.zeros(len(probes), np.int64)
        for batch in batches:
            for start in range(0, len(batch), _NODES_PER_AUDIT_STEP):
                chunk = batch.slice(start, _NODES_PER_AUDIT_STEP)
                for space in np.intersect1d(spaces, chunk["space"].to_numpy()):
                    probe_indices = np.flatnonzero(spaces == space)
                    candidates = chunk.filter(chunk["space"].to_numpy() == space)
                    vector_arrays = (
                        probes["vector"].take(probe_indices).combine_chunks(),
                        candidates["vector"],
                    )
                    is_link = (
                        cosines(
                            *(rescale_rows(to_matrix(array)) for array in vector_arrays)
                        )
                        >= descent.threshold
                    )
                    link_counts[probe_indices] += (
                        is_link
                        & (
                            probe_ids[probe_indices, None]
                            != candidates["node"].to_numpy()
                        )
                    ).sum(axis=1)
        yield probe_ids[link_counts > 0], link_counts[link_counts > 0]

    exact_counts = dict(
        map_batches(nodes, count_links, "node long, links long")
        .groupBy("node")
        .agg(F.sum("links"))
        .collect()
    )
    broadcast_probes.destroy()
    return exact_counts


def _to_star_edges(batches: Batches) -> Iterator[Columns]:
    """Reduce each batch of neighbour lists to at most one edge per node, preserving connected components."""
    for chunk in slice_batches(batches, "neighbours"):
        neighbours, offsets = from_list_array(chunk["neighbours"])
        nodes, node_indices = np.unique(
            np.concatenate([chunk["node"].to_numpy(), neighbours]), return_inverse=True
        )
        yield nodes, nodes[
            find_local_roots(
                len(nodes),
                node_indices[get_parent_indices(offsets)],
                node_indices[len(chunk) :],
            )
        ]
