"""Approximate maximum inner product search (MIPS) using an LSH forest.

Based on Bawa, Condie and Ganesan, "LSH Forest" (2005). Each tree hashes every vector to a long random-hyperplane bit
signature and stores the signatures in a sorted array, so a prefix maps to a range. A query descends to its longest
matching prefix in each tree. All trees then ascend together, one bit at a time, until their ranges contain enough
candidates, which are scored exactly. An extra coordinate gives all vectors the same norm, so that ranking by angle
is equivalent to ranking by inner product (Neyshabur and Srebro, 2015).

Every row is indexed. Shards have bounded size and are hash-partitioned by id, so duplicate vectors do not cause skew.
Queries are sent to the shards in blocks. The number of candidates needed depends on the data, so each shard measures
its recall against brute force on a sample of the block's queries and increases the number until the target is met.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import concat_ranges
from patronage.llm.batches import Columns, map_groups
from patronage.llm.vectors import is_valid_vector, to_matrix, rescale_rows
from patronage.operators.ordering import top_n_per_group

_HASH_BITS = 64
# Mask of the bits after the prefix, indexed by prefix length (0 to _HASH_BITS).
_SUFFIX_MASKS = np.array(
    [(1 << _HASH_BITS - depth) - 1 for depth in range(_HASH_BITS + 1)], np.uint64
)


@dataclass(frozen=True)
class SearchConfig:
    """Settings to find ``neighbours`` per query with ``trees`` trees, at a ``recall`` measured on ``probes`` queries.

    Each task holds about ``shard_rows`` vectors and ``block_rows`` queries.
    """

    neighbours: int = 20
    trees: int = 64
    recall: float = 0.95
    probes: int = 64
    shard_rows: int = 16_384
    block_rows: int = 8192
    seed: int = 0


class PrefixForest:
    """LSH forest index for one shard. Each tree stores the sorted hash signatures and their row indices."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int) -> None:
        self._planes = np.random.default_rng(seed).standard_normal(
            (trees, vectors.shape[1] + 1, _HASH_BITS), np.float32
        )
        scaled = vectors / np.abs(vectors).max()
        squared_norms = np.vecdot(scaled, scaled)
        signatures = self._hash(
            np.column_stack([scaled, np.sqrt(squared_norms.max() - squared_norms)])
        )
        self._rows = np.argsort(signatures, axis=1)
        self._strings = np.take_along_axis(signatures, self._rows, axis=1)

    def candidates(self, queries: np.ndarray, min_entries: int) -> Iterator[np.ndarray]:
        """Yield each query's candidate rows, using the longest prefixes that match ``min_entries`` across all trees."""
        trees, n_rows = self._strings.shape
        signatures = self._hash(
            np.column_stack([rescale_rows(queries), np.zeros(len(queries))])
        )
        depths = self._longest_match(signatures)
        starts, ends = np.zeros((2, trees, len(queries)), np.int64)
        active = np.arange(len(queries))
        while len(active):
            suffix_masks = _SUFFIX_MASKS[depths[active]]
            for tree, query_signatures in enumerate(signatures[:, active]):
                starts[tree, active] = np.searchsorted(
                    self._strings[tree], query_signatures & ~suffix_masks, "left"
                )
                ends[tree, active] = np.searchsorted(
                    self._strings[tree], query_signatures | suffix_masks, "right"
                )
            active = active[
                ((ends - starts)[:, active].sum(axis=0) < min_entries)
                & (depths[active] > 0)
            ]
            depths[active] -= 1
        for start, end in zip(starts.T, ends.T):
            is_candidate = np.zeros(n_rows, bool)
            is_candidate[
                self._rows.ravel()[
                    concat_ranges(np.arange(trees) * n_rows + start, end - start)
                ]
            ] = True
            yield np.flatnonzero(is_candidate)

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        vectors_f32 = vectors.astype(np.float32)
        packed = [
            np.packbits(vectors_f32 @ planes > 0, axis=1).view(">u8")[:, 0]
            for planes in self._planes
        ]
        return np.array(packed, np.uint64)

    def _longest_match(self, signatures: np.ndarray) -> np.ndarray:
        """Return each query's longest prefix match length in any tree. Only adjacent sorted entries need checking."""
        min_xor = np.full(signatures.shape[1], _SUFFIX_MASKS[0])
        for tree_signatures, query_signatures in zip(self._strings, signatures):
            insertion_points = np.searchsorted(tree_signatures, query_signatures)
            for adjacent in (insertion_points - 1, insertion_points):
                min_xor = np.minimum(
                    min_xor,
                    tree_signatures.take(adjacent, mode="clip") ^ query_signatures,
                )
        return (min_xor[:, None] <= _SUFFIX_MASKS[1:]).sum(axis=1)


def find_nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find each query's top rows in ``vectors`` by inner product. Both inputs have vec_id and embedding columns.

    Returns query_id, rank (1-based), vec_id, score (the inner product in double precision) and shard_recall (the
    recall measured in the row's shard). A query never matches its own id, and ties are broken by the smaller id.

    Rows with a null id, and vectors that are null, zero or have null or non-finite components, are ignored. Vectors
    of different dimensions are not compared. Duplicate ids are resolved by keeping the greatest vector.
    """
    unique_vectors = _deduplicate_vectors(vectors)
    unique_queries = _deduplicate_vectors(queries)
    n_shards = max(1, math.ceil(vectors.count() / config.shard_rows))
    n_blocks = max(1, math.ceil(queries.count() / config.block_rows))

    def assign_bucket(n_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def search_groups(
        batch: pa.RecordBatch, group_offsets: np.ndarray
    ) -> Iterator[Columns]:
        for start, end in pairwise(group_offsets):
            group = batch.slice(start, end - start).sort_by("vec_id")
            block = group.filter(group["asks"])
            shard = group.filter(pc.invert(group["asks"]))
            if len(block) and len(shard):
                yield _ShardIndex(shard, config).answer(
                    block["vec_id"].to_numpy(), to_matrix(block["embedding"])
                )

    index_rows = unique_vectors.select(
        "*",
        assign_bucket(n_shards).alias("shard"),
        explode_buckets(n_blocks).alias("block"),
        F.lit(False).alias("asks"),
    )
    query_rows = unique_queries.select(
        "*",
        explode_buckets(n_shards).alias("shard"),
        assign_bucket(n_blocks).alias("block"),
        F.lit(True).alias("asks"),
    )
    combined = index_rows.union(query_rows).withColumn("length", F.size("embedding"))
    schema = "query_id long, vec_id long, score double, shard_recall double"
    shard_results = map_groups(
        combined, ["shard", "block", "length"], search_groups, schema
    )
    ranked = top_n_per_group(
        shard_results,
        ["query_id"],
        [F.desc("score"), "vec_id"],
        config.neighbours,
        "rank",
    )
    return ranked.select("query_id", "rank", "vec_id", "score", "shard_recall")


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_valid_vector("embedding"))
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


class _ShardIndex:
    def __init__(self, shard: pa.RecordBatch, config: SearchConfig) -> None:
        self._ids = shard["vec_id"].to_numpy()
        self._vectors = to_matrix(shard["embedding"])
        self._search = config
        self._forest = PrefixForest(self._vectors, config.trees, config.seed)

    def answer(self, query_ids: np.ndarray, queries: np.ndarray) -> Columns:
        probe_indices = np.random.default_rng(self._search.seed).permutation(
            len(query_ids)
        )[: self._search.probes]
        min_entries, recall = self._tune(
            query_ids[probe_indices], queries[probe_indices]
        )
        top_k = list(
            map(
                self._best,
                query_ids,
                queries,
                self._forest.candidates(queries, min_entries),
            )
        )
        rows, scores = map(np.concatenate, zip(*top_k))
        return (
            np.repeat(query_ids, [len(neighbours) for neighbours, _ in top_k]),
            self._ids[rows],
            scores,
            np.full(len(rows), recall),
        )

    def _best(
        self, query_id: int, query: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top k of ``rows`` (sorted by ascending id) and their scores. Equal vectors get identical scores."""
        rows = rows[self._ids[rows] != query_id]
        k = self._search.neighbours
        scores = np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query)
        if len(rows) > k:
            top_k_mask = scores >= np.partition(scores, -k)[-k]
            rows = rows[top_k_mask]
            scores = scores[top_k_mask]
        order = np.argsort(-scores, kind="stable")[:k]
        return rows[order], scores[order]

    def _tune(self, query_ids: np.ndarray, queries: np.ndarray) -> tuple[int, float]:
        """Grow the entry count by 50% until these queries meet the recall target. Return it and the measured recall."""
        ground_truth = [
            self._best(*probe, np.arange(len(self._ids)))[0]
            for probe in zip(query_ids, queries)
        ]
        n_expected = sum(map(len, ground_truth))
        min_entries = (self._search.neighbours + 1) * self._search.trees
        while True:
            candidates = self._forest.candidates(queries, min_entries)
            recall = (
                sum(
                    np.isin(expected, rows).sum()
                    for expected, rows in zip(ground_truth, candidates)
                )
                / n_expected
                if n_expected
                else 1.0
            )
            if recall >= min(self._search.recall, 1):
                return min_entries, float(recall)
            min_entries += min_entries // 2
