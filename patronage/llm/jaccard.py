"""Document self-join on the Jaccard similarity of word n-grams, using MinHash LSH.

1. Hash each text to one bucket per band of its MinHash signature. Exact duplicates collapse into a single node.
2. Shuffle by bucket to find buckets with more than one node. Nodes that share a bucket are candidates.
3. Partition the nodes into blocks of bounded size so that most candidates share a block. Candidate pairs are never
   materialized: each text is sent once to every *cell* (pair of blocks) in which it has a candidate.
4. Compare the full n-gram sets within each cell. Emit each node's link count and one edge that preserves its
   connected component, so the output is linear in the size of a near-duplicate cluster.

Every pair belongs to exactly one cell, so links are counted once without being stored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    get_parent_indices,
    mix64,
    to_list_array,
)
from patronage.llm.batches import (
    DEFAULT_SLICE_SIZE,
    Columns,
    with_arrow_columns,
    map_groups,
    find_run_offsets,
)
from patronage.llm.graphs import find_global_roots, find_local_roots
from patronage.llm.texts import WORD_PATTERN, TokenizedTexts, digest, to_utf8_bytes
from patronage.operators.joins import skew_join
from patronage.operators.reshape import add_optimizer_barrier, union_all
from patronage.workspace import StagingArea, materialize

_TEXTS_PER_BLOCK = 1024
# N-grams shared by more than this many texts in a cell are counted by matrix multiplication, the rest pairwise.
_RARE_NGRAM_THRESHOLD = 16
_COLUMN_BATCH_SIZE = 2048
_ID_OFFSET, _ID_DIGITS = Decimal(1 << 63), 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Two documents are linked if their sets of lowercased n-grams (``words`` words each) have a Jaccard similarity of
    at least ``threshold``. A pair exactly at the threshold is found with probability ``recall``, and more similar
    pairs with higher probability. A signature has at most ``max_hashes`` values, and a block holds about
    ``block_ngrams`` n-grams.
    """

    threshold: float = 0.8
    words: int = 5
    recall: float = 0.9999
    max_hashes: int = 192
    block_ngrams: int = 1 << 19

    def banding(self) -> tuple[int, int]:
        """Return the number of bands and rows per band that meet the recall with the fewest false positives."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows_per_band in range(self.max_hashes, 0, -1):
            collision_prob = self.threshold**rows_per_band
            if (1 - collision_prob) ** (
                self.max_hashes // rows_per_band
            ) <= 1 - self.recall:
                return (
                    math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))
                    if collision_prob < 1
                    else 1
                ), rows_per_band
        raise ValueError(
            f"a recall of {self.recall} at {self.threshold} takes more than {self.max_hashes} hashes"
        )


_LinkSearch = Callable[[DataFrame, DataFrame, SimilarityConfig, StagingArea], DataFrame]


def cluster_similar_documents(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster ``documents`` (doc_id, text) by similarity and return doc_id, class_id and n_links for each row.

    ``n_links`` counts the other rows linked to the row, including exact duplicates and repeated rows. ``class_id``
    is the smallest id in its connected component. A text shorter than one n-gram is treated as a single n-gram.
    Null or blank texts are never linked. Rows with a null or duplicate id are handled like any other row.
    """
    signatures = materialize(_compute_signatures(documents, similarity))
    doc_nodes = signatures.select("node", "doc_id")
    self_links = signatures.filter(F.col("ngrams") > 0).select(
        "node", F.lit(1).alias("links"), F.col("doc_id").alias("class_id")
    )
    clusters = (
        union_all(
            [
                self_links,
                _find_links(documents, signatures, similarity, _find_all_links),
            ]
        )
        .groupBy("node")
        .agg(F.min("class_id").alias("class_id"), (F.sum("links") - 1).alias("n_links"))
    )
    return skew_join(
        doc_nodes, clusters.filter(F.col("n_links") > 0), ["node"], "left"
    ).select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) in each ``cluster_similar_documents`` cluster."""
    with StagingArea(documents.sparkSession) as stage:
        signatures = stage(_compute_signatures(documents, similarity))
        duplicate_nodes = _find_links(
            documents, signatures, similarity, _find_spanning_links
        ).filter("follows")
    keyed_rows = documents.select(
        _node_key().alias("node"), "doc_id", F.struct("*").alias("row")
    )
    first_rows = keyed_rows.groupBy("node").agg(
        F.min_by("row", F.struct(F.isnull("doc_id"), "doc_id")).alias("row")
    )
    return first_rows.join(duplicate_nodes, "node", "left_anti").select("row.*")


def _node_key() -> Column:
    """Return a key shared by exact duplicates. Texts without words are keyed by id, prefixed with a non-UTF-8 byte."""
    fallback_key = F.concat(
        F.lit(b"\xff"), F.concat_ws("", F.col("doc_id").cast("string")).cast("binary")
    )
    return digest(
        F.when(
            F.col("text").rlike(WORD_PATTERN), F.col("text").cast("binary")
        ).otherwise(fallback_key)
    )


def _compute_signatures(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    num_bands, rows_per_band = similarity.banding()
    permutations = (
        mix64(np.arange(num_bands * rows_per_band)).astype(np.uint32) | 1
    ).reshape(num_bands, rows_per_band)

    def compute_buckets(texts: pa.Array) -> Columns:
        ngrams, offsets = TokenizedTexts.of(texts).ngrams(
            similarity.words, portable=True
        )
        hashes = ngrams.astype(np.uint32)
        counts = np.diff(offsets)
        starts = offsets[:-1][counts > 0]
        permuted = np.empty(len(ngrams), np.uint32)
        buckets = np.repeat(mix64(np.arange(num_bands))[:, None], len(starts), axis=1)
        for bucket, multipliers in zip(buckets, permutations):
            for multiplier in multipliers:
                bucket *= GOLDEN_RATIO_64
                bucket += np.minimum.reduceat(
                    np.multiply(hashes, multiplier, out=permuted), starts
                )
        return counts, to_list_array(
            buckets.T.ravel().view(np.int64),
            lengths_to_offsets((counts > 0) * num_bands),
        )

    keyed_docs = documents.select("doc_id", _node_key().alias("node"), "text")
    return with_arrow_columns(
        keyed_docs, ["text"], compute_buckets, "ngrams long, buckets array<long>"
    ).drop("text")


def _find_links(
    documents: DataFrame,
    signatures: DataFrame,
    similarity: SimilarityConfig,
    search_fn: _LinkSearch,
) -> DataFrame:
    """Return the union of partial ``links`` counts per node and non-root nodes (``follows``) with their class_id."""
    # Prefix each node key with its smallest id, encoded to sort numerically, so a component's root carries its class_id.
    id_prefix = F.lpad(
        (F.min("doc_id").cast("decimal(20)") + _ID_OFFSET).cast("string"),
        _ID_DIGITS,
        "0",
    )
    texts = (
        documents.select(_node_key().alias("node"), "doc_id", "text")
        .groupBy("node")
        .agg(
            F.concat(
                F.coalesce(id_prefix, F.lit("9" * _ID_DIGITS)).cast("binary"), "node"
            ).alias("name"),
            F.count("*").alias("copies"),
            F.first("text").alias("text"),
        )
    )
    with StagingArea(documents.sparkSession) as stage:
        links = stage.keep(
            stage(
                search_fn(stage(_find_candidates(signatures)), texts, similarity, stage)
            )
        )
    class_id = (
        F.substring("root", 1, _ID_DIGITS).cast("string").cast("decimal(20)")
        - _ID_OFFSET
    ).try_cast("long")
    non_root_nodes = find_global_roots(links).select(
        "node", class_id.alias("class_id"), F.lit(True).alias("follows")
    )
    return union_all([links.drop("root"), non_root_nodes]).withColumn(
        "node", _strip_id_prefix("node")
    )


def _strip_id_prefix(col_name: str) -> Column:
    return F.substr(col_name, F.lit(_ID_DIGITS + 1))


def _find_all_links(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    stage: StagingArea,
) -> DataFrame:
    """Verify every candidate pair."""
    entries = _entries(_assign_blocks(candidates, similarity))
    bucket_blocks = entries.groupBy("bucket").agg(
        F.sort_array(F.collect_set("block")).alias("others")
    )
    return _verify_candidates(
        _find_candidate_blocks(skew_join(entries, bucket_blocks, ["bucket"])),
        texts,
        similarity,
    )


def _find_spanning_links(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    stage: StagingArea,
) -> DataFrame:
    """Verify only enough pairs to get the same clusters, so a large near-duplicate cluster takes linear time.

    The first pass compares each block of an oversized group with itself and with the group's first block. The second
    pass compares each large component found so far (``family``) with its external candidates, skipping internal pairs.
    """
    oversized_nodes = _assign_blocks(candidates, similarity).filter(F.col("blocks") > 1)
    if oversized_nodes.isEmpty():
        return _find_all_links(candidates, texts, similarity, stage)
    first_block = _block(F.lit(0))
    all_blocks = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), _block)
    other_blocks = F.when(F.col("block") == first_block, all_blocks).otherwise(
        F.array("block", first_block)
    )
    initial_links = stage(
        _verify_candidates(
            oversized_nodes.select("node", "block", other_blocks.alias("others")),
            texts,
            similarity,
        )
    )

    roots = find_global_roots(initial_links).select(
        _strip_id_prefix("node").alias("node"), F.xxhash64("root").alias("root")
    )
    with_roots = stage(candidates.join(roots, "node", "left"))
    large_components = _find_oversized_groups(with_roots, "root", similarity).select(
        "root", F.col("root").alias("family")
    )
    regrouped = skew_join(with_roots, large_components, ["root"], "left").withColumns(
        {
            "centre": F.coalesce("family", "centre"),
            "family": F.struct(F.col("family").alias("id")),
        }
    )
    entries = _entries(_assign_blocks(regrouped, similarity))
    bucket_blocks = entries.groupBy("bucket", "family").agg(
        F.sort_array(F.collect_set("block")).alias("others")
    )
    needs_comparison = F.isnull("family.id") | (
        F.col("family") != F.col("other_family")
    )
    other_bucket_blocks = bucket_blocks.withColumnRenamed("family", "other_family")
    pending_blocks = skew_join(
        bucket_blocks.drop("others"),
        other_bucket_blocks,
        ["bucket"],
        where=needs_comparison,
    )
    return initial_links.union(
        _verify_candidates(
            _find_candidate_blocks(
                skew_join(entries, pending_blocks, ["bucket", "family"])
            ),
            texts,
            similarity,
        )
    )


def _find_candidates(signatures: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with their n-gram count, shared buckets and ``centre`` (min node hash in them)."""
    entries = signatures.select("node", "ngrams", F.explode("buckets").alias("bucket"))
    node_hash = F.xxhash64("node")
    buckets = entries.groupBy("bucket").agg(
        F.min(node_hash).alias("centre"), F.max(node_hash).alias("last")
    )
    collisions = skew_join(
        entries, buckets.filter(F.col("centre") != F.col("last")), ["bucket"]
    )
    return collisions.groupBy("node", "ngrams").agg(
        F.min("centre").alias("centre"), F.collect_set("bucket").alias("buckets")
    )


def _find_oversized_groups(
    nodes: DataFrame, group_col: str, similarity: SimilarityConfig
) -> DataFrame:
    """Return the groups that need more than one block, with their number of ``blocks``."""
    weight = F.greatest("ngrams", F.lit(similarity.block_ngrams // _TEXTS_PER_BLOCK))
    block_counts = nodes.groupBy(group_col).agg(
        F.ceil(F.sum(weight) / similarity.block_ngrams).alias("blocks")
    )
    return block_counts.filter(F.col("blocks") > 1)


def _block(number: Column) -> Column:
    return F.xxhash64("centre", number.cast("long"))


def _assign_blocks(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add a ``block`` column by grouping nodes on ``centre`` and hash-partitioning oversized groups."""
    with_block_counts = skew_join(
        candidates,
        _find_oversized_groups(candidates, "centre", similarity),
        ["centre"],
        "left",
    )
    return with_block_counts.withColumn(
        "block", _block(F.zeroifnull(F.pmod(F.xxhash64("node"), "blocks")))
    )


def _entries(blocked_nodes: DataFrame) -> DataFrame:
    return add_optimizer_barrier(blocked_nodes).withColumn(
        "bucket", F.explode("buckets")
    )


def _find_candidate_blocks(entries: DataFrame) -> DataFrame:
    """Return each node with its block and the blocks to compare it with across all its buckets (``others``)."""
    other_blocks = F.array_distinct(F.flatten(F.collect_set("others")))
    return entries.groupBy("node").agg(
        F.max("block").alias("block"), other_blocks.alias("others")
    )


def _verify_candidates(
    candidate_blocks: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (node, links, root) for each cell where a node has links. A link counts once per copy of its target."""

    def verify_batch(
        batch: pa.RecordBatch, cell_offsets: np.ndarray
    ) -> Iterator[Columns]:
        for start, end in pairwise(
            find_run_offsets(
                to_utf8_bytes(batch["text"])[1][cell_offsets[1:]] // DEFAULT_SLICE_SIZE
            )
        ):
            chunk = batch.slice(
                cell_offsets[start], cell_offsets[end] - cell_offsets[start]
            )
            yield _verify_cells(
                chunk, cell_offsets[start : end + 1] - cell_offsets[start], similarity
            )

    cell_rows = (
        texts.join(candidate_blocks, "node")
        .withColumn("other", F.explode("others"))
        .select(
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            "block",
            F.col("name").alias("node"),
            "copies",
            "text",
        )
    )
    return map_groups(
        cell_rows, ["low", "high"], verify_batch, "node binary, links long, root binary"
    )


def _verify_cells(
    batch: pa.RecordBatch, cell_offsets: np.ndarray, similarity: SimilarityConfig
) -> Columns:
    batch = batch.take(
        np.lexsort(
            [pc.rank(batch["node"]).to_numpy(), get_parent_indices(cell_offsets)]
        )
    )
    ngrams, offsets = TokenizedTexts.of(batch["text"]).ngrams(similarity.words)
    block, low, high, copies = (
        batch[name].to_numpy() for name in ("block", "low", "high", "copies")
    )
    link_counts = np.zeros(len(batch), np.int64)
    roots = np.arange(len(batch))
    for start, end in pairwise(cell_offsets):
        if end - start == 1:
            continue
        sizes, intersections = _compute_intersection_sizes(
            ngrams[offsets[start] : offsets[end]], offsets[start : end + 1]
        )
        left, right = np.nonzero(
            intersections >= (similarity.threshold * sizes).astype(np.int32)[:, None]
        )
        overlap = intersections[left, right]
        is_link = (
            overlap / (sizes[left] + sizes[right] - overlap) >= similarity.threshold
        )
        if low[start] != high[start]:
            is_link &= block[start + left] != block[start + right]
        left, right = left[is_link], right[is_link]
        np.add.at(link_counts, start + left, copies[start + right])
        np.add.at(link_counts, start + right, copies[start + left])
        roots[start:end] = start + find_local_roots(end - start, left, right)
    linked_rows = np.flatnonzero(link_counts)
    return (
        batch["node"].take(linked_rows),
        link_counts[linked_rows],
        batch["node"].take(roots[linked_rows]),
    )


def _compute_intersection_sizes(
    ngrams: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram count and a strictly upper triangular matrix of intersection sizes."""
    num_texts = len(offsets) - 1
    codes = pa.array(ngrams).dictionary_encode().indices.to_numpy().astype(np.int64)
    entries = np.sort(codes * num_texts + get_parent_indices(offsets))
    ngram_ids, text_ids = np.divmod(entries[find_run_offsets(entries)[:-1]], num_texts)
    is_frequent = np.bincount(ngram_ids) > _RARE_NGRAM_THRESHOLD
    is_dense = is_frequent[ngram_ids]
    intersections = np.zeros((num_texts, num_texts), np.int32)

    rare_ngram_ids = ngram_ids[~is_dense]
    rare_text_ids = text_ids[~is_dense]
    for lag in range(1, min(num_texts, _RARE_NGRAM_THRESHOLD)):
        matches = np.flatnonzero(rare_ngram_ids[lag:] == rare_ngram_ids[:-lag])
        np.add.at(
            intersections.ravel(),
            rare_text_ids[matches] * num_texts + rare_text_ids[matches + lag],
            np.int32(1),
        )

    batch_ids, column_indices = np.divmod(
        np.cumsum(is_frequent)[ngram_ids[is_dense]] - 1, _COLUMN_BATCH_SIZE
    )
    dense_text_ids = text_ids[is_dense]
    for start, end in pairwise(find_run_offsets(batch_ids)):
        incidence = np.zeros((num_texts, column_indices[end - 1] + 1), np.float32)
        incidence[dense_text_ids[start:end], column_indices[start:end]] = 1
        intersections += np.triu(incidence @ incidence.T, 1).astype(np.int32)
    return np.bincount(text_ids, minlength=num_texts), intersections
