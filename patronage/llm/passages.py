"""Detect passages shared between documents, with the minimum length measured in words rather than bytes.

A *window* is a sequence of ``min_words`` consecutive words. Its *anchor* (minimizer) is the minimum hash of the
shorter n-grams it contains. Identical windows have the same anchor, and adjacent windows usually do. A run of
consecutive windows with the same anchor is an *anchor span*.

1. Drop spans whose anchor appears in no other document.
2. Mark spans that have an exact match in another document as fully shared.
3. Compare the remaining spans window by window, with each other and with one representative of each shared span.

There is no sampling and no pairwise document comparison, so the cost stays linear however common a passage is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.arrays import lengths_to_offsets, get_parent_indices, concat_ranges
from patronage.llm.batches import (
    Batches,
    Columns,
    map_batches,
    slice_batches,
    find_run_offsets,
)
from patronage.llm.texts import TokenizedTexts, digest
from patronage.operators.joins import skew_join
from patronage.workspace import StagingArea

_SPAN_SCHEMA = (
    "text_digest binary, document long, start long, end long, anchor long, content long"
)
_CONTENT_KEY = ["anchor", "content"]
# Sentinel id for a span that represents several documents, so it counts as distinct even from its source document.
_MULTIPLE_DOCUMENTS = -1


def find_shared_passages(documents: DataFrame, min_words: int = 51) -> DataFrame:
    """Find the word ranges of each ``text`` covered by a run of ``min_words`` words that also occurs in another row.

    Returns one row per distinct text and maximal range: ``text_digest`` (from ``texts.digest``) and the word offsets
    ``start`` and ``end`` (exclusive). Matching ignores case and the whitespace between words. Runs are compared
    using two 64-bit hashes.

    Null text is treated as empty. Repeats within a single row do not count. Ids are ignored, so a duplicate row
    counts as sharing its text like any other copy.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    eligible_docs = documents.filter(F.octet_length("text") >= 2 * min_words - 1)
    texts = eligible_docs.select(
        digest(F.col("text")).alias("text_digest"),
        F.make_valid_utf8("text").alias("text"),
    )
    with StagingArea(documents.sparkSession) as stage:
        texts_with_ids = texts.withColumn("document", F.monotonically_increasing_id())
        anchor_spans = stage(
            map_batches(
                texts_with_ids, partial(_emit_anchor_spans, min_words), _SPAN_SCHEMA
            )
        )
        candidates = stage(
            skew_join(
                anchor_spans, _find_shared_keys(anchor_spans, ["anchor"]), ["anchor"]
            )
        )
        stage.release(anchor_spans)

        shared_keys = _find_shared_keys(candidates, _CONTENT_KEY).withColumn(
            "whole", F.lit(True)
        )
        flagged_spans = stage(skew_join(candidates, shared_keys, _CONTENT_KEY, "left"))
        matched_spans = flagged_spans.filter("whole")
        unmatched_spans = flagged_spans.filter(F.isnull("whole"))
        stage.release(candidates)

        spans_to_compare = stage(
            _select_spans_to_compare(unmatched_spans, matched_spans)
        )
        texts_with_spans = texts.dropDuplicates(["text_digest"]).join(
            spans_to_compare, "text_digest"
        )
        windows = stage(
            map_batches(
                texts_with_spans, partial(_emit_windows, min_words), _SPAN_SCHEMA
            )
        )
        shared_windows = skew_join(
            windows, _find_shared_keys(windows, _CONTENT_KEY), _CONTENT_KEY
        )
        return stage.keep(
            stage(_merge_spans(matched_spans.drop("whole").unionByName(shared_windows)))
        )


def _find_shared_keys(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Return the values of ``keys`` that occur in more than one document."""
    flagged_keys = spans.groupBy(*keys).agg(
        (F.min("document") < F.max("document")).alias("several")
    )
    return flagged_keys.filter("several").select(*keys)


def _select_spans_to_compare(
    unmatched_spans: DataFrame, matched_spans: DataFrame
) -> DataFrame:
    """Group by text the unmatched spans and one representative of each matched span sharing an anchor with them."""
    same_anchor_spans = skew_join(
        matched_spans, unmatched_spans.select("anchor").distinct(), ["anchor"]
    )
    representatives = same_anchor_spans.dropDuplicates(_CONTENT_KEY).withColumn(
        "document", F.lit(_MULTIPLE_DOCUMENTS)
    )
    span_list = F.collect_list(F.struct("document", "start", "end")).alias("stretches")
    return (
        unmatched_spans.unionByName(representatives)
        .groupBy("text_digest")
        .agg(span_list)
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    window_spec = Window.partitionBy("text_digest").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = (
        spans.select("text_digest", "start", "end")
        .distinct()
        .withColumn("gap", F.col("start") > prev_max_end)
    )
    runs = gaps.withColumn("run", F.count_if("gap").over(window_spec)).groupBy(
        "text_digest", "run"
    )
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )


def _hash_windows(
    texts: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor and content hash of every window, and each text's offset into those arrays."""
    words = TokenizedTexts.of(texts)
    doublings = max(1, 2 * length // 3).bit_length() - 1
    counts = np.maximum(np.diff(words.offsets) - length + 1, 0)
    min_hashes, offsets = words.ngrams(length - (1 << doublings) + 1, portable=True)
    for power in range(doublings):
        min_hashes = np.minimum(min_hashes[: -(1 << power)], min_hashes[1 << power :])
    anchors = min_hashes[concat_ranges(offsets[:-1], counts)]
    hashes, offsets = words.ngrams(length, portable=True)
    return (
        anchors.view(np.int64),
        hashes[concat_ranges(offsets[:-1], counts)].view(np.int64),
        lengths_to_offsets(counts),
    )


def _emit_anchor_spans(length: int, batches: Batches) -> Iterator[Columns]:
    """Yield the anchor spans of each text. A span's content hash is the sum of its window hashes."""
    for batch in slice_batches(batches, "text"):
        anchors, hashes, offsets = _hash_windows(batch["text"], length)
        parent_indices = get_parent_indices(offsets)
        run_offsets = find_run_offsets(parent_indices, anchors)
        run_starts = run_offsets[:-1]
        rows = parent_indices[run_offsets[:-1]]
        span = run_starts - offsets[rows], run_offsets[1:] - offsets[rows] + length - 1
        content_key = anchors[run_starts], np.add.reduceat(hashes, run_starts)
        yield batch["text_digest"].take(rows), batch["document"].take(
            rows
        ), *span, *content_key


def _emit_windows(length: int, batches: Batches) -> Iterator[Columns]:
    """Yield every window within the spans listed in each text's ``stretches`` column."""
    for batch in slice_batches(batches, "text"):
        anchors, hashes, offsets = _hash_windows(batch["text"], length)
        document, start, end = (
            field.to_numpy() for field in batch["stretches"].flatten().flatten()
        )
        counts = end - start - length + 1
        rows = np.repeat(batch["stretches"].value_parent_indices().to_numpy(), counts)
        starts = concat_ranges(start, counts)
        content_key = anchors[offsets[rows] + starts], hashes[offsets[rows] + starts]
        yield batch["text_digest"].take(rows), np.repeat(
            document, counts
        ), starts, starts + length, *content_key
