"""Removing repeated passages exactly, with a sparse suffix array that is sorted by sample sort.

A *window* is a string of the minimum length of a repeat. Each window has an *anchor*: the position among its
first bytes whose eight bytes hash lowest. Equal windows have it at the same place and neighbouring windows mostly
share it, so it is enough to sort the suffixes at anchors, each with the *stretch* of text that its windows cover.

1. Suffixes whose leading bytes occur nowhere else are set aside by their hashes, before any text is shuffled.
2. Sampled splitters range-partition the others by their leading bytes. Equal suffixes are spread by their origin,
   so buckets stay equal in size however common a passage is.
3. A bucket sorts its suffixes by multikey quicksort, and likewise the text before them. Two windows are equal if
   they lie in the same run of both orders.
4. Only windows in a bucket's first or last run can have an equal across a boundary. They are mirrored and sorted
   once more, now split by the text before their anchors. The few that touch a boundary again are compared whole.

Hashes only rule suffixes out. Every removal rests on a comparison of the bytes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from patronage.llm.arrays import GOLDEN_RATIO_64
from patronage.llm.batches import (
    Batches,
    Columns,
    with_arrow_columns,
    map_batches,
    slice_batches,
)
from patronage.llm.multikey import common_prefix_lengths, multikey_quicksort
from patronage.llm.texts import digest, to_utf8_bytes
from patronage.operators.joins import skew_join
from patronage.workspace import StagingArea, materialize

_WINDOW_BATCH_SIZE = 1 << 18
_SPLITTER_BYTES = 16
_POSITION_MASK = np.uint64((1 << 32) - 1)
# A row with a stretch is a suffix that is still to be compared. One without is a span that is known to repeat.
_SPAN_SCHEMA = "origin binary, start long, end long, anchor int, stretch binary"


@dataclass(frozen=True)
class _WindowScanner:
    length: int

    @property
    def reach(self) -> int:
        """A window's anchor is one of its first so many positions: the power of two within two thirds of it."""
        return 1 << max(1, 2 * self.length // 3).bit_length() - 1

    @property
    def lead(self) -> int:
        """The bytes from an anchor on that all its windows hold."""
        return self.length - self.reach + 1

    def stretches(self, text: bytes) -> Iterator[tuple[int, int, int, int]]:
        """Start, end, anchor and hash of the leading bytes, for each run of windows with one anchor."""
        reach = self.reach
        lead = self.lead
        total = len(text) - self.length + 1
        for base in range(0, total, _WINDOW_BATCH_SIZE):
            count = min(_WINDOW_BATCH_SIZE, total - base)
            grams = np.ndarray(
                count + reach - 1, "<u8" if lead >= 8 else "u1", text, base, (1,)
            )
            lowest = (grams * GOLDEN_RATIO_64 & ~_POSITION_MASK) | np.arange(
                base, base + len(grams), dtype=np.uint64
            )
            for power in range(reach.bit_length() - 1):
                lowest = np.minimum(lowest[: -(1 << power)], lowest[1 << power :])
            firsts = [0, *(np.flatnonzero(lowest[1:] != lowest[:-1]) + 1).tolist()]
            for first, after, anchor in zip(
                firsts, [*firsts[1:], count], (lowest[firsts] & _POSITION_MASK).tolist()
            ):
                leading = xxh3_64_intdigest(text[anchor : anchor + lead]) >> 1
                yield base + first, base + after + self.length - 1, anchor, leading


def remove_repeats(
    documents: DataFrame, min_bytes: int = 400, bucket_bytes: int = 1 << 23
) -> DataFrame:
    """Cut from each ``text`` every byte that a string of ``min_bytes`` covers which also starts anywhere else.

    Adds ``removed``, the maximal runs of such bytes as start and exclusive end in the UTF-8 text, and ``kept``, the
    other bytes. They are binary because a run may end inside a character. All occurrences go, the first too. They
    may overlap or lie in one document, but never cross from one document into another.

    A null text is empty. Ids play no part, so a repeated row repeats its text like any other copy. A task sorts
    about ``bucket_bytes`` of suffixes.
    """
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    spans = _find_repeated_spans(
        documents.select("text"),
        _WindowScanner(min_bytes),
        max(1, bucket_bytes // min_bytes),
    )
    rows = skew_join(
        documents.select(_text_digest(), F.struct("*").alias("row")),
        spans,
        ["origin"],
        "left",
    )
    marked = rows.select(
        F.col("row").withField("removed", F.col("spans")).alias("row")
    ).select("row.*")
    return with_arrow_columns(
        marked,
        ["text", "removed"],
        _remove_spans,
        "removed array<struct<start:long,end:long>>, kept binary",
    )


def _text_digest() -> Column:
    return digest(F.coalesce("text", F.lit(""))).alias("origin")


def _find_repeated_spans(
    documents: DataFrame, windows: _WindowScanner, bucket_rows: int
) -> DataFrame:
    """origin and spans, which may overlap, for every distinct text that has any."""
    texts = documents.filter(F.octet_length("text") >= windows.length).select(
        _text_digest(), F.col("text").cast("binary")
    )
    with StagingArea(documents.sparkSession) as stage:
        leads = stage(
            with_arrow_columns(
                texts,
                ["text"],
                partial(_hash_suffix_prefixes, windows),
                "leads array<long>",
            ).drop("text")
        )
        entries = leads.select("origin", F.explode("leads").alias("lead"))
        shared = entries.groupBy("lead").count().filter(F.col("count") > 1)
        wanted = stage(
            skew_join(entries, shared, ["lead"])
            .groupBy("origin")
            .agg(F.collect_set("lead").alias("leads"))
        )
        stage.release(leads)

        distinct = texts.groupBy("origin").agg(
            F.first("text").alias("text"), F.count("*").alias("copies")
        )
        suffixes = stage(
            map_batches(
                distinct.join(wanted, "origin"),
                partial(_emit_suffixes, windows),
                _SPAN_SCHEMA,
            )
        )
        forward = stage(_sample_sort(suffixes, windows, bucket_rows))
        mirrored = stage(_sample_sort(forward, windows, bucket_rows))

        known = F.isnull("anchor")
        found = [
            suffixes.filter(known),
            forward.filter(known),
            mirrored.filter(known).withColumns(
                {"start": -F.col("end"), "end": -F.col("start")}
            ),
            _find_cross_bucket_repeats(mirrored.filter(~known), windows.length),
        ]
        spans = reduce(
            DataFrame.union, (rows.select("origin", "start", "end") for rows in found)
        )
        return materialize(
            spans.groupBy("origin").agg(
                F.collect_list(F.struct("start", "end")).alias("spans")
            )
        )


def _hash_suffix_prefixes(windows: _WindowScanner, texts: pa.Array) -> Columns:
    """The hashes of each text's suffixes. One that it has several times is listed twice."""
    counted = (
        Counter(lead for *_, lead in windows.stretches(text))
        for text in texts.to_pylist()
    )
    return [
        [
            [*leads, *(lead for lead, times in leads.items() if times > 1)]
            for leads in counted
        ]
    ]


def _emit_suffixes(windows: _WindowScanner, batches: Batches) -> Iterator[Columns]:
    """The wanted suffixes of each text. Equal stretches of one text are settled here, and only one goes on."""
    for piece in slice_batches(batches, "text"):
        rows = []
        for row in piece.to_pylist():
            text = row["text"]
            wanted = set(row["leads"])
            firsts = {}
            again, earlier = [], {(0, len(text))} if row["copies"] > 1 else set()
            for start, end, anchor, lead in windows.stretches(text):
                if lead not in wanted:
                    continue
                stretch = text[start:end]
                if stretch in firsts:
                    earlier.add(firsts[stretch])
                    _add_span(again, start, end)
                else:
                    firsts[stretch] = start, end
                    rows.append((row["origin"], start, end, anchor - start, stretch))
            rows += [
                (row["origin"], *span, None, None)
                for span in _merge_spans([*earlier, *again])
            ]
        if rows:
            yield [list(column) for column in zip(*rows)]


def _sample_sort(
    findings: DataFrame, windows: _WindowScanner, bucket_rows: int
) -> DataFrame:
    """Splitters are only a few bytes long, except among suffixes that start alike so often that they must be split.

    There are at most four such starts per bucket, far fewer than the sample that the splitters are drawn from.
    """
    suffixes = findings.filter(F.col("anchor").isNotNull())
    whole = F.substring("stretch", F.col("anchor") + 1, windows.length)
    head = F.substring(whole, 1, min(_SPLITTER_BYTES, windows.lead))
    common = (
        suffixes.groupBy(F.xxhash64(head))
        .count()
        .filter(F.col("count") > bucket_rows / 4)
        .collect()
    )
    is_common = F.xxhash64(head).isin([start for start, _ in common])
    order = F.when(is_common, whole).otherwise(head), F.when(
        is_common, F.xxhash64("origin", "start")
    )
    buckets = suffixes.repartitionByRange(
        max(1, math.ceil(suffixes.count() / bucket_rows)), *order
    )
    return map_batches(buckets, partial(_compare_bucket, windows), _SPAN_SCHEMA)


def _compare_bucket(windows: _WindowScanner, batches: Batches) -> Iterator[Columns]:
    """The spans that repeat within a bucket, and the stretches at its boundaries, mirrored about position 0."""
    held = list(batches)
    if not held:
        return
    bucket = pa.concat_batches(held)
    data, offsets = to_utf8_bytes(bucket["stretch"])
    first = windows.reach - 1 - bucket["anchor"].to_numpy()
    columns = np.arange(windows.reach - 1 + windows.length)
    beyond = first + np.diff(offsets)
    aligned = np.zeros((len(bucket), len(columns)), np.uint8)
    aligned[(columns >= first[:, None]) & (columns < beyond[:, None])] = data
    repeated, at_boundary = _find_equal_windows(
        aligned, first, beyond - windows.length, windows
    )
    shift = bucket["start"].to_numpy() - first

    rows, start, end = _get_covered_ranges(repeated, windows.length)
    yield bucket["origin"].take(rows), shift[rows] + start, shift[rows] + end, *[
        [None] * len(rows)
    ] * 2
    rows, start, end = _get_covered_ranges(at_boundary, windows.length)
    stretches = [
        aligned[row, left:right][::-1].tobytes()
        for row, left, right in zip(rows, start, end)
    ]
    yield bucket["origin"].take(rows), -shift[rows] - end, -shift[
        rows
    ] - start, end - windows.length, stretches


def _find_equal_windows(
    aligned: np.ndarray, first: np.ndarray, last: np.ndarray, windows: _WindowScanner
) -> tuple[np.ndarray, np.ndarray]:
    """By row and starting column: the windows that have an equal, and one of each kind that touches a boundary.

    The rows of ``aligned`` have their anchors in one column, and windows that start from ``first`` to ``last``.
    """
    ahead = aligned[:, windows.reach - 1 :]
    behind = aligned[:, windows.length - 1 :: -1]
    order = multikey_quicksort(ahead)
    order_behind = multikey_quicksort(behind)
    shared_ahead = common_prefix_lengths(ahead[order])
    shared_behind = common_prefix_lengths(behind[order_behind])
    rank_behind = np.argsort(order_behind)[order]
    first = first[order]
    last = last[order]
    repeated, at_boundary = np.zeros((2, len(aligned), windows.reach), bool)
    for column in range(first.min(), last.max() + 1):
        ranks = np.flatnonzero((first <= column) & (column <= last))
        runs = np.cumsum(shared_ahead < windows.lead + column)
        runs_behind = np.cumsum(shared_behind < windows.length - column)
        kinds = np.unique_all(
            runs[ranks] * len(aligned) + runs_behind[rank_behind[ranks]]
        )
        repeated[order[ranks[kinds.counts[kinds.inverse_indices] > 1]], column] = True
        examples = ranks[kinds.indices]
        at_boundary[
            order[examples[(runs[examples] == 0) | (runs[examples] == runs[-1])]],
            column,
        ] = True
    return repeated, at_boundary


def _get_covered_ranges(
    starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows that have marked windows, and the columns that these cover. They overlap, as all hold the anchor."""
    rows = np.flatnonzero(starts.any(axis=1))
    return (
        rows,
        starts[rows].argmax(axis=1),
        starts.shape[1] - 1 - starts[rows, ::-1].argmax(axis=1) + length,
    )


def _find_cross_bucket_repeats(suffixes: DataFrame, length: int) -> DataFrame:
    """The windows that occur twice among these suffixes, to which every bucket gave one example of a kind."""
    steps = suffixes.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.length("stretch") - length))
    )
    start = F.col("start") + F.col("step")
    content = F.substring("stretch", F.col("step") + 1, length)
    single = steps.select(
        "origin",
        start.alias("start"),
        (start + length).alias("end"),
        content.alias("content"),
    )
    return single.withColumn(
        "equals", F.count("*").over(Window.partitionBy("content"))
    ).filter(F.col("equals") > 1)


def _add_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    if spans and start <= spans[-1][1]:
        spans[-1] = spans[-1][0], max(spans[-1][1], end)
    else:
        spans.append((start, end))


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        _add_span(runs, start, end)
    return runs


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    removed = [
        _merge_spans((span["start"], span["end"]) for span in found or ())
        for found in spans.to_pylist()
    ]
    kept = []
    for text, runs in zip(texts.cast(pa.binary()).fill_null(b"").to_pylist(), removed):
        edges = [0, *(edge for run in runs for edge in run), len(text)]
        kept.append(
            b"".join(text[start:end] for start, end in zip(edges[::2], edges[1::2]))
        )
    return removed, kept
