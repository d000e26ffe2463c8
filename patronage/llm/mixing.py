"""Mix data sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue with one copy of its documents per epoch, reshuffled pseudo-randomly for every epoch. A copy's
virtual finish time is the cumulative word count up to and including it, divided by its source's target. All copies are
range-sorted by finish time and the stream is truncated at the budget, so every prefix also has the target proportions.

Both running totals are computed over equally sized ranges, so a large source is never sorted by a single task. Only
ids and sizes are sorted; the texts are joined back once, at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.texts import WORD_PATTERN
from patronage.operators.joins import skew_join
from patronage.operators.ordering import (
    RunningAggregate,
    add_running_aggregates,
    add_running_aggregates_by_range,
)
from patronage.session import get_shuffle_partitions
from patronage.workspace import materialize

WeightFunction = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source in ``weights``, falling back to ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return add_weights


def weights_round_robin(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = add_running_aggregates(
            sources,
            [],
            [F.asc_nulls_last("source")],
            place=RunningAggregate.sum(F.lit(1)),
        )
        weight_index = (F.col("place") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
        ).drop("place")

    return add_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix.

    ``sized`` has one row per input row, ``targets`` one per source and ``schedule`` one per sampled copy, with its
    ``epoch`` and ``position`` (its word offset in the stream).
    """

    documents: DataFrame
    sized: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken (words, including repeats), copies and source per input row."""
        copy_counts = self.schedule.groupBy("item").agg(F.count("*").alias("copies"))
        joined = skew_join(
            skew_join(self.sized, copy_counts, ["item"], "left"),
            self.targets,
            ["queue"],
        )
        num_copies = F.zeroifnull("copies")
        return joined.select(
            "item.doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * num_copies).alias("taken"),
            num_copies.alias("copies"),
            "queue.source",
        )

    def stream(self) -> DataFrame:
        """Return each input row once per sampled copy, with ``epoch`` and ``position``. Sort by position for training."""
        keyed_rows = self.documents.select(
            _item_key().alias("item"), F.struct("*").alias("row")
        )
        scheduled_row = (
            F.col("row")
            .withField("epoch", F.col("epoch"))
            .withField("position", F.col("position"))
        )
        return (
            skew_join(keyed_rows, self.schedule, ["item"])
            .select(scheduled_row.alias("row"))
            .select("row.*")
        )


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``documents`` (doc_id, source, text) containing ``budget`` times their total word count.

    The budget is allocated to sources by weight. Each source is capped at ``epochs`` times its word count, and any
    shortfall is redistributed to the others. Documents are never split: the stream ends at the document boundary
    nearest to the budget. The result is deterministic for the same rows and seed.

    Null is a valid source and a valid id. Null or blank texts have size 0 and are never sampled, nor are sources
    without a positive weight. Duplicate rows (same id, source and text) all count and are sampled together. Ties in
    finish time are broken by source.
    """
    if budget < 0 or epochs < 1:
        raise ValueError(
            "the budget must not be negative, and there must be at least one epoch"
        )
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    doc_sizes = materialize(
        documents.select(
            _item_key().alias("item"),
            F.struct("source").alias("queue"),
            word_count.alias("size"),
        )
    )
    sources = materialize(
        weight_fn(
            doc_sizes.groupBy("queue.source").agg(F.sum("size").alias("source_size"))
        )
    )

    word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    capacity = F.col("source_size") * epochs
    weight = F.greatest("weight", F.lit(0.0))
    target = F.least(
        capacity.cast("double"),
        weight * _compute_words_per_weight(sources, capacity, weight, word_budget),
    )
    targets = sources.select(
        F.struct("source").alias("queue"), "source_size", target.alias("target")
    )
    return MixPlan(
        documents,
        doc_sizes,
        targets,
        _build_schedule(doc_sizes, targets, word_budget, epochs, seed),
    )


def _item_key() -> Column:
    return F.struct(
        "doc_id", F.xxhash64(F.isnull("source"), "source", "text").alias("content")
    )


def _compute_words_per_weight(
    sources: DataFrame, capacity: Column, weight: Column, word_budget: float
) -> float:
    """Compute the words per unit of weight by water-filling, redistributing the shortfall of exhausted sources."""
    level = 0.0
    while True:
        is_exhausted = capacity <= weight * level
        exhausted_words, active_weight = sources.agg(
            F.sum(F.when(is_exhausted, capacity)), F.sum(F.when(~is_exhausted, weight))
        ).first()
        next_level = (
            (word_budget - (exhausted_words or 0)) / active_weight
            if active_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _build_schedule(
    doc_sizes: DataFrame, targets: DataFrame, word_budget: float, epochs: int, seed: int
) -> DataFrame:
    items = (
        doc_sizes.filter(F.col("size") > 0)
        .groupBy("queue", "item")
        .agg(F.sum("size").alias("size"))
    )
    copies = items.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))
    )
    shuffled = copies.withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "item"))
    words_before = RunningAggregate.sum(F.col("size"))

    # The ``lot`` hashes are uniform, so their high bits partition each queue into equal ranges without sampling.
    range_bits = get_shuffle_partitions(doc_sizes.sparkSession).bit_length()
    range_id = F.shiftleft(F.col("epoch").cast("long"), range_bits) + F.shiftright(
        "lot", 64 - range_bits
    )
    with_ranges = shuffled.withColumn("_range", range_id)
    with_offsets = add_running_aggregates_by_range(
        with_ranges, ["queue"], ["lot", "item"], ahead=words_before
    )
    with_finish_times = skew_join(
        with_offsets, targets.filter(F.col("target") > 0), ["queue"]
    ).select(
        "queue",
        "item",
        "epoch",
        "size",
        ((F.col("ahead") + F.col("size")) / F.col("target")).alias("finish"),
    )
    with_positions = add_running_aggregates(
        with_finish_times, [], ["finish", "queue"], position=words_before
    )
    return with_positions.filter(
        F.col("position") + F.col("size") / 2 <= word_budget
    ).select("item", "epoch", "position")
