"""Order-dependent operators for groups too large to process in a single window partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.joins import skew_join
from patronage.workspace import materialize


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Column | str = "row_seq"
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire first row by ``order``, including nulls. Null keys compare equal."""
    value_cols = [name for name in df.columns if name not in keys]
    first_rows = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), order).alias("_first")
    )
    return first_rows.select(*keys, "_first.*").select(*df.columns)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``rank_col``.

    Spark pushes the limit below the shuffle, so a group's task receives only each input partition's top rows.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= limit)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results can be merged. A null partial result represents empty input."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column) -> RunningAggregate:
        """Return a running sum of an integer column, which is 0 for a group's first row."""
        return cls(
            value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
        )

    @classmethod
    def max(cls, value: Column) -> RunningAggregate:
        """Return a running maximum, which is null for a group's first row."""
        return cls(value, F.max, F.greatest)


def add_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add each aggregate over the strictly preceding rows of the group. ``order`` must have no ties.

    The rows are range-partitioned evenly. Each result combines the totals of the preceding ranges with a window
    over the row's own range, so no task sorts more than one range. Range boundaries are sampled, so the rows
    are materialized to give both downstream branches and any retried task the same partitioning.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    return add_running_aggregates_by_range(
        partitioned_df, group_cols, order, **aggregates
    )


def add_running_aggregates_by_range(
    partitioned_df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Like ``add_running_aggregates``, for rows with an existing ``_range`` that is non-decreasing along ``order``."""
    range_keys = [*group_cols, "_range"]
    preceding_ranges = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    totals = partitioned_df.groupBy(*range_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    offsets = totals.withColumns(
        {
            name: agg.aggregate(name).over(preceding_ranges)
            for name, agg in aggregates.items()
        }
    )
    results = {
        name: agg.combine(F.col(name), agg.aggregate(agg.value).over(preceding_rows))
        for name, agg in aggregates.items()
    }
    return partitioned_df.join(offsets, range_keys).withColumns(results).drop("_range")


def compute_value_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the rank range of each distinct value per group, for computing exact medians and quantiles.

    In ascending order, the value occupies ranks ``first_rank`` to ``last_rank`` out of ``group_rows``.
    """
    counts = df.groupBy(*group_cols, value_col).count()
    ranked = add_running_aggregates(
        counts, group_cols, [value_col], smaller=RunningAggregate.sum(F.col("count"))
    )
    group_sizes = ranked.groupBy(*group_cols).agg(F.sum("count").alias("group_rows"))
    return skew_join(ranked, group_sizes, group_cols).select(
        *group_cols,
        value_col,
        (F.col("smaller") + 1).alias("first_rank"),
        (F.col("smaller") + F.col("count")).alias("last_rank"),
        "group_rows",
    )
