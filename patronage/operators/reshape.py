"""Helpers to union DataFrames and densify sparse ones."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union the DataFrames, prepending a ``label`` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()
    )


def explode_date_range(
    df: DataFrame, date_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Repeat each row for every calendar day from ``start_date`` to ``end_date``, inclusive."""
    return df.withColumn(
        date_col, F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
    )


def add_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows behind a generator that blocks predicate pushdown and column pruning.

    Use this before filtering on expensive columns or reading a DataFrame in several branches of one plan. Otherwise
    Spark re-evaluates a column for each reference in the filter, and gives each branch its own pruned copy of the plan.
    """
    return df.select(F.inline(F.array(F.struct("*"))))
