"""Aggregate functions based on source file order.

Spark's ``first`` and ``last`` are non-deterministic after a shuffle, so these order by ``row_seq`` instead.
Unlike window functions, they use partial aggregation before the shuffle, so hot keys do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions import as_column


def first_known(name: str) -> Column:
    """Return the column's first non-null value in file order, aliased to the column name."""
    return F.min_by(name, F.when(F.col(name).isNotNull(), F.col("row_seq"))).alias(name)


def last_non_null(name: str, order_by: Column | None = None) -> Column:
    """Return the column's last non-null value in file order (or by ``order_by``), aliased to the column name."""
    sort_key = F.col("row_seq") if order_by is None else order_by
    return F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)


def sum_counts(count: Column | str, condition: Column | None = None) -> Column:
    """Sum a count column, optionally filtered by ``condition``. Return 0 if there are no values."""
    count_col = as_column(count)
    return F.coalesce(
        F.sum(count_col if condition is None else F.when(condition, count_col)),
        F.lit(0),
    )
