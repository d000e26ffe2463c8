"""Repartitioning helpers that choose the partition count from the downstream workload.

Adaptive query execution coalesces partitions by compressed size. It cannot anticipate that rows are about to be
widened or exploded, but it respects an explicit partition count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 250_000


def estimate_num_partitions(spark: SparkSession, load: int) -> int:
    """Return the number of partitions needed for ``load`` rows, with at least one per core."""
    return max(math.ceil(load / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, keys: Sequence, load: int) -> DataFrame:
    """Hash-partition by ``keys`` for a step that processes ``load`` rows in total. Spark sizes small workloads itself."""
    if load <= ROWS_PER_TASK:
        return df.repartition(*keys)
    return df.repartition(estimate_num_partitions(df.sparkSession, load), *keys)


def repartition_by_range(df: DataFrame, order: Sequence, load: int) -> DataFrame:
    """Like ``spread``, but range-partition by ``order``."""
    if load <= ROWS_PER_TASK:
        return df.repartitionByRange(*order)
    return df.repartitionByRange(estimate_num_partitions(df.sparkSession, load), *order)
