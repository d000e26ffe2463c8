"""Skew-tolerant joins. A single hot key, such as a marketplace's shared account, may hold a third of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHILDREN_PER_SHARE = 20_000

_join_counter = count(1)


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only if both inputs were shuffled specifically for this join and nothing
    downstream relies on the join's partitioning. A dimension that has just been aggregated by ``keys``
    violates the first condition, and a later aggregation by ``keys`` the second. Packing the join keys
    into a struct satisfies both, at the cost of an extra shuffle of the smaller side. Spark still broadcasts
    a side that is small enough. Null keys never match; ``where`` is an additional join condition.
    """
    return _join_on_packed_keys(
        facts, _drop_null_keys(dimension, keys), keys, how, where
    )


def join_child_tables(
    parents: DataFrame, keys: Sequence[str], *child_tables: DataFrame
) -> DataFrame:
    """Left-join ``parents`` with each child table in turn, handling parents with very many children.

    AQE cannot split the right side of a left join. Each key without children therefore gets a null placeholder
    child, derived from the key columns alone, so that an inner join can be used instead.

    AQE also splits only very large partitions, so hot keys are salted up front: their children are hashed into
    buckets, and the parent row is replicated for each bucket.
    """
    parent_keys = parents.select(*keys).distinct()
    result = parents
    num_children = F.col("_children")
    num_salts = F.coalesce("_shares", F.lit(1))
    for table in child_tables:
        children = _drop_null_keys(table, keys)
        child_counts = children.groupBy(*keys).agg(F.count("*").alias("_children"))
        childless_keys = (
            parent_keys.join(child_counts, list(keys), "left")
            .filter(num_children.isNull())
            .select(*keys)
        )
        hot_keys = F.broadcast(
            child_counts.filter(num_children > CHILDREN_PER_SHARE).select(
                *keys, F.ceil(num_children / CHILDREN_PER_SHARE).alias("_shares")
            )
        )
        salt = F.when(
            num_salts > 1, F.pmod(F.xxhash64(*children.columns), num_salts)
        ).otherwise(0)
        salted = (
            skew_join(children, hot_keys, keys, "left")
            .withColumn("_share", salt)
            .drop("_shares")
        )
        replicated = skew_join(result, hot_keys, keys, "left").withColumn(
            "_share", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        # Force a sort-merge join: if the children were broadcast, one task would produce all rows of the largest parent.
        padded = salted.unionByName(
            childless_keys.withColumn("_share", F.lit(0)), allowMissingColumns=True
        ).hint("merge")
        result = _join_on_packed_keys(
            padded, replicated.drop("_shares"), [*keys, "_share"], "inner"
        ).drop("_share")
    return result


def _drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.filter(reduce(and_, (F.col(key).isNotNull() for key in keys)))


def _join_on_packed_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None = None,
) -> DataFrame:
    # The hash makes sorting cheap. A unique seed prevents this join from reusing an earlier join's partitioning.
    seed = F.lit(str(next(_join_counter)))
    right_names = {name: f"_right_{name}" for name in keys}
    left_key = F.struct(*keys)
    right_key = F.struct(*(F.col(right_names[name]).alias(name) for name in keys))
    keys_match = (F.xxhash64(seed, left_key) == F.xxhash64(seed, right_key)) & (
        left_key == right_key
    )
    joined = left.join(
        right.withColumnsRenamed(right_names),
        keys_match if where is None else keys_match & where,
        how,
    )
    return joined.drop(*right_names.values())


def date_bucket(day: str, days: int) -> Column:
    """Return the index of the date bucket containing ``day``, for buckets that are ``days`` days wide."""
    return F.floor(F.unix_date(day) / days)


def explode_following_buckets(day: str, days: int) -> Column:
    """Explode into the one or two date buckets that overlap the ``days`` days after ``day``."""
    return F.explode(
        F.sequence(F.floor((F.unix_date(day) + 1) / days), date_bucket(day, days) + 1)
    )


def join_preceding(
    events: DataFrame,
    event_date_col: str,
    prior_events: DataFrame,
    prior_date_col: str,
    keys: Sequence[str],
    days: int,
    where: Column | None = None,
) -> DataFrame:
    """Left-join each event to the ``prior_events`` with the same keys that occurred 1 to ``days`` days earlier.

    This is a bucketed range join: the date bucket is part of the join key, so each event is compared with
    two buckets of rows rather than the key's full history.
    """
    in_range = F.datediff(event_date_col, prior_date_col).between(1, days)
    return skew_join(
        events.withColumn("_span", date_bucket(event_date_col, days)),
        prior_events.withColumn(
            "_span", explode_following_buckets(prior_date_col, days)
        ),
        [*keys, "_span"],
        "left",
        in_range if where is None else in_range & where,
    ).drop("_span")
