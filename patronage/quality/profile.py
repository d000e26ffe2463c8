"""Basic table profiling: row counts, missing columns, null counts and duplicate rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.aggregates import sum_counts
from patronage.operators.joins import skew_join
from patronage.operators.reshape import union_with_label, union_all
from patronage.session import run_concurrently
from patronage.workspace import materialize

# Columns required by downstream consumers of the customer export.
REQUIRED_ANALYSIS_COLUMNS = (
    "customer_id",
    "salutation",
    "first_name",
    "last_name",
    "age_group",
    "city",
    "total_net_sales",
    "country",
)


def profile(
    rows: DataFrame,
    required: Sequence[str],
    by: Sequence[str] = (),
    key: Sequence[str] | None = None,
    telling: Sequence[str] = (),
) -> DataFrame:
    """Return one profile row per ``by`` group and required column. Missing columns are reported without raising.

    ``duplicate_rows`` counts rows that match an earlier row on all columns, or on ``key`` if provided.
    Rows are first grouped by a hash of those columns, and only rows that share a hash are compared in full.
    ``telling`` is an optional, nearly unique subset of those columns. If all of them are present, only they and
    ``by`` are hashed; this does not affect the result.
    """
    present_cols = [name for name in dict.fromkeys(required) if name in rows.columns]
    compare_cols = list(dict.fromkeys([*by, *(key or rows.columns)]))
    hash_cols = (
        [*by, *telling]
        if telling and set(telling) <= set(compare_cols)
        else compare_cols
    )
    hashed = rows.withColumn("_hash", F.xxhash64(*hash_cols) if hash_cols else F.lit(0))
    count_aggs = {"_copies": F.count("*")} | {
        f"_filled_{i}": F.count(name) for i, name in enumerate(present_cols)
    }
    counts_by_hash = hashed.groupBy(*by, "_hash").agg(
        *(count.alias(name) for name, count in count_aggs.items())
    )
    collapsed_counts = materialize(
        counts_by_hash.groupBy(
            *by, F.when(F.col("_copies") > 1, F.col("_hash")).alias("_hash")
        ).agg(*(F.sum(name).alias(name) for name in count_aggs))
    )
    partial_counts = collapsed_counts.withColumn("_repeats", F.lit(0))
    duplicate_hashes = collapsed_counts.select("_hash").dropna()
    if not duplicate_hashes.isEmpty():
        duplicate_candidates = skew_join(
            hashed, duplicate_hashes, ["_hash"], "left_semi"
        )
        duplicate_counts = duplicate_candidates.groupBy(*compare_cols).agg(
            (F.count("*") - 1).alias("_repeats")
        )
        partial_counts = union_all(
            [partial_counts, duplicate_counts.select(*by, "_repeats")]
        )
    total_rows = sum_counts("_copies")
    null_counts = {
        name: total_rows - sum_counts(f"_filled_{i}")
        for i, name in enumerate(present_cols)
    }
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(name not in present_cols).alias("is_missing"),
            null_counts.get(name, F.lit(None).cast("bigint")).alias("null_count"),
        )
        for name in dict.fromkeys(required)
    ]
    summary = partial_counts.groupBy(*by).agg(
        F.array(*column_stats).alias("_findings"),
        total_rows.alias("total_rows"),
        sum_counts("_repeats").alias("duplicate_rows"),
    )
    return summary.select(*by, F.inline("_findings"), "total_rows", "duplicate_rows")


def profile_sources(
    raw_tables: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Profile each raw source by country."""
    spark = next(iter(raw_tables.values())).sparkSession
    profile_tasks = (
        partial(profile, df.drop("row_seq"), required[table], by=["country_code"])
        for table, df in raw_tables.items()
    )
    return union_with_label(
        dict(zip(raw_tables, run_concurrently(spark, profile_tasks))), "source_table"
    )


def validate_analysis(analysis_rows: DataFrame) -> DataFrame:
    """Profile the customer export by country."""
    return profile(
        analysis_rows,
        REQUIRED_ANALYSIS_COLUMNS,
        by=["country_code"],
        telling=["customer_id", "order_id"],
    )


def row_counts(tables: Mapping[str, DataFrame], label: str = "stage") -> DataFrame:
    """Return the ``row_count`` of each named table by country. Only the country column is read."""
    countries = union_with_label(
        {name: df.select("country_code") for name, df in tables.items()}, label
    )
    return countries.groupBy("country_code", label).agg(F.count("*").alias("row_count"))
