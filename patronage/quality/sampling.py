"""Deterministic fixed-size samples for quick checks during development."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.ordering import top_n_per_group
from patronage.paths import SharedPath
from patronage.session import run_concurrently
from patronage.sources.tables import replace_table

SAMPLE_HASH_RANGE = 1 << 62


def sample_per_country(raw_df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows per country (all rows if fewer), adding the country's row count as ``group_rows``.

    Rows are ranked by a hash of the seed and ``row_seq`` and the lowest are selected, so the sample does not
    depend on the input's physical layout. A pre-filter limits the shuffle to about ``2 * size + 200`` rows per
    country; the probability that it leaves fewer than ``size`` rows is below 1e-60.
    """
    if size < 1:
        raise ValueError(f"the sample size must be positive, got {size}")
    row_counts = raw_df.groupBy("country_code").agg(F.count("*").alias("group_rows"))
    row_hash = F.pmod(F.xxhash64(F.lit(seed), "row_seq"), F.lit(SAMPLE_HASH_RANGE))
    with_counts = raw_df.join(
        F.broadcast(row_counts), "country_code"
    )  # Safe to broadcast: one row per country
    candidates = with_counts.filter(
        row_hash / SAMPLE_HASH_RANGE * F.col("group_rows") <= 2 * size + 200
    )
    sampled = top_n_per_group(
        candidates, ["country_code"], [row_hash, "row_seq"], size, "_draw"
    )
    return sampled.select(*raw_df.columns, "group_rows")


def write_samples(
    raw_tables: Mapping[str, DataFrame], folder: SharedPath, size: int, seed: int
) -> dict[str, DataFrame]:
    """Write a sample of each source table to ``folder``, which can then be used as the input root of any job."""
    writes = [
        partial(
            replace_table,
            sample_per_country(raw_df, size, seed),
            folder / f"{table}.parquet",
        )
        for table, raw_df in raw_tables.items()
    ]
    return dict(zip(raw_tables, run_concurrently(folder.spark, writes)))
