"""Named queries that return approximate results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from patronage.plans import rfm
from patronage.settings import QUARTER_CLOSE, Settings
from patronage.sketches import estimates
from patronage.sources import open_sources
from patronage.sources.tables import replace_table
from patronage.workspace import resolve_output_folder


def approx_distinct_buyers(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Write a buyer sketch per country and month, and estimate buyers per month, half-year and all time."""
    monthly_sketches = estimates.build_monthly_buyer_sketches(
        open_sources(spark, input_root).transactions
    )
    return estimates.estimate_buyers_by_period(
        replace_table(
            monthly_sketches,
            resolve_output_folder(spark, output_root) / "buyer_sketches",
        )
    )


def approx_rfm_cut_points(
    spark: SparkSession,
    input_root: str,
    settings: Settings = QUARTER_CLOSE,
    percents: Sequence[int] = (20, 40, 60, 80, 99),
) -> DataFrame:
    """Estimate recency, frequency and monetary quantiles per country, for recalibrating the score bins."""
    sources = open_sources(spark, input_root, settings)
    return estimates.estimate_cut_points(
        rfm.score_customers(sources.addresses, sources.transactions, settings), percents
    )


def approx_heavy_accounts(
    spark: SparkSession, input_root: str, one_in: int = 1000
) -> DataFrame:
    """Find shared and bulk accounts with a disproportionate share of a country's transactions."""
    return estimates.find_heavy_hitters(
        open_sources(spark, input_root).transactions, one_in
    )


def approx_media_overlap(spark: SparkSession, input_root: str) -> DataFrame:
    """Estimate the number of accounts each advertising medium reaches and the pairwise audience overlap."""
    return estimates.estimate_media_overlap(open_sources(spark, input_root).advertising)
