"""Named queries for marketing and financial reporting."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.aggregates import first_known
from patronage.functions.dates import (
    RECENT_PERIOD_YEARS,
    get_half_year_ends,
    period_start,
    subtract_years,
)
from patronage.plans import customers, rfm
from patronage.plans.accounts import group_by_account
from patronage.reports import (
    audiences,
    retention,
    sales,
    segment_changes,
    segments,
    star_schema,
)
from patronage.settings import MARKETING_SOURCES, QUARTER_CLOSE, Settings, SourceRule
from patronage.sources import open_sources
from patronage.sources.exports import ExportFolder
from patronage.sources.schemas import ADDRESSES, TRANSACTIONS
from patronage.sources.tables import COUNTRY_PARTITION_COLUMNS, replace_table
from patronage.workspace import materialize, resolve_output_folder

SECRET_ENV_VAR = "PSEUDONYM_SECRET"


def segment_distribution(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Count customers per country and segment."""
    return rfm.distribution(_load_scored_customers(spark, input_root, settings))


def segment_value_profile(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Summarize each segment's size, net sales, median customer value and mean recency."""
    return segments.profile_segment_value(
        _load_scored_customers(spark, input_root, settings)
    )


def segment_history(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
    half_years: int = 10,
) -> DataFrame:
    """Write and return each customer's segment history (SCD Type 2) over the most recent half-year ends."""
    sources = open_sources(spark, input_root, settings)
    snapshot_dates = get_half_year_ends(settings.as_of + timedelta(days=1), half_years)
    history_df = segment_changes.history(
        sources.addresses, sources.transactions, snapshot_dates, settings
    )
    return replace_table(
        history_df,
        resolve_output_folder(spark, output_root) / "segment_history",
        COUNTRY_PARTITION_COLUMNS,
    )


def dashboard_star_schema(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
    half_years: int = 10,
) -> DataFrame:
    """Publish the sales star schema and return each order with the customer's segment as of the order date."""
    sources = open_sources(spark, input_root, settings)
    target = resolve_output_folder(spark, output_root) / "sales_star"
    snapshot_dates = get_half_year_ends(settings.as_of + timedelta(days=1), half_years)
    star_schema.publish_star_schema(
        sources.addresses, sources.transactions, snapshot_dates, settings, target
    )
    return star_schema.read_star_schema(target)


def segment_migration(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return customer counts and net sales for each segment transition over the last year."""
    sources = open_sources(spark, input_root, settings)
    return segment_changes.compute_migration(
        sources.addresses,
        sources.transactions,
        subtract_years(settings.as_of, 1),
        settings,
    )


def segment_projection(
    spark: SparkSession,
    input_root: str,
    settings: Settings = QUARTER_CLOSE,
    years: int = 5,
) -> DataFrame:
    """Project segment sizes for the coming years, assuming last year's transition rates stay constant."""
    return segment_changes.project_segment_sizes(
        segment_migration(spark, input_root, settings), years
    )


def rfm_threshold_what_if(
    spark: SparkSession,
    input_root: str,
    settings: Settings = QUARTER_CLOSE,
    scenarios: Mapping[str, Mapping] = segments.SCENARIOS,
) -> DataFrame:
    """Compare segments under alternative thresholds. Each scenario holds overrides for ``Settings.updated``."""
    scenario_settings = {
        name: settings.updated(overrides) for name, overrides in scenarios.items()
    }
    return segments.compare_threshold_scenarios(
        _load_scored_customers(spark, input_root, settings), scenario_settings
    )


def quantile_rfm_scores(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Score buyers by per-country quintiles instead of fixed thresholds shared by all markets."""
    return segments.compute_quintile_scores(
        _load_scored_customers(spark, input_root, settings)
    )


def top_customers(
    spark: SparkSession,
    input_root: str,
    settings: Settings = QUARTER_CLOSE,
    limit: int = 20,
) -> DataFrame:
    """Return the highest-value customers per country and segment, for account managers."""
    sources = open_sources(spark, input_root, settings)
    customer_details = group_by_account(sources.addresses).agg(
        first_known("last_name"), first_known("city")
    )
    scored = rfm.add_scores(
        rfm.add_metrics(customer_details, sources.transactions, settings.as_of),
        settings,
    )
    return segments.get_top_customers(scored, limit).select(
        *segments.SEGMENT_KEYS,
        "value_rank",
        "customer_id",
        "last_name",
        "city",
        *rfm.LIFETIME_COLUMNS,
    )


def revenue_concentration(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Rank paying customers by net sales and assign ABC classes by cumulative share."""
    return segments.assign_abc_classes(
        _load_scored_customers(spark, input_root, settings)
    )


def winback_audience(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
    target_segments: Sequence[str] = audiences.WINBACK_SEGMENTS,
    rest_days: int = 30,
) -> DataFrame:
    """Export and return the win-back mailing list of high-value lapsed customers."""
    sources = open_sources(spark, input_root, settings)
    cooldown_start = settings.as_of - timedelta(days=rest_days - 1)
    tables = (
        sources.addresses,
        sources.transactions,
        sources.emails,
        sources.advertising,
        sources.preferences,
    )
    audience = materialize(
        audiences.build_mailing_list(*tables, settings, target_segments, cooldown_start)
    )
    export_folder = ExportFolder(resolve_output_folder(spark, output_root))
    export_folder.write(
        audience, audiences.WINBACK_EXPORT, sources.countries([ADDRESSES])
    )
    return audience


def pseudonymized_export(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
    secret: str | None = None,
) -> DataFrame:
    """Export and return pseudonymized customers. ``secret`` defaults to the ``PSEUDONYM_SECRET`` env variable."""
    secret = secret or os.environ.get(SECRET_ENV_VAR)
    if not secret:
        raise ValueError(f"pass a secret or set {SECRET_ENV_VAR}")
    sources = open_sources(spark, input_root, settings)
    pseudonymized = materialize(
        audiences.pseudonymize_customers(
            sources.addresses, sources.transactions, settings, secret
        )
    )
    ExportFolder(resolve_output_folder(spark, output_root)).write(
        pseudonymized, audiences.PSEUDONYMOUS_EXPORT
    )
    return pseudonymized


def sales_summary(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return the row count, customer count and net sales of the customer analysis per country."""
    sources = open_sources(spark, input_root, settings)
    return customers.sales_summary(
        customers.analysis(
            sources.addresses, sources.transactions, sources.advertising, settings
        )
    )


def sales_cube(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
) -> DataFrame:
    """Write and return sales by country, year, channel and age group, with all subtotals."""
    sources = open_sources(spark, input_root, settings)
    cube_df = sales.cube(sources.addresses, sources.transactions, settings)
    return replace_table(
        cube_df, resolve_output_folder(spark, output_root) / "sales_cube"
    )


def half_year_sales(spark: SparkSession, input_root: str) -> DataFrame:
    """Return gross sales, taxes, refunds and net sales per half-year, with a year-over-year comparison."""
    return sales.summarize_by_half_year(open_sources(spark, input_root).transactions)


def acquisition_source_value(
    spark: SparkSession,
    input_root: str,
    settings: Settings = QUARTER_CLOSE,
    source_rules: Sequence[SourceRule] = MARKETING_SOURCES,
) -> DataFrame:
    """Compare acquisition sources by conversion, lifetime value and first-year value."""
    sources = open_sources(spark, input_root, settings)
    return sales.summarize_by_acquisition_source(
        sources.addresses, sources.transactions, source_rules, settings.as_of
    )


def cohort_retention(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return monthly retention and net sales for each cohort of first-time buyers."""
    sources = open_sources(spark, input_root, settings)
    return retention.compute_cohort_retention(
        sources.addresses, sources.transactions, settings.as_of
    )


def rolling_active_customers(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Count active customers on each day of the recent period, for each recency threshold."""
    sources = open_sources(spark, input_root, settings)
    start_date = period_start(settings.as_of, RECENT_PERIOD_YEARS)
    horizons = settings.recency_bins.edges
    transactions = sources.dated(
        TRANSACTIONS, start_date - timedelta(days=max(horizons)), settings.as_of
    )
    return retention.active_customers(
        sources.addresses, transactions, start_date, settings.as_of, horizons
    )


def repurchase_survival(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Estimate repurchase rates of first-time buyers per acquisition source, accounting for right-censoring."""
    sources = open_sources(spark, input_root, settings)
    return retention.compute_repurchase_shares(
        sources.addresses, sources.transactions, settings.recency_bins.edges, settings
    )


def _load_scored_customers(
    spark: SparkSession, input_root: str, settings: Settings
) -> DataFrame:
    sources = open_sources(spark, input_root, settings)
    return rfm.score_customers(sources.addresses, sources.transactions, settings)
