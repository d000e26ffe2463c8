"""Named data quality queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.dates import OLDER_PERIOD_YEARS, period_start
from patronage.operators.reshape import union_with_label
from patronage.plans import customers
from patronage.quality import feed, integrity, profile, rules, sampling
from patronage.reporting import report
from patronage.settings import QUARTER_CLOSE, Settings
from patronage.sources import open_sources
from patronage.sources.schemas import SOURCE_COLUMNS
from patronage.workspace import materialize, resolve_output_folder


def quality_profile(
    spark: SparkSession,
    input_root: str,
    required: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Report row counts, missing columns, nulls and duplicate rows per raw source and country.

    By default, each source must have its declared columns and a ``customer_id``.
    """
    required = required or {
        table: (*columns, "customer_id") for table, columns in SOURCE_COLUMNS.items()
    }
    sources = open_sources(spark, input_root)
    return profile.profile_sources(
        sources.raw_tables({table: sources.columns(table) for table in required}),
        required,
    )


def validate_customer_analysis(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Run the customer job's output validation: row counts, missing columns, nulls and duplicates."""
    sources = open_sources(spark, input_root, settings)
    return profile.validate_analysis(
        customers.analysis(
            sources.addresses, sources.transactions, sources.advertising, settings
        )
    )


def contract_violations(spark: SparkSession, input_root: str) -> DataFrame:
    """Return every source value that violates an ID, date, amount or code rule, and log the counts per rule."""
    violations = materialize(
        rules.violations(open_sources(spark, input_root).raw_tables())
    )
    report(
        "violations", violations.groupBy("source_table", "country_code", "rule").count()
    )
    return violations


def strict_validation_gate(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Split every source into accepted and quarantined rows, and return the validation status per source and country."""
    return rules.validate_and_quarantine(
        open_sources(spark, input_root).raw_tables(),
        resolve_output_folder(spark, output_root),
    )


def stage_row_counts(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Count rows per country in every source and stage of both jobs, to locate row loss or join fan-out."""
    return integrity.count_rows_by_stage(
        open_sources(spark, input_root, settings).typed_tables(), settings.as_of
    )


def key_integrity_report(spark: SparkSession, input_root: str) -> DataFrame:
    """Report null, orphan and duplicate join keys in each source, which would drop or duplicate rows in a join."""
    return integrity.check_key_integrity(open_sources(spark, input_root).typed_tables())


def sales_reconciliation(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Reconcile net sales between the source, the customer export and the segment export, to the cent."""
    sources = open_sources(spark, input_root, settings)
    return integrity.reconcile_sales(
        sources.addresses, sources.transactions, sources.emails, settings.as_of
    )


def late_transactions(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return transactions that arrived after later-dated ones, flagging those that belong to an earlier half-year."""
    return feed.find_late_arrivals(
        open_sources(spark, input_root, settings).transactions, settings.as_of
    )


def daily_volume_anomalies(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Flag drops and spikes in each country's daily transaction volume over the five scoring years."""
    first_day = period_start(settings.as_of, OLDER_PERIOD_YEARS)
    return feed.detect_volume_anomalies(
        open_sources(spark, input_root, settings).transactions,
        first_day,
        settings.as_of,
    )


def validation_sample(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    size: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Write a reproducible sample of every source and country, and list the sampled rows."""
    raw_tables = open_sources(spark, input_root).raw_tables()
    samples = sampling.write_samples(
        raw_tables, resolve_output_folder(spark, output_root) / "sample", size, seed
    )
    return union_with_label(samples, "source_table").select(
        "source_table", "country_code", "row_seq", "group_rows"
    )
