"""Named queries that run a job. Without an ``output_root``, they write to a new subfolder of the shared folder."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from decimal import Decimal
from functools import partial
from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.labels import case_when
from patronage.functions.money import MONEY_TYPE
from patronage.jobs.attempt import Attempt, Stopped
from patronage.jobs.audit import read_exported_totals
from patronage.jobs.export_jobs import CUSTOMER_JOB, GROUPS_JOB, RFM_JOB, ExportJob
from patronage.jobs.journal import RunJournal
from patronage.jobs.runner import MODES, RunReport, run
from patronage.plans.accounts import ACCOUNT_KEYS, filter_identified
from patronage.reporting import create_local_df, log
from patronage.settings import QUARTER_CLOSE, Settings
from patronage.sources import open_sources
from patronage.sources.exports import ExportFolder
from patronage.sources.schemas import EMAILS
from patronage.workspace import materialize, resolve_output_folder

Countries = Sequence[str] | None


def customer_analysis(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
    countries: Countries = None,
) -> DataFrame:
    """Run the customer job and return one row per customer and order, with profile and advertising columns."""
    output = ExportFolder(resolve_output_folder(spark, output_root))
    return (
        Attempt(open_sources(spark, input_root, settings), output)
        .export(CUSTOMER_JOB, countries)
        .rows
    )


def rfm_segments(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
    countries: Countries = None,
) -> DataFrame:
    """Run the segmentation job and return each customer's metrics, scores, segment and group."""
    output = ExportFolder(resolve_output_folder(spark, output_root))
    return (
        Attempt(open_sources(spark, input_root, settings), output)
        .export(RFM_JOB, countries)
        .rows
    )


def customer_groups_export(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
    countries: Countries = None,
) -> DataFrame:
    """Export and return the basic six-group classification of every customer."""
    output = ExportFolder(resolve_output_folder(spark, output_root))
    return (
        Attempt(open_sources(spark, input_root, settings), output)
        .export(GROUPS_JOB, countries)
        .rows
    )


def legacy_customer_analysis(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
) -> DataFrame:
    """Run the customer job in legacy mode, reproducing older exports' inflated sums and media chosen by file order."""
    return customer_analysis(
        spark, input_root, output_root, replace(settings, legacy=True)
    )


def legacy_rfm_segments(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
) -> DataFrame:
    """Run the segmentation job in legacy mode, reproducing older exports' early cutoff and inflated sums."""
    return rfm_segments(spark, input_root, output_root, replace(settings, legacy=True))


def write_customer_analysis(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
    single_file: bool = False,
) -> DataFrame:
    """Export the customer analysis and return the records read back from the exported files."""
    output = ExportFolder(resolve_output_folder(spark, output_root), single_file)
    return _export_and_read_back(CUSTOMER_JOB, input_root, output, settings)


def write_rfm_segments(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
    single_file: bool = False,
) -> DataFrame:
    """Export the segments and return the records read back from the exported files."""
    output = ExportFolder(resolve_output_folder(spark, output_root), single_file)
    return _export_and_read_back(RFM_JOB, input_root, output, settings)


def multi_country_run(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
) -> DataFrame:
    """Run both jobs for every country and return each country's status and summary metrics."""
    run_report = _run_all_countries(
        spark, "complete", input_root, output_root, settings
    )
    sales = _get_sales_by_country(run_report)
    largest_segments = {
        row.country_code: row
        for row in run_report.report(RFM_JOB, "summary")
        if row.size_rank == 1
    }
    rows = [
        (country, "failed", *failure, *[None] * 5)
        for country, failure in run_report.failures.items()
    ]
    for country in run_report.successful:
        rfm_metrics = (
            (largest.total_customers, largest.customer_segment)
            if (largest := largest_segments.get(country))
            else (0, None)
        )
        rows.append((country, "ok", None, None, *sales[country], *rfm_metrics))
    return create_local_df(
        spark,
        rows,
        "country_code string, status string, failed_stage string, error string, analysis_rows bigint, "
        f"total_customers bigint, total_sales {MONEY_TYPE}, rfm_customers bigint, largest_segment string",
    )


def customer_only_run(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
) -> DataFrame:
    """Run the customer job for every country and return each country's status, sales and export path."""
    run_report = _run_all_countries(
        spark, "customer", input_root, output_root, settings
    )
    sales = _get_sales_by_country(run_report)
    paths = run_report.paths(CUSTOMER_JOB)
    rows = [(country, "failed", *[None] * 4) for country in run_report.failures]
    rows += [
        (country, "ok", *sales[country], paths[country])
        for country in run_report.successful
    ]
    summary_schema = f"total_rows bigint, total_customers bigint, total_sales {MONEY_TYPE}, output_path string"
    return create_local_df(
        spark, rows, f"country_code string, status string, {summary_schema}"
    )


def rfm_only_run(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
) -> DataFrame:
    """Run the segmentation job for every country and return each country's status and segment sizes."""
    run_report = _run_all_countries(spark, "rfm", input_root, output_root, settings)
    rows = [(country, "failed", *[None] * 4) for country in run_report.failures]
    rows += [
        (country, "ok", *segment_metrics)
        for country, *segment_metrics in run_report.report(RFM_JOB, "summary")
    ]
    summary_schema = "customer_segment string, customers bigint, total_customers bigint, size_rank int"
    return create_local_df(
        spark, rows, f"country_code string, status string, {summary_schema}"
    )


def resume_stopped_run(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
) -> DataFrame:
    """Exercise failure recovery: stop a run after its first country, resume it, and audit the published exports.

    The first attempt leaves a staged but unpublished export for the second country.
    """
    folder = resolve_output_folder(spark, output_root)
    run_id = f"drill-{settings.as_of}"
    countries = _list_countries_with_customers(spark, input_root, settings)
    journal = RunJournal(folder, run_id)
    run_attempt = partial(
        run,
        spark,
        "complete",
        countries,
        input_root,
        str(folder),
        settings,
        run_id=run_id,
        allow_empty_sources=True,
    )
    with suppress(Stopped):
        run_attempt(
            countries_at_once=1,
            should_stop=lambda: len(journal.finished()) >= len(MODES["complete"]),
        )
    _require_success(run_attempt())

    attempt_rows = [
        (entry.country, entry.export, entry.attempt) for entry in journal.finished()
    ]
    attempts_df = create_local_df(
        spark, attempt_rows, "country_code string, output_name string, attempt int"
    )
    totals = read_exported_totals(
        ExportFolder(folder, names=settings.export_names), countries
    )
    return totals.join(attempts_df, ["country_code", "output_name"])


def configured_run(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings_file: str | Path | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run both jobs using a settings file, and return each customer with columns from both exports.

    The default file, ``partner_feed.toml``, adds date formats and source patterns. The default ``run_id`` is
    derived from the as-of date. If the run already exists under the output root, it is resumed.
    """
    settings_path = (
        Path(settings_file)
        if settings_file
        else files(__package__) / "partner_feed.toml"
    )
    settings = Settings.from_toml(settings_path.read_text(encoding="utf-8"))
    countries = _list_countries_with_customers(spark, input_root, settings)
    folder = str(resolve_output_folder(spark, output_root))
    run_id = run_id or f"configured-{settings.as_of}"
    run_report = run(
        spark,
        "complete",
        countries,
        input_root,
        folder,
        settings,
        run_id=run_id,
        allow_empty_sources=True,
    )
    _require_success(run_report)

    profile_cols = (
        "registration_date",
        "age_group",
        "source_name",
        "channel_type",
        "last_advertising_date",
    )
    profiles = (
        run_report.rows(CUSTOMER_JOB)
        .groupBy(*ACCOUNT_KEYS, *profile_cols)
        .agg(F.min("order_date").alias("first_order_date"))
    )
    segments = run_report.rows(RFM_JOB).select(
        *ACCOUNT_KEYS, "recency", "monetary", "customer_segment", "customer_group"
    )
    email_counts = run_report.row_counts(CUSTOMER_JOB, EMAILS).items()
    email_count_expr = case_when(
        ((F.col("country_code") == country, count) for country, count in email_counts),
        0,
    )
    return profiles.join(segments, ACCOUNT_KEYS).withColumn(
        "country_email_rows", email_count_expr.cast("bigint")
    )


def _list_countries_with_customers(
    spark: SparkSession, input_root: str, settings: Settings
) -> list[str]:
    customers = filter_identified(open_sources(spark, input_root, settings).addresses)
    return [
        country for (country,) in customers.select("country_code").distinct().collect()
    ]


def _require_success(run_report: RunReport) -> None:
    if run_report.failures:
        raise RuntimeError(f"the run is incomplete: {run_report.failures}")


def _run_all_countries(
    spark: SparkSession,
    mode: str,
    input_root: str,
    output_root: str | None,
    settings: Settings,
) -> RunReport:
    folder = str(resolve_output_folder(spark, output_root))
    return run(
        spark,
        mode,
        input_root=input_root,
        output_root=folder,
        settings=settings,
        add_found_countries=True,
    )


def _get_sales_by_country(run_report: RunReport) -> dict[str, Sequence]:
    """Return each country's reported row count, customer count and net sales, or zeros if it has no customers."""
    sales_by_country = {
        row.country_code: row[1:] for row in run_report.report(CUSTOMER_JOB, "summary")
    }
    return dict.fromkeys(run_report.countries, (0, 0, Decimal(0))) | sales_by_country


def _export_and_read_back(
    job: ExportJob, input_root: str, output: ExportFolder, settings: Settings
) -> DataFrame:
    tables = job.read(open_sources(output.root.spark, input_root, settings))
    paths = output.write(materialize(job.plan(tables, settings)), job.export)
    log.info("wrote %s", ", ".join(paths.values()))
    return output.read_numbered(job.export, paths)
