"""Export job execution: compute, validate, write per country and report, with optional journaling."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from patronage.jobs.export_jobs import ORDERS, ExportJob, aggregate_shared_orders
from patronage.jobs.journal import PublishedExport, RunJournal
from patronage.operators.reshape import union_all
from patronage.reporting import log, report
from patronage.session import run_concurrently, default_options
from patronage.sources import Sources
from patronage.sources.exports import ExportFolder
from patronage.sources.schemas import TRANSACTIONS
from patronage.workspace import materialize

RowCounts = Mapping[str, Mapping[str, int]]

# Spark sizes tasks by compressed input bytes. These jobs expand that data, so use smaller partitions to keep
# a straggler task from leaving the other cores idle.
_SMALL_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


class Stopped(Exception):
    """Raised when an attempt is asked to stop. Unpublished output remains in its staging folder."""


@dataclass(frozen=True)
class JobResult:
    """A job's exact output rows, export paths by country, reports by title, and row counts by stage and country."""

    rows: DataFrame
    paths: Mapping[str, str]
    reports: Mapping[str, list[Row]]
    row_counts: RowCounts


@dataclass
class Attempt:
    """Runs export jobs using the settings of its ``sources``.

    With ``shares_orders``, the first job materializes the order-level aggregates and later jobs reuse them.
    ``should_stop`` is checked before each export is published, for example to stop when a maintenance window ends.
    """

    sources: Sources
    output: ExportFolder
    journal: RunJournal | None = None
    shares_orders: bool = False
    should_stop: Callable[[], bool] = lambda: False
    _orders: list[tuple[set[str], DataFrame]] = field(default_factory=list, init=False)

    def export(
        self, job: ExportJob, countries: Collection[str] | None = None
    ) -> JobResult:
        """Export the given countries (default: all) in one pass. Validation issues are logged but never block the write."""
        tables = job.read(self.sources, countries)
        with default_options(self.sources.spark, _SMALL_PARTITION_CONF):
            if self.shares_orders and countries:
                tables[ORDERS] = self._orders_of(tables[TRANSACTIONS], countries)
            plan = job.plan(tables, self.sources.settings)
            count_tasks = (
                partial(self.sources.row_counts, table, countries)
                for table in job.needs
            )
            (output_df, checkpoint_name), *source_counts = run_concurrently(
                self.sources.spark, [partial(self._store, plan), *count_tasks]
            )
        source_rows = dict(zip(job.needs, source_counts))
        staged, reports_and_counts = run_concurrently(
            self.sources.spark,
            [
                partial(self.output.stage, output_df, job.export),
                partial(_collect_job_reports, job, output_df, source_rows),
            ],
        )

        paths = {}
        for country in sorted({*staged.folders, *(countries or ())}):
            if self.should_stop():
                raise Stopped(
                    f"stopped before the {job.name} export of {country} was published"
                )
            paths[country] = staged.publish(country)
            log.info("%s: wrote %s to %s", job.name, country, paths[country])
            if self.journal:
                country_counts = {
                    table: by_country[country]
                    for table, by_country in source_rows.items()
                    if country in by_country
                }
                entry = PublishedExport(
                    country,
                    job.export.name,
                    self.journal.attempt,
                    paths[country],
                    checkpoint_name,
                    country_counts,
                )
                self.journal.record(entry)
        staged.scratch.discard()
        return JobResult(output_df, paths, *reports_and_counts)

    def recall(self, job: ExportJob, countries: Collection[str]) -> JobResult | None:
        """Validate and report on the given countries that the journal records as published, without writing anything."""
        published = self.journal.finished() if self.journal else []
        entries = [
            entry
            for entry in published
            if entry.export == job.export.name and entry.country in countries
        ]
        if not entries:
            return None
        output_df = union_all(
            self.journal.rows(entry.rows).filter(F.col("country_code") == entry.country)
            for entry in entries
        )
        source_rows = {
            table: {
                entry.country: entry.source_rows[table]
                for entry in entries
                if table in entry.source_rows
            }
            for table in job.needs
        }
        return JobResult(
            output_df,
            {entry.country: entry.path for entry in entries},
            *_collect_job_reports(job, output_df, source_rows),
        )

    def _store(self, df: DataFrame) -> tuple[DataFrame, str | None]:
        if not self.journal:
            return materialize(df, "zstd"), None
        checkpoint_name = self.journal.keep(df)
        return self.journal.rows(checkpoint_name), checkpoint_name

    def _orders_of(
        self, transactions: DataFrame, countries: Collection[str]
    ) -> DataFrame:
        for cached_countries, orders in self._orders:
            if cached_countries.issuperset(countries):
                return orders.filter(F.col("country_code").isin(list(countries)))
        orders = materialize(
            aggregate_shared_orders(transactions, self.sources.settings), "zstd"
        )
        self._orders.append((set(countries), orders))
        return orders


def _collect_job_reports(
    job: ExportJob, rows: DataFrame, source_rows: RowCounts
) -> tuple[dict[str, Sequence[Row]], RowCounts]:
    """Log and return the job's reports, and the row counts of its sources and its output."""

    def collect_report(title: str) -> list[Row]:
        return report(f"{job.name} {title}", job.reports[title](rows))

    report_tasks = [partial(collect_report, title) for title in job.reports]
    output_counts, *report_results = run_concurrently(
        rows.sparkSession, [rows.groupBy("country_code").count().collect, *report_tasks]
    )
    row_counts = {**source_rows, job.export.name: dict(output_counts)}
    for stage, by_country in row_counts.items():
        log.info("%s rows of %s: %s", job.name, stage, dict(sorted(by_country.items())))
    return dict(zip(job.reports, report_results)), row_counts
