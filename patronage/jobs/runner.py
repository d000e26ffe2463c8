"""Entry point for running the jobs across countries, with per-country failure isolation."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession

from patronage.jobs.attempt import Attempt, JobResult
from patronage.jobs.export_jobs import CUSTOMER_JOB, RFM_JOB, ExportJob
from patronage.jobs.journal import RunJournal
from patronage.operators.reshape import union_all
from patronage.paths import SharedPath
from patronage.reporting import first_line, create_local_df, log
from patronage.settings import DEFAULT_COUNTRIES, Settings
from patronage.sources import open_sources
from patronage.sources.dialect import SHOP_DIALECT, CsvDialect
from patronage.sources.exports import ExportFolder
from patronage.sources.schemas import raw_schema, typed
from patronage.sources.tables import recover_outputs

MODES = {
    "complete": (CUSTOMER_JOB, RFM_JOB),
    "customer": (CUSTOMER_JOB,),
    "rfm": (RFM_JOB,),
}


class JobFailure(NamedTuple):
    """The name of the job that failed for a country, and the error message."""

    job: str
    error: str


@dataclass
class RunReport:
    """The results and failures of a run. A country that fails in a later job keeps its exports from earlier jobs."""

    spark: SparkSession
    settings: Settings
    countries: Sequence[str]
    started: datetime
    ended: datetime | None = None
    failures: dict[str, JobFailure] = field(default_factory=dict)
    results: dict[str, list[JobResult]] = field(default_factory=dict)

    @property
    def successful(self) -> list[str]:
        return [country for country in self.countries if country not in self.failures]

    @property
    def duration(self) -> timedelta:
        return (self.ended or datetime.now(UTC)) - self.started

    def paths(self, job: ExportJob) -> dict[str, str]:
        """Return the job's export paths by country."""
        return {
            country: path
            for result in self.results.get(job.name, [])
            for country, path in result.paths.items()
        }

    def report(self, job: ExportJob, title: str) -> list[Row]:
        """Return the rows of the named report for all countries that the job exported."""
        return sorted(
            (
                row
                for result in self.results.get(job.name, [])
                for row in result.reports[title]
            ),
            key=str,
        )

    def row_counts(self, job: ExportJob, stage: str) -> dict[str, int]:
        """Return row counts by country for one of the job's sources or for its export."""
        results = self.results.get(job.name, [])
        return {
            country: count
            for result in results
            for country, count in result.row_counts[stage].items()
        }

    def rows(self, job: ExportJob) -> DataFrame:
        """Return the job's output rows for the countries that succeeded in every job of the run."""
        if job.name not in self.results:
            empty_tables = {
                table: typed(create_local_df(self.spark, [], raw_schema(table).toDDL()))
                for table in job.needs
            }
            return job.plan(empty_tables, self.settings)
        output_df = union_all(result.rows for result in self.results[job.name])
        return output_df.filter(output_df.country_code.isin(self.successful))


def run(
    spark: SparkSession,
    mode: str = "complete",
    countries: Sequence[str] = DEFAULT_COUNTRIES,
    input_root: str | None = None,
    output_root: str | None = None,
    settings: Settings | None = None,
    *,
    add_found_countries: bool = False,
    allow_empty_sources: bool = False,
    single_file: bool = False,
    dialect: CsvDialect = SHOP_DIALECT,
    run_id: str | None = None,
    countries_at_once: int | None = None,
    should_stop: Callable[[], bool] = lambda: False,
) -> RunReport:
    """Run the customer job, the segmentation job or both.

    The roots default to the environment variables ``DATA_PATH`` and ``OUTPUT_PATH``, and the settings use
    today's date by default. ``add_found_countries`` also runs every other country found in the input. A country
    with no rows in a source fails unless ``allow_empty_sources`` is set.

    With a ``run_id``, progress is journaled. Reusing the id resumes the run with its original settings, writes
    only the unfinished exports, and reports on all exports. Countries in the same batch share source scans, but
    larger batches lose more work if the run crashes or ``should_stop`` causes it to raise ``Stopped``.
    """
    if mode not in MODES:
        raise ValueError(f"the mode must be one of {', '.join(MODES)}, got {mode!r}")
    started_at = datetime.now(UTC)
    jobs = MODES[mode]
    settings = settings or Settings()
    folder = SharedPath(spark, _resolve_root(output_root, "OUTPUT_PATH"))
    recover_outputs(folder)
    journal = RunJournal(folder, run_id) if run_id else None
    settings = journal.settings(settings) if journal else settings
    sources = open_sources(
        spark, _resolve_root(input_root, "DATA_PATH"), settings, dialect
    )
    output = ExportFolder(folder, single_file, dialect, settings.export_names)
    attempt = Attempt(
        sources, output, journal, len(jobs) > 1 and not settings.legacy, should_stop
    )

    found_countries = sources.countries({table for job in jobs for table in job.needs})
    run_report = RunReport(
        spark,
        settings,
        sorted({*countries, *(found_countries if add_found_countries else ())}),
        started_at,
    )
    log.info(
        "%s run as of %s started at %s for %s",
        mode,
        settings.as_of,
        started_at,
        run_report.countries,
    )
    batch_size = countries_at_once or max(len(run_report.countries), 1)
    for start in range(0, len(run_report.countries), batch_size):
        batch = run_report.countries[start : start + batch_size]
        for job in jobs:
            source_errors = (
                {} if allow_empty_sources else sources.problems(job.needs, batch)
            )
            run_report.failures.update(
                (country, JobFailure(job.name, error))
                for country, error in source_errors.items()
            )
            _run_isolating_failures(
                attempt,
                job,
                [country for country in batch if country not in source_errors],
                run_report,
            )
            batch = [country for country in batch if country not in run_report.failures]

    run_report.ended = datetime.now(UTC)
    for country, failure in run_report.failures.items():
        log.error("%s failed in the %s job: %s", country, *failure)
    log.info(
        "run ended at %s after %s; successful: %s",
        run_report.ended,
        run_report.duration,
        run_report.successful,
    )
    return run_report


def _resolve_root(path: str | None, env_var: str) -> str:
    root = path or os.environ.get(env_var)
    if not root:
        raise ValueError(f"pass the folder as an argument or set {env_var}")
    return root


def _run_isolating_failures(
    attempt: Attempt, job: ExportJob, countries: Sequence[str], run_report: RunReport
) -> None:
    """Run all unfinished countries as one Spark job. On failure, bisect the list to isolate the failing countries."""
    if previous_result := attempt.recall(job, countries):
        run_report.results.setdefault(job.name, []).append(previous_result)
        countries = [
            country for country in countries if country not in previous_result.paths
        ]
    if not countries:
        return
    try:
        result = attempt.export(job, countries)
    except (PySparkException, Py4JJavaError, OSError, ValueError) as error:
        log.warning(
            "the %s job failed for %s",
            job.name,
            countries,
            exc_info=len(countries) == 1,
        )
        if len(countries) == 1:
            run_report.failures[countries[0]] = JobFailure(job.name, first_line(error))
        else:
            middle = len(countries) // 2
            _run_isolating_failures(attempt, job, countries[:middle], run_report)
            _run_isolating_failures(attempt, job, countries[middle:], run_report)
    else:
        run_report.results.setdefault(job.name, []).append(result)
