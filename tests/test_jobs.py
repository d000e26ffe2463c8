"""Tests for the job entry point, the CLI, and failed or interrupted runs."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from patronage import cli
from patronage.jobs import CUSTOMER_JOB, RFM_JOB, Attempt, queries, run
from patronage.settings import QUARTER_CLOSE, Bins
from patronage.sources import open_sources
from patronage.sources.exports import ExportFolder, StagedExport
from patronage.sources.schemas import (
    ADDRESSES,
    ADVERTISING,
    GROUPS,
    SOURCE_COLUMNS,
    TRANSACTIONS,
    source_path,
)
from tests.comparison import assert_matches_sql, run_sql_definition
from tests.failures import Outage
from tests.shop import (
    sort_rows,
    padded,
    make_customer_row,
    collect_sorted_rows,
    make_transaction_row,
    write_csv_folders,
    write_file,
    write_parquet_tables,
)


def make_single_customer_tables(*countries):
    tables = {
        table: [make_customer_row(1, country_code=country) for country in countries]
        for table in SOURCE_COLUMNS
    }
    return tables | {
        TRANSACTIONS: [
            make_transaction_row(1, "2025-09-20", 250, "A", country_code=country)
            for country in countries
        ]
    }


def test_complete_run_reports_every_country(spark, small, folder):
    outcomes_df = queries.multi_country_run(spark, small, str(folder))
    assert_matches_sql(outcomes_df.drop("error"), "country_outcomes", small)
    errors = dict(collect_sorted_rows(outcomes_df, "country_code", "error"))
    assert errors["F01"] is None and "email_preferences" in errors["F05"]
    assert [name for name in folder.names() if "F05" in name] == [
        "customer_analysis_F05.csv"
    ]


def test_country_without_customers_succeeds_with_zero_totals(spark, awkward):
    assert_matches_sql(
        queries.multi_country_run(spark, awkward).drop("error"),
        "country_outcomes",
        awkward,
    )


def test_customer_only_run_reports_outcomes_and_output_paths(spark, awkward):
    outcomes_df = queries.customer_only_run(spark, awkward)
    assert_matches_sql(
        outcomes_df.drop("output_path"), "country_sales_outcomes", awkward
    )
    for status, path in collect_sorted_rows(outcomes_df, "status", "output_path"):
        assert Path(path).exists() if status == "ok" else path is None


def test_run_reports_outcomes_when_all_countries_fail(spark, tmp_path):
    outcomes_df = queries.multi_country_run(
        spark, write_parquet_tables(tmp_path, {ADDRESSES: [make_customer_row(1)]})
    )
    assert set(
        collect_sorted_rows(outcomes_df, "status", "failed_stage", "total_sales")
    ) == {("failed", "customer", None)}


def test_end_to_end_csv_run_isolates_country_failures(
    spark, tmp_path, folder, monkeypatch
):
    root = tmp_path / "in"
    tables = make_single_customer_tables("F01", "F02", "F03", "F04")
    write_csv_folders(root, tables | {GROUPS: tables[GROUPS][:2]})
    write_file(
        root / source_path(ADVERTISING, "F04"), b"customer_id;advertising_date\n"
    )
    write_file(
        root / source_path(GROUPS, "F02"),
        b"note;customer_group;customer_id\nx;Gro\xe1;1.0\nx;later;1\n",
    )
    # F03 passes header validation and fails only when its part files are read together with the other countries'.
    write_file(
        root / source_path(GROUPS, "F03") / "1", b"customer_id;customer_group\n1;a\n"
    )
    write_file(root / source_path(GROUPS, "F03") / "2", b"something;else\n1;a\n")
    monkeypatch.setenv("DATA_PATH", str(root))
    monkeypatch.setenv("OUTPUT_PATH", str(folder))

    outcome = run(spark, settings=QUARTER_CLOSE)

    assert outcome.successful == ["F01", "F02"]
    assert {country: failure.job for country, failure in outcome.failures.items()} == {
        "F03": "rfm",
        "F04": "customer",
    }
    assert outcome.started + outcome.duration == outcome.ended
    assert list(outcome.paths(CUSTOMER_JOB)) == ["F01", "F02", "F03"]
    segments_df = ExportFolder(folder).read(RFM_JOB.export, outcome.successful)
    assert collect_sorted_rows(
        segments_df, "country_code", "monetary", "customer_group"
    ) == [("F01", 250, None), ("F02", 250, "Groß")]


def test_job_reports_row_counts_validation_and_totals(spark, tmp_path, folder):
    sources = open_sources(
        spark,
        write_parquet_tables(
            tmp_path / "in", make_single_customer_tables("F01", "F02")
        ),
    )
    result = Attempt(sources, ExportFolder(folder)).export(CUSTOMER_JOB, ["F02"])
    reports = result.reports
    assert [tuple(row) for row in reports["summary"]] == [("F02", 1, 1, 250)]
    assert result.row_counts == dict.fromkeys(
        [*CUSTOMER_JOB.needs, "customer_analysis"], {"F02": 1}
    )
    assert {row.column_name for row in reports["validation"] if row.null_count} == {
        "first_name",
        "last_name",
        "city",
    }
    assert folder.names() == ["customer_analysis_F02.csv"]


def test_group_export_does_not_overwrite_groups_source_file(spark, tmp_path):
    root = write_csv_folders(tmp_path, make_single_customer_tables("F01"))
    original_bytes = (tmp_path / source_path(GROUPS, "F01")).read_bytes()
    queries.customer_groups_export(spark, root, output_root=root)
    assert (tmp_path / "customer_groups_F01.csv").exists()
    assert (tmp_path / source_path(GROUPS, "F01")).read_bytes() == original_bytes


def test_resumed_run_matches_totals_of_uninterrupted_run(spark, awkward):
    expected = []
    for name, amount_column in (
        ("customer_analysis", "total_net_sales"),
        ("rfm_segments", "monetary"),
    ):
        rows = run_sql_definition(name, awkward)
        countries = sorted({row["country_code"] for row in rows})
        for country in countries:
            amounts = [
                row[amount_column] for row in rows if row["country_code"] == country
            ]
            expected.append(
                (
                    country,
                    name,
                    len(amounts),
                    sum(amounts),
                    1 if country == countries[0] else 2,
                )
            )
    assert collect_sorted_rows(queries.resume_stopped_run(spark, awkward)) == sort_rows(
        expected
    )


def test_crashed_run_resumes_with_original_settings_without_rewriting_files(
    spark, tmp_path, folder, monkeypatch
):
    countries = ["F01", "F02", "F05"]
    original_publish = StagedExport.publish
    tables = make_single_customer_tables(*countries)
    root = write_parquet_tables(tmp_path / "in", tables | {GROUPS: tables[GROUPS][:2]})

    def run_with_settings(settings):
        return run(
            spark, "complete", countries, root, str(folder), settings, run_id="nightly"
        )

    def get_output_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(str(folder)).rglob("*")
            if path.is_file()
        }

    def summarize_outcome(outcome):
        reports = [
            outcome.report(job, title)
            for job in (CUSTOMER_JOB, RFM_JOB)
            for title in job.reports
        ]
        return (
            outcome.failures,
            outcome.paths(CUSTOMER_JOB),
            outcome.row_counts(CUSTOMER_JOB, ADDRESSES),
            reports,
        )

    def fail_on_second_country(staged, country):
        if country == "F02":
            raise Outage
        return original_publish(staged, country)

    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(StagedExport, "publish", fail_on_second_country)
        run_with_settings(QUARTER_CLOSE)
    assert folder.names() == ["customer_analysis_F01.csv"]
    mtimes_after_crash = get_output_mtimes()

    resumed = run_with_settings(
        replace(
            QUARTER_CLOSE,
            as_of=date(2026, 1, 1),
            legacy=True,
            monetary_bins=Bins([1], [1, 5]),
        )
    )
    mtimes_after_resume = get_output_mtimes()
    assert mtimes_after_crash.items() <= mtimes_after_resume.items()
    assert (
        collect_sorted_rows(
            ExportFolder(folder).read(RFM_JOB.export, countries[:2]),
            "recency_days",
            "m_score",
        )
        == [(10, 3)] * 2
    )
    assert (
        list(resumed.failures) == ["F05"]
        and "customer_analysis_F05.csv" in folder.names()
    )
    assert {
        row.country_code for row in resumed.report(CUSTOMER_JOB, "validation")
    } == set(countries)
    assert (
        summarize_outcome(run_with_settings(QUARTER_CLOSE))
        == summarize_outcome(resumed)
        and get_output_mtimes() == mtimes_after_resume
    )


def test_configured_run_uses_custom_date_formats_and_source_patterns(spark, tmp_path):
    root = write_parquet_tables(
        tmp_path,
        {
            ADDRESSES: [
                make_customer_row(
                    1,
                    registration_date="31.01.2020",
                    birth_date="19900101T23:59:59",
                    source="x GOOGLE_Ads",
                ),
                make_customer_row(
                    2,
                    registration_date="2020-01-31 24:00:00",
                    birth_date="1.1.1990",
                    source="my amazon",
                ),
            ],
            TRANSACTIONS: [
                make_transaction_row(1, "2025-09-20 08:00:00", 50, "A"),
                make_transaction_row(1, "20250101", 7, "B"),
                make_transaction_row(2, "31.02.2025", 9),
            ],
            ADVERTISING: [
                make_customer_row(1, advertising_date="01.03.2025 00:00:00"),
                make_customer_row(2, advertising_date="99991231"),
            ],
        },
    )
    assert [
        row[2:] for row in collect_sorted_rows(queries.configured_run(spark, root))
    ] == [
        (
            date(2020, 1, 31),
            "31-50",
            "Google",
            "Online",
            date(2025, 3, 1),
            date(2025, 1, 1),
            date(2025, 9, 20),
            57,
            "04-Potenziell loyale Kunden",
            None,
            0,
        ),
        (None, "Unknown", "", "", None, None, None, 0, "13-Interessenten", None, 0),
    ]


def test_file_names_are_configurable(spark, tmp_path, folder):
    root = Path(
        write_csv_folders(
            tmp_path / "in", make_single_customer_tables("F01") | {GROUPS: []}
        )
    )
    write_file(root / "gruppen-F01.txt", b"customer_id;customer_group\n1;Handel\n")
    overrides = {
        "file_names": {GROUPS: "gruppen-{country}.txt"},
        "export_names": {"rfm_segments": "{country}.rfm"},
    }
    outcome = run(
        spark, "rfm", ["F01"], str(root), str(folder), QUARTER_CLOSE.updated(overrides)
    )
    assert folder.names() == ["F01.rfm"] and collect_sorted_rows(
        outcome.rows(RFM_JOB), "customer_group"
    ) == [("Handel",)]


@pytest.mark.parametrize("resumable", [[], ["--run-id", "september"]])
def test_cli_requires_only_columns_used_by_selected_mode(spark, tmp_path, resumable):
    root = write_csv_folders(tmp_path / "in", make_single_customer_tables("F01"))
    write_file(
        tmp_path / "in" / source_path(ADDRESSES, "F01"),
        b"customer_id;registration_date\n1;2020-01-01\n",
    )
    write_file(tmp_path / "settings.toml", b"monetary_bins.edges = [1, 2, 3, 4]")
    command = [
        "run",
        "--mode",
        "rfm",
        "--data-path",
        root,
        "--output-path",
        str(tmp_path / "out"),
        "--single-file",
    ]
    command += [
        "--as-of",
        "2025-09-30",
        "--settings",
        str(tmp_path / "settings.toml"),
        *resumable,
    ]
    assert cli.main([*command, "--countries", "F01", "F02"]) == 1
    assert (tmp_path / "out" / "rfm_segments_F01.csv").read_text("cp850").splitlines()[
        1
    ] == (
        f"{padded(1)};;2020-01-01;1;250.00;2025-09-20;0;0.00;1;250.00;1;250.00;10;5;1;5;3;04-Potenziell loyale Kunden;"
    )


def test_cli_lists_and_runs_named_queries(spark, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "segment_distribution" in capsys.readouterr().out
    path_args = [
        "--data-path",
        write_parquet_tables(tmp_path / "in", make_single_customer_tables("F01")),
        "--output-path",
        str(tmp_path),
    ]
    assert cli.main(["query", "recency_days", "--as-of", "2025-09-25", *path_args]) == 0
    assert pq.read_table(tmp_path / "results" / "recency_days")[
        "recency_days"
    ].to_pylist() == [5]
