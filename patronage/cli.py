"""Command-line interface to run the export jobs, run a named query, or list the named queries."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from patronage.catalog import discover_queries
from patronage.jobs import MODES, run
from patronage.paths import SharedPath
from patronage.reporting import log
from patronage.session import build_session
from patronage.settings import DEFAULT_COUNTRIES, Settings
from patronage.sources import MissingInput
from patronage.sources.dialect import SHOP_DIALECT, CsvDialect
from patronage.sources.tables import replace_table


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if a country failed or an input is missing."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return options.command(options)
    except MissingInput as exc:
        log.error("%s", exc)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    for flag, env_var, purpose in (
        ("--data-path", "DATA_PATH", "input"),
        ("--output-path", "OUTPUT_PATH", "output"),
    ):
        env_value = os.environ.get(env_var)
        common_parser.add_argument(
            flag,
            default=env_value,
            required=not env_value,
            help=f"the {purpose} root (default: ${env_var})",
        )
    common_parser.add_argument(
        "--settings",
        type=Path,
        help="a TOML file that changes bins, labels, layouts or file names",
    )
    common_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="the reporting date (default: today)"
    )
    common_parser.add_argument(
        "--legacy", action="store_true", help="reproduce the figures of older exports"
    )

    parser = argparse.ArgumentParser(
        prog="patronage", description="Customer analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="write the customer and segment exports"
    )
    run_parser.add_argument(
        "--mode",
        choices=MODES,
        default="complete",
        help="which jobs to run (default: both)",
    )
    run_parser.add_argument(
        "--countries", nargs="+", default=DEFAULT_COUNTRIES, metavar="CODE"
    )
    run_parser.add_argument(
        "--single-file",
        action="store_true",
        help="write each export as one file, not as pieces",
    )
    run_parser.add_argument(
        "--encoding",
        default=SHOP_DIALECT.encoding,
        help="of all CSV files (default: %(default)s)",
    )
    run_parser.add_argument(
        "--separator",
        default=SHOP_DIALECT.separator,
        help="of all CSV files (default: %(default)s)",
    )
    run_parser.add_argument(
        "--run-id",
        help="record progress under this name, and resume if it has been used before",
    )
    run_parser.set_defaults(command=_run_jobs)

    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help="store a named query's result as Parquet"
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.set_defaults(command=_run_query)

    subparsers.add_parser("list", help="describe the named queries").set_defaults(
        command=_list_queries
    )
    return parser


def _load_settings(options: argparse.Namespace) -> Settings:
    settings = (
        Settings.from_toml(options.settings.read_text(encoding="utf-8"))
        if options.settings
        else Settings()
    )
    return replace(
        settings,
        as_of=options.as_of or settings.as_of,
        legacy=options.legacy or settings.legacy,
    )


def _run_jobs(options: argparse.Namespace) -> int:
    spark = build_session()
    settings = _load_settings(options)
    dialect = CsvDialect(options.separator, options.encoding)
    root_paths = options.data_path, options.output_path
    format_options = {"single_file": options.single_file, "dialect": dialect}
    result = run(
        spark,
        options.mode,
        options.countries,
        *root_paths,
        settings,
        run_id=options.run_id,
        **format_options,
    )
    return 1 if result.failures else 0


def _run_query(options: argparse.Namespace) -> int:
    spark = build_session()
    query = discover_queries()[options.name]
    available_kwargs = {
        "output_root": options.output_path,
        "settings": _load_settings(options),
        "settings_file": options.settings,
    }
    query_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(query).parameters
    }
    target_path = SharedPath(spark, options.output_path) / "results" / options.name
    result_df = replace_table(
        query(spark, options.data_path, **query_kwargs), target_path
    )
    log.info("wrote %d rows to %s", result_df.count(), target_path)
    return 0


def _list_queries(options: argparse.Namespace) -> int:
    for name, query in discover_queries().items():
        print(
            f"{query.__module__.split('.')[1]:12} {name:28} {inspect.getdoc(query).splitlines()[0]}"
        )
    return 0
