"""Storage-independent interface for reading job inputs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.paths import SharedPath
from patronage.session import run_concurrently
from patronage.settings import QUARTER_CLOSE, Settings
from patronage.sources import schemas
from patronage.sources.schemas import EVENT_DATE_COLUMNS, SOURCE_COLUMNS, typed


class MissingInput(ValueError):
    """Raised when a required table, file or column is missing."""


class Sources(ABC):
    """Base reader for the six source tables under one root. Properties return typed rows for all countries."""

    def __init__(self, root: SharedPath, settings: Settings = QUARTER_CLOSE) -> None:
        self.root = root
        self.settings = settings
        self.spark = root.spark

    @abstractmethod
    def raw(
        self,
        table: str,
        columns: Sequence[str] | None = None,
        countries: Collection[str] | None = None,
    ) -> DataFrame:
        """Read ``row_seq``, ``country_code`` and the requested columns as strings. May raise ``MissingInput``."""

    @abstractmethod
    def delivered(self, table: str) -> Mapping[str, Collection[str]]:
        """Map each country that has this table to its available columns."""

    @abstractmethod
    def columns(self, table: str) -> list[str]:
        """Return the table's declared columns that are available in every country that has the table."""

    def countries(self, tables: Collection[str] = SOURCE_COLUMNS) -> list[str]:
        """Return the countries that have at least one of the given tables."""
        return sorted(
            set().union(
                *run_concurrently(
                    self.spark, (partial(self.delivered, table) for table in tables)
                )
            )
        )

    def problem(self, table: str, columns: Sequence[str], country: str) -> str | None:
        """Why these columns cannot be read for the country, if they cannot."""
        available_columns = self.delivered(table).get(country)
        if available_columns is None:
            return f"{table} is missing"
        missing_columns = [name for name in columns if name not in available_columns]
        return (
            f"{table} lacks {', '.join(missing_columns)}" if missing_columns else None
        )

    def problems(
        self, required_columns: Mapping[str, Sequence[str]], countries: Collection[str]
    ) -> dict[str, str]:
        """Return an error message for each country that is missing a required table or column."""
        errors = {
            country: "; ".join(
                filter(
                    None,
                    (
                        self.problem(table, names, country)
                        for table, names in required_columns.items()
                    ),
                )
            )
            for country in countries
        }
        return {country: message for country, message in errors.items() if message}

    def raw_tables(
        self,
        required_columns: Mapping[str, Sequence[str]] = SOURCE_COLUMNS,
        countries: Collection[str] | None = None,
    ) -> dict[str, DataFrame]:
        """Return raw DataFrames keyed by table name. Reads all six tables by default."""
        read_tasks = (
            partial(self.raw, table, columns, countries)
            for table, columns in required_columns.items()
        )
        return dict(zip(required_columns, run_concurrently(self.spark, read_tasks)))

    def typed_tables(
        self,
        required_columns: Mapping[str, Sequence[str]] = SOURCE_COLUMNS,
        countries: Collection[str] | None = None,
    ) -> dict[str, DataFrame]:
        """Return typed DataFrames keyed by table name. Reads all six tables by default."""
        date_formats = self.settings.date_layouts
        return {
            table: typed(raw_df, date_formats)
            for table, raw_df in self.raw_tables(required_columns, countries).items()
        }

    def typed(self, table: str) -> DataFrame:
        """Read one source table and cast its columns to their declared types."""
        return typed(self.raw(table), self.settings.date_layouts)

    def dated(
        self,
        table: str,
        first_day: date = date.min,
        last_day: date = date.max,
        columns: Sequence[str] | None = None,
        countries: Collection[str] | None = None,
    ) -> DataFrame:
        """Read typed transaction or advertising rows within an inclusive date range.

        ISO dates sort lexicographically, so the filter can be pushed down to skip row groups outside the range.
        """
        raw_df = self.raw(table, columns, countries)
        event_date = F.col(EVENT_DATE_COLUMNS[table])
        bounds = (str(first_day), str(last_day))
        if self.settings.date_layouts:
            return typed(raw_df, self.settings.date_layouts).filter(
                event_date.between(*bounds)
            )
        return typed(raw_df.filter(event_date.between(*bounds))).filter(
            event_date.isNotNull()
        )

    def row_counts(
        self, table: str, countries: Collection[str] | None = None
    ) -> dict[str, int]:
        """Return the row count per country, omitting countries with no rows."""
        return dict(
            self.raw(table, (), countries).groupBy("country_code").count().collect()
        )

    @cached_property
    def addresses(self) -> DataFrame:
        return self.typed(schemas.ADDRESSES)

    @cached_property
    def transactions(self) -> DataFrame:
        return self.typed(schemas.TRANSACTIONS)

    @cached_property
    def emails(self) -> DataFrame:
        return self.typed(schemas.EMAILS)

    @cached_property
    def advertising(self) -> DataFrame:
        return self.typed(schemas.ADVERTISING)

    @cached_property
    def preferences(self) -> DataFrame:
        return self.typed(schemas.PREFERENCES)

    @cached_property
    def groups(self) -> DataFrame:
        return self.typed(schemas.GROUPS)
