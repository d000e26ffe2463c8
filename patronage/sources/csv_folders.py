"""Read sources stored as CSV files in one folder per country.

A source file may also be a folder of part files, which are read in name order and must share the same header.
"""

from __future__ import annotations

import csv
from collections.abc import Collection, Mapping, Sequence
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.labels import case_when
from patronage.paths import SharedPath
from patronage.reporting import first_line
from patronage.settings import QUARTER_CLOSE, Settings
from patronage.sources.base import MissingInput, Sources
from patronage.sources.csv_records import parse_records
from patronage.sources.dialect import SHOP_DIALECT, CsvDialect, unquote
from patronage.sources.schemas import SOURCE_COLUMNS, source_path


class CsvFile:
    """A source file whose ``header`` holds the column names from its first non-empty part file."""

    def __init__(self, path: SharedPath, dialect: CsvDialect = SHOP_DIALECT) -> None:
        self.path = path
        self.header: list[str] = []
        for part_file in (
            (path / name for name in path.names()) if path.is_folder() else [path]
        ):
            with closing(part_file.read_lines()) as lines:
                decoded = (
                    line.decode(dialect.encoding, errors="replace") for line in lines
                )
                self.header = next(
                    filter(None, csv.reader(decoded, delimiter=dialect.separator)), []
                )
            if self.header:
                break


class CsvFolders(Sources):
    """CSV reader that resolves columns by name from each country's header. Parsed data is materialized and reused."""

    def __init__(
        self,
        root: SharedPath,
        settings: Settings = QUARTER_CLOSE,
        dialect: CsvDialect = SHOP_DIALECT,
    ) -> None:
        super().__init__(root, settings)
        self.dialect = dialect
        self._files: dict[str, dict[str, CsvFile]] = {}
        self._unreadable: dict[tuple[str, str], str] = {}
        self._parsed: list[tuple[str, set[str], DataFrame]] = []

    def raw(
        self,
        table: str,
        columns: Sequence[str] | None = None,
        countries: Collection[str] | None = None,
    ) -> DataFrame:
        columns = SOURCE_COLUMNS[table] if columns is None else columns
        countries = sorted(self.delivered(table) if countries is None else countries)
        if not countries:
            raise MissingInput(f"no country has {table} under {self.root}")
        if errors := self.problems({table: columns}, countries):
            raise MissingInput(
                "; ".join(
                    f"{country}: {message}" for country, message in errors.items()
                )
            )
        for cached_table, cached_countries, df in self._parsed:
            if (
                cached_table == table
                and cached_countries >= set(countries)
                and set(df.columns) >= set(columns)
            ):
                break
        else:
            df = self._parse(table, columns, countries)
            self._parsed.append((table, set(countries), df))
        return df.filter(F.col("country_code").isin(countries)).select(
            "row_seq", "country_code", *columns
        )

    def delivered(self, table: str) -> Mapping[str, Collection[str]]:
        headers = {
            country: file.header for country, file in self._files_of(table).items()
        }
        return headers | {
            country: [] for name, country in list(self._unreadable) if name == table
        }

    def problem(self, table: str, columns: Sequence[str], country: str) -> str | None:
        message = super().problem(table, columns, country)
        return self._unreadable.get((table, country), message)

    def columns(self, table: str) -> list[str]:
        headers = self.delivered(table).values()
        return [
            name
            for name in SOURCE_COLUMNS[table]
            if all(name in header for header in headers)
        ]

    def _files_of(self, table: str) -> dict[str, CsvFile]:
        if table not in self._files:
            template = self.settings.file_names.get(table) or source_path(
                table, "{country}"
            )
            before, _, after = template.partition("{country}")
            (folder, _, prefix), suffix = (
                before.rpartition("/"),
                after.partition("/")[0],
            )
            files = {}
            for country in (
                name.removeprefix(prefix).removesuffix(suffix)
                for name in (self.root / folder).names()
            ):
                path = self.root / template.replace("{country}", country)
                try:
                    if path.exists():
                        files[country] = CsvFile(path, self.dialect)
                except (Py4JJavaError, csv.Error) as error:
                    self._unreadable[table, country] = (
                        f"{table} cannot be read: {first_line(error)}"
                    )
            self._files[table] = files
        return self._files[table]

    def _parse(
        self, table: str, columns: Sequence[str], countries: Sequence[str]
    ) -> DataFrame:
        files = [self._files_of(table)[country] for country in countries]

        def lookup_by_file(values: Sequence) -> Column:
            return case_when(
                (F.col("file") == file_index, F.lit(value))
                for file_index, value in enumerate(values)
            )

        def parse_fields(records: DataFrame) -> DataFrame:
            extracted = records.withColumn(
                "fields", self.dialect.fields(F.col("record"))
            ).withColumns(
                {
                    name: unquote(
                        F.get(
                            "fields",
                            lookup_by_file([f.header.index(name) for f in files]),
                        )
                    )
                    for name in columns
                }
            )
            header_mismatch = (
                F.col("is_header")
                & F.col("record").isNotNull()
                & (F.array(*columns) != F.lit([*columns]))
            )
            header_error = F.raise_error(
                f"the pieces of a {table} file do not have the same header"
            )
            return extracted.withColumns(
                {
                    "is_header": F.when(header_mismatch, header_error).otherwise(
                        F.col("is_header")
                    ),
                    "country_code": lookup_by_file(countries),
                    **{name: self.dialect.value_of(F.col(name)) for name in columns},
                }
            ).drop("fields")

        return parse_records(
            [file.path for file in files], self.dialect, parse_fields
        ).filter(~F.col("is_header"))
