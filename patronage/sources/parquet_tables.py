"""Sources stored as one Parquet table each, ``{root}/{table}.parquet``, covering all countries."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.functions.text import float_as_text
from patronage.paths import SharedPath
from patronage.settings import QUARTER_CLOSE, Settings
from patronage.sources.base import MissingInput, Sources
from patronage.sources.schemas import (
    INBOUND_FILES,
    INBOUND_SCHEMA,
    SOURCE_COLUMNS,
    raw_schema,
)


class ParquetTables(Sources):
    """Parquet-backed sources. If a table has no rows for a country, that country's file is treated as missing."""

    def __init__(self, root: SharedPath, settings: Settings = QUARTER_CLOSE) -> None:
        super().__init__(root, settings)
        self._tables: dict[str, DataFrame] = {}
        self._counts: dict[str, dict[str, int]] = {}

    @staticmethod
    def lie_in(root: SharedPath) -> bool:
        """Return whether ``root`` contains at least one Parquet source table."""
        return any((root / f"{table}.parquet").exists() for table in SOURCE_COLUMNS)

    def raw(
        self,
        table: str,
        columns: Sequence[str] | None = None,
        countries: Collection[str] | None = None,
    ) -> DataFrame:
        schema = raw_schema(table)
        selected_columns = [
            "row_seq",
            "country_code",
            *(SOURCE_COLUMNS[table] if columns is None else columns),
        ]
        df = self._read(table, StructType([schema[name] for name in selected_columns]))
        return (
            df
            if countries is None
            else df.filter(F.col("country_code").isin(list(countries)))
        )

    def inbound_files(self) -> DataFrame:
        """Return one row per delivered file that has not been loaded yet, including its binary content."""
        return self._read(INBOUND_FILES, INBOUND_SCHEMA)

    def delivered(self, table: str) -> Mapping[str, Collection[str]]:
        if not (self.root / f"{table}.parquet").exists():
            return {}
        return dict.fromkeys(self.row_counts(table), self._stored(table).columns)

    def row_counts(
        self, table: str, countries: Collection[str] | None = None
    ) -> dict[str, int]:
        """Return row counts by country. Counts are cached per table and also show which countries it contains."""
        if table not in self._counts:
            self._counts[table] = super().row_counts(table)
        return {
            country: n
            for country, n in self._counts[table].items()
            if countries is None or country in countries
        }

    def columns(self, table: str) -> list[str]:
        return [
            name
            for name in SOURCE_COLUMNS[table]
            if name in self._stored(table).columns
        ]

    def _stored(self, table: str) -> DataFrame:
        if table not in self._tables:
            path = self.root / f"{table}.parquet"
            if not path.exists():
                raise MissingInput(f"{path} is missing")
            self._tables[table] = self.spark.read.parquet(path.pattern)
        return self._tables[table]

    def _read(self, table: str, schema: StructType) -> DataFrame:
        """Read a table and cast it to ``schema``. Passing the schema to the reader would hide missing columns."""
        stored_df = self._stored(table)
        stored_types = dict(stored_df.dtypes)
        if missing_columns := [
            name for name in schema.names if name not in stored_types
        ]:
            raise MissingInput(f"{table} lacks {', '.join(missing_columns)}")
        casts = {}
        for field in schema:
            if stored_types[field.name] != field.dataType.simpleString():
                column = F.col(field.name)
                is_float = stored_types[field.name] in ("float", "double")
                casts[field.name] = (
                    float_as_text(column) if is_float else column
                ).cast(field.dataType)
        df = stored_df.select(*schema.names)
        return df.withColumns(casts) if casts else df
