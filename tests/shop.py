"""Helpers for building small source tables. All people, addresses and sales in the tests are synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from patronage.sources.schemas import (
    INBOUND_FILES,
    INBOUND_SCHEMA,
    SOURCE_COLUMNS,
    raw_schema,
    source_path,
    typed,
)

Tables = Mapping[str, Sequence[dict]]


def make_customer_row(customer_id: object, **fields) -> dict:
    """Build a row for any source table with a ``customer_id`` column."""
    return {"customer_id": None if customer_id is None else str(customer_id), **fields}


def make_transaction_row(
    customer_id: object,
    day: str | None,
    gross: object,
    order: str | None = None,
    **fields,
) -> dict:
    """Build a transaction row. Taxes are omitted unless passed in ``fields``."""
    return {
        "customer_reference": None if customer_id is None else f"WS{customer_id:0>10}",
        "transaction_date": day,
        "gross_amount": None if gross is None else str(gross),
        "order_number": order,
        **fields,
    }


def padded(customer_id: object) -> str:
    return f"{customer_id:0>10}"


def make_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table from rows given in file order. ``country_code`` defaults to F01."""
    if table == INBOUND_FILES:
        received_at = datetime(2025, 9, 1, tzinfo=UTC)
        files = [
            {"file_id": file_id, "received_at": received_at, **row}
            for file_id, row in enumerate(rows, 1)
        ]
        return pa.Table.from_pylist(files, to_arrow_schema(INBOUND_SCHEMA))
    rows_with_defaults = [
        {"row_seq": i * 7, "country_code": "F01", **row} for i, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(rows_with_defaults, to_arrow_schema(raw_schema(table)))


def make_raw_df(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_typed_df(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    return typed(make_raw_df(spark, table, rows))


def write_parquet_tables(input_root: Path, tables: Tables) -> str:
    """Write Parquet tables and return the input root. Rows are reversed because storage order must not matter."""
    input_root.mkdir(exist_ok=True)
    for table in (*SOURCE_COLUMNS, INBOUND_FILES):
        arrow_table = make_arrow_table(table, tables.get(table, []))
        reversed_table = arrow_table.sort_by(
            [(arrow_table.column_names[0], "descending")]
        )
        pq.write_table(
            reversed_table, input_root / f"{table}.parquet", row_group_size=1000
        )
    return str(input_root)


def make_csv_bytes(header: Sequence[str], rows: Iterable[dict], **dialect) -> bytes:
    """Serialize rows in the source file format using the standard library CSV writer."""
    buffer = io.StringIO(newline="")
    writer = csv.writer(buffer, delimiter=";", **dialect)
    writer.writerow(header)
    writer.writerows([row.get(name) for name in header] for row in rows)
    return buffer.getvalue().encode("cp850", errors="replace")


def make_delivered_file_row(
    table: str, rows: Iterable[dict], country: str = "F01", **fields
) -> dict:
    """Build a row for the inbound files table."""
    return {
        "file_path": source_path(table, country),
        "file_bytes": make_csv_bytes(SOURCE_COLUMNS[table], rows),
        **fields,
    }


def write_file(path: Path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def write_csv_folders(input_root: Path, tables: Tables) -> str:
    """Write one CSV file per table and country, and return the input root."""
    for table, rows in tables.items():
        for country in {row.get("country_code", "F01") for row in rows}:
            country_rows = [
                row for row in rows if row.get("country_code", "F01") == country
            ]
            write_file(
                input_root / source_path(table, country),
                make_csv_bytes(SOURCE_COLUMNS[table], country_rows),
            )
    return str(input_root)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
