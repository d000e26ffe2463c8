"""Helpers for comparing Spark results with DuckDB results computed from the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronage.catalog import get_definition_sql


def run_sql(statement: str, folder: Path | str) -> pa.Table:
    """Run a SQL statement in DuckDB with the Parquet tables in ``folder`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(name: str, folder: Path | str) -> list[dict]:
    """Run the named SQL definition from the catalog and return its rows."""
    return run_sql(get_definition_sql(name), folder).to_pylist()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and comparing floats with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name not in float_columns and not actual[name].equals(expected[name]):
            for actual_row, expected_row in zip(
                *(
                    table.drop_columns(float_columns).to_pylist()
                    for table in (actual, expected)
                )
            ):
                assert actual_row == expected_row
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), 1e-9, 1e-9, err_msg=name
        )


def assert_matches_sql(df: DataFrame, name: str, folder: Path | str) -> None:
    """Assert that ``df`` matches the result of the named SQL definition from the catalog."""
    assert_same_table(df.toArrow(), run_sql(get_definition_sql(name), folder))
