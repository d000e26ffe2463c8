"""Parse inbound source files stored as binary content in a table, one row per file.

Spark's CSV reader cannot read from a column, so records and fields are extracted with regular
expressions. Each file is parsed in the task that scans it, and malformed content never raises an error.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.labels import case_when
from patronage.operators.reshape import add_optimizer_barrier
from patronage.paths import SharedPath
from patronage.reporting import report
from patronage.sources.dialect import SHOP_DIALECT, unquote
from patronage.sources.parquet_tables import ParquetTables
from patronage.sources.schemas import SOURCE_COLUMNS, source_path, typed
from patronage.sources.tables import replace_table

STATUS_OK = "ok"
STATUS_MISSING_COLUMNS = "missing_columns"
STATUS_UNKNOWN_PATH = "unknown_path"


def inbound_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the table of inbound files under an input root."""
    return ParquetTables(SharedPath(spark, root)).inbound_files()


def _path_pattern(table: str) -> str:
    prefix, suffix = source_path(table, "\0").split("\0")
    return rf"\A{re.escape(prefix)}([^/]+){re.escape(suffix)}\z"


def _matches_table_path(table: str) -> Column:
    return F.col("file_path").rlike(_path_pattern(table))


def _extract_country(table: str) -> Column:
    return F.regexp_extract("file_path", _path_pattern(table), 1)


def _parse_files(files: DataFrame, tables: Collection[str]) -> DataFrame:
    """Add each file's source table (one of ``tables``), country, non-empty records and missing header columns."""
    with_records = files.withColumns(
        {
            "source_table": case_when(
                (_matches_table_path(table), table) for table in tables
            ),
            "_records": SHOP_DIALECT.records(
                SHOP_DIALECT.decode(files.sparkSession, F.col("file_bytes"))
            ),
        }
    )
    header = F.transform(
        SHOP_DIALECT.fields(F.coalesce(F.get("_records", 0), F.lit(""))), unquote
    )
    table_conditions = {table: F.col("source_table") == table for table in tables}
    required_columns = case_when(
        (condition, F.lit(list(SOURCE_COLUMNS[table])))
        for table, condition in table_conditions.items()
    )
    return with_records.withColumn("_header", header).withColumns(
        {
            "country_code": case_when(
                (condition, _extract_country(table))
                for table, condition in table_conditions.items()
            ),
            "missing_columns": F.array_join(
                F.array_except(required_columns, "_header"), ","
            ),
        }
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Replace each file's bytes with its validation status, source table, country, missing columns and record count."""
    has_all_columns = F.col("missing_columns") == ""
    return (
        _parse_files(files, SOURCE_COLUMNS)
        .withColumns(
            {
                "status": F.when(has_all_columns, STATUS_OK)
                .when(~has_all_columns, STATUS_MISSING_COLUMNS)
                .otherwise(STATUS_UNKNOWN_PATH),
                "records": F.when(has_all_columns, F.size("_records") - 1).cast(
                    "bigint"
                ),
            }
        )
        .drop("file_bytes", "_records", "_header")
    )


def extract_raw_fields(
    files: DataFrame, columns_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Extract the requested columns from valid files as strings, with source table, country and ``record_no``.

    A column is null for tables it was not requested from. Extra columns of ``files`` are copied to each record.
    """
    columns = list(
        dict.fromkeys(name for names in columns_by_table.values() for name in names)
    )
    passthrough_columns = [
        name for name in files.columns if name not in ("file_path", "file_bytes")
    ]
    lineage_columns = ["source_table", "country_code"]

    def get_header_index(name: str) -> Column:
        tables_with_column = [
            table for table, names in columns_by_table.items() if name in names
        ]
        return F.when(
            F.col("source_table").isin(tables_with_column),
            F.array_position("_header", name).cast("int") - 1,
        )

    matched_files = _parse_files(
        files.filter(reduce(or_, map(_matches_table_path, columns_by_table))),
        columns_by_table,
    ).select(
        *passthrough_columns,
        *lineage_columns,
        F.array(*map(get_header_index, columns)).alias("_places"),
        F.when(F.col("missing_columns") == "", F.col("_records")).alias("_records"),
    )
    records = matched_files.select(
        "*", F.posexplode("_records").alias("record_no", "_record")
    )
    with_fields = records.filter(F.col("record_no") > 0).withColumn(
        "_fields", SHOP_DIALECT.fields(F.col("_record"))
    )
    extracted = with_fields.withColumns(
        {
            name: unquote(F.get("_fields", F.col("_places")[index]))
            for index, name in enumerate(columns)
        }
    )
    values = [SHOP_DIALECT.value_of(F.col(name)).alias(name) for name in columns]
    return add_optimizer_barrier(
        extracted.select(
            *passthrough_columns,
            F.col("record_no").cast("bigint"),
            *lineage_columns,
            *values,
        )
    )


def extract_raw_records(files: DataFrame, table: str) -> DataFrame:
    """Extract all declared columns from one source table's valid files as strings."""
    return extract_raw_fields(files, {table: SOURCE_COLUMNS[table]}).drop(
        "source_table"
    )


def read_delivered_records(files: DataFrame, table: str) -> DataFrame:
    """Read typed records from one source table's valid files."""
    return typed(extract_raw_records(files.drop("received_at"), table))


def report_rejected_files(files: DataFrame, table: str, folder: SharedPath) -> None:
    """Write a list of the table's files with missing columns to ``rejected_files/{table}`` and log counts per country."""
    rejected = add_optimizer_barrier(
        validate_files(files.filter(_matches_table_path(table)))
    ).filter(F.col("status") != STATUS_OK)
    written = replace_table(rejected.drop("records"), folder / "rejected_files" / table)
    report(f"rejected {table} files", written.groupBy("country_code").count())
