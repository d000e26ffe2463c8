"""Named queries over delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.sources.deliveries import (
    validate_files,
    inbound_files,
    read_delivered_records,
    report_rejected_files,
)
from patronage.sources.schemas import ADDRESSES, AMOUNT_COLUMNS, TRANSACTIONS
from patronage.workspace import resolve_output_folder


def inbound_file_check(spark: SparkSession, input_root: str) -> DataFrame:
    """Return each delivered file's source and country, and whether its header has all required columns."""
    validated_df = validate_files(inbound_files(spark, input_root))
    return validated_df.select(
        "file_id",
        "status",
        "source_table",
        "country_code",
        "missing_columns",
        "records",
    )


def read_address_files(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Read the delivered address files as typed records, preserving accents, quotes and leading zeros."""
    files_df = inbound_files(spark, input_root)
    report_rejected_files(
        files_df, ADDRESSES, resolve_output_folder(spark, output_root)
    )
    return read_delivered_records(files_df, ADDRESSES)


def read_transaction_files(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Read the delivered transaction files as typed records, including customer ID and net amount."""
    files_df = inbound_files(spark, input_root)
    report_rejected_files(
        files_df, TRANSACTIONS, resolve_output_folder(spark, output_root)
    )
    return read_delivered_records(files_df, TRANSACTIONS).select(
        "file_id",
        "record_no",
        "country_code",
        "invoice_number",
        "order_number",
        "customer_reference",
        "customer_id",
        "transaction_date",
        *AMOUNT_COLUMNS,
        "net_amount",
    )
