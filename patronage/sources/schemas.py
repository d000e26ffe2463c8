"""Source table schemas, and parsing of raw strings into typed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from patronage.functions.dates import parse_date
from patronage.functions.money import net_amount, parse_amount
from patronage.functions.text import clean_customer_id, id_from_reference

ADDRESSES = "customer_addresses"
TRANSACTIONS = "customer_transactions"
EMAILS = "customer_emails"
ADVERTISING = "advertising_data"
PREFERENCES = "email_preferences"
GROUPS = "customer_groups"

# The columns of each source, in the order they normally appear in its files.
SOURCE_COLUMNS = {
    ADDRESSES: (
        "customer_id",
        "salutation",
        "title",
        "first_name",
        "last_name",
        "source",
        "postal_code",
        "city",
        "marketing_consent",
        "phone",
        "registration_date",
        "birth_date",
    ),
    TRANSACTIONS: (
        "invoice_number",
        "order_number",
        "customer_reference",
        "transaction_date",
        "gross_amount",
        "tax1",
        "tax2",
        "tax3",
    ),
    EMAILS: ("customer_id", "email_address", "is_primary"),
    ADVERTISING: ("customer_id", "advertising_date", "media_code"),
    PREFERENCES: ("customer_id", "email_type"),
    GROUPS: ("customer_id", "customer_group"),
}
DATE_COLUMNS = (
    "registration_date",
    "birth_date",
    "transaction_date",
    "advertising_date",
)
EVENT_DATE_COLUMNS = {TRANSACTIONS: "transaction_date", ADVERTISING: "advertising_date"}
TAX_COLUMNS = ("tax1", "tax2", "tax3")
AMOUNT_COLUMNS = ("gross_amount", *TAX_COLUMNS)

INBOUND_FILES = "inbound_files"
INBOUND_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_path", StringType()),
        StructField("received_at", TimestampType()),
        StructField("file_bytes", BinaryType()),
    ]
)


def raw_schema(table: str) -> StructType:
    """Return a source's raw schema: ``row_seq`` (file order), then the country code and all fields as strings."""
    string_fields = [
        StructField(name, StringType())
        for name in ("country_code", *SOURCE_COLUMNS[table])
    ]
    return StructType([StructField("row_seq", LongType()), *string_fields])


def source_path(table: str, country: str) -> str:
    """Return the path of a country's source file, relative to the input root."""
    return (
        f"{GROUPS}/{GROUPS}_{country}.csv"
        if table == GROUPS
        else f"{country}/{table}.csv"
    )


def typed(raw_df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Normalize the IDs and parse the dates and amounts of any source. Unparseable values become null.

    Also derives ``customer_id`` and ``net_amount`` for transactions. No rows are dropped.
    """
    input_columns = set(raw_df.columns)
    parsed_columns = {
        name: parse_date(F.col(name), *date_formats)
        for name in DATE_COLUMNS
        if name in input_columns
    }
    parsed_columns |= {
        name: parse_amount(F.col(name))
        for name in AMOUNT_COLUMNS
        if name in input_columns
    }
    if "customer_reference" in input_columns:
        parsed_columns["customer_id"] = id_from_reference(F.col("customer_reference"))
    else:
        parsed_columns["customer_id"] = clean_customer_id(F.col("customer_id"))
    typed_df = raw_df.withColumns(parsed_columns)
    if input_columns.issuperset(AMOUNT_COLUMNS):
        typed_df = typed_df.withColumn(
            "net_amount", net_amount(*map(F.col, AMOUNT_COLUMNS))
        )
    return typed_df
