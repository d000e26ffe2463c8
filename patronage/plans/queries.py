"""Named queries for the intermediate tables used to build the customer analysis and RFM segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.money import net_amount
from patronage.plans import customers, rfm
from patronage.plans.accounts import ACCOUNT_KEYS, accounts
from patronage.plans.cleaning import fill_missing, label_addresses
from patronage.settings import QUARTER_CLOSE, Settings
from patronage.sources import open_sources
from patronage.sources.schemas import AMOUNT_COLUMNS


def clean_addresses(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return all address rows with cleaned ID, parsed dates, salutation, age, source, channel and country label."""
    return label_addresses(
        open_sources(spark, input_root, settings).addresses, settings
    ).select(
        "row_seq",
        *ACCOUNT_KEYS,
        "salutation",
        "first_name",
        "last_name",
        "city",
        "registration_date",
        "birth_date",
        "age",
        "age_group",
        "source_name",
        "channel_type",
        "country",
    )


def clean_transactions(spark: SparkSession, input_root: str) -> DataFrame:
    """Return all transactions with customer ID, parsed date and amounts, and net sales."""
    return open_sources(spark, input_root).transactions.select(
        "row_seq",
        *ACCOUNT_KEYS,
        "invoice_number",
        "order_number",
        "transaction_date",
        *AMOUNT_COLUMNS,
        "net_amount",
    )


def fill_missing_defaults(
    spark: SparkSession,
    input_root: str,
    amount_columns: Sequence[str] = AMOUNT_COLUMNS,
    text_columns: Sequence[str] = (
        "invoice_number",
        "order_number",
        "customer_reference",
    ),
) -> DataFrame:
    """Return transactions with null amounts as 0 and null text as empty, for consumers that cannot handle nulls."""
    filled = fill_missing(
        open_sources(spark, input_root).transactions, amount_columns, text_columns
    )
    return filled.withColumn(
        "net_amount", net_amount(*map(F.col, AMOUNT_COLUMNS))
    ).drop("customer_id")


def customer_profiles(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Merge duplicate and partial address rows into one profile per customer."""
    return customers.profiles(
        open_sources(spark, input_root, settings).addresses, settings
    )


def latest_advertising(spark: SparkSession, input_root: str) -> DataFrame:
    """Return the latest advertising date and media code for each account, including non-customers."""
    return customers.latest_advertising(open_sources(spark, input_root).advertising)


def customer_detail(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return a denormalised table of address rows joined to their emails, transactions and latest advertising."""
    sources = open_sources(spark, input_root, settings)
    return customers.detail(
        sources.addresses,
        sources.transactions,
        sources.emails,
        sources.advertising,
        settings,
    )


def customer_lifetime_metrics(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return each customer's order count, net sales and last purchase date up to the as-of date."""
    sources = open_sources(spark, input_root, settings)
    registrations = rfm.get_customer_registrations(
        sources.addresses, sources.preferences
    )
    metrics = rfm.add_metrics(registrations, sources.transactions, settings.as_of)
    return metrics.select(
        *ACCOUNT_KEYS, "email_type", "registration_date", *rfm.LIFETIME_COLUMNS
    )


def customer_period_metrics(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return each customer's order count and net sales for the older and recent scoring periods."""
    sources = open_sources(spark, input_root, settings)
    metrics = rfm.add_metrics(
        accounts(sources.addresses), sources.transactions, settings.as_of
    )
    return metrics.select(*ACCOUNT_KEYS, *rfm.PERIOD_COLUMNS)


def rfm_scores(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return each customer's weighted five-year metrics and four scores from 1 to 5."""
    sources = open_sources(spark, input_root, settings)
    return rfm.score_customers(
        sources.addresses, sources.transactions, settings
    ).select(*ACCOUNT_KEYS, *rfm.SCORE_COLUMNS)
