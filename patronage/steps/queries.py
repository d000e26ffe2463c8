"""Named queries that each expose one pipeline step, with its input and output side by side.

The jobs fuse these steps to minimize scans and shuffles. These queries run them individually, to answer
questions such as "why is this customer in that segment?" or to compare with another system's intermediate tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions import dates, labels, scoring, text
from patronage.jobs.export_jobs import ANALYSIS_EXPORT
from patronage.operators.joins import skew_join, join_child_tables
from patronage.operators.ordering import (
    RunningAggregate,
    keep_first,
    add_running_aggregates,
)
from patronage.operators.reshape import union_all
from patronage.plans import customers, rfm
from patronage.plans.accounts import ACCOUNT_KEYS, accounts
from patronage.plans.cleaning import label_addresses
from patronage.settings import QUARTER_CLOSE, Settings
from patronage.sources import open_sources
from patronage.sources.schemas import ADDRESSES, AMOUNT_COLUMNS, TRANSACTIONS

ROW_KEYS = ("row_seq", "country_code")


# Cleaning


def normalize_customer_id(spark: SparkSession, input_root: str) -> DataFrame:
    """Return each address row's raw and normalized customer ID."""
    raw_df = open_sources(spark, input_root).raw(ADDRESSES)
    normalized_id = text.clean_customer_id(raw_df.customer_id)
    return raw_df.select(
        *ROW_KEYS,
        raw_df.customer_id.alias("raw_id"),
        normalized_id.alias("customer_id"),
    )


def customer_id_from_reference(spark: SparkSession, input_root: str) -> DataFrame:
    """Return each transaction's customer reference and the customer ID extracted from it."""
    return open_sources(spark, input_root).transactions.select(
        *ROW_KEYS, "customer_reference", "customer_id"
    )


def net_sales(spark: SparkSession, input_root: str) -> DataFrame:
    """Return each transaction's gross amount, taxes and net amount."""
    return open_sources(spark, input_root).transactions.select(
        *ROW_KEYS, *AMOUNT_COLUMNS, "net_amount"
    )


def parse_dates(spark: SparkSession, input_root: str) -> DataFrame:
    """Return each address row's raw and parsed dates."""
    date_columns = ("registration_date", "birth_date")
    raw_df = open_sources(spark, input_root).raw(ADDRESSES, date_columns)
    return raw_df.withColumns(
        {f"parsed_{name}": dates.parse_date(F.col(name)) for name in date_columns}
    )


def customer_age(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return each address row's birth date and age on the as-of date."""
    return _load_labelled_addresses(spark, input_root, settings).select(
        *ROW_KEYS, "birth_date", "age"
    )


def age_groups(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return each address row's age and age group."""
    return _load_labelled_addresses(spark, input_root, settings).select(
        *ROW_KEYS, "age", "age_group"
    )


def source_attribution(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return each address row's acquisition code and the source name it maps to."""
    return _load_labelled_addresses(spark, input_root, settings).select(
        *ROW_KEYS, "source", "source_name"
    )


def channel_type(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return each address row's acquisition source and channel."""
    return _load_labelled_addresses(spark, input_root, settings).select(
        *ROW_KEYS, "source_name", "channel_type"
    )


def salutation_labels(spark: SparkSession, input_root: str) -> DataFrame:
    """Return each address row's salutation code and label."""
    raw_df = open_sources(spark, input_root).raw(ADDRESSES, ["salutation"])
    return raw_df.withColumn("label", labels.salutation_label(raw_df.salutation))


def country_labels(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return each address row's country code and label."""
    return _load_labelled_addresses(spark, input_root, settings).select(
        *ROW_KEYS, "country"
    )


def null_safe_strings(spark: SparkSession, input_root: str) -> DataFrame:
    """Return the cleaned address rows with all non-key columns as non-null strings, for mail merges."""
    addresses_df = open_sources(spark, input_root).addresses
    value_columns = [name for name in addresses_df.columns if name not in ROW_KEYS]
    return addresses_df.withColumns(
        {name: text.text_or_empty(F.col(name)) for name in value_columns}
    )


# Row-level joins, which fan out each address row to one row per match


def join_emails(spark: SparkSession, input_root: str) -> DataFrame:
    """Left join address rows to their account's emails."""
    sources = open_sources(spark, input_root)
    return join_child_tables(
        _select_address_keys(sources.addresses), ACCOUNT_KEYS, sources.emails
    )


def join_transactions(spark: SparkSession, input_root: str) -> DataFrame:
    """Left join address rows to their account's transactions."""
    sources = open_sources(spark, input_root)
    return join_child_tables(
        _select_address_keys(sources.addresses), ACCOUNT_KEYS, sources.transactions
    )


def join_rfm_transactions(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Left join address rows to their account's transactions up to the as-of date."""
    sources = open_sources(spark, input_root, settings)
    transactions_df = sources.dated(TRANSACTIONS, last_day=settings.as_of)
    sales_df = transactions_df.select(
        *ACCOUNT_KEYS, "order_number", "transaction_date", "net_amount"
    )
    return join_child_tables(
        _select_address_keys(sources.addresses), ACCOUNT_KEYS, sales_df
    )


def join_email_preferences(spark: SparkSession, input_root: str) -> DataFrame:
    """Left join address rows to their account's email preferences."""
    sources = open_sources(spark, input_root)
    return join_child_tables(
        _select_address_keys(sources.addresses), ACCOUNT_KEYS, sources.preferences
    )


def join_latest_advertising(spark: SparkSession, input_root: str) -> DataFrame:
    """Left join address rows to their account's latest advertising contact."""
    sources = open_sources(spark, input_root)
    return skew_join(
        _select_address_keys(sources.addresses),
        customers.latest_advertising(sources.advertising),
        ACCOUNT_KEYS,
        "left",
    )


# From joined rows to the customer analysis


def rows_without_order(spark: SparkSession, input_root: str) -> DataFrame:
    """Return the joined rows with a null order number: sales without one, and addresses with no sales."""
    return join_transactions(spark, input_root).filter(F.col("order_number").isNull())


def project_and_rename(spark: SparkSession, input_root: str) -> DataFrame:
    """Select the joined rows' sales columns and latest media code, renamed to match the export schema."""
    column_mapping = {
        "order_number": "order_id",
        "transaction_date": "order_date",
        "net_amount": "total_net_sales",
        "last_media_code": "last_advertising_media",
    }
    latest_advertising_df = customers.latest_advertising(
        open_sources(spark, input_root).advertising
    )
    joined_df = skew_join(
        join_transactions(spark, input_root),
        latest_advertising_df,
        ACCOUNT_KEYS,
        "left",
    )
    return joined_df.select(*ACCOUNT_KEYS, *column_mapping).withColumnsRenamed(
        column_mapping
    )


def dedup_customer_orders(spark: SparkSession, input_root: str) -> DataFrame:
    """Deduplicate transactions by account and order number, keeping the first. Nulls compare as equal."""
    return keep_first(
        open_sources(spark, input_root).transactions, [*ACCOUNT_KEYS, "order_number"]
    )


def order_rollup(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return the customer analysis rows that have an order ID."""
    return _load_analysis(spark, input_root, settings).filter(
        F.col("order_id").isNotNull()
    )


def no_order_rollup(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return one row per customer who has sales without an order number, or no sales at all."""
    return (
        _load_analysis(spark, input_root, settings)
        .filter(F.col("order_id").isNull())
        .drop("order_id", "order_date")
    )


def union_order_rows(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Union both rollups by column name, reproducing the customer analysis."""
    return union_all(
        rollup(spark, input_root, settings)
        for rollup in (order_rollup, no_order_rollup)
    )


def ordered_export(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Count the records that precede each customer and order in its country's export, without writing the export."""
    keys_df = _load_analysis(spark, input_root, settings).select(
        *ACCOUNT_KEYS, "order_id"
    )
    sort_columns = [F.expr(sort_expr) for sort_expr in ANALYSIS_EXPORT.order]
    return add_running_aggregates(
        keys_df,
        ["country_code"],
        sort_columns,
        records_before=RunningAggregate.sum(F.lit(1)),
    )


# From transactions to metrics


def half_year_anchors(spark: SparkSession, input_root: str) -> DataFrame:
    """Return the scoring period start dates for a run as of each transaction's date."""
    periods = dates.scoring_periods(F.col("transaction_date"))
    transactions_df = open_sources(spark, input_root).transactions.withColumn(
        "periods", periods
    )
    return transactions_df.select(
        *ROW_KEYS, "transaction_date", "periods.older_start", "periods.recent_start"
    )


def transactions_until_cutoff(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return the transactions up to the as-of date, which feed the lifetime metrics."""
    return open_sources(spark, input_root, settings).dated(
        TRANSACTIONS, last_day=settings.as_of
    )


def transactions_by_period(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return the transactions used for scoring, each labelled ``older`` or ``recent``."""
    conditions = rfm.period_conditions(
        dates.scoring_periods(F.lit(settings.as_of)), F.col("transaction_date")
    )
    period = labels.case_when((conditions[name], name) for name in ("older", "recent"))
    start_date = dates.period_start(settings.as_of, dates.OLDER_PERIOD_YEARS)
    transactions_df = open_sources(spark, input_root, settings).dated(
        TRANSACTIONS, start_date, settings.as_of
    )
    return transactions_df.withColumn("period", period).dropna(subset="period")


def zero_fill_metrics(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return the customers who get default metrics because they have no qualifying transactions."""
    return join_period_metrics(spark, input_root, settings).filter(
        F.col("recency").isNull()
    )


def join_period_metrics(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return each customer's lifetime and period metrics."""
    return _load_scored_customers(
        spark, input_root, settings, *rfm.LIFETIME_COLUMNS, *rfm.PERIOD_COLUMNS
    )


# From metrics to segments


def weighted_five_year_metrics(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return each customer's period metrics and their weighted, rounded totals."""
    return _load_scored_customers(
        spark,
        input_root,
        settings,
        *rfm.PERIOD_COLUMNS,
        "freq_5_years",
        "monetary_5_years",
    )


def recency_days(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return each customer's last purchase date and the number of days since then."""
    return _load_scored_customers(
        spark, input_root, settings, "recency", "recency_days"
    )


def monetary_score(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return each customer's weighted net sales and monetary score."""
    return _load_scored_customers(
        spark, input_root, settings, "monetary_5_years", "m_score"
    )


def frequency_score(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return each customer's weighted order count and frequency score."""
    return _load_scored_customers(
        spark, input_root, settings, "freq_5_years", "f_score"
    )


def recency_score(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return each customer's days since the last purchase and recency score."""
    return _load_scored_customers(
        spark, input_root, settings, "recency_days", "r_score"
    )


def mf_score(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return each customer's monetary, frequency and combined scores."""
    return _load_scored_customers(
        spark, input_root, settings, "m_score", "f_score", "mf_score"
    )


def rfm_segment_rules(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return each customer's segment based on scores alone, before any override."""
    return _load_scored_customers(
        spark, input_root, settings, "mf_score", "r_score", _segment_by_scores()
    )


def prospect_override(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return each customer's segment before and after customers with no spend are reclassified as prospects."""
    return _load_scored_customers(
        spark,
        input_root,
        settings,
        "monetary",
        _segment_by_scores(),
        "customer_segment",
    )


def simple_segments(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Return each customer's RFM scores and the simplified customer group derived from them."""
    scores = [F.col(name) for name in ("r_score", "f_score", "m_score")]
    return _load_scored_customers(
        spark,
        input_root,
        settings,
        *scores,
        scoring.customer_group(*scores).alias("customer_group"),
    )


def dedup_customers(spark: SparkSession, input_root: str) -> DataFrame:
    """Deduplicate the manually maintained customer groups to one per account."""
    return rfm.deduplicate_groups(open_sources(spark, input_root).groups)


def join_customer_groups(spark: SparkSession, input_root: str) -> DataFrame:
    """Left join customers to their manually maintained group."""
    sources = open_sources(spark, input_root)
    return accounts(sources.addresses).join(
        rfm.deduplicate_groups(sources.groups), ACCOUNT_KEYS, "left"
    )


def _load_labelled_addresses(
    spark: SparkSession, input_root: str, settings: Settings
) -> DataFrame:
    return label_addresses(
        open_sources(spark, input_root, settings).addresses, settings
    )


def _select_address_keys(addresses_df: DataFrame) -> DataFrame:
    return addresses_df.select(*ACCOUNT_KEYS, F.col("row_seq").alias("address_seq"))


def _load_analysis(
    spark: SparkSession, input_root: str, settings: Settings
) -> DataFrame:
    sources = open_sources(spark, input_root, settings)
    return customers.analysis(
        sources.addresses, sources.transactions, sources.advertising, settings
    )


def _load_scored_customers(
    spark: SparkSession, input_root: str, settings: Settings, *columns: Column | str
) -> DataFrame:
    sources = open_sources(spark, input_root, settings)
    return rfm.score_customers(
        sources.addresses, sources.transactions, settings
    ).select(*ACCOUNT_KEYS, *columns)


def _segment_by_scores() -> Column:
    return scoring.segment_of_scores(F.col("mf_score"), F.col("r_score")).alias(
        "segment_by_scores"
    )
