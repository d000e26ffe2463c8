"""Accounts, customers and orders: the core entities that all other plans aggregate by.

An account is a cleaned customer ID within one country. A customer is an account that has an address row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from patronage.functions.money import sum_money
from patronage.operators.joins import skew_join

ACCOUNT_KEYS = ["country_code", "customer_id"]


def filter_identified(df: DataFrame) -> DataFrame:
    """Keep the rows whose account keys are not null."""
    return df.filter("country_code IS NOT NULL AND customer_id IS NOT NULL")


def group_by_account(df: DataFrame, *extra_keys: Column | str) -> GroupedData:
    """Group by account and ``extra_keys``, excluding rows with a null account key."""
    return filter_identified(df).groupBy(*ACCOUNT_KEYS, *extra_keys)


def accounts(df: DataFrame) -> DataFrame:
    """Return the distinct account keys of any source. For the addresses source, these are the customers."""
    return filter_identified(df).select(*ACCOUNT_KEYS).distinct()


def filter_known_customers(df: DataFrame, addresses: DataFrame) -> DataFrame:
    """Keep the rows that belong to a customer. The semi join avoids fan-out from multiple address rows."""
    return skew_join(df, accounts(addresses), ACCOUNT_KEYS, "left_semi")


def filter_until(transactions: DataFrame, cutoff: Column | date) -> DataFrame:
    """Keep the transactions dated on or before ``cutoff``. Rows with a null date are dropped."""
    return transactions.filter(F.col("transaction_date") <= cutoff)


def order_totals() -> list[Column]:
    """Return aggregates for an order's earliest date and net value. Sales without an order number get a null date."""
    return [
        F.min(
            F.when(F.col("order_number").isNotNull(), F.col("transaction_date"))
        ).alias("order_date"),
        sum_money("net_amount").alias("order_value"),
    ]


def aggregate_sales_by_order(transactions: DataFrame) -> DataFrame:
    """Compute ``order_totals`` per account and ``order_id``. Sales without an order number share a null ``order_id``."""
    return group_by_account(transactions, F.col("order_number").alias("order_id")).agg(
        *order_totals()
    )


def get_dated_orders(transactions: DataFrame) -> DataFrame:
    """Return the orders that have a date. The order value includes undated lines and later refunds."""
    order_lines = transactions.filter(F.col("order_number").isNotNull())
    return aggregate_sales_by_order(order_lines).filter(F.col("order_date").isNotNull())


def compute_legacy_multipliers(addresses: DataFrame, joined_df: DataFrame) -> DataFrame:
    """Compute the fan-out ``multiplier`` on each customer's sales when both sources are joined before aggregating."""
    address_counts = group_by_account(addresses).agg(F.count("*").alias("address_rows"))
    joined_counts = group_by_account(joined_df).agg(F.count("*").alias("joined_rows"))
    return address_counts.join(joined_counts, ACCOUNT_KEYS, "left").select(
        *ACCOUNT_KEYS,
        (F.col("address_rows") * F.coalesce("joined_rows", F.lit(1))).alias(
            "multiplier"
        ),
    )
