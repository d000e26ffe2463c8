"""Advertising contacts and the orders that follow them.

A contact is a distinct combination of account, date and medium. The number of dates and media therefore
bounds the rows per account, which keeps the per-account windows in this package safe from skew.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.money import share
from patronage.operators.reshape import union_all
from patronage.plans import customers
from patronage.plans.accounts import ACCOUNT_KEYS, group_by_account, get_dated_orders
from patronage.plans.snapshots import add_prior_segment
from patronage.settings import Settings

# An order counts as a response to a contact 1 to 30 days before it.
RESPONSE_WINDOW_DAYS = 30
PRESSURE_WINDOW_DAYS = 30


def contacts(advertising_df: DataFrame) -> DataFrame:
    """Return the distinct ``contact_date`` and ``media_code`` pairs per account, dropping rows with nulls."""
    contacts_df = advertising_df.select(
        *ACCOUNT_KEYS, F.col("advertising_date").alias("contact_date"), "media_code"
    )
    return contacts_df.dropna().distinct()


def with_next_order(contacts_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Add ``next_order_date``: the date of the account's first order strictly after the contact, or null."""
    order_dates_df = orders_df.select(*ACCOUNT_KEYS, "order_date").distinct()
    sort_date = F.coalesce("contact_date", F.date_sub("order_date", 1))
    descending_window = Window.partitionBy(*ACCOUNT_KEYS).orderBy(sort_date.desc())
    next_order_date = F.min("order_date").over(descending_window)
    timeline_df = union_all([contacts_df, order_dates_df]).withColumn(
        "next_order_date", next_order_date
    )
    return timeline_df.filter(F.col("contact_date").isNotNull()).drop("order_date")


def has_response() -> Column:
    """Return whether a contact from ``with_next_order`` has an order within the response window."""
    return F.coalesce(
        F.datediff("next_order_date", "contact_date") <= RESPONSE_WINDOW_DAYS,
        F.lit(False),
    )


def compute_response_rates(
    addresses_df: DataFrame,
    transactions_df: DataFrame,
    advertising_df: DataFrame,
    start_date: date,
    end_date: date,
    settings: Settings,
) -> DataFrame:
    """Compute response rates by month, medium and customer segment as of the preceding half-year end."""
    contacts_df = contacts(advertising_df).filter(
        F.col("contact_date").between(start_date, end_date)
    )
    next_order_df = with_next_order(
        contacts_df,
        get_dated_orders(transactions_df).filter(F.col("order_date") > start_date),
    )
    dates = map(
        date.fromordinal, range(start_date.toordinal(), end_date.toordinal() + 1)
    )
    segmented_df = add_prior_segment(
        next_order_df, "contact_date", dates, addresses_df, transactions_df, settings
    )
    month = F.trunc("contact_date", "month").alias("contact_month")
    return (
        segmented_df.groupBy("country_code", month, "media_code", "customer_segment")
        .agg(
            F.count("*").alias("contacts"),
            F.count_distinct("customer_id").alias("customers"),
            F.count_if(has_response()).alias("answered"),
        )
        .withColumn("response_rate", share("answered", "contacts"))
    )


def compute_contact_pressure(
    addresses_df: DataFrame, advertising_df: DataFrame
) -> DataFrame:
    """Return contact and media counts, the peak rolling 30-day contact count, and consent per contacted customer."""
    rolling_window = (
        Window.partitionBy(*ACCOUNT_KEYS)
        .orderBy(F.unix_date("contact_date"))
        .rangeBetween(1 - PRESSURE_WINDOW_DAYS, 0)
    )
    rolling_counts_df = contacts(advertising_df).withColumn(
        "in_span", F.count("*").over(rolling_window)
    )
    with_peak_df = rolling_counts_df.withColumn(
        "peak", F.max("in_span").over(Window.partitionBy(*ACCOUNT_KEYS))
    )
    account_stats_df = with_peak_df.groupBy(*ACCOUNT_KEYS).agg(
        F.count("*").alias("contacts"),
        F.count_distinct("media_code").alias("media"),
        F.max("peak").alias("peak_contacts"),
        F.min(F.when(F.col("in_span") == F.col("peak"), F.col("contact_date"))).alias(
            "peak_end"
        ),
    )
    return account_stats_df.join(
        group_by_account(addresses_df).agg(customers.has_consent()), ACCOUNT_KEYS
    )
