"""Named queries for advertising analytics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.advertising import attribution
from patronage.advertising.contacts import (
    RESPONSE_WINDOW_DAYS,
    contacts,
    compute_contact_pressure,
    compute_response_rates,
)
from patronage.functions.dates import RECENT_PERIOD_YEARS, period_start
from patronage.plans.accounts import get_dated_orders, filter_known_customers
from patronage.settings import QUARTER_CLOSE, Settings
from patronage.sources import open_sources
from patronage.sources.schemas import ADVERTISING, TRANSACTIONS


def last_touch_attribution(spark: SparkSession, input_root: str) -> DataFrame:
    """Attribute each dated order of a known customer to the last advertising contact before it."""
    sources = open_sources(spark, input_root)
    orders_df = filter_known_customers(
        get_dated_orders(sources.transactions), sources.addresses
    )
    return attribution.attribute_last_touch(orders_df, contacts(sources.advertising))


def multi_touch_attribution(spark: SparkSession, input_root: str) -> DataFrame:
    """Compute credit per medium and year, splitting each order evenly across its preceding contacts."""
    sources = open_sources(spark, input_root)
    orders_df = filter_known_customers(
        get_dated_orders(sources.transactions), sources.addresses
    )
    return attribution.attribute_linear(orders_df, contacts(sources.advertising))


def markov_attribution(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Compute the drop in conversion probability when each medium is removed from customer journeys."""
    sources = open_sources(spark, input_root, settings)
    orders_df = get_dated_orders(sources.transactions).filter(
        F.col("order_date") <= settings.as_of
    )
    contacts_df = filter_known_customers(
        contacts(sources.advertising).filter(F.col("contact_date") <= settings.as_of),
        sources.addresses,
    )
    return attribution.compute_removal_effects(
        attribution.count_journey_transitions(orders_df, contacts_df)
    )


def campaign_response(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Compute response rates by medium, month and prior segment for recent contacts with a closed response window."""
    sources = open_sources(spark, input_root, settings)
    start_date = period_start(settings.as_of, RECENT_PERIOD_YEARS)
    end_date = settings.as_of - timedelta(days=RESPONSE_WINDOW_DAYS)
    transactions_df = sources.dated(TRANSACTIONS, last_day=settings.as_of)
    advertising_df = sources.dated(ADVERTISING, start_date, end_date)
    return compute_response_rates(
        sources.addresses,
        transactions_df,
        advertising_df,
        start_date,
        end_date,
        settings,
    )


def contact_pressure(spark: SparkSession, input_root: str) -> DataFrame:
    """Report each customer's contact frequency and consent status, for frequency caps and audits."""
    sources = open_sources(spark, input_root)
    return compute_contact_pressure(sources.addresses, sources.advertising)
