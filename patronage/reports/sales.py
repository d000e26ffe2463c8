"""Sales by period, channel, age group and acquisition source."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.aggregates import first_known
from patronage.functions.dates import half_year_start
from patronage.functions.labels import source_name
from patronage.functions.money import MONEY_TYPE, sum_money
from patronage.plans import customers
from patronage.plans.accounts import (
    ACCOUNT_KEYS,
    group_by_account,
    aggregate_sales_by_order,
    filter_until,
)
from patronage.settings import Settings, SourceRule

ALL_LABEL = "(all)"
FIRST_YEAR_DAYS = 365


def cube(
    addresses: DataFrame, transactions: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate customers, orders and net sales by country, order year, channel and age group, with all subtotals.

    Each customer has one country, channel and age group, so distinct customer counts are additive across those
    dimensions. Only the all-years total needs per-customer deduplication, so the cube runs on a small
    pre-aggregated table.
    """
    dimensions = ["country", "channel_type", "age_group"]
    yearly_sales = (
        aggregate_sales_by_order(transactions)
        .groupBy(*ACCOUNT_KEYS, F.year("order_date").alias("year"))
        .agg(
            F.count("order_id").alias("order_count"),
            sum_money("order_value").alias("net_sales"),
        )
    )
    customer_years = (
        customers.profiles(addresses, settings)
        .join(yearly_sales, ACCOUNT_KEYS, "left")
        .withColumn(
            "is_first",
            F.row_number().over(Window.partitionBy(*ACCOUNT_KEYS).orderBy("year")) == 1,
        )
    )
    year_and_total = F.explode(
        F.array(
            F.coalesce(F.col("year").cast("string"), F.lit("unknown")), F.lit(ALL_LABEL)
        )
    )
    pre_aggregated = (
        customer_years.withColumn("order_year", year_and_total)
        .groupBy("order_year", *dimensions)
        .agg(
            F.count_if(F.col("is_first") | (F.col("order_year") != ALL_LABEL)).alias(
                "customers"
            ),
            F.sum(F.zeroifnull("order_count")).alias("order_count"),
            sum_money("net_sales").alias("net_sales"),
        )
    )
    subtotals = pre_aggregated.cube("order_year", *dimensions).agg(
        F.sum("customers").alias("customers"),
        F.sum("order_count").alias("order_count"),
        sum_money("net_sales").alias("net_sales"),
    )
    return (
        subtotals.filter(F.col("order_year").isNotNull())
        .fillna(ALL_LABEL, dimensions)
        .select(
            "country",
            "order_year",
            "channel_type",
            "age_group",
            "customers",
            "order_count",
            "net_sales",
        )
    )


def summarize_by_half_year(transactions: DataFrame) -> DataFrame:
    """Aggregate gross and net sales, taxes, refunds and buyers per country and half-year, with prior-year net sales."""
    valid_transactions = transactions.filter(
        F.col("transaction_date").isNotNull() & F.col("gross_amount").isNotNull()
    )
    totals = valid_transactions.groupBy(
        "country_code",
        half_year_start(F.col("transaction_date")).alias("half_year_start"),
    ).agg(
        sum_money("gross_amount").alias("gross_sales"),
        (sum_money("gross_amount") - sum_money("net_amount"))
        .cast(MONEY_TYPE)
        .alias("taxes"),
        sum_money("net_amount").alias("net_sales"),
        sum_money("net_amount", F.col("gross_amount") < 0).alias("refunds"),
        F.count_distinct("customer_id").alias("buyers"),
    )
    yoy_window = Window.partitionBy("country_code", F.month("half_year_start")).orderBy(
        F.year("half_year_start")
    )
    return totals.withColumn(
        "prior_year_net", F.max("net_sales").over(yoy_window.rangeBetween(-1, -1))
    )


def summarize_by_acquisition_source(
    addresses: DataFrame,
    transactions: DataFrame,
    source_rules: Sequence[SourceRule],
    as_of: date,
) -> DataFrame:
    """Summarize conversion and customer value by country, acquisition source and registration year."""
    acquisitions = group_by_account(
        addresses.withColumn("source_name", source_name(F.col("source"), source_rules))
    ).agg(first_known("source_name"), first_known("registration_date"))
    # A customer has at least two distinct orders if and only if their min and max order numbers differ.
    daily_sales = group_by_account(
        filter_until(transactions, as_of), "transaction_date"
    ).agg(
        sum_money("net_amount").alias("net"),
        F.min("order_number").alias("smallest_order"),
        F.max("order_number").alias("greatest_order"),
    )
    in_first_year = F.datediff("transaction_date", "registration_date").between(
        0, FIRST_YEAR_DAYS - 1
    )
    per_customer = (
        acquisitions.join(daily_sales, ACCOUNT_KEYS, "left")
        .groupBy(*acquisitions.columns)
        .agg(
            sum_money("net").alias("lifetime_net"),
            sum_money("net", in_first_year).alias("first_year_net"),
            (F.min("smallest_order") < F.max("greatest_order")).alias("ordered_again"),
        )
    )
    registration_year = F.year("registration_date").alias("registration_year")
    return per_customer.groupBy("country_code", "source_name", registration_year).agg(
        F.count("*").alias("customers"),
        F.count("ordered_again").alias("buyers"),
        F.count_if("ordered_again").alias("repeat_buyers"),
        sum_money("lifetime_net").alias("lifetime_net"),
        sum_money("first_year_net").alias("first_year_net"),
    )
