"""Customer retention and repurchase metrics.

Sales are reduced to one row per account and day or month before any window function runs, so even the largest
account's window partition is bounded by the number of days or months.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.aggregates import sum_counts
from patronage.functions.money import sum_money, share
from patronage.operators.reshape import explode_date_range
from patronage.plans import customers
from patronage.plans.accounts import ACCOUNT_KEYS, accounts, get_dated_orders
from patronage.settings import Settings


def compute_cohort_retention(
    addresses: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Compute monthly active customers, retention and net sales for each cohort, defined by first order month."""
    orders = get_dated_orders(transactions).filter(F.col("order_date") <= as_of)
    monthly_sales = orders.groupBy(
        *ACCOUNT_KEYS, F.trunc("order_date", "month").alias("month")
    ).agg(sum_money("order_value").alias("net_sales"))
    with_cohort = monthly_sales.join(
        accounts(addresses), ACCOUNT_KEYS, "left_semi"
    ).withColumn("cohort_month", F.min("month").over(Window.partitionBy(*ACCOUNT_KEYS)))
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_activity = with_cohort.groupBy(
        "country_code", "cohort_month", months_since
    ).agg(
        F.count("*").alias("active_customers"),
        sum_money("net_sales").alias("net_sales"),
    )
    cohort_size = F.max("active_customers").over(
        Window.partitionBy("country_code", "cohort_month")
    )
    return cohort_activity.select(
        "country_code",
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        share("active_customers", cohort_size).alias("retention"),
        "net_sales",
    )


def active_customers(
    addresses: DataFrame,
    transactions: DataFrame,
    start_date: date,
    end_date: date,
    horizons: Sequence[int],
) -> DataFrame:
    """Count the distinct customers who purchased within each lookback horizon, per country and day.

    Each purchase opens an activity interval that ends when the horizon expires or at the customer's next purchase.
    A customer's intervals never overlap, so a running sum of starts (+1) and ends (-1) is an exact distinct count.
    """
    purchase_date = F.col("transaction_date")
    customer_base = accounts(addresses)
    in_range = transactions.filter(
        purchase_date.between(start_date - timedelta(days=max(horizons)), end_date)
    )
    purchases = (
        in_range.select(*ACCOUNT_KEYS, purchase_date)
        .distinct()
        .join(customer_base, ACCOUNT_KEYS, "left_semi")
    )
    gap_days = F.datediff(
        F.lead(purchase_date).over(
            Window.partitionBy(*ACCOUNT_KEYS).orderBy(purchase_date)
        ),
        purchase_date,
    )
    intervals = purchases.select(
        "country_code",
        purchase_date,
        F.least(gap_days, F.lit(max(horizons) + 1)).alias("gap"),
    )

    def build_event(event_date: Column, horizon: int, delta: int) -> Column:
        as_of = F.greatest(event_date, F.lit(start_date)).alias("as_of")
        return F.struct(
            as_of, F.lit(horizon).alias("horizon"), F.lit(delta).alias("change")
        )

    start_events = [build_event(purchase_date, horizon, 1) for horizon in horizons]
    end_events = [
        build_event(
            F.date_add(purchase_date, F.least("gap", F.lit(horizon + 1))), horizon, -1
        )
        for horizon in horizons
    ]
    column_names = {horizon: f"active_{horizon}" for horizon in horizons}
    daily_deltas = (
        intervals.select("country_code", F.inline(F.array(*start_events, *end_events)))
        .groupBy("country_code", "as_of")
        .agg(
            *(
                sum_counts("change", F.col("horizon") == horizon).alias(name)
                for horizon, name in column_names.items()
            )
        )
    )
    date_spine = explode_date_range(
        customer_base.select("country_code").distinct(), "as_of", start_date, end_date
    )
    running_window = Window.partitionBy("country_code").orderBy("as_of")
    return date_spine.join(daily_deltas, ["country_code", "as_of"], "left").withColumns(
        {
            name: F.sum(F.zeroifnull(name)).over(running_window)
            for name in column_names.values()
        }
    )


def compute_repurchase_shares(
    addresses: DataFrame,
    transactions: DataFrame,
    horizons: Sequence[int],
    settings: Settings,
) -> DataFrame:
    """Compute the Kaplan-Meier share of first-time buyers who reorder within each horizon, per acquisition source."""
    group_keys = ["country_code", "source_name"]
    order_dates = (
        get_dated_orders(transactions)
        .filter(F.col("order_date") <= settings.as_of)
        .select(*ACCOUNT_KEYS, "order_date")
    )
    first_order = F.min("order_date").over(Window.partitionBy(*ACCOUNT_KEYS))
    repurchase_times = (
        order_dates.distinct()
        .withColumn("first_order", first_order)
        .groupBy(*ACCOUNT_KEYS, "first_order")
        .agg(
            F.min(F.nullif(F.datediff("order_date", "first_order"), F.lit(0))).alias(
                "wait"
            )
        )
    )
    duration = F.coalesce(
        "wait", F.datediff(F.lit(settings.as_of), "first_order")
    ).alias("duration")
    by_duration = (
        repurchase_times.join(customers.profiles(addresses, settings), ACCOUNT_KEYS)
        .groupBy(*group_keys, duration)
        .agg(F.count("*").alias("buyers"), F.count("wait").alias("repurchased"))
    )
    at_risk = F.sum("buyers").over(
        Window.partitionBy(*group_keys).orderBy(F.desc("duration"))
    )
    survival_factors = by_duration.withColumn(
        "survival", 1 - F.col("repurchased") / at_risk
    )
    within_horizon = F.col("duration") <= F.col("horizon_days")
    return (
        survival_factors.withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .groupBy(*group_keys, "horizon_days")
        .agg(
            F.sum("buyers").alias("buyers"),
            sum_counts("repurchased", within_horizon).alias("repurchased"),
            (
                1 - F.product(F.when(within_horizon, F.col("survival")).otherwise(1.0))
            ).alias("repurchase_share"),
        )
    )
