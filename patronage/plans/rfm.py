"""Recency, frequency and monetary (RFM) metrics, scores and segments.

All metrics come from a single scan, aggregated first by order and then by customer. This counts distinct
orders without expanding the input and distributes even heavily skewed accounts across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions import scoring
from patronage.functions.aggregates import first_known
from patronage.functions.dates import RECENT_PERIOD_YEARS, period_start, scoring_periods
from patronage.functions.labels import bin_label
from patronage.functions.money import MONEY_TYPE, amount_or_zero, from_cents, to_cents
from patronage.operators.ordering import keep_first
from patronage.plans.accounts import (
    ACCOUNT_KEYS,
    accounts,
    group_by_account,
    filter_identified,
    compute_legacy_multipliers,
    filter_until,
)
from patronage.settings import Settings

# Maps each period to its (distinct order count, net sales) column names.
PERIOD_METRICS = {
    "lifetime": ("frequency", "monetary"),
    "older": ("freq_3to5_years", "monetary_3to5_years"),
    "recent": ("freq_last_2_years", "monetary_last_2_years"),
}
ORDER_COUNT_COLUMNS = tuple(count_col for count_col, _ in PERIOD_METRICS.values())
NET_SALES_COLUMNS = tuple(sales_col for _, sales_col in PERIOD_METRICS.values())
LIFETIME_COLUMNS = (*PERIOD_METRICS["lifetime"], "recency")
PERIOD_COLUMNS = (*PERIOD_METRICS["older"], *PERIOD_METRICS["recent"])
SCORE_COLUMNS = (
    "freq_5_years",
    "monetary_5_years",
    "recency_days",
    "m_score",
    "f_score",
    "r_score",
    "mf_score",
)
SEGMENT_COLUMNS = (
    *ACCOUNT_KEYS,
    "email_type",
    "registration_date",
    *LIFETIME_COLUMNS,
    *PERIOD_COLUMNS,
    *SCORE_COLUMNS,
    "customer_segment",
    "customer_group",
)


def period_conditions(periods: Column, date_col: Column) -> dict[str, Column]:
    """Return a predicate for each of the ``scoring_periods`` that is true if ``date_col`` falls within it."""
    return {
        "lifetime": date_col <= periods["as_of"],
        "older": (date_col >= periods["older_start"])
        & (date_col < periods["recent_start"]),
        "recent": (date_col >= periods["recent_start"]) & (date_col < periods["as_of"]),
    }


def compute_order_metrics(
    transactions: DataFrame, as_of: date, *extra_aggs: Column
) -> DataFrame:
    """Aggregate by account and order number: the latest date, plus an activity flag and net cents per period.

    Rows with a null or future date match no period. They are rare, and pre-filtering would parse every date twice.
    """
    transaction_date = F.col("transaction_date")
    cents = to_cents("net_amount")
    aggs = [F.max(F.when(transaction_date <= as_of, transaction_date)).alias("recency")]
    for period, in_period in period_conditions(
        scoring_periods(F.lit(as_of)), transaction_date
    ).items():
        aggs += [
            F.bool_or(in_period).alias(f"in_{period}"),
            F.sum(F.when(in_period, cents)).alias(f"{period}_cents"),
        ]
    return group_by_account(transactions, "order_number").agg(*aggs, *extra_aggs)


def regroup_order_metrics(order_metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate the output of ``compute_order_metrics`` by ``keys``, so each order number counts once per group."""
    return order_metrics.groupBy(*keys, "order_number").agg(
        F.max("recency").alias("recency"),
        *(F.bool_or(f"in_{period}").alias(f"in_{period}") for period in PERIOD_METRICS),
        *(
            F.sum(f"{period}_cents").alias(f"{period}_cents")
            for period in PERIOD_METRICS
        ),
    )


def roll_up_metrics(order_metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute lifetime and period metrics per key. Rows without an order number add to net sales but not order counts."""
    aggs = [F.max("recency").alias("recency")]
    for period, (count_col, sales_col) in PERIOD_METRICS.items():
        aggs += [
            F.count(F.when(F.col(f"in_{period}"), F.col("order_number"))).alias(
                count_col
            ),
            from_cents(F.sum(f"{period}_cents")).alias(sales_col),
        ]
    return order_metrics.groupBy(*keys).agg(*aggs)


def fill_missing_metrics(metrics: DataFrame) -> DataFrame:
    """Fill null order counts and net sales with zero for customers without purchases."""
    return metrics.withColumns(
        {
            **{name: F.coalesce(name, F.lit(0)) for name in ORDER_COUNT_COLUMNS},
            **{name: amount_or_zero(name) for name in NET_SALES_COLUMNS},
        }
    )


def add_metrics(
    customers: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Add the lifetime and period metrics to a table with one row per customer."""
    return _join_rolled_up_metrics(
        customers, compute_order_metrics(transactions, as_of)
    )


def _join_rolled_up_metrics(
    customers: DataFrame, order_metrics: DataFrame
) -> DataFrame:
    return fill_missing_metrics(
        customers.join(
            roll_up_metrics(order_metrics, ACCOUNT_KEYS), ACCOUNT_KEYS, "left"
        )
    )


def add_scores(
    metrics: DataFrame, settings: Settings, as_of: Column | None = None
) -> DataFrame:
    """Add weighted five-year metrics, scores and ``customer_segment``. ``as_of`` may differ by row."""
    (older_orders, older_net), (recent_orders, recent_net) = (
        map(F.col, PERIOD_METRICS[p]) for p in ("older", "recent")
    )
    as_of = F.lit(settings.as_of) if as_of is None else as_of
    weighted = metrics.withColumns(
        {
            "freq_5_years": scoring.weighted_total(older_orders, recent_orders).cast(
                "bigint"
            ),
            "monetary_5_years": scoring.weighted_total(older_net, recent_net).cast(
                MONEY_TYPE
            ),
            "recency_days": scoring.recency_days(F.col("recency"), as_of),
        }
    )
    scored = weighted.withColumns(bin_scores(settings)).withColumn(
        "mf_score", scoring.combined_score(F.col("m_score"), F.col("f_score"))
    )
    segment = scoring.customer_segment(
        F.col("mf_score"), F.col("r_score"), F.col("monetary")
    )
    return scored.withColumn("customer_segment", segment)


def bin_scores(settings: Settings) -> dict[str, Column]:
    """Return the monetary, frequency and recency score expressions for the configured bins."""
    return {
        "m_score": bin_label(F.col("monetary_5_years"), settings.monetary_bins),
        "f_score": bin_label(F.col("freq_5_years"), settings.frequency_bins),
        "r_score": bin_label(F.col("recency_days"), settings.recency_bins),
    }


def score_customers(
    addresses: DataFrame, transactions: DataFrame, settings: Settings
) -> DataFrame:
    """Compute metrics, scores and segment for every customer, including those without sales."""
    return add_scores(
        add_metrics(accounts(addresses), transactions, settings.as_of), settings
    )


def get_customer_registrations(
    addresses: DataFrame, preferences: DataFrame
) -> DataFrame:
    """Return each customer's first email type and first valid registration date."""
    email_types = group_by_account(preferences).agg(first_known("email_type"))
    return (
        group_by_account(addresses)
        .agg(first_known("registration_date"))
        .join(email_types, ACCOUNT_KEYS, "left")
    )


def deduplicate_groups(groups: DataFrame) -> DataFrame:
    """Return the manually assigned group from each account's first row, even if it is null."""
    return keep_first(filter_identified(groups), ACCOUNT_KEYS).select(
        *ACCOUNT_KEYS, "customer_group"
    )


def segments(
    addresses: DataFrame,
    transactions: DataFrame,
    preferences: DataFrame,
    groups: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build the segment export: one row per customer with metrics, scores, segment and manually assigned group."""
    eligible_transactions = (
        filter_until(transactions, legacy_cutoff(settings))
        if settings.legacy
        else transactions
    )
    return build_segments_from_orders(
        addresses,
        compute_order_metrics(eligible_transactions, settings.as_of),
        preferences,
        groups,
        settings,
    )


def legacy_cutoff(settings: Settings) -> date:
    """Return the last transaction date scored by legacy exports, which is the first day of the recent period."""
    return period_start(settings.as_of, RECENT_PERIOD_YEARS)


def build_segments_from_orders(
    addresses: DataFrame,
    order_metrics: DataFrame,
    preferences: DataFrame,
    groups: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build the ``segments`` table from the output of ``compute_order_metrics``."""
    customers = get_customer_registrations(addresses, preferences).join(
        deduplicate_groups(groups), ACCOUNT_KEYS, "left"
    )
    metrics = _join_rolled_up_metrics(customers, order_metrics)
    if settings.legacy:
        legacy_sales = {
            name: (F.col(name) * F.col("multiplier")).cast(MONEY_TYPE)
            for name in NET_SALES_COLUMNS
        }
        metrics = metrics.join(
            compute_legacy_multipliers(addresses, preferences), ACCOUNT_KEYS
        ).withColumns(legacy_sales)
    return add_scores(metrics, settings).select(*SEGMENT_COLUMNS)


def compute_customer_groups(scored: DataFrame) -> DataFrame:
    """Classify scored customers into the six basic customer groups."""
    group = scoring.customer_group(F.col("r_score"), F.col("f_score"), F.col("m_score"))
    return scored.select(*ACCOUNT_KEYS, group.alias("customer_group"))


def distribution(rows: DataFrame, label: str = "customer_segment") -> DataFrame:
    """Count customers per country and label, adding the country total and the label's rank by size."""
    country_window = Window.partitionBy("country_code")
    return (
        rows.groupBy("country_code", label)
        .agg(F.count("*").alias("customers"))
        .withColumns(
            {
                "total_customers": F.sum("customers").over(country_window),
                "size_rank": F.row_number().over(
                    country_window.orderBy(F.desc("customers"), label)
                ),
            }
        )
    )
