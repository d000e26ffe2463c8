"""Segment changes over time: per-customer history, segment transitions and projected segment sizes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.money import sum_money, share
from patronage.plans.accounts import ACCOUNT_KEYS
from patronage.plans.snapshots import score_on_dates
from patronage.settings import Settings


def history(
    addresses: DataFrame,
    transactions: DataFrame,
    dates: Sequence[date],
    settings: Settings,
) -> DataFrame:
    """Build an SCD Type 2 history with one row per customer and run of consecutive ``dates`` in the same segment."""
    account_window = Window.partitionBy(*ACCOUNT_KEYS).orderBy("as_of")
    snapshots = score_on_dates(addresses, transactions, dates, settings).select(
        *ACCOUNT_KEYS,
        "as_of",
        "customer_segment",
        F.row_number().over(account_window).alias("number"),
        F.lag("customer_segment").over(account_window).alias("segment_before"),
    )
    change_points = snapshots.filter(
        ~F.col("customer_segment").eqNullSafe(F.col("segment_before"))
    )
    return change_points.select(
        *ACCOUNT_KEYS,
        F.col("as_of").alias("valid_from"),
        F.lead("as_of").over(account_window).alias("valid_to"),
        "customer_segment",
        (
            F.lead("number", default=len(dates) + 1).over(account_window)
            - F.col("number")
        ).alias("snapshots"),
    )


def compute_migration(
    addresses: DataFrame, transactions: DataFrame, start_date: date, settings: Settings
) -> DataFrame:
    """Aggregate customers and net sales by segment transition between ``start_date`` and the as-of date."""
    account_window = Window.partitionBy(*ACCOUNT_KEYS).orderBy("as_of")
    transitions = score_on_dates(
        addresses, transactions, [start_date, settings.as_of], settings
    ).select(
        "country_code",
        F.lag("customer_segment").over(account_window).alias("from_segment"),
        F.col("customer_segment").alias("to_segment"),
        (F.col("monetary") - F.lag("monetary").over(account_window)).alias(
            "net_between"
        ),
    )
    transition_totals = (
        transitions.filter(F.col("from_segment").isNotNull())
        .groupBy("country_code", "from_segment", "to_segment")
        .agg(
            F.count("*").alias("customers"),
            sum_money("net_between").alias("net_between"),
        )
    )
    from_segment_size = F.sum("customers").over(
        Window.partitionBy("country_code", "from_segment")
    )
    return transition_totals.select(
        "country_code",
        "from_segment",
        "to_segment",
        "customers",
        share("customers", from_segment_size).alias("share"),
        "net_between",
    )


def project_segment_sizes(transitions: DataFrame, years: int) -> DataFrame:
    """Project expected segment sizes by applying the yearly ``transitions`` as a Markov chain.

    A segment with no outgoing transitions keeps all of its customers. Each country has at most one transition
    per pair of segments, so its whole transition matrix fits in one row.
    """
    current_size = (
        F.sum("customers")
        .over(Window.partitionBy("country_code", "to_segment"))
        .cast("double")
    )
    markov_chains = (
        transitions.withColumn("size", current_size)
        .groupBy("country_code")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("from_segment", "to_segment", "share"))
            ).alias("flows"),
            F.map_from_entries(F.collect_set(F.struct("to_segment", "size"))).alias(
                "today"
            ),
        )
    )

    def advance_one_year(sizes: Column) -> Column:
        def compute_expected_size(segment: Column, size: Column) -> Column:
            carried_over = F.when(
                F.array_contains("flows.from_segment", segment), 0.0
            ).otherwise(size)
            inflows = F.filter("flows", lambda flow: flow.to_segment == segment)
            return F.aggregate(
                inflows,
                carried_over,
                lambda acc, flow: acc
                + flow.share * F.zeroifnull(sizes[flow.from_segment]),
            )

        return F.transform_values(sizes, compute_expected_size)

    horizons = markov_chains.withColumn(
        "years_ahead", F.explode(F.sequence(F.lit(1), F.lit(years)))
    )
    projected_sizes = F.aggregate(
        F.sequence(F.lit(1), "years_ahead"),
        "today",
        lambda sizes, _: advance_one_year(sizes),
    )
    return horizons.select(
        "country_code",
        "years_ahead",
        F.explode(projected_sizes).alias("customer_segment", "expected_customers"),
    )
