"""Point-in-time RFM metrics for multiple dates, computed from a ledger of additive measures.

Distinct order counts are not additive, because an order may be billed again months later. The ledger therefore
stores each order's sales by ``slot``, a date range that never crosses a scoring period boundary, along with the
order's ``previous_slot``. An entry counts as an order in a period only if it has no previous slot in that period.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.aggregates import sum_counts
from patronage.functions.dates import (
    get_half_year_ends,
    half_year_start,
    scoring_periods,
)
from patronage.functions.money import from_cents, to_cents
from patronage.operators.spreading import spread
from patronage.plans import rfm
from patronage.plans.accounts import ACCOUNT_KEYS, accounts, group_by_account
from patronage.settings import Settings

ORDER_KEYS = [*ACCOUNT_KEYS, "order_number"]


def build_ledger_entries(
    transactions: DataFrame,
    slot: Column,
    earlier_entries: DataFrame | None = None,
    load: int | None = None,
) -> DataFrame:
    """Build one ledger entry per account, order number and slot. All ``earlier_entries`` must have earlier slots.

    ``load`` is the transaction count, if known, and is used to size the partitions for the window sort.
    """
    entries = group_by_account(transactions, "order_number", slot.alias("slot")).agg(
        F.sum(to_cents("net_amount")).alias("cents"),
        F.max("transaction_date").alias("last_day"),
    )
    if load:
        entries = spread(entries, ORDER_KEYS, load)
    previous_slot = F.lag("slot").over(Window.partitionBy(*ORDER_KEYS).orderBy("slot"))
    if earlier_entries is not None:
        matched_entries = earlier_entries.join(
            transactions.select(*ORDER_KEYS).distinct(), ORDER_KEYS, "left_semi"
        )
        latest_slots = matched_entries.groupBy(*ORDER_KEYS).agg(
            F.max("slot").alias("stored_slot")
        )
        entries = entries.join(latest_slots, ORDER_KEYS, "left")
        previous_slot = F.coalesce(previous_slot, "stored_slot")
    order_count = F.col("order_number").isNotNull().cast("int")
    return entries.withColumns(
        {"previous_slot": previous_slot, "orders": order_count}
    ).drop("stored_slot")


def ledger_metrics(
    periods: Column, counted_periods: Column | None = None
) -> list[Column]:
    """Return the metric aggregates for ``periods``, excluding ledger entries already covered by ``counted_periods``."""
    slot = F.col("slot")
    previous_slot = F.col("previous_slot")
    included, previous_in_period = rfm.period_conditions(
        periods, slot
    ), rfm.period_conditions(periods, previous_slot)
    if counted_periods is not None:
        already_counted = rfm.period_conditions(counted_periods, slot)
        included = {
            period: in_period & ~already_counted[period]
            for period, in_period in included.items()
        }
    aggs = [F.max(F.when(included["lifetime"], F.col("last_day"))).alias("recency")]
    for period, (count_col, sales_col) in rfm.PERIOD_METRICS.items():
        aggs += [
            sum_counts(
                "orders",
                included[period]
                & (previous_slot.isNull() | ~previous_in_period[period]),
            ).alias(count_col),
            from_cents(F.sum(F.when(included[period], F.col("cents")))).alias(
                sales_col
            ),
        ]
    return aggs


def score_on_dates(
    addresses: DataFrame,
    transactions: DataFrame,
    dates: Sequence[date],
    settings: Settings,
) -> DataFrame:
    """Compute each customer's metrics, scores and segment for every date in ``dates``, output as ``as_of``.

    Entries are pre-aggregated by slot and previous slot, so even a skewed shared account is bounded by the
    number of date pairs. They are exploded by date only after the last shuffle, so extra dates add no shuffle data.
    Each task holds aggregation state per customer and date, so the partition count does grow with the dates.
    """
    transaction_count = transactions.count()
    load = max(transaction_count, addresses.count() * len(dates))
    entries = build_ledger_entries(
        transactions, F.col("transaction_date"), load=transaction_count
    )
    slot_totals = entries.groupBy(*ACCOUNT_KEYS, "slot", "previous_slot").agg(
        F.sum("orders").alias("orders"),
        F.sum("cents").alias("cents"),
        F.col("slot").alias("last_day"),
    )
    exploded_periods = F.explode(
        F.array(*(scoring_periods(F.lit(day)) for day in dates))
    )
    customers = accounts(spread(addresses, ACCOUNT_KEYS, load))
    joined = customers.join(
        spread(slot_totals, ACCOUNT_KEYS, load), ACCOUNT_KEYS, "left"
    ).withColumn("periods", exploded_periods)
    metrics = joined.groupBy(*ACCOUNT_KEYS, F.col("periods.as_of").alias("as_of")).agg(
        *ledger_metrics(F.col("periods"))
    )
    return rfm.add_scores(metrics, settings, F.col("as_of"))


def add_prior_segment(
    events: DataFrame,
    date_col: str,
    dates: Iterable[date],
    addresses: DataFrame,
    transactions: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Inner join events, which must fall on ``dates``, to the customer's segment at the previous half-year end."""
    prior_segments = _compute_prior_segments(dates, addresses, transactions, settings)
    events_with_as_of = events.withColumn(
        "as_of", F.date_sub(half_year_start(F.col(date_col)), 1)
    )
    return events_with_as_of.join(prior_segments, [*ACCOUNT_KEYS, "as_of"]).drop(
        "as_of"
    )


def add_prior_segment_map(
    df: DataFrame,
    dates: Iterable[date],
    addresses: DataFrame,
    transactions: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Like ``add_prior_segment``, for rows spanning all ``dates``: ``customer_segment`` is a map keyed by half-year end."""
    segment_map = F.map_from_entries(
        F.collect_list(F.struct("as_of", "customer_segment"))
    ).alias("customer_segment")
    return df.join(
        _compute_prior_segments(dates, addresses, transactions, settings)
        .groupBy(*ACCOUNT_KEYS)
        .agg(segment_map),
        ACCOUNT_KEYS,
    )


def _compute_prior_segments(
    dates: Iterable[date],
    addresses: DataFrame,
    transactions: DataFrame,
    settings: Settings,
) -> DataFrame:
    half_year_ends = sorted(
        {get_half_year_ends(day, 1)[0] for day in dates}
    ) or get_half_year_ends(settings.as_of, 1)
    return score_on_dates(addresses, transactions, half_year_ends, settings).select(
        *ACCOUNT_KEYS, "as_of", "customer_segment"
    )
