"""Star schema for dashboards: an order fact table with customer and date dimensions.

The customer dimension is SCD Type 2, with one version per interval of a customer's segment history and an
``Unknown`` version for the time before the first snapshot. Each fact references the version valid on its order date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import half_year_start
from patronage.functions.labels import UNKNOWN
from patronage.functions.money import amount_or_zero
from patronage.operators.joins import skew_join, join_child_tables
from patronage.operators.ordering import RunningAggregate, add_running_aggregates
from patronage.operators.reshape import add_optimizer_barrier, union_all
from patronage.paths import ScratchFolder, SharedPath
from patronage.plans import customers
from patronage.plans.accounts import ACCOUNT_KEYS, accounts, aggregate_sales_by_order
from patronage.reports.segment_changes import history
from patronage.session import run_concurrently
from patronage.settings import Settings
from patronage.sources.tables import publish, read_table, replace_table
from patronage.workspace import StagingArea

FACTS = "sales_facts"
CUSTOMERS = "customer_dimension"
DATES = "date_dimension"
DIMENSION_KEYS = {CUSTOMERS: "customer_key", DATES: "date_key"}
UNDATED_KEY = 0


def publish_star_schema(
    addresses: DataFrame,
    transactions: DataFrame,
    snapshot_dates: Sequence[date],
    settings: Settings,
    target: SharedPath,
) -> None:
    """Stage the three tables, check referential integrity, and publish them to ``target`` with a single rename."""
    staging_dir = ScratchFolder(target.parent, "_staging")
    try:
        customer_dim = replace_table(
            build_customer_dimension(addresses, transactions, snapshot_dates, settings),
            staging_dir / CUSTOMERS,
        )
        facts = replace_table(
            sales_facts(customer_dim, transactions), staging_dir / FACTS
        )
        dimensions = {
            CUSTOMERS: customer_dim,
            DATES: replace_table(calendar(facts), staging_dir / DATES),
        }
        run_concurrently(
            target.spark,
            (
                partial(
                    require_one_match, facts, dimensions[name], DIMENSION_KEYS[name]
                )
                for name in DIMENSION_KEYS
            ),
        )
        publish(staging_dir, target)
    finally:
        staging_dir.discard()


def read_star_schema(target: SharedPath) -> DataFrame:
    """Read the published fact table and join it to its dimensions."""
    facts = read_table(target / FACTS).select(
        *DIMENSION_KEYS.values(), "order_id", "total_net_sales"
    )
    for name, key in DIMENSION_KEYS.items():
        facts = skew_join(facts, read_table(target / name), [key])
    return facts.select(
        *ACCOUNT_KEYS,
        "order_id",
        "customer_key",
        "order_date",
        "total_net_sales",
        "valid_from",
        "customer_segment",
        "age_group",
        "source_name",
        "half_year_start",
        "weekday",
    )


def build_customer_dimension(
    addresses: DataFrame,
    transactions: DataFrame,
    snapshot_dates: Sequence[date],
    settings: Settings,
) -> DataFrame:
    """Build the customer dimension. Surrogate keys are assigned in sort order, so they are deterministic."""
    initial_versions = accounts(addresses).withColumns(
        {"customer_segment": F.lit(UNKNOWN), "valid_to": F.lit(min(snapshot_dates))}
    )
    versions = union_all(
        [
            history(addresses, transactions, snapshot_dates, settings).drop(
                "snapshots"
            ),
            initial_versions,
        ]
    )
    profiles = customers.profiles(addresses, settings).select(
        *ACCOUNT_KEYS, "age_group", "source_name"
    )
    with StagingArea(addresses.sparkSession) as stage:
        # Key assignment reads its input twice, so stage it to avoid rescoring every customer on every date.
        enriched_versions = stage(versions.join(profiles, ACCOUNT_KEYS))
        return add_running_aggregates(
            enriched_versions,
            [],
            [*ACCOUNT_KEYS, "valid_from"],
            customer_key=RunningAggregate.sum(F.lit(1)),
        )


def sales_facts(customer_dim: DataFrame, transactions: DataFrame) -> DataFrame:
    """Build the fact table with one row per customer and order.

    Customers with sales that lack an order number, or with no sales at all, get one row with a null ``order_id``.
    """
    orders = join_child_tables(
        accounts(customer_dim),
        ACCOUNT_KEYS,
        add_optimizer_barrier(aggregate_sales_by_order(transactions)),
    )
    order_date = F.col("order_date")
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    valid_on_order_date = (
        valid_from.isNull() | (valid_from < order_date)
    ) & F.coalesce(order_date <= valid_to, F.lit(True))
    date_key = F.coalesce(
        F.year(order_date) * 10_000
        + F.month(order_date) * 100
        + F.dayofmonth(order_date),
        F.lit(UNDATED_KEY),
    )
    net_sales = amount_or_zero("order_value").alias("total_net_sales")
    with_customer_key = skew_join(
        orders, customer_dim, ACCOUNT_KEYS, "left", valid_on_order_date
    )
    return with_customer_key.select(
        "customer_key", date_key.alias("date_key"), "order_id", order_date, net_sales
    )


def calendar(facts: DataFrame) -> DataFrame:
    """Build the date dimension: one row per order date, plus a row with null attributes for undated facts."""
    order_date = F.col("order_date")
    dates = facts.select("date_key", order_date).distinct()
    return dates.withColumns(
        {
            "half_year_start": half_year_start(order_date),
            "weekday": F.weekday(order_date) + 1,
        }
    )


def require_one_match(facts: DataFrame, dimension: DataFrame, key: str) -> None:
    """Raise ``ValueError`` unless every foreign key in ``facts`` matches exactly one dimension row."""
    match_counts = (
        facts.select(key).distinct().join(dimension.groupBy(key).count(), key, "left")
    )
    if invalid_key_count := match_counts.filter(~F.col("count").eqNullSafe(1)).count():
        raise ValueError(
            f"{invalid_key_count} values of {key} do not find exactly one dimension row"
        )
