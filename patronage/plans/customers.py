"""Customer analysis: orders, acquisition source and latest advertising contact per customer.

Each source is aggregated to its own grain before joining, so additional address or email rows
cannot fan out the join and inflate a customer's sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.aggregates import first_known, last_non_null
from patronage.functions.labels import country_label
from patronage.functions.money import MONEY_TYPE, amount_or_zero, sum_money
from patronage.operators.joins import skew_join, join_child_tables
from patronage.operators.reshape import add_optimizer_barrier
from patronage.plans.accounts import (
    ACCOUNT_KEYS,
    group_by_account,
    filter_identified,
    compute_legacy_multipliers,
    aggregate_sales_by_order,
)
from patronage.plans.cleaning import label_addresses
from patronage.settings import Settings
from patronage.sources.schemas import AMOUNT_COLUMNS

PROFILE_COLUMNS = (
    "salutation",
    "first_name",
    "last_name",
    "age_group",
    "city",
    "registration_date",
    "source_name",
    "channel_type",
)
ANALYSIS_COLUMNS = (
    *ACCOUNT_KEYS,
    "order_id",
    *PROFILE_COLUMNS,
    "order_date",
    "total_net_sales",
    "last_advertising_date",
    "last_advertising_media",
    "country",
)
DETAIL_COLUMNS = (
    "address_seq",
    "email_seq",
    "transaction_seq",
    *ACCOUNT_KEYS,
    "salutation",
    "title",
    "first_name",
    "last_name",
    "source",
    "postal_code",
    "city",
    "marketing_consent",
    "phone",
    "registration_date",
    "birth_date",
    "age",
    "age_group",
    "source_name",
    "channel_type",
    "email_address",
    "is_primary",
    "invoice_number",
    "order_number",
    "customer_reference",
    "transaction_date",
    *AMOUNT_COLUMNS,
    "net_amount",
    "last_advertising_date",
    "last_media_code",
    "country",
)


def profiles(
    addresses: DataFrame, settings: Settings, *extra_aggs: Column
) -> DataFrame:
    """Return one row per customer, taking the first known value of each attribute across their address rows."""
    return group_by_account(label_addresses(addresses, settings)).agg(
        *map(first_known, PROFILE_COLUMNS),
        country_label(F.col("country_code"), settings.country_labels).alias("country"),
        F.count("*").alias("address_rows"),
        *extra_aggs,
    )


def has_consent() -> Column:
    """Return an aggregate over address rows that is true if the last non-null ``marketing_consent`` is "Y"."""
    return last_non_null("marketing_consent").eqNullSafe("Y").alias("has_consent")


def latest_advertising_aggregates(legacy: bool = False) -> list[Column]:
    """Return aggregates for the latest advertising date and the latest non-null media code.

    Null dates sort first and file order breaks ties. With ``legacy``, the media code is chosen by file order alone.
    """
    sort_key = None if legacy else F.struct("advertising_date", "row_seq")
    return [
        F.max("advertising_date").alias("last_advertising_date"),
        last_non_null("media_code", sort_key).alias("last_media_code"),
    ]


def latest_advertising(advertising: DataFrame, legacy: bool = False) -> DataFrame:
    """Return the latest advertising date and media code for each account."""
    # Spark uses sort-based aggregation for strings, which is slow with a low-cardinality leading key, so lead with a hash.
    grouped = filter_identified(advertising).groupBy(
        F.xxhash64(*ACCOUNT_KEYS).alias("_hash"), *ACCOUNT_KEYS
    )
    return grouped.agg(*latest_advertising_aggregates(legacy)).drop("_hash")


def analysis(
    addresses: DataFrame,
    transactions: DataFrame,
    advertising: DataFrame,
    settings: Settings,
    emails: DataFrame | None = None,
) -> DataFrame:
    """Return one row per customer and order, plus a null ``order_id`` row for unnumbered sales or no sales.

    ``emails`` is only used in legacy mode.
    """
    # The join also reads the orders' keys separately. The barrier lets it reuse the shuffle instead of rescanning.
    return build_analysis_from_orders(
        addresses,
        add_optimizer_barrier(aggregate_sales_by_order(transactions)),
        advertising,
        settings,
        emails,
    )


def build_analysis_from_orders(
    addresses: DataFrame,
    orders: DataFrame,
    advertising: DataFrame,
    settings: Settings,
    emails: DataFrame | None = None,
) -> DataFrame:
    """Build the ``analysis`` table from the output of ``aggregate_sales_by_order``."""
    customers = profiles(addresses, settings).join(
        latest_advertising(advertising, settings.legacy), ACCOUNT_KEYS, "left"
    )
    if settings.legacy:
        if emails is None:
            raise ValueError("legacy figures depend on the number of email rows")
        customers = customers.join(
            compute_legacy_multipliers(addresses, emails), ACCOUNT_KEYS
        )
    customer_orders = join_child_tables(customers, ACCOUNT_KEYS, orders).withColumns(
        {
            "total_net_sales": amount_or_zero("order_value"),
            "last_advertising_media": F.col("last_media_code"),
        }
    )
    if settings.legacy:
        has_order = F.col("order_id").isNotNull()
        customer_orders = customer_orders.withColumns(
            {
                "total_net_sales": (
                    F.col("total_net_sales") * F.col("multiplier")
                ).cast(MONEY_TYPE),
                "last_advertising_date": F.when(
                    has_order, F.col("last_advertising_date")
                ),
                "last_advertising_media": F.when(
                    has_order, F.col("last_advertising_media")
                ),
            }
        )
    return customer_orders.select(*ANALYSIS_COLUMNS)


def sales_summary(analysis_rows: DataFrame) -> DataFrame:
    """Aggregate the customer analysis into row count, customer count and net sales per country."""
    return analysis_rows.groupBy("country_code").agg(
        F.count("*").alias("total_rows"),
        F.count_distinct("customer_id").alias("total_customers"),
        sum_money("total_net_sales").alias("total_sales"),
    )


def detail(
    addresses: DataFrame,
    transactions: DataFrame,
    emails: DataFrame,
    advertising: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return every combination of an account's address, email and transaction rows, with its latest advertising."""
    labelled_addresses = label_addresses(addresses, settings).withColumnRenamed(
        "row_seq", "address_seq"
    )
    return join_child_tables(
        skew_join(
            labelled_addresses,
            latest_advertising(advertising, settings.legacy),
            ACCOUNT_KEYS,
            "left",
        ),
        ACCOUNT_KEYS,
        emails.withColumnRenamed("row_seq", "email_seq"),
        transactions.withColumnRenamed("row_seq", "transaction_seq"),
    ).select(*DETAIL_COLUMNS)
