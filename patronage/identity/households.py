"""Household clustering: customers linked transitively by shared email addresses and phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.aggregates import sum_counts
from patronage.functions.text import normalized_email, normalized_phone
from patronage.operators.components import connected_components
from patronage.operators.joins import skew_join
from patronage.operators.reshape import union_all
from patronage.plans import rfm
from patronage.plans.accounts import ACCOUNT_KEYS, accounts, filter_known_customers
from patronage.settings import Settings
from patronage.workspace import materialize

CLUSTER_KEY = ["country_code", "cluster_id"]
CONTACT_POINT_KEY = ["country_code", "contact_point"]

# An email or phone shared by more customers than this within a country is treated as a placeholder and ignored.
MAX_CUSTOMERS_PER_CONTACT_POINT = 20


def find_shared_contact_points(
    addresses_df: DataFrame, emails_df: DataFrame
) -> DataFrame:
    """Return one row per customer and shared email or phone, with the lowest customer ID as ``first_holder``."""
    phone_points_df = addresses_df.select(
        *ACCOUNT_KEYS, normalized_phone(F.col("phone")).alias("contact_point")
    )
    email_points_df = emails_df.select(
        *ACCOUNT_KEYS, normalized_email(F.col("email_address")).alias("contact_point")
    )
    contact_points_df = (
        union_all(
            [phone_points_df, filter_known_customers(email_points_df, addresses_df)]
        )
        .dropna()
        .distinct()
    )
    counts_df = contact_points_df.groupBy(*CONTACT_POINT_KEY).agg(
        F.count("*").alias("holders"), F.min("customer_id").alias("first_holder")
    )
    return skew_join(
        contact_points_df,
        counts_df.filter(F.col("holders").between(2, MAX_CUSTOMERS_PER_CONTACT_POINT)),
        CONTACT_POINT_KEY,
    )


def assign_clusters(addresses_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Assign each customer a ``cluster_id``: the smallest ID reachable through ``other_customer_id`` edges."""
    components_df = connected_components(
        edges_df, "country_code", "customer_id", "other_customer_id"
    )
    members_df = accounts(addresses_df).join(
        components_df.withColumnRenamed("node", "customer_id"), ACCOUNT_KEYS, "left"
    )
    return members_df.select(
        *ACCOUNT_KEYS, F.coalesce("root", "customer_id").alias("cluster_id")
    )


def assign_households(addresses_df: DataFrame, emails_df: DataFrame) -> DataFrame:
    """Assign each customer the ``cluster_id`` of their household."""
    shared_points_df = find_shared_contact_points(addresses_df, emails_df)
    return assign_clusters(
        addresses_df,
        shared_points_df.withColumnRenamed("first_holder", "other_customer_id"),
    )


def with_cluster_size(members_df: DataFrame) -> DataFrame:
    """Add ``cluster_size``, the number of customers in each row's cluster."""
    return skew_join(
        members_df,
        members_df.groupBy(*CLUSTER_KEY).agg(F.count("*").alias("cluster_size")),
        CLUSTER_KEY,
    )


def compute_cluster_segments(
    members_df: DataFrame, transactions_df: DataFrame, settings: Settings
) -> DataFrame:
    """Segment each cluster as a single customer and count the members whose individual segment differs."""
    orders_df = materialize(rfm.compute_order_metrics(transactions_df, settings.as_of))

    def add_rfm_scores(
        df: DataFrame, metrics_df: DataFrame, keys: list[str]
    ) -> DataFrame:
        return rfm.add_scores(
            rfm.fill_missing_metrics(
                df.join(rfm.roll_up_metrics(metrics_df, keys), keys, "left")
            ),
            settings,
        )

    segment_counts_df = (
        add_rfm_scores(members_df, orders_df, ACCOUNT_KEYS)
        .groupBy(*CLUSTER_KEY, F.col("customer_segment").alias("own_segment"))
        .count()
    )
    cluster_scores_df = add_rfm_scores(
        segment_counts_df,
        rfm.regroup_order_metrics(
            skew_join(orders_df, members_df, ACCOUNT_KEYS), CLUSTER_KEY
        ),
        CLUSTER_KEY,
    )
    result_columns = [*rfm.LIFETIME_COLUMNS, "customer_segment"]
    summary_df = cluster_scores_df.groupBy(*CLUSTER_KEY, *result_columns).agg(
        F.sum("count").alias("members"),
        sum_counts("count", F.col("own_segment") != F.col("customer_segment")).alias(
            "members_reassigned"
        ),
    )
    return summary_df.select(
        *CLUSTER_KEY, "members", *result_columns, "members_reassigned"
    )
