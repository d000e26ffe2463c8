"""Order attribution models: last-touch, linear and Markov chain removal effects."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.advertising.contacts import RESPONSE_WINDOW_DAYS, with_next_order
from patronage.functions.money import sum_money, share
from patronage.operators.joins import join_preceding
from patronage.plans.accounts import ACCOUNT_KEYS


def attribute_last_touch(orders_df: DataFrame, contacts_df: DataFrame) -> DataFrame:
    """Join each order to the latest contact 1 to 30 days before it, breaking ties by lowest ``media_code``."""
    daily_contacts_df = contacts_df.groupBy(*ACCOUNT_KEYS, "contact_date").agg(
        F.min("media_code").alias("media_code")
    )
    next_contact_date = F.lead("contact_date").over(
        Window.partitionBy(*ACCOUNT_KEYS).orderBy("contact_date")
    )
    # A contact remains the latest through the next contact's date, so each order matches at most one row.
    is_latest = F.col("next_contact").isNull() | (
        F.col("order_date") <= F.col("next_contact")
    )
    attributed_df = join_preceding(
        orders_df,
        "order_date",
        daily_contacts_df.withColumn("next_contact", next_contact_date),
        "contact_date",
        ACCOUNT_KEYS,
        RESPONSE_WINDOW_DAYS,
        is_latest,
    )
    return attributed_df.drop("next_contact").withColumn(
        "days_before", F.datediff("order_date", "contact_date")
    )


def attribute_linear(orders_df: DataFrame, contacts_df: DataFrame) -> DataFrame:
    """Attribute orders and net sales by year and medium, splitting each order evenly across its preceding contacts.

    An account's same-day orders share the same contacts and are credited together.
    """
    daily_orders_df = orders_df.groupBy(*ACCOUNT_KEYS, "order_date").agg(
        F.count("*").alias("orders"), sum_money("order_value").alias("net")
    )
    touches_df = join_preceding(
        daily_orders_df,
        "order_date",
        contacts_df,
        "contact_date",
        ACCOUNT_KEYS,
        RESPONSE_WINDOW_DAYS,
    )
    weights_df = (
        touches_df.groupBy(*daily_orders_df.columns, "media_code")
        .count()
        .withColumn(
            "weight",
            share(
                "count",
                F.sum("count").over(Window.partitionBy(*ACCOUNT_KEYS, "order_date")),
            ),
        )
    )
    return weights_df.groupBy(
        "country_code", F.year("order_date").alias("order_year"), "media_code"
    ).agg(
        F.sum("orders").alias("touched_orders"),
        F.sum(F.col("weight") * F.col("orders")).alias("credited_orders"),
        F.sum(F.col("weight") * F.col("net")).alias("credited_net"),
    )


def count_journey_transitions(
    orders_df: DataFrame, contacts_df: DataFrame
) -> DataFrame:
    """Count transitions from ``media_code`` to ``next_medium``, which is null at the end of a journey.

    A journey consists of an account's contacts leading up to an order, or all contacts after its last order.
    """
    journey_keys = [*ACCOUNT_KEYS, "next_order_date"]
    journey_window = Window.partitionBy(*journey_keys).orderBy(
        "contact_date", "media_code"
    )
    touches_df = with_next_order(contacts_df, orders_df).withColumns(
        {
            "next_medium": F.lead("media_code").over(journey_window),
            "opens": F.row_number().over(journey_window) == 1,
            "is_new": F.row_number().over(
                Window.partitionBy(*journey_keys, "media_code").orderBy("contact_date")
            )
            == 1,
        }
    )
    return touches_df.groupBy("country_code", "media_code", "next_medium").agg(
        F.count("*").alias("steps"),
        F.count_if("opens").alias("starts"),
        F.count_if(
            F.col("next_medium").isNull() & F.col("next_order_date").isNotNull()
        ).alias("orders"),
        F.count_if("is_new").alias("journeys"),
    )


def compute_removal_effects(transitions_df: DataFrame) -> DataFrame:
    """Compute the Markov chain conversion probability with and without each medium.

    Each country is solved in a single task, whose input is at most one row per pair of media.
    """

    def solve_markov_chain(country_pdf: pd.DataFrame) -> pd.DataFrame:
        media = country_pdf.groupby("media_code")[
            ["steps", "starts", "orders", "journeys"]
        ].sum()
        edges = country_pdf.dropna(subset="next_medium")
        transition_counts = np.zeros((len(media), len(media)))
        transition_counts[
            media.index.get_indexer(edges.media_code),
            media.index.get_indexer(edges.next_medium),
        ] = edges.steps
        fundamental_matrix = np.linalg.inv(
            np.eye(len(media)) - transition_counts / media.steps.to_numpy()[:, None]
        )
        conversion_probs = fundamental_matrix @ (media.orders / media.steps).to_numpy()
        # Removing a medium loses the journeys that would have reached it and then converted.
        reach_probs = (
            (media.starts / media.starts.sum()).to_numpy()
            @ fundamental_matrix
            / fundamental_matrix.diagonal()
        )
        base_prob = media.orders.sum() / media.starts.sum()
        return (
            media[["journeys"]]
            .reset_index()
            .assign(
                country_code=country_pdf.country_code.iloc[0],
                base_probability=base_prob,
                probability_without=np.clip(
                    base_prob - reach_probs * conversion_probs, 0, base_prob
                ),
            )
        )

    probabilities_df = transitions_df.groupBy("country_code").applyInPandas(
        solve_markov_chain,
        "country_code string, media_code string, journeys bigint, base_probability double, probability_without double",
    )
    return probabilities_df.withColumn(
        "removal_effect", 1 - share("probability_without", "base_probability")
    )
