"""Named queries on duplicate and linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.identity import duplicates, households, matching
from patronage.operators.joins import skew_join
from patronage.plans.accounts import ACCOUNT_KEYS
from patronage.settings import QUARTER_CLOSE, Settings
from patronage.sources import open_sources
from patronage.workspace import resolve_output_folder


def duplicate_customer_pairs(spark: SparkSession, input_root: str) -> DataFrame:
    """Return likely duplicate customers: pairs with the same birth date and postal code and a similar name."""
    return duplicates.find_duplicate_pairs(open_sources(spark, input_root).addresses)


def identity_clusters(spark: SparkSession, input_root: str) -> DataFrame:
    """Return each customer's household: the connected component over shared email addresses and phone numbers."""
    sources = open_sources(spark, input_root)
    return households.with_cluster_size(
        households.assign_households(sources.addresses, sources.emails)
    )


def household_rfm_segments(
    spark: SparkSession, input_root: str, settings: Settings = QUARTER_CLOSE
) -> DataFrame:
    """Compute RFM segments per household, so a loyal buyer with several accounts is not misclassified as churned."""
    sources = open_sources(spark, input_root, settings)
    return households.compute_cluster_segments(
        households.assign_households(sources.addresses, sources.emails),
        sources.transactions,
        settings,
    )


def learned_customer_matching(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    threshold: float = 0.9,
) -> DataFrame:
    """Return pairs of similar customers with the predicted probability that they are the same person.

    Pairs at or above ``threshold`` are matches. Their ``merged_id`` is the smallest id in their connected
    component of matches.
    """
    sources = open_sources(spark, input_root)
    model_path = resolve_output_folder(spark, output_root) / "models" / "matching.json"
    pairs = matching.train_and_score_pairs(
        sources.addresses, sources.emails, model_path
    )
    is_match = F.col("match_probability") >= threshold
    clustered_pairs = skew_join(
        pairs,
        households.assign_clusters(sources.addresses, pairs.filter(is_match)),
        ACCOUNT_KEYS,
    )
    return clustered_pairs.select(
        *pairs.columns, F.when(is_match, F.col("cluster_id")).alias("merged_id")
    )
