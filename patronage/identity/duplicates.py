"""Rule-based detection of likely duplicate customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.aggregates import first_known
from patronage.operators.near_matches import find_similar_pairs
from patronage.plans.accounts import ACCOUNT_KEYS, group_by_account
from patronage.workspace import materialize

PERSONAL_COLUMNS = ("first_name", "last_name", "birth_date", "postal_code", "city")
BLOCKING_KEYS = ["country_code", "birth_date", "postal_code"]
MAX_NAME_EDIT_DISTANCE = 2


def build_person_records(addresses_df: DataFrame) -> DataFrame:
    """Return each customer's first non-null personal details and full ``name``.

    Names and city are trimmed and lowercased.
    """
    persons_df = group_by_account(addresses_df).agg(*map(first_known, PERSONAL_COLUMNS))
    normalized_df = persons_df.withColumns(
        {col: F.lower(F.trim(col)) for col in ("first_name", "last_name", "city")}
    )
    return normalized_df.withColumn(
        "name", F.concat("first_name", F.lit(" "), "last_name")
    )


def find_duplicate_pairs(addresses_df: DataFrame) -> DataFrame:
    """Find customer pairs with the same country, birth date and postal code whose names are a fuzzy match."""
    return match_person_records(
        materialize(
            build_person_records(addresses_df).select(
                *BLOCKING_KEYS, "customer_id", "name"
            )
        )
    )


def match_person_records(persons_df: DataFrame) -> DataFrame:
    """Find duplicate pairs in the materialized output of ``build_person_records``."""
    pairs_df = find_similar_pairs(
        persons_df, BLOCKING_KEYS, "customer_id", "name", MAX_NAME_EDIT_DISTANCE
    )
    return pairs_df.select(
        *ACCOUNT_KEYS, "other_customer_id", F.col("distance").alias("name_distance")
    )
