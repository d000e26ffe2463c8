"""Probabilistic record linkage for duplicate customers (Fellegi and Sunter, "A Theory for Record Linkage", 1969).

Customer pairs are compared field by field. Agreement rates for non-matches are estimated from random pairs.
Rates for matches are learned without labels, by expectation-maximisation (EM) over the counts of each agreement
pattern. Housemates are modelled as a separate class because they share a surname, a location and often a phone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.text import text_or_empty
from patronage.identity import duplicates, households
from patronage.identity.duplicates import PERSONAL_COLUMNS, MAX_NAME_EDIT_DISTANCE
from patronage.identity.households import CONTACT_POINT_KEY
from patronage.models.stored import StoredModel
from patronage.operators.joins import skew_join
from patronage.operators.near_matches import find_similar_pairs
from patronage.operators.reshape import union_all
from patronage.paths import SharedPath
from patronage.plans.accounts import ACCOUNT_KEYS
from patronage.session import run_concurrently
from patronage.workspace import materialize

PAIR_KEY = [*ACCOUNT_KEYS, "other_customer_id"]
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)

# Each comparison yields one of these agreement levels, or null if the value is missing on either side.
EQUAL, CLOSE, DIFFERENT = LEVELS = range(3)

# Priors that initialise EM: the probability of each agreement level for same-person and housemate pairs.
_AGREES = (0.8, 0.18, 0.02)
_DIFFERS = (0.01, 0.01, 0.98)
_EITHER = (0.1, 0.4, 0.5)
PRIOR_PROBABILITIES = {
    "same_person": {
        "first_name": _AGREES,
        "last_name": _AGREES,
        "birth_date": _AGREES,
        "place": _AGREES,
        "contact": _EITHER,
    },
    "housemates": {
        "first_name": _DIFFERS,
        "last_name": _AGREES,
        "birth_date": _DIFFERS,
        "place": _AGREES,
        "contact": _EITHER,
    },
}
COMPARISONS = list(PRIOR_PROBABILITIES["same_person"])
PRIOR_PSEUDOCOUNT = 5
EM_ITERATIONS = 50
CUSTOMERS_PER_BUCKET = 10_000


def train_and_score_pairs(
    addresses: DataFrame, emails: DataFrame, model_path: SharedPath
) -> DataFrame:
    """Train and save a model, and return every candidate pair with its ``match_probability``."""
    cleaned_birth_date = F.nullif("birth_date", F.lit(PLACEHOLDER_BIRTH_DATE))
    input_dfs = (
        duplicates.build_person_records(addresses)
        .withColumn("birth_date", cleaned_birth_date)
        .select(*ACCOUNT_KEYS, *PERSONAL_COLUMNS, "name"),
        households.find_shared_contact_points(addresses, emails),
    )
    persons, contact_points = run_concurrently(
        model_path.spark, (partial(materialize, df) for df in input_dfs)
    )
    candidates = materialize(
        compute_agreement_levels(
            materialize(generate_candidate_pairs(persons, contact_points)),
            persons,
            contact_points,
        )
    )
    random_pairs = compute_agreement_levels(
        sample_random_pairs(persons), persons, contact_points
    )
    country_counts = persons.groupBy("country_code").count()
    total_pair_count = (
        country_counts.agg(F.sum(F.col("count") / 2 * (F.col("count") - 1))).first()[0]
        or 0.0
    )
    model = MatchModel.fit(candidates, random_pairs, total_pair_count).save(model_path)
    return candidates.select(*PAIR_KEY, model.probability().alias("match_probability"))


def generate_candidate_pairs(
    persons: DataFrame, contact_points: DataFrame
) -> DataFrame:
    """Return candidate pairs from shared emails or phones, the deterministic matching rule, and blocking.

    Blocking pairs customers with the same birth date or postal code, one name equal and the other equal or similar.
    Customers with identical names can differ in other compared fields, so they cannot be collapsed into one
    representative, and their pair count grows quadratically with the group size.
    """
    blocking_rules = [
        F.struct(
            F.concat(
                F.lit(f"{block_col}/{exact_col}/"), F.col(block_col).cast("string")
            ).alias("anchor"),
            text_or_empty(F.col(exact_col)).alias("same"),
            text_or_empty(F.col(fuzzy_col)).alias("text"),
        )
        for block_col in ("birth_date", "postal_code")
        for exact_col, fuzzy_col in (
            ("first_name", "last_name"),
            ("last_name", "first_name"),
        )
    ]
    blocking_keys = ["country_code", "anchor", "same"]
    blocked_records = persons.select(
        *ACCOUNT_KEYS, F.inline(F.array(*blocking_rules))
    ).dropna()
    pairs = union_all(
        [
            find_similar_pairs(
                blocked_records,
                blocking_keys,
                "customer_id",
                "text",
                MAX_NAME_EDIT_DISTANCE,
            ),
            _pair_by_contact_point(contact_points),
            duplicates.match_person_records(persons),
        ]
    )
    id_cols = "customer_id", "other_customer_id"
    canonical_pairs = pairs.select(
        "country_code",
        F.least(*id_cols).alias("customer_id"),
        F.greatest(*id_cols).alias("other_customer_id"),
    )
    return canonical_pairs.where(
        F.col("customer_id") != F.col("other_customer_id")
    ).distinct()


def _pair_by_contact_point(contact_points: DataFrame) -> DataFrame:
    """Self-join customers on contact point. Each has at most ``MAX_CUSTOMERS_PER_CONTACT_POINT`` customers."""
    customer_contacts = contact_points.select(*CONTACT_POINT_KEY, "customer_id")
    return customer_contacts.join(
        customer_contacts.withColumnRenamed("customer_id", "other_customer_id"),
        CONTACT_POINT_KEY,
    )


def sample_random_pairs(persons: DataFrame) -> DataFrame:
    """Sample about one pair per customer by pairing adjacent rows in hash order within evenly sized buckets."""
    num_buckets = persons.count() // CUSTOMERS_PER_BUCKET + 1
    bucket = F.pmod(F.hash("customer_id"), F.lit(num_buckets))
    window = Window.partitionBy("country_code", bucket).orderBy(
        F.xxhash64("customer_id")
    )
    return persons.select(
        *ACCOUNT_KEYS, F.lead("customer_id").over(window).alias("other_customer_id")
    ).dropna()


def compute_agreement_levels(
    pairs: DataFrame, persons: DataFrame, contact_points: DataFrame
) -> DataFrame:
    """Return each pair's agreement level for every comparison."""
    right_keys = ["country_code", "other_customer_id"]
    contact_type_counts = (
        _pair_by_contact_point(contact_points)
        .groupBy(*PAIR_KEY)
        .agg(
            F.count_distinct(F.col("contact_point").contains("@")).alias("shared_kinds")
        )
    )
    left_df = persons.select(*ACCOUNT_KEYS, F.struct(*PERSONAL_COLUMNS).alias("one"))
    right_df = left_df.withColumnsRenamed(
        {"customer_id": "other_customer_id", "one": "other"}
    )
    joined_df = skew_join(
        skew_join(
            pairs.join(contact_type_counts, PAIR_KEY, "left"), left_df, ACCOUNT_KEYS
        ),
        right_df,
        right_keys,
    )
    left, right = F.col("one"), F.col("other")

    def to_agreement_level(is_equal: Column, is_close: Column) -> Column:
        return (
            F.when(is_equal, EQUAL)
            .when(is_close, CLOSE)
            .when(~is_equal | ~is_close, DIFFERENT)
        )

    def compare_by_edit_distance(col_name: str, max_edits: int) -> Column:
        is_close = (
            F.levenshtein(
                left[col_name].cast("string"), right[col_name].cast("string"), max_edits
            )
            >= 0
        )
        return to_agreement_level(left[col_name] == right[col_name], is_close).alias(
            col_name
        )

    return joined_df.select(
        *PAIR_KEY,
        compare_by_edit_distance("first_name", MAX_NAME_EDIT_DISTANCE),
        compare_by_edit_distance("last_name", MAX_NAME_EDIT_DISTANCE),
        compare_by_edit_distance("birth_date", 1),
        to_agreement_level(
            left.postal_code == right.postal_code, left.city == right.city
        ).alias("place"),
        (DIFFERENT - F.zeroifnull("shared_kinds")).cast("int").alias("contact"),
    )


@dataclass(frozen=True)
class MatchModel(StoredModel):
    """Pair counts and agreement level probabilities for ``same_person``, ``housemates`` and ``strangers``."""

    pairs: Mapping[str, float]
    chances: Mapping[str, Mapping[str, Sequence[float]]]

    @classmethod
    def fit(
        cls, candidates: DataFrame, random_pairs: DataFrame, total_pair_count: float
    ) -> MatchModel:
        """Fit the model to compared pairs. Spark aggregates each input to at most 1,024 agreement patterns."""
        patterns, random_patterns = (
            df.groupBy(*COMPARISONS).count().toArrow().to_pandas()
            for df in (candidates, random_pairs)
        )
        uniform_prior = dict.fromkeys(COMPARISONS, (1 / len(LEVELS),) * len(LEVELS))
        level_probs = {
            **PRIOR_PROBABILITIES,
            "strangers": _estimate_level_probabilities(
                random_patterns, random_patterns["count"], uniform_prior, 1
            ),
        }
        pair_counts = dict.fromkeys(
            PRIOR_PROBABILITIES, float(patterns["count"].sum()) / 2
        ) | {"strangers": total_pair_count}
        for _ in range(EM_ITERATIONS):
            expected_counts = {
                label: pair_counts[label]
                * _compute_pattern_likelihoods(patterns, level_probs[label])
                for label in pair_counts
            }
            for label, prior in PRIOR_PROBABILITIES.items():
                soft_counts = (
                    patterns["count"]
                    * expected_counts[label]
                    / sum(expected_counts.values())
                )
                pair_counts[label] = float(soft_counts.sum())
                level_probs[label] = _estimate_level_probabilities(
                    patterns, soft_counts, prior, PRIOR_PSEUDOCOUNT
                )
        return cls(pair_counts, level_probs)

    def probability(self) -> Column:
        """Return the posterior probability that a compared pair is the same person."""
        expected_counts = {label: F.lit(count) for label, count in self.pairs.items()}
        for label, level_probs in self.chances.items():
            for comparison, probs in level_probs.items():
                expected_counts[label] *= F.coalesce(
                    F.get(F.lit(list(probs)), comparison), F.lit(1.0)
                )
        return expected_counts["same_person"] / sum(expected_counts.values())


def _compute_pattern_likelihoods(
    patterns: pd.DataFrame, level_probs: Mapping[str, Sequence[float]]
) -> np.ndarray:
    return np.prod(
        [
            patterns[comparison].map(dict(enumerate(probs))).fillna(1)
            for comparison, probs in level_probs.items()
        ],
        axis=0,
    )


def _estimate_level_probabilities(
    patterns: pd.DataFrame,
    counts: pd.Series,
    prior: Mapping[str, Sequence[float]],
    pseudocount: float,
) -> dict[str, list[float]]:
    level_probs = {}
    for comparison in COMPARISONS:
        level_counts = np.array(
            [counts[patterns[comparison] == level].sum() for level in LEVELS]
        )
        smoothed_counts = level_counts + pseudocount * np.array(prior[comparison])
        level_probs[comparison] = (smoothed_counts / smoothed_counts.sum()).tolist()
    return level_probs
