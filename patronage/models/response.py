"""Predict the probability that an advertising contact leads to an order, to select customers and media.

A base logistic regression predicts log odds from customer history and seasonality. Each medium then adds its own
effects to the log odds for several customer segments. The effects are L2-regularized, so those of a medium with few
contacts stay close to zero. Training uses all past contacts, with time-decay weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.advertising.contacts import (
    RESPONSE_WINDOW_DAYS,
    contacts,
    has_response,
    with_next_order,
)
from patronage.models.evaluation import area_under_roc
from patronage.models.history import (
    HALF_LIVES_DAYS,
    CustomerHistory,
    time_decay_weight,
    one_hot_encode,
    log_scale,
)
from patronage.models.linear import LinearModel, sigmoid
from patronage.operators.joins import skew_join
from patronage.paths import SharedPath
from patronage.plans.accounts import ACCOUNT_KEYS, get_dated_orders
from patronage.reporting import log
from patronage.sources.tables import replace_table
from patronage.workspace import StagingArea, materialize

# Each medium has a main effect, plus interaction effects for older, offline and active customers.
EFFECT_FEATURES = ("anyone", "older", "offline", "active")
# Precision of the zero-mean prior on each effect, equivalent to a standard deviation of 0.5 in log odds.
SHRINKAGE = 4.0
NEWTON_STEPS = 4


def contact_outcomes(transactions: DataFrame, advertising: DataFrame) -> DataFrame:
    """Return one observation per contact, labeled ``answered`` if an order followed within the response window."""
    with_orders = with_next_order(contacts(advertising), get_dated_orders(transactions))
    return with_orders.select(
        *ACCOUNT_KEYS,
        F.col("contact_date").alias("day"),
        "media_code",
        has_response().alias("answered"),
    )


class ResponseModel:
    """A ``base`` model plus a table of per-medium ``effects``, keyed by normalized media code."""

    def __init__(
        self, history: CustomerHistory, base: LinearModel, effects: DataFrame
    ) -> None:
        self.history = history
        self.base = base
        self.effects = effects

    @classmethod
    def train(
        cls,
        history: CustomerHistory,
        train_df: DataFrame,
        as_of_date: date,
        half_life_days: float,
        model_dir: SharedPath,
    ) -> ResponseModel:
        """Fit and save the model, given ``contact_outcomes`` enriched by ``CustomerHistory.describe``."""
        weight = time_decay_weight("day", as_of_date, half_life_days)
        features = _build_features(history)
        base = LinearModel.fit(
            "binomial", train_df, features, F.col("answered"), weight
        ).save(model_dir / "base.json")
        with StagingArea(model_dir.spark) as stage:
            inputs = _add_model_inputs(train_df, history, base).withColumn(
                "weight", weight
            )
            staged_df = stage(
                inputs.select(
                    "medium",
                    "odds",
                    *EFFECT_FEATURES,
                    F.col("answered").cast("int"),
                    "weight",
                )
            )
            effects = _run_newton_step(
                staged_df.withColumn("effects", F.lit([0.0] * len(EFFECT_FEATURES)))
            )
            for _ in range(NEWTON_STEPS - 1):
                effects = _run_newton_step(
                    skew_join(staged_df, stage(effects), ["medium"])
                )
            return cls(history, base, replace_table(effects, model_dir / "media"))

    def score(self, observations: DataFrame) -> DataFrame:
        """Add ``response_probability`` to rows with history features and a ``media_code``. Unseen media have no effect."""
        with_effects = skew_join(
            _add_model_inputs(observations, self.history, self.base),
            self.effects,
            ["medium"],
            "left",
        )
        return with_effects.select(
            *observations.columns, _response_probability().alias("response_probability")
        )

    def test(self, test_df: DataFrame) -> DataFrame:
        """Score holdout contacts and log the ROC AUC against a baseline of each medium's actual response rate."""
        columns = (
            *ACCOUNT_KEYS,
            F.col("day").alias("contact_date"),
            "media_code",
            "answered",
            "response_probability",
        )
        scored = materialize(self.score(test_df).select(*columns))
        rates = scored.groupBy("media_code").agg(
            F.avg(F.col("answered").cast("int")).alias("medium_rate")
        )
        log.info(
            "response model: area under the ROC curve %.3f, against %.3f for the medium's response rate",
            area_under_roc(scored, "response_probability", "answered"),
            area_under_roc(
                skew_join(scored, rates, ["media_code"]), "medium_rate", "answered"
            ),
        )
        return scored

    def best_media(
        self,
        send_date: date,
        advertising: DataFrame,
        allowed_media: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return each consenting customer's top two media by response probability on ``send_date``.

        Candidates are the media in the ``advertising`` of the customer's country, optionally limited to
        ``allowed_media``, each in its most frequent spelling there. The medium is null if there are no candidates.
        """
        media_counts = (
            advertising.groupBy("country_code", "media_code").count().dropna()
        )
        if allowed_media is not None:
            media_counts = media_counts.where(
                _normalized_medium().isin(
                    [code.strip(" ").lower() for code in allowed_media]
                )
            )
        canonical_code = F.min_by(
            "media_code", F.struct(-F.col("count"), "media_code")
        ).alias("media_code")
        candidates = (
            media_counts.groupBy("country_code", _normalized_medium())
            .agg(canonical_code)
            .select("country_code", "media_code")
        )
        customers = self.history.describe(self.history.everyone_on(send_date)).where(
            "has_consent"
        )
        scored = self.score(skew_join(customers, candidates, ["country_code"], "left"))
        rank_window = Window.partitionBy(*ACCOUNT_KEYS).orderBy(
            F.desc("response_probability"), "media_code"
        )
        ranked = scored.select(
            *ACCOUNT_KEYS, "media_code", "response_probability"
        ).withColumns(
            {
                "runner_up": F.lead("media_code").over(rank_window),
                "runner_up_probability": F.lead("response_probability").over(
                    rank_window
                ),
                "place": F.row_number().over(rank_window),
            }
        )
        return ranked.where(F.col("place") == 1).drop("place")


def _normalized_medium() -> Column:
    return F.lower(F.trim("media_code"))


def _build_features(history: CustomerHistory) -> dict[str, Column]:
    return history.features() | one_hot_encode(
        "month", range(2, 13), F.month(F.date_add("day", RESPONSE_WINDOW_DAYS // 2))
    )


def _add_model_inputs(
    observations: DataFrame, history: CustomerHistory, base: LinearModel
) -> DataFrame:
    feature_exprs = (
        F.lit(True),
        F.col("age_group").isin(*history.settings.age_bins.labels[-2:]),
        F.col("channel_type") == "Offline",
        log_scale(f"purchases_{HALF_LIVES_DAYS[1]}"),
    )
    inputs = {
        name: value.cast("double")
        for name, value in zip(EFFECT_FEATURES, feature_exprs)
    }
    return observations.withColumns(
        {
            "medium": _normalized_medium(),
            "odds": base.score(_build_features(history)),
            **inputs,
        }
    )


def _response_probability() -> Column:
    effect = sum(
        F.col(name) * F.col("effects")[index]
        for index, name in enumerate(EFFECT_FEATURES)
    )
    return sigmoid(F.col("odds") + F.zeroifnull(effect))


def _run_newton_step(df: DataFrame) -> DataFrame:
    """Update each medium's effects by one Newton step. Gradients and Hessians are aggregated in Spark."""
    num_features = len(EFFECT_FEATURES)
    shrinkage = SHRINKAGE
    probability = F.col("chance")
    weight = F.col("weight")
    residual = weight * (F.col("answered") - probability)
    variance = weight * probability * (1 - probability)
    totals = (
        df.withColumn("chance", _response_probability())
        .groupBy("medium", "effects")
        .agg(
            F.array(*(F.sum(residual * F.col(name)) for name in EFFECT_FEATURES)).alias(
                "slope"
            ),
            F.array(
                *(
                    F.sum(variance * F.col(left) * F.col(right))
                    for left in EFFECT_FEATURES
                    for right in EFFECT_FEATURES
                )
            ).alias("curvature"),
        )
    )

    def update_effects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            effects, gradient, hessian = (
                np.stack(batch[name]) for name in ("effects", "slope", "curvature")
            )
            regularized_hessian = hessian.reshape(
                -1, num_features, num_features
            ) + shrinkage * np.eye(num_features)
            updates = np.linalg.solve(
                regularized_hessian, (gradient - shrinkage * effects)[:, :, None]
            )[:, :, 0]
            # Cap the step size: a full Newton step overshoots where the base model fits poorly.
            updates /= np.maximum(np.abs(updates).max(axis=1, keepdims=True), 1)
            yield pd.DataFrame(
                {"medium": batch["medium"], "effects": list(effects + updates)}
            )

    return totals.mapInPandas(update_effects, "medium string, effects array<double>")
