"""Generalised linear models over named features.

They are fitted in at most a few passes over the training data, whereas gradient descent or trees need
dozens. Their predictions also sum to the observed total, which callers rely on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.models.stored import StoredModel
from patronage.paths import SharedPath
from patronage.reporting import log
from patronage.session import run_concurrently, default_options

Family = Literal["binomial", "gaussian"]
Features = Mapping[str, Column]

# Just enough regularisation to keep the weights finite when a feature perfectly separates the labels.
RIDGE_PENALTY = 1e-4
# Stored examples grow several times larger when expanded into features, so use smaller input partitions than usual.
EXAMPLE_BYTES_PER_TASK = 16 << 20


@dataclass(frozen=True)
class LinearModel(StoredModel):
    """Logistic regression (``binomial``), which predicts a probability, or linear regression (``gaussian``)."""

    family: Family
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        family: Family,
        examples: DataFrame,
        features: Features,
        label: Column,
        weight: Column | float = 1.0,
    ) -> LinearModel:
        """Fit the model on the training examples. Constant features get weight 0."""
        feature_array = F.array(*(value.cast("double") for value in features.values()))
        columns = (
            feature_array.alias("inputs"),
            label.cast("double").alias("label"),
            F.lit(weight).alias("weight"),
        )
        with cached_in_small_parts(examples.select(*columns)) as train_df:
            if train_df.isEmpty():
                log.warning(
                    "the history holds no training example, so the model predicts the same for everyone"
                )
                return cls(family, 0.0, dict.fromkeys(features, 0.0))
            stddevs = train_df.agg(
                Summarizer.std(array_to_vector(F.col("inputs")))
            ).first()[0]
            varying_idx = [i for i in range(len(features)) if stddevs[i] > 0]
            if not varying_idx:
                return cls(
                    family,
                    _link(family, train_df.agg(F.avg("label")).first()[0]),
                    dict.fromkeys(features, 0.0),
                )
            selected = F.expr(
                f"array({', '.join(f'inputs[{i}]' for i in varying_idx)})"
            )
            regression = GeneralizedLinearRegression(
                family=family, regParam=RIDGE_PENALTY, tol=0.05, maxIter=12
            )
            fitted = regression.setWeightCol("weight").fit(
                train_df.withColumn("features", array_to_vector(selected))
            )
        coefficients = dict(zip(varying_idx, fitted.coefficients.toArray().tolist()))
        return cls(
            family,
            fitted.intercept,
            {name: coefficients.get(i, 0.0) for i, name in enumerate(features)},
        )

    @classmethod
    def fit_centred(
        cls, inputs: Sequence[str], covariance: np.ndarray, label_idx: int
    ) -> LinearModel:
        """Fit a ``gaussian`` model from a covariance matrix alone; equivalent to ``fit`` on mean-centred examples.

        The matrix starts with the features named in ``inputs`` and has the label at index ``label_idx``.
        """
        stddevs = np.sqrt(covariance.diagonal())
        weights = np.zeros(len(inputs))
        varying_idx = np.flatnonzero(stddevs[: len(inputs)])
        if not len(varying_idx):
            log.warning(
                "no training example differs from another, so the model predicts the same for everyone"
            )
        elif stddevs[label_idx]:
            scale = stddevs[varying_idx]
            correlation = covariance[np.ix_(varying_idx, varying_idx)] / np.outer(
                scale, scale
            )
            penalty = RIDGE_PENALTY / stddevs[label_idx] * np.eye(len(varying_idx))
            weights[varying_idx] = (
                np.linalg.solve(
                    correlation + penalty, covariance[varying_idx, label_idx] / scale
                )
                / scale
            )
        return cls("gaussian", 0.0, dict(zip(inputs, weights.tolist())))

    def predict(self, features: Features) -> Column:
        """Return the prediction as a native column expression."""
        return (
            sigmoid(self.score(features))
            if self.family == "binomial"
            else self.score(features)
        )

    def score(self, features: Features) -> Column:
        """Return the linear predictor: the prediction for ``gaussian``, or its log odds for ``binomial``."""
        terms = (
            features[name].cast("double") * weight
            for name, weight in self.weights.items()
            if weight
        )
        return sum(terms, F.lit(self.intercept))


@contextmanager
def cached_in_small_parts(examples: DataFrame) -> Iterator[DataFrame]:
    """Cache file-backed examples within the context. More data yields more partitions rather than larger ones."""
    with default_options(
        examples.sparkSession,
        {"spark.sql.files.maxPartitionBytes": str(EXAMPLE_BYTES_PER_TASK)},
    ):
        try:
            yield examples.persist()
        finally:
            examples.unpersist()


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def _link(family: Family, mean: float) -> float:
    return (
        math.log((mean + RIDGE_PENALTY) / (1 - mean + RIDGE_PENALTY))
        if family == "binomial"
        else mean
    )


@dataclass(frozen=True)
class SpendModel:
    """Hurdle model for zero-inflated, heavy-tailed spend: the probability of spending times the expected amount."""

    chance: LinearModel
    log_size: LinearModel

    @classmethod
    def fit(cls, examples: DataFrame, features: Features, amount: Column) -> SpendModel:
        """Fit both submodels and calibrate them so that the training predictions sum to the observed total."""
        spend = F.zeroifnull(amount).cast("double")
        fit_tasks = [
            partial(LinearModel.fit, "binomial", examples, features, spend > 0),
            partial(
                LinearModel.fit,
                "gaussian",
                examples.filter(spend > 0),
                features,
                F.log(spend),
            ),
        ]
        classifier, regressor = run_concurrently(examples.sparkSession, fit_tasks)
        unscaled = cls(classifier, regressor).predict(features)
        scale = examples.agg(
            F.sum(F.greatest(spend, F.lit(0))) / F.sum(unscaled)
        ).first()[0]
        return cls(
            classifier,
            replace(regressor, intercept=regressor.intercept + math.log(scale or 1)),
        )

    @classmethod
    def load(cls, folder: SharedPath) -> SpendModel:
        return cls(
            LinearModel.load(folder / "chance.json"),
            LinearModel.load(folder / "log_size.json"),
        )

    def save(self, folder: SharedPath) -> SpendModel:
        """Save the model and return the reloaded copy, as a downstream job would see it."""
        self.chance.save(folder / "chance.json")
        self.log_size.save(folder / "log_size.json")
        return self.load(folder)

    def predict(self, features: Features) -> Column:
        return self.chance.predict(features) * F.exp(self.log_size.predict(features))
