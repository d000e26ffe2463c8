"""Document quality classifier trained with positive-unlabelled (PU) learning, which needs no negative examples.

1. An initial model is trained to separate trusted documents from the whole corpus, using two-fold cross-fitting.
2. Nearly all of its top-ranked documents are positives. The fraction of the corpus in that top range, divided by the
   fraction of trusted documents in it, estimates the class prior (Garg et al., "Mixture Proportion Estimation and
   PU Learning", 2021).
3. The negative-class risk is the risk on the corpus minus the prior times the risk on trusted documents. The final
   model minimises the total risk, and reverses the gradient whenever that difference falls below zero, which
   indicates overfitting (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

Both models are linear in the ``signals`` features and are fitted on a bounded sample. The prior uses all rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import to_list_array
from patronage.llm.batches import Columns, with_arrow_columns
from patronage.llm.signals import FEATURE_NAMES, measure
from patronage.llm.texts import WORD_PATTERN
from patronage.llm.vectors import to_matrix
from patronage.operators.joins import skew_join
from patronage.workspace import StagingArea

_STEPS, _STEP_SIZE = 600, 0.05
_SCORE_BINS = 1000
_SAMPLE_KEY_RANGE = 1 << 40
# With 90% confidence, two empirical CDFs of n rows are both within this / sqrt(n) of the true CDFs at every score.
_CONFIDENCE_COEFFICIENT = 1.36


@dataclass(frozen=True)
class QualityModel:
    """Linear model with one weight per entry in ``FEATURE_NAMES``, a bias, and the estimated positive class prior."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, texts: pa.Array) -> np.ndarray:
        has_words = (
            pc.match_substring_regex(texts, WORD_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        return (
            _sigmoid((measure(texts) * self.weights).sum(axis=1) + self.bias)
            * has_words
        )


def train_quality_model(
    documents: DataFrame, trusted: DataFrame, sample_rows: int = 20_000
) -> QualityModel:
    """Train on ``documents`` (doc_id, text), treating those whose doc_id is in ``trusted`` as positive examples.

    Fitting uses at most ``sample_rows`` trusted documents and as many from the whole corpus. Sampling is hash-based,
    so it does not depend on partitioning. Null and blank texts are excluded, a null id is never trusted, and documents
    are not deduplicated. With no trusted documents there is no basis for rejecting a text, so the model accepts all.
    """

    def extract_features(texts: pa.Array) -> Columns:
        return [
            to_list_array(
                measure(texts).astype(np.float32).ravel(),
                np.arange(len(texts) + 1) * len(FEATURE_NAMES),
            )
        ]

    sample_key = F.pmod(F.xxhash64("doc_id", "text"), _SAMPLE_KEY_RANGE).alias("lot")
    texts = documents.filter(F.col("text").rlike(WORD_PATTERN)).select(
        "doc_id", sample_key, "text"
    )
    features = with_arrow_columns(
        texts, ["text"], extract_features, "signals array<float>"
    ).drop("text")
    trusted_ids = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    with StagingArea(documents.sparkSession) as stage:
        training_df = stage(
            skew_join(features, trusted_ids, ["doc_id"], "left").drop("doc_id")
        )
        n_all, n_trusted = training_df.agg(F.count("*"), F.count("trusted")).first()
        if not n_trusted:
            return QualityModel(np.zeros(len(FEATURE_NAMES)), np.inf, 1.0)
        positive = _sample_features(
            training_df.filter("trusted"), n_trusted, sample_rows
        )
        unlabelled = _sample_features(training_df, n_all, sample_rows)
        prior = _estimate_class_prior(
            training_df, _cross_fitted_margin(positive, unlabelled)
        )
    return QualityModel(
        *_fit_linear_model(
            np.concatenate(positive),
            np.concatenate(unlabelled),
            _make_non_negative_risk_gradients(prior),
        ),
        prior,
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full ``text``, scoring rows independently. Null or blank text scores 0."""
    return with_arrow_columns(
        documents, ["text"], lambda texts: [model.score(texts)], "score double"
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _sample_features(df: DataFrame, n_rows: int, max_rows: int) -> list[np.ndarray]:
    """Return the features of the rows with the lowest sample keys (``lot``), split into even-key and odd-key folds."""
    prefiltered = df.filter(
        F.col("lot") < _SAMPLE_KEY_RANGE * min(1.0, (1.5 * max_rows + 50) / n_rows)
    )
    sample = prefiltered.orderBy("lot", "signals").limit(max_rows).toArrow()
    features = to_matrix(sample["signals"].combine_chunks())
    return [features[sample["lot"].to_numpy() % 2 == fold] for fold in (0, 1)]


# Maps the scores of the positive and unlabelled rows to the loss gradient with respect to each row's margin.
_LossGradients = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _logistic_loss_gradients(
    positive: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic loss gradients, treating every unlabelled row as a negative."""
    return positive - 1, unlabelled


def _make_non_negative_risk_gradients(prior: float) -> _LossGradients:
    """Build the non-negative PU gradient function for sigmoid loss: score for a negative, 1 - score for a positive."""

    def compute_gradients(
        positive: np.ndarray, unlabelled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positive_grad = prior * positive * (1 - positive)
        unlabelled_grad = unlabelled * (1 - unlabelled)
        if unlabelled.mean() < prior * positive.mean():
            return positive_grad, -unlabelled_grad
        return -2 * positive_grad, unlabelled_grad

    return compute_gradients


def _fit_linear_model(
    positive: np.ndarray, unlabelled: np.ndarray, gradient_fn: _LossGradients
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with Adam on standardised features, using a standard normal prior on each weight."""
    mean = unlabelled.mean(axis=0)
    scale = np.maximum(unlabelled.std(axis=0), 0.05)
    design_matrices = [
        np.column_stack([(rows - mean) / scale, np.ones(len(rows))])
        for rows in (positive, unlabelled)
    ]
    weights, first_moment, second_moment = np.zeros((3, len(mean) + 1))
    for step in range(1, _STEPS + 1):
        margin_grads = gradient_fn(
            *(_sigmoid(rows @ weights) for rows in design_matrices)
        )
        gradient = sum(
            grad @ rows / len(rows) for grad, rows in zip(margin_grads, design_matrices)
        )
        gradient[:-1] += weights[:-1] / len(positive)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _STEP_SIZE * (1 - step / _STEPS) * direction
    return weights[:-1] / scale, float(weights[-1] - mean / scale @ weights[:-1])


def _cross_fitted_margin(
    positive: list[np.ndarray], unlabelled: list[np.ndarray]
) -> Column:
    """Return each row's out-of-fold margin. An in-fold model would favour the trusted rows it was trained on."""
    if not all(map(len, positive + unlabelled)):
        return F.lit(0.0)
    even_model_margin, odd_model_margin = (
        sum(
            (F.col("signals")[i] * float(weight) for i, weight in enumerate(weights)),
            F.lit(bias),
        )
        for weights, bias in (
            _fit_linear_model(*fold, _logistic_loss_gradients)
            for fold in zip(positive, unlabelled)
        )
    )
    return F.when(F.col("lot") % 2 == 0, odd_model_margin).otherwise(even_model_margin)


def _estimate_class_prior(df: DataFrame, margin: Column) -> float:
    """Return the ratio of corpus to trusted tail fractions at the threshold minimising its upper confidence bound."""
    bins = df.groupBy(F.floor(_SCORE_BINS / (1 + F.exp(-margin))).alias("bin")).agg(
        F.count("*"), F.count("trusted")
    )
    _, corpus_tail, trusted_tail = (
        np.array(sorted(bins.collect(), reverse=True), float).cumsum(axis=0).T
    )
    error_bound = _CONFIDENCE_COEFFICIENT * (
        corpus_tail[-1] ** -0.5 + trusted_tail[-1] ** -0.5
    )
    corpus_tail = corpus_tail[trusted_tail > 0] / corpus_tail[-1]
    trusted_tail = trusted_tail[trusted_tail > 0] / trusted_tail[-1]
    best_bin = np.argmin((corpus_tail + error_bound) / trusted_tail)
    return float(corpus_tail[best_bin] / trusted_tail[best_bin])
