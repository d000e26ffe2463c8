"""Ranking metrics for model scores. Values are binned on a fine logarithmic scale to avoid a large sort."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions import as_column

# Bins are 2% wide, or 0.001 wide near zero, which gives fewer than 5,000 bins for any amount.
BINS_PER_LOG_UNIT = 50
SMALLEST_STEP = 0.001


def area_under_roc(df: DataFrame, score: Column | str, label: Column | str) -> float:
    """Return the ROC AUC, counting ties as half, or NaN unless both classes are present."""
    bins = _compute_ranked_bins(df, score, label)
    positive_bins = bins[bins["outcome"] > 0]
    positives = float(positive_bins["count"].sum())
    negatives = float(bins["count"].sum() - positive_bins["count"].sum())
    if not positives or not negatives:
        return math.nan
    return (
        float(
            np.average(positive_bins["score_rank"], weights=positive_bins["count"])
            - positives / 2
        )
        / negatives
    )


def rank_correlation(df: DataFrame, score: Column | str, label: Column | str) -> float:
    """Return Spearman's correlation, using average ranks for ties, or NaN if either column is constant."""
    bins = _compute_ranked_bins(df, score, label)
    if min(bins["score"].nunique(), bins["outcome"].nunique()) < 2:
        return math.nan
    covariance = np.cov(
        bins["score_rank"], bins["outcome_rank"], fweights=bins["count"]
    )
    return float(covariance[0, 1] / math.sqrt(covariance[0, 0] * covariance[1, 1]))


def _compute_ranked_bins(
    df: DataFrame, score: Column | str, label: Column | str
) -> pd.DataFrame:
    def to_bin(value: Column | str) -> Column:
        return F.round(
            F.asinh(as_column(value).cast("double") / SMALLEST_STEP / BINS_PER_LOG_UNIT)
            * BINS_PER_LOG_UNIT
        )

    bins = (
        df.groupBy(to_bin(score).alias("score"), to_bin(label).alias("outcome"))
        .count()
        .toArrow()
        .to_pandas()
    )
    for column in ("score", "outcome"):
        counts = bins.groupby(column)["count"].sum()
        bins[f"{column}_rank"] = bins[column].map(counts.cumsum() - counts / 2)
    return bins
