"""Year-ahead forecast of daily orders per country, from trend, seasonality, weekday and Black Friday effects."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import subtract_years
from patronage.models.history import time_decay_weight, one_hot_encode
from patronage.operators.reshape import explode_date_range
from patronage.plans.accounts import get_dated_orders

# Growth slows over time, so only this fraction of the fitted trend is extrapolated.
TREND_DAMPING = 0.7


def daily_orders(transactions: DataFrame) -> DataFrame:
    """Count orders per country and day. Each order is counted on its earliest date."""
    return (
        get_dated_orders(transactions)
        .groupBy("country_code", "order_date")
        .agg(F.count("*").alias("actual_orders"))
    )


def fit(daily_counts: DataFrame, cutoff: date, half_life_days: float) -> DataFrame:
    """Fit a Poisson regression on each country's history up to the cutoff, returning one row of ``weights`` each.

    Sample weights decay with age. Whole years without orders, such as those after an outlier date far in the past,
    are excluded. Each country has at most one row per calendar day, which bounds the group size.
    """
    day = F.col("order_date")
    years_back = F.floor(F.datediff(F.lit(cutoff), day) / 365).cast("int")
    active_years = (
        daily_counts.where(day <= cutoff)
        .groupBy("country_code")
        .agg(
            F.min(day).alias("first_order"),
            F.collect_set(F.date_sub(F.lit(cutoff), 365 * years_back)).alias(
                "year_ends"
            ),
        )
    )
    each_day = F.explode(
        F.sequence(F.greatest(F.date_sub("year_end", 364), "first_order"), "year_end")
    )
    date_spine = active_years.withColumn("year_end", F.explode("year_ends")).select(
        "country_code", each_day.alias("order_date")
    )
    examples = _with_actual_orders(date_spine, daily_counts).withColumns(
        {
            "inputs": _build_features(F.lit(cutoff)),
            "weight": time_decay_weight("order_date", cutoff, half_life_days),
        }
    )

    def fit_country(pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_pdf = pdf.sort_values("order_date")
        features = np.stack(sorted_pdf["inputs"])
        counts = sorted_pdf["actual_orders"].to_numpy(float)
        # Weak L2 regularisation prevents extreme coefficients for countries with a short history.
        penalty = np.diag([1e-6] + [10.0] * (features.shape[1] - 1))
        expected = (counts + counts.mean()) / 2 + 1e-3
        sample_weights = sorted_pdf["weight"].to_numpy()
        for _ in range(25):
            target = np.log(expected) + counts / expected - 1
            weighted = features.T * expected * sample_weights
            coefficients = np.linalg.solve(
                weighted @ features + penalty, weighted @ target
            )
            expected = np.exp(np.clip(features @ coefficients, -50, 50))
        return pd.DataFrame(
            {"country_code": pdf["country_code"].iloc[:1], "weights": [coefficients]}
        )

    models = examples.groupBy("country_code").applyInPandas(
        fit_country, "country_code string, weights array<double>"
    )
    return models.withColumn("cutoff", F.lit(cutoff))


def predict(
    models: DataFrame, daily_counts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return ``forecast_orders`` alongside ``actual_orders`` for every modelled country and day."""
    terms = F.zip_with(
        "weights",
        _build_features(F.col("cutoff")),
        lambda weight, value: weight * value,
    )
    score = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    return _with_actual_orders(
        explode_date_range(models, "order_date", first_day, last_day), daily_counts
    ).select(
        "country_code",
        "order_date",
        "actual_orders",
        F.exp(score).alias("forecast_orders"),
    )


def compute_forecast_errors(
    forecast: DataFrame, daily_counts: DataFrame, cutoff: date
) -> DataFrame:
    """Return the total absolute error per country for the forecast and for a baseline of last year's daily mean."""
    year_ago = subtract_years(cutoff, 1)
    last_year = daily_counts.where(
        (F.col("order_date") > year_ago) & (F.col("order_date") <= cutoff)
    )
    means = last_year.groupBy("country_code").agg(
        (F.sum("actual_orders") / (cutoff - year_ago).days).alias("mean")
    )
    return (
        forecast.join(means, "country_code", "left")
        .groupBy("country_code")
        .agg(
            F.sum(F.abs(F.col("actual_orders") - F.col("forecast_orders"))).alias(
                "model_error"
            ),
            F.sum(F.abs(F.col("actual_orders") - F.zeroifnull("mean"))).alias(
                "baseline_error"
            ),
        )
    )


def _with_actual_orders(date_spine: DataFrame, daily_counts: DataFrame) -> DataFrame:
    return date_spine.join(daily_counts, ["country_code", "order_date"], "left").fillna(
        0, "actual_orders"
    )


def _build_features(cutoff: Column) -> Column:
    day = F.col("order_date")
    years = F.datediff(day, cutoff) / 365
    black_friday = F.next_day(F.make_date(F.year(day), F.lit(11), F.lit(22)), "Fri")
    features = [
        F.lit(1),
        F.when(years > 0, years * TREND_DAMPING).otherwise(years),
        *one_hot_encode("weekday", range(7), F.weekday(day)).values(),
        *one_hot_encode("month", range(1, 13), F.month(day)).values(),
        *one_hot_encode("sale_day", range(4), F.datediff(day, black_friday)).values(),
    ]
    return F.array(*(feature.cast("double") for feature in features))
