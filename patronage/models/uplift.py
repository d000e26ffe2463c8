"""Estimate the incremental sales caused by advertising, without a randomized control group.

Advertising mostly targets high-value customers, so comparing contacted with uncontacted customers overstates its
effect. This module splits the full history into periods and observes every customer in each period in which their
country had any advertising. Periods are compared only within a customer, which removes customer fixed effects. Two
regressions then residualize both contacts and sales on seasonality and customer history, including earlier contacts.
The effect is the slope of the sales residuals on the contact residuals (Robinson, "Root-N-Consistent Semiparametric
Regression", 1988). All contacts are used, and no row is sampled, weighted or clipped.

The estimate assumes that the timing of contacts depended only on observed data. It includes the effect of
follow-up contacts.

The customer-period panel is many times larger than the input, so it is never materialized or shuffled. It is packed
into one row per customer and expanded inside tasks twice: to fit the regressions, and to estimate the slopes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from patronage.advertising.contacts import RESPONSE_WINDOW_DAYS
from patronage.models.history import CustomerHistory
from patronage.models.linear import LinearModel
from patronage.models.periods import EXTRA_FEATURES, TARGET_COLUMNS, blocks
from patronage.operators.joins import skew_join
from patronage.operators.reshape import union_all
from patronage.paths import SharedPath
from patronage.plans.accounts import ACCOUNT_KEYS
from patronage.workspace import StagingArea, materialize, ship_package


def count_contacts_by_period(
    history: CustomerHistory, end_date: date, period_days: int
) -> DataFrame:
    """Count the contacts ``sent`` per account and period up to ``end_date``. ``day`` is the period's start date."""
    periods_back = F.floor(F.datediff(F.lit(end_date), "day") / period_days) + 1
    period_start = F.date_sub(
        F.lit(end_date), (periods_back * period_days - 1).cast("int")
    )
    contacted = history.activity.filter(
        (F.col("contacts") > 0) & (F.col("day") <= end_date)
    )
    return contacted.groupBy(*ACCOUNT_KEYS, period_start.alias("day")).agg(
        F.sum("contacts").alias("sent")
    )


def build_panel(
    history: CustomerHistory, contact_counts: DataFrame, period_days: int
) -> DataFrame:
    """Build the customer-period panel, with prior history and sales through the response window of each period's last day.

    Each customer is packed into one row, which ``periods.blocks`` expands. Its arrays have at most one entry per day.
    """
    day = F.unix_date("day").alias("day")
    calendar = materialize(
        contact_counts.groupBy("country_code").agg(
            F.sort_array(F.collect_set(day)).alias("days")
        )
    )
    daily_activity = F.struct(
        day, "traded", "purchases", F.zeroifnull("cents").alias("cents"), "contacts"
    )
    event_arrays = (
        history.by_customer(union_all([contact_counts, history.activity]))
        .groupBy(*ACCOUNT_KEYS)
        .agg(
            F.collect_list(F.when(F.col("sent").isNull(), daily_activity)).alias(
                "activity"
            ),
            F.collect_list(
                F.when(F.col("sent").isNotNull(), F.struct(day, "sent"))
            ).alias("sent"),
        )
    )
    customers = history.by_customer(history.profiles).join(
        event_arrays, ACCOUNT_KEYS, "left"
    )
    return skew_join(customers, calendar, ["country_code"]).withColumns(
        {
            "registration_day": F.unix_date("registration_date"),
            "days_ahead": F.lit(period_days - 1 + RESPONSE_WINDOW_DAYS),
        }
    )


def estimate_uplift(
    history: CustomerHistory, panel: DataFrame, group_col: str, model_dir: SharedPath
) -> DataFrame:
    """Estimate incremental net sales per contact, and the naive uplift, by ``group_col`` of a ``build_panel`` result.

    For time-varying groups, ``group_col`` is a map from each change date to the customer's group after that date.
    Standard errors are clustered by customer.
    """
    feature_names = [*history.behaviour(), *EXTRA_FEATURES]
    panel_cols = (
        "country_code",
        "days",
        "days_ahead",
        "registration_day",
        "activity",
        "sent",
    )
    ship_package(panel.sparkSession)
    with StagingArea(panel.sparkSession) as stage:
        customers = stage(
            panel.select(*panel_cols, _group_labels(panel, group_col).alias("labels"))
        )
        covariance = _compute_within_covariance(
            customers, [*feature_names, *TARGET_COLUMNS]
        )
        models = [
            LinearModel.fit_centred(feature_names, covariance, target_index).save(
                model_dir / f"{name}.json"
            )
            for target_index, name in enumerate(TARGET_COLUMNS, len(feature_names))
        ]
        return materialize(
            _estimate_slopes(
                _aggregate_customer_totals(customers, feature_names, models)
            ).withColumnRenamed("label", group_col)
        )


def _group_labels(panel: DataFrame, group_col: str) -> Column:
    """Return a customer's group labels in chronological order. The first entry predates every period."""

    def make_entry(day: Column, label: Column) -> Column:
        return F.struct(F.unix_date(day).alias("day"), label.alias("label"))

    min_date = F.make_date(F.lit(1), F.lit(1), F.lit(1))
    if not isinstance(panel.schema[group_col].dataType, MapType):
        return F.array(make_entry(min_date, F.col(group_col)))
    changes = F.transform(
        F.map_entries(group_col),
        lambda change: make_entry(change["key"], change["value"]),
    )
    return F.concat(F.array(make_entry(min_date, F.lit(None))), F.sort_array(changes))


def _compute_within_covariance(
    customers: DataFrame, variables: Sequence[str]
) -> np.ndarray:
    """Compute the within-customer covariance matrix by summing one cross-product matrix per partition."""
    size = len(variables)

    def sum_cross_products(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cross_products = np.zeros((size, size))
        num_observations = 0
        for block in blocks(batches):
            deviations = block.deviations(variables)
            cross_products += deviations @ deviations.T
            num_observations += deviations.shape[1]
        yield pa.record_batch(
            {
                "place": np.arange(size**2),
                "product": cross_products.ravel(),
                "cells": [num_observations] * size**2,
            }
        )

    partial_sums = customers.drop("labels").mapInArrow(
        sum_cross_products, "place long, product double, cells long"
    )
    means = dict(
        partial_sums.groupBy("place")
        .agg(F.try_divide(F.sum("product"), F.sum("cells")))
        .collect()
    )
    return np.array([means.get(index) or 0.0 for index in range(size**2)]).reshape(
        size, size
    )


def _aggregate_customer_totals(
    customers: DataFrame, feature_names: Sequence[str], models: Sequence[LinearModel]
) -> DataFrame:
    """Sum contacts, sales and products of the model residuals per customer and ``label``."""
    weights = np.array(
        [[model.weights[name] for name in feature_names] for model in models]
    )
    residual_matrix = np.hstack([-weights, np.eye(len(models))])

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            contact_residuals, sales_residuals = residual_matrix @ block.deviations(
                [*feature_names, *TARGET_COLUMNS]
            )
            sent = block.sent.ravel()
            net_sales = block.later_net.ravel()
            num_customers = len(block.customers)
            labels, label_indices = block.groups()
            bin_ids = (label_indices * num_customers + np.arange(num_customers)).ravel()
            nonempty_bins = np.flatnonzero(np.bincount(bin_ids))
            counts = {
                "contacts": sent,
                "contact_periods": sent > 0,
                "comparison_periods": sent == 0,
            }
            amounts = {
                "net_with": net_sales * (sent > 0),
                "net_without": net_sales * (sent == 0),
                "spread": contact_residuals**2,
                "joint": contact_residuals * sales_residuals,
            }
            yield pa.record_batch(
                {
                    "label": labels.take(nonempty_bins // num_customers),
                    **{
                        name: np.bincount(bin_ids, values)[nonempty_bins].astype(
                            np.int64
                        )
                        for name, values in counts.items()
                    },
                    **{
                        name: np.bincount(bin_ids, values)[nonempty_bins]
                        for name, values in amounts.items()
                    },
                }
            )

    label_type = (
        customers.schema["labels"].dataType.elementType["label"].dataType.simpleString()
    )
    return customers.mapInArrow(
        aggregate_batches,
        f"label {label_type}, contacts long, contact_periods long, comparison_periods long, "
        "net_with double, net_without double, spread double, joint double",
    )


def _estimate_slopes(customer_totals: DataFrame) -> DataFrame:
    sum_xx, sum_xy = F.col("spread"), F.col("joint")
    uplift = F.try_divide(F.sum(sum_xy), F.sum(sum_xx))
    score_variance = (
        F.sum(sum_xy**2)
        - 2 * uplift * F.sum(sum_xy * sum_xx)
        + uplift**2 * F.sum(sum_xx**2)
    )
    baseline_net = F.try_divide(
        F.sum("net_without"), F.sum("comparison_periods")
    ) * F.sum("contact_periods")
    return (
        customer_totals.groupBy("label")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("contacts", "contact_periods", "comparison_periods")
            ),
            F.try_divide(F.sum("net_with") - baseline_net, F.sum("contacts")).alias(
                "naive_uplift"
            ),
            uplift.alias("uplift_per_contact"),
            F.try_divide(F.sqrt(F.abs(score_variance)), F.sum(sum_xx)).alias(
                "standard_error"
            ),
            (uplift * F.sum("contacts")).alias("extra_net_sales"),
        )
        .filter(F.col("contacts") > 0)
    )
