"""Tests comparing the packed panel with its long-format equivalent (one row per customer and period)."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from patronage.models import periods, uplift
from patronage.models.history import CustomerHistory
from patronage.models.linear import LinearModel
from patronage.plans.accounts import ACCOUNT_KEYS
from patronage.settings import QUARTER_CLOSE
from patronage.sources import open_sources


def test_unpacked_panel_matches_customer_history_in_every_period(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(periods, "CELLS_PER_BLOCK", 500)
    sources = open_sources(spark, awkward)
    history = CustomerHistory(
        sources.addresses, sources.transactions, sources.advertising, QUARTER_CLOSE
    )
    contact_counts_df = uplift.count_contacts_by_period(history, date(2025, 8, 31), 30)
    packed_panel = (
        uplift.build_panel(history, contact_counts_df, 30)
        .toArrow()
        .sort_by([(name, "ascending") for name in ACCOUNT_KEYS])
    )
    assert len(packed_panel) == history.profiles.count()

    customer_periods_df = history.profiles.select(*ACCOUNT_KEYS).join(
        contact_counts_df.select("country_code", "day").distinct(), "country_code"
    )
    features_df = history.describe(
        customer_periods_df.join(
            contact_counts_df, [*ACCOUNT_KEYS, "day"], "left"
        ).fillna(0, "sent"),
        59,
    )
    feature_exprs = history.behaviour() | {
        "month=12": F.month("day") == 12,
        "registered": F.coalesce(
            F.col("registration_date") < F.col("day"), F.lit(True)
        ),
        "registering": F.coalesce(
            F.datediff("registration_date", "day").between(0, 60), F.lit(False)
        ),
        "net_45": F.zeroifnull("net_45"),
        "usual_contacts": F.col("sent"),
        "usual_sales": F.col("later_net"),
    }
    expected_df = features_df.select(
        *ACCOUNT_KEYS,
        "day",
        *(expr.cast("double").alias(name) for name, expr in feature_exprs.items())
    )
    expected = expected_df.toArrow().sort_by(
        [(name, "ascending") for name in (*ACCOUNT_KEYS, "day")]
    )
    block_measures = [
        block.measures() for block in periods.blocks(packed_panel.to_batches())
    ]
    for name in feature_exprs:
        actual = np.concatenate(
            [
                measures[name].T.ravel()
                for measures in map(_broadcast_measures, block_measures)
            ]
        )
        np.testing.assert_allclose(
            actual, expected[name].to_numpy(), 1e-9, 1e-9, err_msg=name
        )


def _broadcast_measures(measures):
    return dict(zip(measures, np.broadcast_arrays(*measures.values())))


def test_fit_from_covariance_matches_fit_from_training_rows(spark):
    noise = np.random.default_rng(4).normal(size=(3, 200))
    training_pdf = pd.DataFrame(
        {
            "a": noise[0],
            "b": 9 * noise[0] + noise[1] / 9,
            "fixed": 0.0,
            "y": noise.sum(axis=0) * 3,
        }
    )
    training_pdf -= training_pdf.mean()
    feature_names = ["a", "b", "fixed"]
    expected = LinearModel.fit(
        "gaussian",
        spark.createDataFrame(training_pdf),
        {n: F.col(n) for n in feature_names},
        F.col("y"),
    )
    actual = LinearModel.fit_centred(
        feature_names, training_pdf.cov(ddof=0).to_numpy(), 3
    )
    assert actual.weights == pytest.approx(expected.weights, rel=1e-8)
