"""Churn and customer value predictions for the twelve months after a cutoff.

Both models are trained on the year before the cutoff. Where the data already covers the following year, the
results include the actual outcomes, and model quality is logged against a simple baseline.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.dates import subtract_years
from patronage.functions.money import MONEY_TYPE
from patronage.models.evaluation import area_under_roc, rank_correlation
from patronage.models.history import CustomerHistory
from patronage.models.linear import LinearModel, SpendModel
from patronage.paths import SharedPath
from patronage.plans.accounts import ACCOUNT_KEYS
from patronage.reporting import log
from patronage.workspace import materialize


def predict_churn(
    history: CustomerHistory, cutoff: date, model_path: SharedPath
) -> DataFrame:
    """Predict the probability that a customer with a transaction in the year up to the cutoff has none in the next."""
    days_in_last_year = F.datediff("day", F.add_months("day", -12))
    train_df, scoring_df = (
        buyers.filter(F.col("days_since_trade") <= days_in_last_year).withColumn(
            "churned", ~F.col("traded_later")
        )
        for buyers in _build_train_and_scoring_sets(history, cutoff)
    )
    features = history.features()
    model = LinearModel.fit("binomial", train_df, features, F.col("churned")).save(
        model_path
    )
    scored = scoring_df.withColumn("churn_probability", model.predict(features))
    log.info(
        "churn model: area under the ROC curve %.3f, against %.3f for days since the last transaction",
        *(
            area_under_roc(scored, score, "churned")
            for score in ("churn_probability", "days_since_trade")
        ),
    )
    return scored.select(*ACCOUNT_KEYS, "churned", "churn_probability")


def predict_value(
    history: CustomerHistory, cutoff: date, model_folder: SharedPath
) -> DataFrame:
    """Predict the following year's net sales for every customer with a transaction on or before the cutoff."""
    train_df, scoring_df = _build_train_and_scoring_sets(history, cutoff)
    features = history.features()
    model = SpendModel.fit(train_df, features, F.col("later_net")).save(model_folder)
    scored = scoring_df.select(
        *ACCOUNT_KEYS,
        "past_net",
        F.col("later_net").alias("actual_net"),
        model.predict(features).alias("predicted_net"),
    )
    log.info(
        "value model: rank correlation %.3f, against %.3f for past net sales",
        *(
            rank_correlation(scored, score, "actual_net")
            for score in ("predicted_net", "past_net")
        ),
    )
    return scored


def _build_train_and_scoring_sets(
    history: CustomerHistory, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Return buyer snapshots a year before the cutoff and at the cutoff, each labelled from the following year."""
    train_day, scoring_day, end_day = (
        subtract_years(cutoff, years) + timedelta(days=1) for years in (1, 0, -1)
    )
    account_window = Window.partitionBy(*ACCOUNT_KEYS).orderBy("day")
    snapshots = history.describe(
        history.everyone_on(train_day, scoring_day, end_day)
    ).withColumns(
        {
            "traded_later": F.lead("past_trades").over(account_window)
            > F.col("past_trades"),
            "later_net": (
                F.lead("past_net").over(account_window) - F.col("past_net")
            ).cast(MONEY_TYPE),
        }
    )
    buyers = materialize(
        snapshots.filter((F.col("day") < end_day) & (F.col("past_trades") > 0))
    )
    return buyers.filter(F.col("day") == train_day), buyers.filter(
        F.col("day") == scoring_day
    )
