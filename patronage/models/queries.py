"""Named queries that train a model, save it under ``models`` in the output root, and apply it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.advertising.contacts import RESPONSE_WINDOW_DAYS
from patronage.functions.dates import subtract_years
from patronage.models import forecast, next_year, uplift
from patronage.models.clusters import FEATURE_TO_METRIC, ClusterModel
from patronage.models.history import CustomerHistory
from patronage.models.response import ResponseModel, contact_outcomes
from patronage.paths import SharedPath
from patronage.plans import rfm
from patronage.plans.accounts import ACCOUNT_KEYS
from patronage.plans.snapshots import add_prior_segment_map
from patronage.reporting import report
from patronage.settings import QUARTER_CLOSE, Settings
from patronage.sources import Sources, open_sources
from patronage.sources.schemas import ADVERTISING
from patronage.sources.tables import replace_table
from patronage.workspace import materialize, resolve_output_folder


def churn_prediction(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
) -> DataFrame:
    """Return each active customer's one-year churn probability, predicted as of a year ago, and the actual outcome."""
    history = _build_customer_history(
        open_sources(spark, input_root, settings), settings
    )
    return next_year.predict_churn(
        history,
        subtract_years(settings.as_of, 1),
        _get_models_folder(spark, output_root) / "churn.json",
    )


def customer_value_prediction(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
) -> DataFrame:
    """Return each buyer's twelve-month net sales, predicted as of a year ago, and the actual amount."""
    history = _build_customer_history(
        open_sources(spark, input_root, settings), settings
    )
    return next_year.predict_value(
        history,
        subtract_years(settings.as_of, 1),
        _get_models_folder(spark, output_root) / "value",
    )


def contact_response_prediction(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
    half_life_days: float = 730,
) -> DataFrame:
    """Predict the order probability for each of this year's contacts, using a model trained as of last year's end."""
    sources = open_sources(spark, input_root, settings)
    history = _build_customer_history(sources, settings)
    year_end = date(settings.as_of.year - 1, 12, 31)
    contacts = _get_matured_contacts(sources, history)
    train_df = contacts.filter(
        F.col("day") <= year_end - timedelta(days=RESPONSE_WINDOW_DAYS)
    )
    model = ResponseModel.train(
        history,
        train_df,
        year_end,
        half_life_days,
        _get_models_folder(spark, output_root) / "response",
    )
    return model.test(contacts.filter(F.col("day") > year_end))


def next_best_medium(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
    media: Sequence[str] | None = None,
    half_life_days: float = 730,
) -> DataFrame:
    """Return each consenting customer's best and second-best medium for a contact on the day after the as-of date.

    Media are ranked by response probability only; use ``media`` to limit the candidates to those within budget.
    """
    sources = open_sources(spark, input_root, settings)
    history = _build_customer_history(sources, settings)
    folder = _get_models_folder(spark, output_root) / "next_medium"
    model = ResponseModel.train(
        history,
        _get_matured_contacts(sources, history),
        settings.as_of,
        half_life_days,
        folder,
    )
    return model.best_media(
        settings.as_of + timedelta(days=1), sources.advertising, media
    )


def advertising_uplift(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
    period_days: int = 30,
) -> DataFrame:
    """Estimate the incremental net sales from all past advertising, by customers' segment before the contact."""
    sources = open_sources(spark, input_root, settings)
    history = _build_customer_history(sources, settings)
    contact_counts = uplift.count_contacts_by_period(
        history, settings.as_of - timedelta(days=RESPONSE_WINDOW_DAYS), period_days
    )
    period_starts = [
        day for (day,) in contact_counts.select("day").distinct().collect()
    ]
    panel = uplift.build_panel(history, contact_counts, period_days)
    segmented_panel = add_prior_segment_map(
        panel, period_starts, sources.addresses, sources.transactions, settings
    )
    return uplift.estimate_uplift(
        history,
        segmented_panel,
        "customer_segment",
        _get_models_folder(spark, output_root) / "uplift",
    )


def rfm_clusters(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
    clusters: int = 6,
) -> DataFrame:
    """Cluster buyers by recency, frequency and monetary value, and log each cluster's size and centre."""
    sources = open_sources(spark, input_root, settings)
    scored = rfm.score_customers(sources.addresses, sources.transactions, settings)
    buyers = materialize(
        scored.filter(F.col("recency").isNotNull()).select(
            *ACCOUNT_KEYS, *FEATURE_TO_METRIC.values()
        )
    )
    model = ClusterModel.fit(buyers, clusters).save(
        _get_models_folder(spark, output_root) / "clusters.json"
    )
    clustered = model.assign(buyers).select(
        *ACCOUNT_KEYS, *FEATURE_TO_METRIC, "cluster_no"
    )
    feature_means = [F.avg(feature).alias(feature) for feature in FEATURE_TO_METRIC]
    report(
        "cluster",
        clustered.groupBy("cluster_no").agg(
            F.count("*").alias("buyers"), *feature_means
        ),
    )
    return clustered


def daily_order_forecast(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
    half_life_days: float = 365,
) -> DataFrame:
    """Return each country's daily orders over the last year, forecast as of a year ago, alongside the actuals."""
    cutoff = subtract_years(settings.as_of, 1)
    daily_counts = materialize(
        forecast.daily_orders(open_sources(spark, input_root, settings).transactions)
    )
    models = replace_table(
        forecast.fit(daily_counts, cutoff, half_life_days),
        _get_models_folder(spark, output_root) / "daily_orders",
    )
    predictions = forecast.predict(
        models, daily_counts, cutoff + timedelta(days=1), settings.as_of
    )
    report(
        "order forecast",
        forecast.compute_forecast_errors(predictions, daily_counts, cutoff),
    )
    return predictions


def _build_customer_history(sources: Sources, settings: Settings) -> CustomerHistory:
    return CustomerHistory(
        sources.addresses, sources.transactions, sources.advertising, settings
    )


def _get_matured_contacts(sources: Sources, history: CustomerHistory) -> DataFrame:
    """Return all contacts whose response window has closed."""
    advertising = sources.dated(
        ADVERTISING,
        last_day=history.settings.as_of - timedelta(days=RESPONSE_WINDOW_DAYS),
    )
    return materialize(
        history.describe(contact_outcomes(sources.transactions, advertising))
    )


def _get_models_folder(spark: SparkSession, output_root: str | None) -> SharedPath:
    return resolve_output_folder(spark, output_root) / "models"
