"""Segment value and threshold sensitivity reports, computed from scored customers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions import scoring
from patronage.functions.labels import case_when
from patronage.functions.money import MONEY_TYPE, from_cents, sum_money, share, to_cents
from patronage.operators.ordering import (
    RunningAggregate,
    top_n_per_group,
    compute_value_ranks,
    add_running_aggregates,
)
from patronage.plans import rfm
from patronage.plans.accounts import ACCOUNT_KEYS
from patronage.settings import Settings
from patronage.workspace import materialize

SEGMENT_KEYS = ["country_code", "customer_segment"]

# Proposed thresholds, expressed as settings overrides.
SCENARIOS = {
    "monetary": {"monetary_bins": {"edges": (150, 300, 750, 1500)}},
    "frequency": {"frequency_bins": {"edges": (1, 2, 4, 10)}},
    "recency": {"recency_bins": {"edges": (60, 180, 365, 730)}},
}

# Class A covers the first 80% of a country's cumulative sales, and class B covers 80% to 95%.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def profile_segment_value(scored: DataFrame) -> DataFrame:
    """Compute customers, orders, net sales, shares, exact median value and mean recency per segment."""
    customers = materialize(
        scored.select(*SEGMENT_KEYS, *rfm.LIFETIME_COLUMNS, "recency_days")
    )
    totals = customers.groupBy(*SEGMENT_KEYS).agg(
        F.count("*").alias("customers"),
        F.sum("frequency").alias("order_count"),
        sum_money("monetary").alias("net_sales"),
        F.avg(F.when(F.col("recency").isNotNull(), F.col("recency_days"))).alias(
            "mean_recency_days"
        ),
    )
    segment_size = F.col("group_rows")
    middle_values = compute_value_ranks(customers, SEGMENT_KEYS, "monetary").filter(
        (F.col("first_rank") * 2 <= segment_size + 2)
        & (F.col("last_rank") * 2 >= segment_size)
    )
    medians = middle_values.groupBy(*SEGMENT_KEYS).agg(
        F.avg("monetary").cast("double").alias("median_monetary")
    )
    country_window = Window.partitionBy("country_code")
    return totals.join(medians, SEGMENT_KEYS).select(
        *SEGMENT_KEYS,
        "customers",
        share("customers", F.sum("customers").over(country_window)).alias(
            "customer_share"
        ),
        "order_count",
        "net_sales",
        share("net_sales", F.sum("net_sales").over(country_window)).alias(
            "sales_share"
        ),
        "median_monetary",
        "mean_recency_days",
    )


def compare_threshold_scenarios(
    scored: DataFrame, scenarios: Mapping[str, Settings]
) -> DataFrame:
    """Aggregate customers and net sales by current segment and new segment under each scenario's bins."""

    def assign_segment(settings: Settings) -> Column:
        scores = rfm.bin_scores(settings)
        mf_score = scoring.combined_score(scores["m_score"], scores["f_score"])
        return scoring.customer_segment(mf_score, scores["r_score"], F.col("monetary"))

    scenario_segments = [
        F.struct(
            F.lit(name).alias("scenario"), assign_segment(settings).alias("new_segment")
        )
        for name, settings in scenarios.items()
    ]
    transitions = scored.select(
        "country_code",
        F.col("customer_segment").alias("current_segment"),
        "monetary",
        F.inline(F.array(*scenario_segments)),
    )
    return transitions.groupBy(
        "scenario", "country_code", "current_segment", "new_segment"
    ).agg(F.count("*").alias("customers"), sum_money("monetary").alias("monetary"))


def compute_quintile_scores(metrics: DataFrame) -> DataFrame:
    """Score each buyer by RFM quintile within their country. Ties get the same score.

    The four exact cut points per country and measure are computed first, which avoids sorting the buyers.
    """
    measures = {
        "r_quintile": F.unix_date("recency"),
        "f_quintile": F.col("frequency"),
        "m_quintile": F.col("monetary"),
    }
    buyers = materialize(
        metrics.filter(F.col("recency").isNotNull()).select(
            *ACCOUNT_KEYS, *(v.alias(k) for k, v in measures.items())
        )
    )
    unpivoted = buyers.unpivot("country_code", list(measures), "measure", "value")

    def compute_cut_point(measure: str, quintile: int) -> Column:
        reaches_boundary = (F.col("measure") == measure) & (
            F.col("last_rank") * 5 >= F.col("group_rows") * quintile
        )
        return F.min(F.when(reaches_boundary, F.col("value")))

    cut_points = (
        compute_value_ranks(unpivoted, ["country_code", "measure"], "value")
        .groupBy("country_code")
        .agg(
            *(
                compute_cut_point(measure, quintile).alias(f"{measure}_{quintile}")
                for measure in measures
                for quintile in range(1, 5)
            )
        )
    )
    scores = {
        measure: 1
        + sum(
            (F.col(measure) > F.col(f"{measure}_{quintile}")).cast("int")
            for quintile in range(1, 5)
        )
        for measure in measures
    }
    with_cut_points = buyers.join(
        F.broadcast(cut_points), "country_code"
    )  # Safe to broadcast: one row per country
    return with_cut_points.withColumns(scores).select(*ACCOUNT_KEYS, *measures)


def get_top_customers(scored: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` customers by lifetime net sales per country and segment, with ``value_rank``."""
    return top_n_per_group(
        scored, SEGMENT_KEYS, [F.desc("monetary"), "customer_id"], limit, "value_rank"
    )


def assign_abc_classes(metrics: DataFrame) -> DataFrame:
    """Rank each country's paying customers by net sales and assign ABC classes.

    A customer's class depends on the cumulative sales share of higher-ranked customers, excluding their own sales.
    """
    paying_customers = materialize(
        metrics.filter(F.col("monetary") > 0).select(*ACCOUNT_KEYS, "monetary")
    )
    totals = paying_customers.groupBy("country_code").agg(
        sum_money("monetary").alias("country_net")
    )
    ranked = add_running_aggregates(
        paying_customers,
        ["country_code"],
        [F.desc("monetary"), "customer_id"],
        customers_before=RunningAggregate.sum(F.lit(1)),
        cents_before=RunningAggregate.sum(to_cents("monetary")),
    )
    preceding_net = from_cents(F.col("cents_before"))
    country_net = F.col("country_net")
    running_net = (preceding_net + F.col("monetary")).cast(MONEY_TYPE)
    abc_class = case_when(
        (
            (preceding_net * 100 < country_net * percent, name)
            for name, percent in ABC_THRESHOLDS.items()
        ),
        "C",
    )
    with_totals = ranked.join(
        F.broadcast(totals), "country_code"
    )  # Safe to broadcast: one row per country
    return with_totals.select(
        *ACCOUNT_KEYS,
        "monetary",
        (F.col("customers_before") + 1).alias("value_rank"),
        running_net.alias("running_net"),
        share(running_net, country_net).alias("running_share"),
        abc_class.alias("abc_class"),
    )
