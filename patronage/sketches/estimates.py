"""Estimate distinct buyers, audience overlap, heavy hitters and quantiles with Spark's built-in sketches.

Theta sketches count distinct accounts. Unlike HyperLogLog, they support intersection, and their estimates
are unaffected by row order or duplicates. Sketches are merged with a two-stage salted aggregation so that
no single task has to merge a sketch from every task of a very large scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import half_year_start
from patronage.plans.accounts import filter_identified

# 2**14 entries: exact up to 16,384 accounts, 0.8% standard error above that, at most 128 KiB per sketch.
THETA_LOG_ENTRIES = 14
# A frequent-items sketch overestimates a count by at most 3.5 * row count / sketch size.
FREQUENT_ITEMS_ERROR = 3.5
# Limits the relative rank error of quantiles to 1/10,000.
QUANTILE_ACCURACY = 10_000
MERGE_SALT_BUCKETS = 64


def _merge_salt() -> Column:
    return F.spark_partition_id() % MERGE_SALT_BUCKETS


def build_account_sketches(df: DataFrame, group_col: str) -> DataFrame:
    """Return the exact ``row_count`` and a sketch of distinct ``accounts`` per country and ``group_col``."""
    partial_sketches = (
        df.withColumn("lane", _merge_salt())
        .groupBy("country_code", group_col, "lane")
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg(F.xxhash64("customer_id"), THETA_LOG_ENTRIES).alias(
                "accounts"
            ),
        )
    )
    return _merge_sketches(partial_sketches, ["country_code", group_col])


def _merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sketches.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        F.theta_union_agg("accounts", THETA_LOG_ENTRIES).alias("accounts"),
    )


def build_monthly_buyer_sketches(transactions: DataFrame) -> DataFrame:
    """Build one buyer sketch per country and ``month``, which can be rolled up to any longer period."""
    monthly = transactions.select(
        "country_code",
        "customer_id",
        F.trunc("transaction_date", "month").alias("month"),
    )
    return build_account_sketches(monthly.dropna(), "month")


def estimate_buyers_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into transaction counts and estimated buyers per month, half-year and all time."""
    month = F.col("month")
    starts = {
        "month": month,
        "half_year": half_year_start(month),
        "all": F.lit(None).cast("date"),
    }
    periods = F.array(
        *(
            F.struct(F.lit(k).alias("period_kind"), v.alias("period_start"))
            for k, v in starts.items()
        )
    )
    merged = _merge_sketches(
        monthly_sketches.select("*", F.inline(periods)),
        ["country_code", "period_kind", "period_start"],
    )
    return merged.withColumn(
        "buyers_estimate", F.theta_sketch_estimate("accounts")
    ).drop("accounts")


def estimate_media_overlap(advertising: DataFrame) -> DataFrame:
    """Estimate reach and audience overlap for each pair of media in a country. Only the sketches are self-joined."""
    valid_contacts = advertising.dropna(
        subset=["customer_id", "advertising_date", "media_code"]
    )
    audiences = build_account_sketches(valid_contacts, "media_code")
    left, right = (
        audiences.select(
            "country_code",
            F.col("media_code").alias(f"media_{side}"),
            F.col("accounts").alias(side),
        )
        for side in "ab"
    )
    return (
        left.join(right, "country_code")
        .filter(F.col("media_a") < F.col("media_b"))
        .select(
            "country_code",
            "media_a",
            "media_b",
            F.theta_sketch_estimate("a").alias("reach_a"),
            F.theta_sketch_estimate("b").alias("reach_b"),
            F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("reach_both"),
        )
    )


def find_heavy_hitters(transactions: DataFrame, one_in: int) -> DataFrame:
    """Return all accounts with at least ``1 / one_in`` of their country's rows, and none below half that share."""
    sketch_size = int(2 * FREQUENT_ITEMS_ERROR * one_in)
    partial_sketches = (
        filter_identified(transactions)
        .withColumn("lane", _merge_salt())
        .groupBy("country_code", "lane")
        .agg(
            F.count("*").alias("country_rows"),
            F.expr(f"approx_top_k_accumulate(customer_id, {sketch_size})").alias(
                "sketch"
            ),
        )
    )
    merged = partial_sketches.groupBy("country_code").agg(
        F.sum("country_rows").alias("country_rows"),
        F.expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
    )
    candidates = merged.select(
        "country_code",
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * one_in})")).alias(
            "customer_id", "rows_estimate"
        ),
        "country_rows",
    )
    return candidates.filter(F.col("rows_estimate") * one_in >= F.col("country_rows"))


def estimate_cut_points(
    scored_customers: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Compute approximate quantiles of the three RFM metrics among each country's buyers."""
    metrics = ["recency_days", "freq_5_years", "monetary_5_years"]
    fractions = [percent / 100 for percent in percents]
    quantiles = (
        scored_customers.filter(F.col("recency").isNotNull())
        .groupBy("country_code")
        .agg(
            F.count("*").alias("buyers"),
            *(
                F.percentile_approx(name, fractions, QUANTILE_ACCURACY).alias(name)
                for name in metrics
            ),
        )
    )
    per_metric = quantiles.unpivot(
        ["country_code", "buyers"], metrics, "metric", "values"
    )
    by_percent = F.map_from_arrays(
        F.lit(list(percents)), F.col("values").cast("array<double>")
    )
    exploded = F.explode(by_percent).alias("quantile_pct", "cut_point")
    return per_metric.select("*", exploded).select(
        "country_code", "metric", "quantile_pct", "buyers", "cut_point"
    )
