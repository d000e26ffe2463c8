"""Compare sketch estimates with exact counts on edge-case data and on inputs that exceed sketch capacity."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from patronage.sketches import estimates, queries
from tests.comparison import run_sql_definition
from tests.shop import sort_rows, collect_sorted_rows


def make_sequential_accounts(spark, num_rows):
    return spark.range(num_rows, numPartitions=7).withColumns(
        {"country_code": F.lit("F01"), "customer_id": F.col("id").cast("string")}
    )


def test_small_buyer_counts_are_exact(spark, awkward):
    ids_by_period = defaultdict(list)
    for row in run_sql_definition("typed_transactions", awkward):
        if (day := row["transaction_date"]) and row["customer_id"] is not None:
            period_starts = {
                "month": day.replace(day=1),
                "half_year": date(day.year, 7 if day.month > 6 else 1, 1),
                "all": None,
            }
            for period in period_starts.items():
                ids_by_period[row["country_code"], *period].append(row["customer_id"])
    assert collect_sorted_rows(
        queries.approx_distinct_buyers(spark, awkward)
    ) == sort_rows(
        (*period, len(ids), len(set(ids))) for period, ids in ids_by_period.items()
    )


def test_large_buyer_counts_are_within_tolerance_and_ignore_duplicates(spark):
    def estimate_buyers(df):
        return collect_sorted_rows(
            estimates.estimate_buyers_by_period(
                estimates.build_monthly_buyer_sketches(df)
            ),
            "period_kind",
            "buyers_estimate",
        )

    transactions_df = make_sequential_accounts(spark, 200_000).withColumn(
        "transaction_date", F.make_date(F.lit(2025), F.col("id") % 2 + 1, F.lit(1))
    )
    result = estimate_buyers(transactions_df)
    assert [estimate for _, estimate in result] == pytest.approx(
        [200_000, 200_000, 100_000, 100_000], rel=0.03
    )
    assert (
        estimate_buyers(transactions_df.union(transactions_df).repartition(3)) == result
    )


def test_small_audience_overlap_is_exact(spark, awkward):
    audiences = defaultdict(set)
    for row in run_sql_definition("typed_advertising", awkward):
        if None not in row.values():
            audiences[row["country_code"], row["media_code"]].add(row["customer_id"])
    assert collect_sorted_rows(queries.approx_media_overlap(spark, awkward)) == [
        (
            *a,
            b[1],
            len(audiences[a]),
            len(audiences[b]),
            len(audiences[a] & audiences[b]),
        )
        for a, b in combinations(sorted(audiences), 2)
        if a[0] == b[0]
    ]


def test_large_audience_overlap_is_within_tolerance(spark):
    contacts_df = make_sequential_accounts(spark, 150_000).withColumn(
        "advertising_date", F.lit(date(2025, 1, 1))
    )
    catalog_df = contacts_df.filter("id < 100000").withColumn(
        "media_code", F.lit("catalog")
    )
    sms_df = contacts_df.filter("id >= 70000").withColumn("media_code", F.lit("sms"))
    (row,) = estimates.estimate_media_overlap(catalog_df.union(sms_df)).collect()
    assert row[3:] == pytest.approx((100_000, 80_000, 30_000), abs=3000)


def test_finds_heavy_hitters_in_long_tail_distribution(spark):
    row_counts = {"collective": 100_000, "bulk": 330, "regular": 150}
    df = make_sequential_accounts(spark, 220_000)
    for customer_id, count in {**row_counts, None: 5000}.items():
        df = df.union(
            make_sequential_accounts(spark, count).withColumn(
                "customer_id", F.lit(customer_id)
            )
        )
    total = 220_000 + sum(row_counts.values())
    result = collect_sorted_rows(
        estimates.find_heavy_hitters(df.repartition(3), 1000),
        "customer_id",
        "rows_estimate",
        "country_rows",
    )
    assert result == [
        (customer_id, pytest.approx(row_counts[customer_id], abs=total / 2000), total)
        for customer_id in ("bulk", "collective")
    ]


def test_heavy_hitters_on_edge_case_data(spark, awkward):
    rows_with_id = [
        row
        for row in run_sql_definition("typed_transactions", awkward)
        if row["customer_id"] is not None
    ]
    country_counts = Counter(row["country_code"] for row in rows_with_id)
    account_counts = Counter(
        (row["country_code"], row["customer_id"]) for row in rows_with_id
    )
    assert collect_sorted_rows(
        queries.approx_heavy_accounts(spark, awkward, one_in=50)
    ) == sort_rows(
        (*account, count, country_counts[account[0]])
        for account, count in account_counts.items()
        if count * 50 >= country_counts[account[0]]
    )


def test_cut_point_rank_error_is_within_one_percent(spark, small):
    buyers = [row for row in run_sql_definition("rfm_today", small) if row["recency"]]
    result = collect_sorted_rows(queries.approx_rfm_cut_points(spark, small))
    assert len(result) == 15 * len({row["country_code"] for row in buyers})
    for country, metric, percentile, count, cut_point in result:
        values = [row[metric] for row in buyers if row["country_code"] == country]
        assert count == len(values) and cut_point in values
        assert (
            100 * sum(value < cut_point for value in values) <= (percentile + 1) * count
        )
        assert (
            100 * sum(value <= cut_point for value in values)
            >= (percentile - 1) * count
        )
