"""Report tests on a synthetic four-customer dataset, with all expected values calculated by hand."""

from datetime import date, timedelta

import pytest
from pytest import approx

from patronage.advertising import queries as advertising
from patronage.jobs import queries as jobs
from patronage.plans import queries as plans
from patronage.quality import queries as quality
from patronage.reporting import create_local_df
from patronage.reports import queries as reports
from patronage.reports import star_schema
from patronage.sources.schemas import (
    ADDRESSES,
    ADVERTISING,
    EMAILS,
    PREFERENCES,
    TRANSACTIONS,
)
from tests.shop import (
    padded,
    make_customer_row,
    collect_sorted_rows,
    make_transaction_row,
    write_parquet_tables,
)

day = date.fromisoformat
ANN, BEN, CLEO, DAN = map(padded, (1, 2, 3, 4))
CHAMPION = "01-Champions"
LOYAL = "04-Potenziell loyale Kunden"
BACK = "08-Reaktivierte Kunden"
LEAVING = "10-Abwandernde Kunden"
ASLEEP = "11-Schlafende Kunden"
PROSPECT = "13-Interessenten"


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    """Write the dataset. Net sales up to the as-of date: Ann 800 (three orders), Ben 150 (in 2023), Cleo 0, Dan 50."""
    ann = make_customer_row(
        1, source="google", registration_date="2024-01-01", marketing_consent="Y"
    )
    contacts = [(1, "01-10", "sms")] * 2 + [
        (1, "02-01", "sms"),
        (1, "02-01", "post"),
        (2, "03-01", "sms"),
    ]
    return write_parquet_tables(
        tmp_path_factory.mktemp("worked"),
        {
            ADDRESSES: [
                ann,
                ann,
                make_customer_row(2, source="AWIN_x", registration_date="2022-05-01"),
                make_customer_row(3),
                make_customer_row(4),
            ],
            TRANSACTIONS: [
                make_transaction_row(1, "2024-01-10", 119, "A", tax1="19"),
                make_transaction_row(1, "2024-02-09", 200, "B"),
                make_transaction_row(1, "2025-09-20", 500, "C"),
                make_transaction_row(4, "2025-09-20", 80, "E"),
                make_transaction_row(9, "2025-09-20", 1000, "X"),
                make_transaction_row(None, "2025-09-20", 3),
                make_transaction_row(4, "2025-09-25", -30, "E"),
                make_transaction_row(4, "2025-12-01", 9, "F"),
                make_transaction_row(2, "2023-07-01", 150, "D"),
                make_transaction_row(2, None, 7),
                make_transaction_row(None, None, "1,5", tax1="2"),
            ],
            EMAILS: [make_customer_row(1)] * 2,
            PREFERENCES: [make_customer_row(2)] * 2,
            ADVERTISING: [
                make_customer_row(
                    customer_id,
                    advertising_date=f"2024-{month_day}",
                    media_code=media_code,
                )
                for customer_id, month_day, media_code in contacts
            ],
        },
    )


def test_legacy_segments_use_only_old_sales_and_double_count_them(spark, root):
    segments_df = jobs.legacy_rfm_segments(spark, root)
    assert collect_sorted_rows(
        segments_df, "customer_id", "frequency", "monetary", "customer_segment"
    ) == [
        (ANN, 0, 0, PROSPECT),
        (BEN, 1, 300, ASLEEP),
        (CLEO, 0, 0, PROSPECT),
        (DAN, 0, 0, PROSPECT),
    ]


def test_filling_missing_gross_with_taxes_yields_negative_net(spark, root):
    invalid_gross_df = plans.fill_missing_defaults(spark, root).filter("tax1 = 2")
    assert collect_sorted_rows(invalid_gross_df)[0][2:] == (
        "",
        "",
        "",
        None,
        0,
        2,
        0,
        0,
        -2,
        6,
    )


def test_stage_row_counts(spark, root):
    assert dict(
        collect_sorted_rows(quality.stage_row_counts(spark, root), "stage", "row_count")
    ) == {
        ADDRESSES: 5,
        TRANSACTIONS: 11,
        EMAILS: 2,
        ADVERTISING: 5,
        PREFERENCES: 2,
        "customer_groups": 0,
        "transactions_until_cutoff": 8,
        "customer_detail": 12 + 2 + 1 + 3,
        "customer_analysis": 8,
        "rfm_segments": 4,
    }


def test_key_integrity(spark, root):
    metrics_by_table = {
        row[0]: row[2:]
        for row in collect_sorted_rows(quality.key_integrity_report(spark, root))
    }
    assert (metrics_by_table[TRANSACTIONS], metrics_by_table[EMAILS]) == (
        (2, 4, 3, 3, 1, 1, 1),
        (0, 1, 1, 2, 0, 0, 3),
    )


def test_sales_reconciliation(spark, root):
    assert collect_sorted_rows(quality.sales_reconciliation(spark, root)) == [
        ("F01", 2019, 3, 1000, 1016, 7, 9, 1000, 3416)
    ]


def test_future_dated_row_does_not_mark_other_rows_late(spark, root):
    assert collect_sorted_rows(
        quality.late_transactions(spark, root).drop("row_seq")
    ) == [("F01", day("2023-07-01"), day("2025-09-25"), 817, True, 150)]


def test_volume_anomalies_use_five_week_median_baseline(spark, tmp_path):
    monday_counts = {
        day("2025-01-06") + timedelta(weeks=week): row_count
        for week, row_count in enumerate([4, 4, 4, 2, 1, 8, 9])
    }
    sales = [
        make_transaction_row(1, str(monday), 1)
        for monday, row_count in monday_counts.items()
        for _ in range(row_count)
    ]
    root = write_parquet_tables(tmp_path, {TRANSACTIONS: sales})
    active_days_df = quality.daily_volume_anomalies(spark, root).filter("row_count > 0")
    assert [
        row[1:]
        for row in collect_sorted_rows(
            active_days_df, "sales_date", "usual_count", "flag"
        )
    ] == [
        (0, "high"),
        (0, "high"),
        (0, "high"),
        (4, "normal"),
        (4, "low"),
        (4, "normal"),
        (4, "high"),
    ]


def test_segment_value_profile(spark, root):
    assert collect_sorted_rows(
        reports.segment_value_profile(spark, root).drop("country_code")
    ) == [
        (LOYAL, 1, 0.25, 3, 800, 0.8, 800, 10),
        (BACK, 1, 0.25, 1, 50, 0.05, 50, 5),
        (ASLEEP, 1, 0.25, 1, 150, 0.15, 150, 822),
        (PROSPECT, 1, 0.25, 0, 0, 0, 0, None),
    ]


def test_rerun_overwrites_segment_history(spark, root, folder):
    _, rerun_df = (reports.segment_history(spark, root, str(folder)) for _ in range(2))
    assert [row[2:] for row in collect_sorted_rows(rerun_df) if row[1] == BEN] == [
        (day("2020-12-31"), day("2023-12-31"), PROSPECT, 6),
        (day("2023-12-31"), day("2024-12-31"), LEAVING, 2),
        (day("2024-12-31"), None, ASLEEP, 2),
    ]


def test_segment_migration_and_projection(spark, root):
    assert collect_sorted_rows(
        reports.segment_migration(spark, root).drop("country_code")
    ) == [
        (LEAVING, LOYAL, 1, 1, 500),
        (ASLEEP, ASLEEP, 1, 1, 0),
        (PROSPECT, BACK, 1, 0.5, 50),
        (PROSPECT, PROSPECT, 1, 0.5, 0),
    ]
    projection_df = reports.segment_projection(spark, root).filter("years_ahead = 2")
    segment_sizes = dict(
        collect_sorted_rows(projection_df, "customer_segment", "expected_customers")
    )
    assert segment_sizes == {LOYAL: 1, BACK: 1.75, ASLEEP: 1, PROSPECT: 0.25}


def test_only_lower_frequency_thresholds_change_segments(spark, root):
    transitions = collect_sorted_rows(reports.rfm_threshold_what_if(spark, root))
    assert len(transitions) == 12
    assert [row for row in transitions if row[2] != row[3]] == [
        ("frequency", "F01", LOYAL, CHAMPION, 1, 800)
    ]


def test_tied_values_share_a_quintile(spark, root):
    assert collect_sorted_rows(
        reports.quantile_rfm_scores(spark, root).drop("country_code")
    ) == [(ANN, 2, 4, 4), (BEN, 1, 1, 2), (DAN, 4, 1, 1)]


def test_top_twenty_per_segment_breaks_ties_by_customer_id(spark, tmp_path):
    sales = [
        make_transaction_row(
            customer_id, "2025-09-20", 20 if customer_id == 23 else 10, "A"
        )
        for customer_id in range(25)
    ]
    root = write_parquet_tables(
        tmp_path,
        {
            ADDRESSES: [make_customer_row(customer_id) for customer_id in range(25)],
            TRANSACTIONS: sales,
        },
    )
    ranked = collect_sorted_rows(
        reports.top_customers(spark, root), "value_rank", "customer_id"
    )
    assert ranked == list(enumerate(map(padded, [23, *range(19)]), 1))


def test_abc_class_boundaries_at_80_and_95_percent(spark, root):
    assert collect_sorted_rows(
        reports.revenue_concentration(spark, root).drop("country_code")
    ) == [
        (ANN, 800, 1, 800, 0.8, "A"),
        (BEN, 150, 2, 950, 0.95, "B"),
        (DAN, 50, 3, 1000, 1, "C"),
    ]


def test_sales_cube_is_idempotent(spark, root, folder):
    _, rerun_df = (reports.sales_cube(spark, root, str(folder)) for _ in range(2))
    assert [
        (row[1], *row[4:])
        for row in collect_sorted_rows(rerun_df)
        if row[0] == row[2] == row[3] == "(all)"
    ] == [
        ("(all)", 4, 6, 1016),
        ("2023", 1, 1, 150),
        ("2024", 1, 2, 300),
        ("2025", 2, 3, 559),
        ("unknown", 2, 0, 7),
    ]


def test_half_year_sales_are_compared_year_over_year(spark, tmp_path):
    sales = [
        make_transaction_row(1, "2024-06-30", 119, tax1="19"),
        make_transaction_row(1, "2024-07-01", None),
        make_transaction_row(1, "2025-07-01", 5),
    ]
    sales += [
        make_transaction_row(1, "2025-01-01", 50),
        make_transaction_row(2, "2025-01-02", -12, tax2="-2"),
        make_transaction_row(None, "2025-06-30", 1),
    ]
    root = write_parquet_tables(tmp_path, {TRANSACTIONS: sales})
    assert collect_sorted_rows(
        reports.half_year_sales(spark, root).drop("country_code")
    ) == [
        (day("2024-01-01"), 119, 19, 100, 0, 1, None),
        (day("2025-01-01"), 39, -2, 41, -10, 2, 100),
        (day("2025-07-01"), 5, 0, 5, 0, 1, None),
    ]


def test_acquisition_source_value(spark, root):
    assert collect_sorted_rows(
        reports.acquisition_source_value(spark, root).drop("country_code")
    ) == [
        ("", None, 2, 1, 0, 50, 0),
        ("AWIN", 2022, 1, 1, 0, 150, 0),
        ("Google", 2024, 1, 1, 1, 800, 300),
    ]


def test_cohort_retention(spark, root):
    assert collect_sorted_rows(
        reports.cohort_retention(spark, root),
        "cohort_month",
        "months_since",
        "retention",
        "net_sales",
    ) == [
        (day("2023-07-01"), 0, 1, 150),
        (day("2024-01-01"), 0, 1, 100),
        (day("2024-01-01"), 1, 1, 200),
        (day("2024-01-01"), 20, 1, 500),
        (day("2025-09-01"), 0, 1, 50),
    ]


def test_rolling_active_customers_at_window_boundaries(spark, root):
    active_by_date = {
        str(row[1]): row[2:]
        for row in collect_sorted_rows(reports.rolling_active_customers(spark, root))
    }
    expected = {
        "2023-07-31": (1, 1, 1, 1),
        "2023-08-01": (0, 1, 1, 1),
        "2024-06-30": (0, 0, 1, 2),
    }
    assert (
        len(active_by_date) == 823
        and active_by_date.items() >= (expected | {"2024-07-01": (0, 0, 1, 1)}).items()
    )


def test_censored_buyer_is_at_risk_only_while_observed(spark, tmp_path):
    orders = [
        (1, "01-01"),
        (1, "01-31"),
        (2, "01-01"),
        (2, "03-01"),
        (3, "01-01"),
        (4, "08-21"),
    ]
    sales = [
        make_transaction_row(customer_id, f"2025-{month_day}", 5, month_day)
        for customer_id, month_day in orders
    ]
    root = write_parquet_tables(
        tmp_path,
        {
            ADDRESSES: [make_customer_row(customer_id) for customer_id in range(5)],
            TRANSACTIONS: sales,
        },
    )
    assert [
        row[2:] for row in collect_sorted_rows(reports.repurchase_survival(spark, root))
    ][:2] == [(30, 4, 1, 1 - 3 / 4), (90, 4, 2, 1 - 3 / 4 * 1 / 2)]


def test_attribution_window_is_one_to_thirty_days_before_order(spark, root):
    last_touches = collect_sorted_rows(
        advertising.last_touch_attribution(spark, root),
        "order_id",
        "media_code",
        "days_before",
    )
    assert last_touches == [
        (order_id, *(("post", 8) if order_id == "B" else (None, None)))
        for order_id in "ABCDEF"
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(advertising.multi_touch_attribution(spark, root))
        if row[1] == 2024
    ] == [
        (None, 1, 1, 100),
        ("post", 1, approx(1 / 3), approx(200 / 3)),
        ("sms", 1, approx(2 / 3), approx(400 / 3)),
    ]


def test_campaign_response_groups_by_pre_contact_segment(spark, root):
    assert collect_sorted_rows(
        advertising.campaign_response(spark, root).drop("country_code")
    ) == [
        (day("2024-01-01"), "sms", PROSPECT, 1, 1, 1, 1),
        (day("2024-02-01"), "post", PROSPECT, 1, 1, 1, 1),
        (day("2024-02-01"), "sms", PROSPECT, 1, 1, 1, 1),
        (day("2024-03-01"), "sms", LEAVING, 1, 1, 0, 0),
    ]


def test_contact_pressure(spark, root):
    assert collect_sorted_rows(
        advertising.contact_pressure(spark, root).drop("country_code")
    ) == [
        (ANN, 3, 2, 3, day("2024-02-01"), True),
        (BEN, 1, 1, 1, day("2024-03-01"), False),
    ]


def test_facts_use_point_in_time_segment_and_stable_keys(
    spark, root, folder, like_a_cluster
):
    facts_df = reports.dashboard_star_schema(spark, root, str(folder))
    assert collect_sorted_rows(
        facts_df,
        "customer_id",
        "order_id",
        "total_net_sales",
        "customer_segment",
        "weekday",
    ) == [
        (ANN, "A", 100, PROSPECT, 3),
        (ANN, "B", 200, PROSPECT, 5),
        (ANN, "C", 500, ASLEEP, 6),
        (BEN, None, 7, "Unknown", None),
        (BEN, "D", 150, PROSPECT, 6),
        (CLEO, None, 0, "Unknown", None),
        (DAN, "E", 50, PROSPECT, 6),
        (DAN, "F", 9, PROSPECT, 1),
    ]
    assert collect_sorted_rows(facts_df) == collect_sorted_rows(
        reports.dashboard_star_schema(spark, root, str(folder))
    )


def test_star_schema_with_foreign_key_violation_is_not_published(
    spark, tmp_path, folder, monkeypatch
):
    sales = [
        make_transaction_row(1, "2020-12-31", 5, "on the day"),
        make_transaction_row(1, "2021-01-01", 5, "the day after"),
    ]
    root = write_parquet_tables(
        tmp_path / "in", {ADDRESSES: [make_customer_row(1)], TRANSACTIONS: sales}
    )
    reports.dashboard_star_schema(spark, root, str(folder))
    monkeypatch.setattr(
        star_schema,
        "calendar",
        lambda facts_df: create_local_df(spark, [], "date_key int"),
    )
    with pytest.raises(ValueError, match="date_key"):
        reports.dashboard_star_schema(spark, root, str(folder))
    assert collect_sorted_rows(
        star_schema.read_star_schema(folder / "sales_star"),
        "order_id",
        "valid_from",
        "half_year_start",
    ) == [
        ("on the day", None, day("2020-07-01")),
        ("the day after", day("2020-12-31"), day("2021-01-01")),
    ]
