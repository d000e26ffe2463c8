"""Test the results and physical plans of the customer analysis and RFM computations."""

import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from patronage.advertising.queries import last_touch_attribution
from patronage.catalog import discover_queries
from patronage.jobs import RFM_JOB
from patronage.plans import customers, rfm
from patronage.plans.queries import customer_detail, rfm_scores
from patronage.settings import QUARTER_CLOSE, Bins, Settings
from patronage.sources import open_sources
from patronage.sources.schemas import (
    ADDRESSES,
    ADVERTISING,
    EMAILS,
    GROUPS,
    PREFERENCES,
    TRANSACTIONS,
)
from tests.shop import (
    padded,
    make_customer_row,
    collect_sorted_rows,
    make_transaction_row,
    make_typed_df,
    write_parquet_tables,
)


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    ("legacy", "net", "medium", "without_order"),
    [(False, 100, "a", "a"), (True, 400, "b", None)],
)
def test_duplicate_addresses_and_emails_fan_out_sales_only_in_legacy_mode(
    spark, legacy, net, medium, without_order
):
    contacts = [("2025-03-01", "a"), ("2025-01-01", "b"), ("2025-04-01", None)]
    result = customers.analysis(
        make_typed_df(
            spark,
            ADDRESSES,
            [
                make_customer_row(1),
                make_customer_row("1.0", city="Köln"),
                make_customer_row(2),
            ],
        ),
        make_typed_df(
            spark,
            TRANSACTIONS,
            [
                make_transaction_row(1, "2025-01-05", 119, "A", tax1="19"),
                make_transaction_row(1, None, 0),
                make_transaction_row(3, None, 9),
            ],
        ),
        make_typed_df(
            spark,
            ADVERTISING,
            [
                make_customer_row(1, advertising_date=day, media_code=code)
                for day, code in contacts
            ],
        ),
        replace(QUARTER_CLOSE, legacy=legacy),
        make_typed_df(spark, EMAILS, [make_customer_row(1), make_customer_row(1)]),
    )
    assert collect_sorted_rows(
        result,
        "customer_id",
        "order_id",
        "city",
        "total_net_sales",
        "last_advertising_media",
    ) == [
        (padded(1), None, "Köln", 0, without_order),
        (padded(1), "A", "Köln", net, medium),
        (padded(2), None, None, 0, None),
    ]


def test_order_spanning_period_boundaries(spark):
    gross_by_date = {
        "2020-06-30": 1,
        "2020-07-01": 10,
        "2023-07-01": 100,
        "2025-09-30": 1000,
        "2025-10-01": 10_000,
        None: 100_000,
    }
    transactions_df = make_typed_df(
        spark,
        TRANSACTIONS,
        [
            make_transaction_row(1, day, gross, "A")
            for day, gross in gross_by_date.items()
        ],
    )
    scores_df = rfm.score_customers(
        make_typed_df(spark, ADDRESSES, [make_customer_row(1)]),
        transactions_df,
        QUARTER_CLOSE,
    )
    assert collect_sorted_rows(
        scores_df, *rfm.LIFETIME_COLUMNS, *rfm.PERIOD_COLUMNS
    ) == [(1, 1111, date(2025, 9, 30), 1, 10, 1, 100)]


def test_customer_ids_are_scoped_by_country(spark):
    result = rfm.segments(
        make_typed_df(
            spark,
            ADDRESSES,
            [make_customer_row(1), make_customer_row(1, country_code="F02")],
        ),
        make_typed_df(
            spark,
            TRANSACTIONS,
            [
                make_transaction_row(1, "2025-09-01", 50, "A"),
                make_transaction_row(1, "2025-09-02", -50, "A", country_code="F02"),
            ],
        ),
        make_typed_df(
            spark,
            PREFERENCES,
            [make_customer_row(1), make_customer_row(1, email_type="service")],
        ),
        make_typed_df(
            spark,
            GROUPS,
            [make_customer_row(1), make_customer_row(1, customer_group="Champions")],
        ),
        QUARTER_CLOSE,
    )
    assert collect_sorted_rows(
        result, "country_code", "monetary", "email_type", "customer_group"
    ) == [
        ("F01", 50, "service", None),
        ("F02", -50, None, None),
    ]


def test_as_of_date_and_bins_are_configurable(spark):
    settings = Settings(as_of=date(2021, 2, 1), monetary_bins=Bins((10,), (1, 5)))
    transactions_df = make_typed_df(
        spark,
        TRANSACTIONS,
        [
            make_transaction_row(1, "2021-01-02", 11, "A"),
            make_transaction_row(1, "2021-02-02", 500, "B"),
        ],
    )
    scores_df = rfm.score_customers(
        make_typed_df(spark, ADDRESSES, [make_customer_row(1)]),
        transactions_df,
        settings,
    )
    assert collect_sorted_rows(
        scores_df, "monetary", "recency_days", "m_score", "customer_segment"
    ) == [(11, 30, 5, "04-Potenziell loyale Kunden")]


def test_rfm_scores_use_one_pruned_scan_per_table_and_no_python_udfs(
    spark, small, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(rfm_scores(spark, small))
    read_schemas = re.findall(r"ReadSchema: (\S+)", plan)
    assert len(read_schemas) == 2
    assert not re.search("invoice_number|row_seq|last_name", " ".join(read_schemas))
    assert not re.search("Python|Expand|SinglePartition|Window", plan)


def test_analysis_scans_transactions_once(spark, small):
    sources = open_sources(spark, small)
    plan = get_executed_plan(
        customers.analysis(
            sources.addresses, sources.transactions, sources.advertising, QUARTER_CLOSE
        )
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*customer_reference", plan)) == 1


@pytest.mark.parametrize(
    "name",
    [
        "transactions_until_cutoff",
        "transactions_by_period",
        "rolling_active_customers",
        "campaign_response",
        "legacy",
    ],
)
def test_date_filter_is_pushed_down_unless_custom_date_formats_are_set(
    spark, small, configure, name
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def has_date_pushdown(settings):
        if name != "legacy":
            df = discover_queries()[name](spark, small, settings)
        else:
            df = RFM_JOB.read(
                open_sources(spark, small, replace(settings, legacy=True))
            )[TRANSACTIONS]
        plan = df._jdf.queryExecution().sparkPlan().toString()
        return bool(
            re.search(
                r"PushedFilters: \[[^]]*LessThanOrEqual\(transaction_date,20", plan
            )
        )

    assert has_date_pushdown(QUARTER_CLOSE) and not has_date_pushdown(
        replace(QUARTER_CLOSE, date_layouts=["dd.MM.yyyy"])
    )


@pytest.mark.parametrize("query", ["analysis", "detail", "last touch"])
def test_aqe_splits_join_on_skewed_account(
    spark, tmp_path, like_a_cluster, configure, query
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.files.maxPartitionBytes": "32k",
        }
    )
    root = write_parquet_tables(
        tmp_path,
        {
            ADDRESSES: [make_customer_row(customer_id) for customer_id in range(500)],
            ADVERTISING: [
                make_customer_row(
                    customer_id, advertising_date="2025-01-01", media_code="sms"
                )
                for customer_id in range(500)
            ],
            TRANSACTIONS: [
                make_transaction_row(7 if i % 2 else i % 499, "2025-01-05", i, f"O{i}")
                for i in range(40_000)
            ],
        },
    )
    sources = open_sources(spark, root)
    query_builders = {
        "analysis": lambda: customers.analysis(
            sources.addresses, sources.transactions, sources.advertising, QUARTER_CLOSE
        ),
        "detail": lambda: customer_detail(spark, root),
        "last touch": lambda: last_touch_attribution(spark, root),
    }
    assert "skew=true" in get_executed_plan(
        query_builders[query]().select(F.max(F.hash("*")))
    )
