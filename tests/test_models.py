"""Model tests: out-of-time accuracy, labels against reference calculations, and data leakage checks."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from patronage.catalog import get_definition_sql
from patronage.models import queries, uplift
from patronage.models.clusters import FEATURE_TO_METRIC, ClusterModel
from patronage.models.evaluation import area_under_roc, rank_correlation
from patronage.models.history import CustomerHistory
from patronage.reporting import create_local_df
from patronage.settings import QUARTER_CLOSE
from patronage.sources import open_sources
from patronage.sources.schemas import ADDRESSES, ADVERTISING, TRANSACTIONS
from tests.awkward_shop import generate_edge_case_tables
from tests.comparison import run_sql_definition, run_sql
from tests.shop import (
    sort_rows,
    make_customer_row,
    collect_sorted_rows,
    make_transaction_row,
    write_parquet_tables,
)

CUTOFF = date(2024, 9, 30)
AS_OF = QUARTER_CLOSE.as_of
ACCOUNT_KEY = ["country_code", "customer_id"]


@pytest.fixture(scope="module")
def large(sample_data):
    return str(sample_data / "sf0.1")


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_exact_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_binned_metrics_match_exact_metrics(spark):
    noise = np.random.default_rng(1).normal(size=(2, 3000))
    pdf = pd.DataFrame(
        {
            "score": np.exp(noise[0]).round(1),
            "amount": np.maximum(noise.sum(axis=0), 0) * 80,
        }
    )
    df = spark.createDataFrame(pdf)
    assert area_under_roc(df, "score", F.col("amount") > 0) == pytest.approx(
        compute_exact_auc(pdf.score, pdf.amount > 0), abs=1e-3
    )
    assert rank_correlation(df, "score", "amount") == pytest.approx(
        pdf.score.rank().corr(pdf.amount.rank()), abs=1e-3
    )
    assert np.isnan(area_under_roc(df, "score", F.lit(True)))


def test_churn_model_beats_recency_baseline(spark, large):
    transactions = (
        run_sql(get_definition_sql("typed_transactions"), large)
        .to_pandas()
        .dropna(subset="transaction_date")
    )
    latest_transactions = (
        transactions[transactions.transaction_date <= CUTOFF]
        .sort_values("transaction_date")
        .drop_duplicates(ACCOUNT_KEY, keep="last")
    )
    result = to_pandas(queries.churn_prediction(spark, large)).merge(
        latest_transactions, on=ACCOUNT_KEY
    )
    baseline_auc = 1 - compute_exact_auc(result.transaction_date, result.churned)
    assert (
        compute_exact_auc(result.churn_probability, result.churned)
        >= baseline_auc + 0.04
    )
    assert result.churn_probability.mean() == pytest.approx(
        result.churned.mean(), abs=0.03
    )


def test_value_model_beats_past_value_baseline(spark, large):
    result = (
        to_pandas(queries.customer_value_prediction(spark, large))
        .drop(columns=ACCOUNT_KEY)
        .astype(float)
    )
    correlations = result.rank().corr()["actual_net"]
    assert correlations["predicted_net"] >= correlations["past_net"] + 0.2
    assert result.predicted_net.sum() == pytest.approx(result.actual_net.sum(), rel=0.1)


def test_response_model_beats_per_medium_rate_baseline(spark, large):
    result = to_pandas(queries.contact_response_prediction(spark, large))
    baseline_auc = compute_exact_auc(
        result.groupby("media_code").answered.transform("mean"), result.answered
    )
    assert (
        compute_exact_auc(result.response_probability, result.answered)
        >= baseline_auc + 0.15
    )
    assert result.response_probability.mean() == pytest.approx(
        result.answered.mean(), abs=0.03
    )


def test_forecast_beats_prior_year_mean_baseline(spark, large):
    result = to_pandas(queries.daily_order_forecast(spark, large)).query(
        "country_code == 'F01'"
    )
    order_dates = [
        row["order_date"]
        for row in run_sql_definition("customer_orders", large)
        if row["country_code"] == "F01"
    ]
    mean = sum(date(2023, 10, 1) <= day <= CUTOFF for day in order_dates) / 366
    assert (result.actual_orders - result.forecast_orders).abs().sum() <= 0.6 * (
        result.actual_orders - mean
    ).abs().sum()


def test_clusters_are_compact_and_saved_model_assigns_new_buyers(
    spark, sample_data, folder
):
    result = to_pandas(
        queries.rfm_clusters(spark, str(sample_data / "sf0.01"), str(folder))
    )
    features = result[list(FEATURE_TO_METRIC)]
    assert np.allclose(features.mean(), 0) and np.allclose(features.std(ddof=0), 1)
    assert set(result.cluster_no) == set(range(6))
    assert (
        (features - features.groupby(result.cluster_no).transform("mean")) ** 2
    ).to_numpy().mean() <= 0.27
    new_buyer_df = create_local_df(
        spark, [(1, 80, 9000)], "recency_days int, frequency int, monetary int"
    )
    assert collect_sorted_rows(
        ClusterModel.load(folder / "models" / "clusters.json").assign(new_buyer_df),
        "cluster_no",
    ) == [(0,)]


@pytest.mark.parametrize("buyers", [0, 1, 3])
def test_clustering_handles_identical_buyers(spark, tmp_path, buyers):
    transactions = [
        make_transaction_row(customer_id, "2025-01-01", -5, "A")
        for customer_id in range(buyers)
    ]
    root = write_parquet_tables(
        tmp_path,
        {
            ADDRESSES: [make_customer_row(customer_id) for customer_id in range(3)],
            TRANSACTIONS: transactions,
        },
    )
    assert (
        collect_sorted_rows(
            queries.rfm_clusters(spark, root), *FEATURE_TO_METRIC, "cluster_no"
        )
        == [(0, 0, 0, 0)] * buyers
    )


def test_churn_warns_and_predicts_50_percent_without_training_data(
    spark, tmp_path, caplog
):
    root = write_parquet_tables(
        tmp_path,
        {
            ADDRESSES: [make_customer_row(1)],
            TRANSACTIONS: [make_transaction_row(1, "2024-09-30", 5)],
        },
    )
    assert collect_sorted_rows(
        queries.churn_prediction(spark, root), "churned", "churn_probability"
    ) == [(True, 0.5)]
    assert "no training example" in caplog.text


def test_churn_and_value_labels_on_edge_case_data(spark, awkward):
    accounts = {
        tuple(row.values()) for row in run_sql_definition("customer_accounts", awkward)
    }
    transactions = defaultdict(list)
    for row in run_sql_definition("transactions_until_cutoff", awkward):
        transactions[row["country_code"], row["customer_id"]].append(
            (row["transaction_date"], row["net_amount"] or 0)
        )
    expected_values, expected_churn = [], []
    for account in accounts:
        past, future = (
            [txn for txn in transactions[account] if (txn[0] > CUTOFF) == after_cutoff]
            for after_cutoff in (False, True)
        )
        if past:
            expected_values.append(
                (*account, sum(net for _, net in past), sum(net for _, net in future))
            )
        if past and max(past)[0] >= date(2023, 10, 1):
            expected_churn.append((*account, not future))
    for query, expected in (
        (queries.customer_value_prediction, expected_values),
        (queries.churn_prediction, expected_churn),
    ):
        result = collect_sorted_rows(query(spark, awkward))
        assert [row[:-1] for row in result] == sort_rows(expected)
        assert np.isfinite([row[-1] for row in result]).all()


def test_forecast_dates_and_order_counts_on_edge_case_data(spark, awkward):
    order_counts = Counter(
        (row["country_code"], row["order_date"])
        for row in run_sql_definition("stream_order_totals", awkward)
    )
    countries = {country for country, day in order_counts if day and day <= CUTOFF}
    forecast_keys = [
        (country, CUTOFF + timedelta(days=days_ahead))
        for country in countries
        for days_ahead in range(1, 366)
    ]
    result = collect_sorted_rows(queries.daily_order_forecast(spark, awkward))
    assert [row[:-1] for row in result] == sort_rows(
        (*key, order_counts[key]) for key in forecast_keys
    )
    assert all(0 <= row[-1] < 10 for row in result)


@pytest.mark.parametrize(
    ("query", "known_until"),
    [
        (queries.customer_value_prediction, "2024-09-30"),
        (queries.contact_response_prediction, "2025-03-31"),
    ],
)
def test_future_and_undated_rows_do_not_leak_into_predictions(
    spark, awkward, tmp_path, query, known_until
):
    tables = generate_edge_case_tables()
    for table, column in (
        (TRANSACTIONS, "transaction_date"),
        (ADVERTISING, "advertising_date"),
    ):
        tables[table] = [
            row for row in tables[table] if "1" < (row.get(column) or "") <= known_until
        ]
    truncated_df, full_df = (
        query(spark, root).drop("actual_net", "answered")
        for root in (write_parquet_tables(tmp_path, tables), awkward)
    )
    predictions = {row[:-1]: row[-1] for row in collect_sorted_rows(full_df)}
    assert [row[-1] for row in collect_sorted_rows(truncated_df)] == pytest.approx(
        [predictions[row[:-1]] for row in collect_sorted_rows(truncated_df)], rel=1e-5
    )


def test_response_labels_on_sample_data(spark, small):
    contacts = [
        tuple(row.values()) for row in run_sql_definition("contact_outcomes", small)
    ]
    result = collect_sorted_rows(queries.contact_response_prediction(spark, small))
    assert [row[:-1] for row in result] == sort_rows(
        row for row in contacts if date(2025, 1, 1) <= row[2] <= date(2025, 8, 31)
    )
    assert all(0 <= row[-1] <= 1 for row in result)


def test_next_best_medium_recovers_simulated_preference(spark, tmp_path):
    rng, tables = Random(8), defaultdict(list)
    preferences = {
        customer_id: "catalog" if customer_id % 2 else "sms"
        for customer_id in range(600)
    }
    for customer_id, preferred in preferences.items():
        birth_date = "1950-01-01" if preferred == "catalog" else "2000-01-01"
        tables[ADDRESSES].append(
            make_customer_row(
                customer_id,
                birth_date=birth_date,
                marketing_consent="Y" if customer_id else "N",
            )
        )
        for day in (
            AS_OF - timedelta(days=days_ago) for days_ago in range(60, 700, 80)
        ):
            medium = rng.choice(["catalog", "sms", "SMS "])
            tables[ADVERTISING].append(
                make_customer_row(
                    customer_id, advertising_date=str(day), media_code=medium
                )
            )
            if rng.random() < (0.5 if medium.strip().lower() == preferred else 0.1):
                tables[TRANSACTIONS].append(
                    make_transaction_row(
                        customer_id, str(day + timedelta(days=3)), 40, f"O{day}"
                    )
                )
    result = collect_sorted_rows(
        queries.next_best_medium(spark, write_parquet_tables(tmp_path, tables)),
        "customer_id",
        "media_code",
    )
    spelling_counts = Counter(row["media_code"] for row in tables[ADVERTISING])
    canonical_codes = {
        "catalog": "catalog",
        "sms": max(["SMS ", "sms"], key=spelling_counts.get),
    }
    assert {int(customer): medium for customer, medium in result} == {
        n: canonical_codes[code] for n, code in preferences.items() if n
    }


def test_next_best_medium_can_select_rarest_medium_and_covers_all_consenting_customers(
    spark, tmp_path
):
    rng, tables = Random(10), defaultdict(list)
    tables[ADDRESSES] = [
        make_customer_row(customer_id, marketing_consent="Y")
        for customer_id in range(500)
    ]
    tables[ADDRESSES].append(
        make_customer_row(1, marketing_consent="Y", country_code="F09")
    )
    for contact_index in range(15_000):
        customer_id, day = contact_index % 500, date(2023, 6, 1) - timedelta(
            days=35 * (contact_index // 500)
        )
        medium = "Brief" if contact_index < 70 else f"medium {rng.randrange(12)}"
        tables[ADVERTISING].append(
            make_customer_row(customer_id, advertising_date=str(day), media_code=medium)
        )
        if rng.random() < (0.9 if medium == "Brief" else 0.1):
            tables[TRANSACTIONS].append(
                make_transaction_row(
                    customer_id, str(day + timedelta(days=3)), 40, f"O{day}"
                )
            )
    result = collect_sorted_rows(
        queries.next_best_medium(spark, write_parquet_tables(tmp_path, tables)),
        "country_code",
        "media_code",
    )
    assert Counter(result) == {("F01", "Brief"): 500, ("F09", None): 1}


def test_uplift_recovers_simulated_effect_despite_selection_bias(
    spark, tmp_path, folder
):
    rng = Random(9)
    tables = defaultdict(list)
    true_effect = 10
    for customer_id in range(1500):
        is_frequent_buyer = customer_id % 3 == 0
        tables[ADDRESSES].append(make_customer_row(customer_id))
        for day in (AS_OF - timedelta(days=days_ago) for days_ago in range(900)):
            if rng.random() < (0.04 if is_frequent_buyer else 0.004):
                tables[TRANSACTIONS].append(
                    make_transaction_row(customer_id, str(day), 40)
                )
            if rng.random() < (0.012 if is_frequent_buyer else 0.002):
                tables[ADVERTISING].append(
                    make_customer_row(
                        customer_id, advertising_date=str(day), media_code="catalog"
                    )
                )
                tables[TRANSACTIONS].append(
                    make_transaction_row(
                        customer_id, str(day + timedelta(days=25)), true_effect
                    )
                )
    sources = open_sources(spark, write_parquet_tables(tmp_path / "in", tables))
    history = CustomerHistory(
        sources.addresses, sources.transactions, sources.advertising, QUARTER_CLOSE
    )
    panel_df = uplift.build_panel(
        history, uplift.count_contacts_by_period(history, date(2025, 8, 31), 30), 30
    )
    (result,) = uplift.estimate_uplift(
        history, panel_df, "country_code", folder
    ).collect()
    assert result.contacts == sum(
        row["advertising_date"] <= "2025-08-31" for row in tables[ADVERTISING]
    )
    assert result.contact_periods + result.comparison_periods == 1500 * 29
    assert result.naive_uplift > 2 * true_effect
    assert result.uplift_per_contact == pytest.approx(
        true_effect, abs=3 * result.standard_error
    )
    assert result.standard_error < 1.5


def test_uplift_by_segment_on_edge_case_data(spark, awkward):
    result = to_pandas(queries.advertising_uplift(spark, awkward))
    assert (
        result.customer_segment.is_unique
        and np.isfinite(result.uplift_per_contact).all()
    )
    labeled_contacts = [
        row
        for row in run_sql_definition("contact_outcomes", awkward)
        if row["contact_date"] <= date(2025, 8, 31)
    ]
    assert result.contacts.sum() == len(labeled_contacts)
