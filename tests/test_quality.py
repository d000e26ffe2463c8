"""Test profiling, the validation gate and sampling. Report values are checked separately against their SQL definitions."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from patronage.quality import queries
from patronage.quality.profile import profile
from patronage.quality.sampling import sample_per_country
from patronage.reporting import create_local_df
from patronage.sources import open_sources
from patronage.sources.schemas import EMAILS, TRANSACTIONS
from patronage.sources.tables import read_table
from tests.shop import (
    make_arrow_table,
    make_customer_row,
    make_raw_df,
    collect_sorted_rows,
    make_transaction_row,
    write_parquet_tables,
)


@pytest.fixture
def people(spark):
    rows = [
        ("123", "John", 25),
        ("456", "Jane", 30),
        ("789", None, 35),
        ("123", "Bob", 40),
    ]
    return create_local_df(spark, rows, "customer_id string, name string, age int")


def test_profile_counts_duplicate_keys_only_when_key_is_given(people):
    assert collect_sorted_rows(profile(people, ["name", "age"])) == [
        ("age", False, 0, 4, 0),
        ("name", False, 1, 4, 0),
    ]
    assert collect_sorted_rows(profile(people, ["name"], key=["customer_id"])) == [
        ("name", False, 1, 4, 1)
    ]
    assert collect_sorted_rows(profile(people.union(people), ["name"])) == [
        ("name", False, 2, 8, 4)
    ]


def test_missing_columns_are_reported(people):
    assert collect_sorted_rows(profile(people.drop("name"), ["name"])) == [
        ("name", True, None, 4, 0)
    ]


def test_profile_handles_table_with_no_rows_or_columns(people):
    assert collect_sorted_rows(profile(people.limit(0).select(), ["name"])) == [
        ("name", True, None, 0, 0)
    ]


def test_profile_handles_source_missing_schema_column(spark, tmp_path):
    pq.write_table(
        make_arrow_table(EMAILS, [make_customer_row(1)]).drop_columns("is_primary"),
        tmp_path / f"{EMAILS}.parquet",
    )
    result = queries.quality_profile(
        spark, str(tmp_path), {EMAILS: ["email_address", "is_primary"]}
    )
    assert collect_sorted_rows(result, "column_name", "is_missing", "null_count") == [
        ("email_address", False, 1),
        ("is_primary", True, None),
    ]


def test_validation_gate_casts_valid_rows_quarantines_invalid_rows_and_is_idempotent(
    spark, tmp_path, folder
):
    transactions = [
        make_transaction_row(1, "2025-01-05", "10"),
        make_transaction_row(1, "2025-01-05", "10"),
        make_transaction_row(None, "5.1.2025", "10,5"),
    ]
    root = write_parquet_tables(tmp_path / "in", {TRANSACTIONS: transactions})
    for _ in range(2):
        queries.strict_validation_gate(spark, root, str(folder))
    table_dir = f"{TRANSACTIONS}.parquet"
    assert collect_sorted_rows(
        open_sources(spark, folder / "accepted").transactions, "net_amount"
    ) == [(10,), (10,)]
    assert collect_sorted_rows(
        read_table(folder / "accepted" / table_dir), "net_amount"
    ) == [(10,), (10,)]
    assert (folder / "accepted" / table_dir).names() == ["country_code=F01"]
    assert collect_sorted_rows(
        read_table(folder / "quarantined" / table_dir), "gross_amount", "broken_rules"
    ) == [
        (
            "10,5",
            "customer_reference: missing_id, transaction_date: bad_date, gross_amount: bad_amount",
        )
    ]


def test_sample_has_exact_size_and_is_uniform_and_independent_of_partitioning(spark):
    raw_df = make_raw_df(
        spark,
        EMAILS,
        [make_customer_row(None)] * 20_000
        + [make_customer_row(1, country_code="F02")] * 30,
    )
    sampled_rows = collect_sorted_rows(
        sample_per_country(raw_df, 1000, seed=1),
        "country_code",
        "group_rows",
        "row_seq",
    )
    assert Counter(row[:2] for row in set(sampled_rows)) == {
        ("F01", 20_000): 1000,
        ("F02", 30): 30,
    }
    assert 420 <= sum(row_seq < 70_000 for *_, row_seq in sampled_rows) <= 580
    assert (
        collect_sorted_rows(
            sample_per_country(raw_df.repartition(5), 1000, seed=1),
            "country_code",
            "group_rows",
            "row_seq",
        )
        == sampled_rows
    )
    assert (
        collect_sorted_rows(
            sample_per_country(raw_df, 1000, seed=2),
            "country_code",
            "group_rows",
            "row_seq",
        )
        != sampled_rows
    )


def test_written_sample_is_readable_as_source_and_preserves_rows(spark, small, folder):
    manifest_df = queries.validation_sample(spark, small, str(folder), size=10)
    sample_df, full_df = (
        open_sources(spark, root).raw(TRANSACTIONS)
        for root in (folder / "sample", small)
    )
    assert set(collect_sorted_rows(sample_df)) < set(collect_sorted_rows(full_df))
    assert collect_sorted_rows(sample_df, "row_seq") == collect_sorted_rows(
        manifest_df.filter(manifest_df.source_table == TRANSACTIONS), "row_seq"
    )
