"""Tests that task count, not task size, grows with row count. Limits are lowered so that small tables reach them."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from patronage import workspace
from patronage.functions.dates import get_half_year_ends
from patronage.jobs.export_jobs import GROUP_EXPORT
from patronage.models import linear
from patronage.models.history import CustomerHistory
from patronage.operators import joins, spreading
from patronage.plans.snapshots import score_on_dates
from patronage.quality.profile import profile
from patronage.reporting import create_local_df
from patronage.reports import star_schema
from patronage.settings import QUARTER_CLOSE
from patronage.sources import open_sources
from patronage.sources.exports import ExportFolder
from patronage.sources.schemas import ADDRESSES, TRANSACTIONS
from tests.shop import (
    make_customer_row,
    collect_sorted_rows,
    make_transaction_row,
    write_parquet_tables,
)

NUM_BUYERS = 400


@pytest.fixture
def shop(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    sales = [
        make_transaction_row(customer_id, f"{year}-03-01", 50, str(year))
        for customer_id in range(NUM_BUYERS)
        for year in (2023, 2024)
    ]
    tables = {
        ADDRESSES: [
            make_customer_row(customer_id) for customer_id in range(NUM_BUYERS)
        ],
        TRANSACTIONS: sales,
    }
    return open_sources(spark, write_parquet_tables(tmp_path / "in", tables))


def get_max_partition_size(df) -> int:
    return max(
        df.select(F.spark_partition_id(), "*")
        .toArrow()[0]
        .value_counts()
        .field("counts")
        .to_pylist()
    )


def test_large_training_file_is_cached_in_small_partitions(spark, monkeypatch):
    monkeypatch.setattr(workspace, "ROW_GROUP_BYTES", 32_000)
    monkeypatch.setattr(linear, "EXAMPLE_BYTES_PER_TASK", 64_000)
    training_df = workspace.materialize(
        spark.range(0, 100_000, 1, 1).select(F.rand(1).alias("input"))
    )
    with linear.cached_in_small_parts(training_df) as cached_df:
        assert cached_df.count() == 100_000
        assert get_max_partition_size(cached_df) <= 16_000
    assert not training_df.is_cached


def test_history_feature_partitions_scale_with_activity(shop):
    history = CustomerHistory(
        shop.addresses, shop.transactions, shop.advertising, QUARTER_CLOSE
    )
    features_df = history.describe(history.everyone_on(date(2025, 1, 1)))
    assert [row.past_net for row in features_df.collect()] == [100] * NUM_BUYERS
    assert get_max_partition_size(features_df) <= NUM_BUYERS / 4


def test_scoring_on_multiple_dates_bounds_partition_size(shop):
    scored_df = score_on_dates(
        shop.addresses,
        shop.transactions,
        get_half_year_ends(date(2025, 7, 1), 6),
        QUARTER_CLOSE,
    )
    assert scored_df.count() == 6 * NUM_BUYERS
    assert get_max_partition_size(scored_df) <= 2 * spreading.ROWS_PER_TASK


def test_customer_dimension_computes_each_validity_interval_once(
    spark, shop, monkeypatch
):
    row_counter = spark.sparkContext.accumulator(0)
    original_history = star_schema.history

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    def instrumented_history(*args):
        intervals_df = original_history(*args)
        return intervals_df.mapInArrow(count_rows, intervals_df.schema)

    monkeypatch.setattr(star_schema, "history", instrumented_history)
    dimension_df = star_schema.build_customer_dimension(
        shop.addresses, shop.transactions, [date(2025, 6, 30)], QUARTER_CLOSE
    )
    assert sorted(row.customer_key for row in dimension_df.collect()) == list(
        range(2 * NUM_BUYERS)
    )
    assert row_counter.value == NUM_BUYERS


def test_profile_compares_full_rows_only_when_hashes_match(spark, capsys):
    distinct_profile_df = profile(
        create_local_df(
            spark, [("a", "b"), ("c", None)], "name string, long_note string"
        ),
        ["name"],
    )
    distinct_profile_df.explain()
    assert "long_note" not in capsys.readouterr().out
    assert collect_sorted_rows(distinct_profile_df) == [("name", False, 0, 2, 0)]
    # Spark's hash skips nulls, so the first three rows have the same hash.
    colliding_df = create_local_df(
        spark,
        [("a", None), (None, "a"), (None, "a"), ("b", "c")],
        "name string, long_note string",
    )
    assert collect_sorted_rows(profile(colliding_df, ["name"])) == [
        ("name", False, 2, 4, 1)
    ]


def test_large_export_has_small_part_files_and_consecutive_record_numbers(
    spark, folder, monkeypatch, configure
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
            "spark.sql.files.minPartitionNum": "2",
        }
    )
    records = [
        (country, f"{i:04}", i + 1) for country in ("F01", "F02") for i in range(800)
    ]
    df = create_local_df(
        spark,
        records[::-1],
        "country_code string, customer_id string, customer_group int",
    )
    exports = ExportFolder(folder)
    paths = exports.write(df, GROUP_EXPORT)
    part_files = [
        part_file
        for path in paths.values()
        for part_file in Path(path.removeprefix("file:")).glob("part-*")
    ]
    assert (
        max(len(part_file.read_bytes().splitlines()) for part_file in part_files)
        <= 2 * spreading.ROWS_PER_TASK
    )
    assert (
        collect_sorted_rows(
            exports.read_numbered(GROUP_EXPORT, paths),
            "country_code",
            "customer_id",
            "record_no",
        )
        == records
    )


def test_skewed_join_key_is_split_across_partitions(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr(joins, "CHILDREN_PER_SHARE", 50)
    parent_df = create_local_df(
        spark,
        [(0, "a"), (0, "b"), (1, "c"), (2, "d"), (None, "e")],
        "k int, name string",
    )
    child_df = create_local_df(
        spark,
        [*((0, n) for n in range(2000)), (1, 5), (1, 5), (3, 6), (None, 7)],
        "k int, n int",
    )
    joined_df = joins.join_child_tables(parent_df, ["k"], child_df)
    assert collect_sorted_rows(joined_df, "k", "name", "n") == collect_sorted_rows(
        parent_df.join(child_df, "k", "left")
    )
    assert get_max_partition_size(joined_df) <= 2000
