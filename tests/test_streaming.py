"""Tests for streaming jobs with mid-batch failures, retried batches and out-of-order data."""

from collections import Counter, defaultdict
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from patronage.settings import QUARTER_CLOSE
from patronage.sources import open_sources
from patronage.sources.deliveries import inbound_files
from patronage.sources.schemas import ADVERTISING, TRANSACTIONS
from patronage.streaming import queries
from patronage.streaming.advertising import AdConversions, LatestAdvertising
from patronage.streaming.intake import FileMonitor, TransactionIngestion
from patronage.streaming.job import replay
from patronage.streaming.sales import DailyClose, DailySales, OrderTotals
from patronage.streaming.segments import LiveSegments
from tests import by_hand
from tests.comparison import assert_matches_sql
from tests.failures import Outage
from tests.shop import (
    sort_rows,
    make_raw_df,
    collect_sorted_rows,
    make_transaction_row,
    write_parquet_tables,
)


@pytest.fixture
def shop(spark, awkward):
    return open_sources(spark, awkward)


def replay_with_crash(job, *dfs, arrival="row_seq"):
    """Replay the first two thirds of each DataFrame in two batches, crash, then restart with the full data.

    The job fails after writing the second batch but before committing it to the checkpoint, so Spark retries it.
    """
    original_handle = job.handle

    def handle_then_fail(batch_df, batch_id):
        original_handle(batch_df, batch_id)
        if batch_id == 1:
            raise Outage

    initial_dfs = [
        df.filter(F.col(arrival) <= df.agg(F.percentile(arrival, 2 / 3)).first()[0])
        for df in dfs
    ]
    with patch.object(job, "handle", handle_then_fail), pytest.raises(
        StreamingQueryException, match="Outage"
    ):
        replay(job, *initial_dfs, arrival=arrival, batches=2, state_partitions=3)
    replay(job, *dfs, arrival=arrival, batches=1)


def test_order_totals_keep_state_partition_count_after_restart(shop, awkward, folder):
    job = OrderTotals(folder)
    replay_with_crash(job, shop.raw(TRANSACTIONS))
    assert_matches_sql(job.result(), "stream_order_totals", awkward)
    assert (folder / "checkpoint/state/0").names() == ["0", "1", "2"]


def test_transaction_ingestion_recovers_from_crash(shop, awkward, folder):
    job = TransactionIngestion(folder)
    replay_with_crash(job, shop.raw(TRANSACTIONS))
    assert_matches_sql(job.result(), "stream_transaction_intake", awkward)


def test_daily_sales_recovers_from_crash(shop, awkward, folder):
    job = DailySales(folder, shop.addresses, QUARTER_CLOSE)
    replay_with_crash(job, shop.raw(TRANSACTIONS))
    assert_matches_sql(job.result(), "stream_daily_sales", awkward)


def test_latest_advertising_handles_reverse_arrival_order(shop, awkward, folder):
    job = LatestAdvertising(folder)
    replay_with_crash(
        job,
        shop.raw(ADVERTISING).withColumn("arrival", -F.col("row_seq")),
        arrival="arrival",
    )
    assert_matches_sql(job.result(), "stream_latest_advertising", awkward)


def test_ad_conversions_handle_one_stream_in_reverse_order(shop, awkward, folder):
    job = AdConversions(folder)
    advertising_df = shop.raw(ADVERTISING).withColumn("arrival", -F.col("row_seq"))
    replay_with_crash(
        job,
        advertising_df,
        shop.raw(TRANSACTIONS).withColumn("arrival", F.col("row_seq")),
        arrival="arrival",
    )
    assert_matches_sql(job.result(), "stream_ad_conversions", awkward)


def test_change_log_replays_from_prospect_to_final_segment(shop, awkward, folder):
    job = LiveSegments(folder, shop.addresses, QUARTER_CLOSE)
    replay_with_crash(job, shop.raw(TRANSACTIONS))
    assert_matches_sql(job.result(), "stream_rfm_segments", awkward)
    segments = defaultdict(lambda: "13-Interessenten")
    for change in job.change_log.read().orderBy("commit").collect():
        assert (
            segments[change[:2]] == change.previous_segment != change.customer_segment
        )
        segments[change[:2]] = change.customer_segment
    assert all(
        segments[row[:2]] == row.customer_segment for row in job.result().collect()
    )


def test_day_closes_after_grace_period_and_stays_closed(spark, folder):
    batches = [
        [("2025-03-01", 1), ("2025-03-02", 2), ("2025-03-09", 4)],
        [("2025-03-01", 8), ("2025-03-02", 16), ("2030-01-01", 32)],
        [("2025-03-02", 64), ("2025-02-01", 128), ("soon", 256)],
    ]
    job = DailyClose(folder, QUARTER_CLOSE)
    replay_with_crash(
        job,
        make_raw_df(
            spark,
            TRANSACTIONS,
            [make_transaction_row(1, *row) for rows in batches for row in rows],
        ),
    )
    assert collect_sorted_rows(job.closed_days.read(), "sales_date") == [
        (date(2025, 3, 1),)
    ]
    job.close_remaining_days()
    assert collect_sorted_rows(
        job.result(), "sales_date", "total_net", "closed_net", "late_net"
    ) == [
        (date(2025, 2, 1), 128, 0, 128),
        (date(2025, 3, 1), 9, 1, 8),
        (date(2025, 3, 2), 82, 82, 0),
        (date(2025, 3, 9), 4, 4, 0),
    ]
    assert collect_sorted_rows(job.set_aside.read(), "delivered_date") == [
        ("2030-01-01",),
        ("soon",),
    ]


def test_late_rows_for_closed_days_are_recorded_as_adjustments(spark, tmp_path, folder):
    sales = [make_transaction_row(1, "2025-03-09", 1)]
    queries.stream_daily_close(
        spark,
        write_parquet_tables(tmp_path / "first", {TRANSACTIONS: sales}),
        str(folder),
    )
    sales += [
        make_transaction_row(1, "2025-03-10", 2),
        make_transaction_row(1, "2025-03-09", 4),
        make_transaction_row(1, "2025-03-10", 8),
    ]
    daily_close_df = queries.stream_daily_close(
        spark,
        write_parquet_tables(tmp_path / "grown", {TRANSACTIONS: sales}),
        str(folder),
    )
    assert collect_sorted_rows(
        daily_close_df, "sales_date", "closed_net", "late_net"
    ) == [(date(2025, 3, 9), 1, 4), (date(2025, 3, 10), 10, 0)]


def test_daily_close_reconciles_and_is_idempotent(spark, small, folder):
    first_df, second_df = (
        queries.stream_daily_close(spark, small, str(folder)) for _ in range(2)
    )
    assert_matches_sql(second_df.select(second_df.columns[:4]), "daily_totals", small)
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)
    assert all(
        row.closed_rows + row.late_rows == row.total_rows for row in first_df.collect()
    )


def test_file_monitor_is_independent_of_session_time_zone(
    spark, awkward, folder, configure
):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    job = FileMonitor(folder)
    files = by_hand.read_files(awkward)
    replay_with_crash(job, inbound_files(spark, awkward), arrival="file_id")
    daily_counts = defaultdict(Counter)
    for file in files:
        records = file.records or []
        daily_counts[file.received_at.date(), file.table].update(
            files=1,
            rejected=int(file.records is None),
            records=len(records),
            bad=sum(map(by_hand.breaks_a_rule, records)),
        )
    assert collect_sorted_rows(job.result()) == sort_rows(
        (*key, *counts.values()) for key, counts in daily_counts.items()
    )
    assert collect_sorted_rows(job.alerts.read(), "file_id") == [
        (file.file_id,) for file in files if file.records is None
    ]


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert queries.stream_order_totals(
        spark, write_parquet_tables(tmp_path, {})
    ).isEmpty()
