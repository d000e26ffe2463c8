"""Named queries that replay the source tables through a streaming job and return its result.

Rerunning a query with the same ``output_root`` incrementally processes the rows added since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.settings import QUARTER_CLOSE, Settings
from patronage.sources import open_sources
from patronage.sources.deliveries import inbound_files
from patronage.sources.schemas import ADVERTISING, TRANSACTIONS
from patronage.streaming.advertising import AdConversions, LatestAdvertising
from patronage.streaming.intake import FileMonitor, TransactionIngestion
from patronage.streaming.job import replay
from patronage.streaming.sales import DailyClose, DailySales, OrderTotals
from patronage.streaming.segments import LiveSegments
from patronage.workspace import resolve_output_folder


def stream_transaction_intake(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Return counts of duplicate, quarantined and accepted transactions per country."""
    job = TransactionIngestion(
        resolve_output_folder(spark, output_root) / "transaction_intake"
    )
    replay(job, open_sources(spark, input_root).raw(TRANSACTIONS))
    return job.result()


def stream_file_quality_monitor(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Return counts of received files, rejected files and invalid records per day and source."""
    job = FileMonitor(resolve_output_folder(spark, output_root) / "file_monitor")
    replay(job, inbound_files(spark, input_root), arrival="file_id")
    return job.result()


def stream_order_totals(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Return the first and last date, line count and net sales of each order."""
    job = OrderTotals(resolve_output_folder(spark, output_root) / "order_totals")
    replay(job, open_sources(spark, input_root).raw(TRANSACTIONS))
    return job.result()


def stream_daily_sales(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
) -> DataFrame:
    """Return daily net sales and refunds per country and acquisition channel, including late transactions."""
    sources = open_sources(spark, input_root, settings)
    job = DailySales(
        resolve_output_folder(spark, output_root) / "daily_sales",
        sources.addresses,
        settings,
    )
    replay(job, sources.raw(TRANSACTIONS))
    return job.result()


def stream_daily_close(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
) -> DataFrame:
    """Return each sales day's closing totals and the adjustments that arrived after its grace period."""
    job = DailyClose(
        resolve_output_folder(spark, output_root) / "daily_close", settings
    )
    replay(job, open_sources(spark, input_root, settings).raw(TRANSACTIONS))
    job.close_remaining_days()
    return job.result()


def stream_rfm_segments(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
) -> DataFrame:
    """Return each customer's RFM metrics, scores and segment, updated incrementally from the transaction stream."""
    sources = open_sources(spark, input_root, settings)
    job = LiveSegments(
        resolve_output_folder(spark, output_root) / "live_segments",
        sources.addresses,
        settings,
    )
    replay(job, sources.raw(TRANSACTIONS))
    return job.result()


def stream_latest_advertising(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Return each account's latest advertising date and medium, handling out-of-order events."""
    job = LatestAdvertising(
        resolve_output_folder(spark, output_root) / "latest_advertising"
    )
    replay(job, open_sources(spark, input_root).raw(ADVERTISING))
    return job.result()


def stream_ad_conversions(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Join each advertising event to the purchases made by the same account 1 to 30 days later."""
    sources = open_sources(spark, input_root)
    job = AdConversions(resolve_output_folder(spark, output_root) / "ad_conversions")
    replay(job, sources.raw(ADVERTISING), sources.raw(TRANSACTIONS))
    return job.result()
