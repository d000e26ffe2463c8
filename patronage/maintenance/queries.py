"""Named queries that maintain stored tables. Rerunning with the same ``output_root`` resumes from the stored state."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.dates import OLDER_PERIOD_YEARS, month_end, period_start
from patronage.maintenance.customer_master import CustomerMaster
from patronage.maintenance.erasure import SourceStore
from patronage.maintenance.file_loader import FileLoader
from patronage.maintenance.group_register import CustomerGroupTable
from patronage.maintenance.invoice_history import InvoiceHistory
from patronage.maintenance.segment_refresh import SegmentTable
from patronage.operators.reshape import union_with_label
from patronage.plans import rfm
from patronage.plans.accounts import ACCOUNT_KEYS
from patronage.settings import QUARTER_CLOSE, Settings
from patronage.sources import open_sources
from patronage.sources.deliveries import inbound_files, read_delivered_records
from patronage.sources.schemas import ADDRESSES, TRANSACTIONS
from patronage.workspace import materialize, resolve_output_folder


def load_source_files(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Load newly delivered files into the typed tables, and return a summary of the tables' contents."""
    loader = FileLoader(resolve_output_folder(spark, output_root) / "loaded")
    loader.load(inbound_files(spark, input_root))
    return loader.summary()


def upsert_customer_master(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Upsert the delivered address files into the customer master, and return it with each row's ``action``."""
    master = CustomerMaster(
        resolve_output_folder(spark, output_root) / "customer_master"
    )
    master.create(open_sources(spark, input_root).addresses)
    master.apply(
        materialize(read_delivered_records(inbound_files(spark, input_root), ADDRESSES))
    )
    return master.with_actions()


def merge_delivered_invoices(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Merge the delivered transaction files into the history, and return its invoices."""
    history = InvoiceHistory(
        resolve_output_folder(spark, output_root) / "invoice_history"
    )
    history.create(open_sources(spark, input_root).transactions)
    history.merge(
        materialize(
            read_delivered_records(inbound_files(spark, input_root), TRANSACTIONS)
        )
    )
    return history.invoices()


def upsert_customer_groups(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
) -> DataFrame:
    """Upsert the computed customer groups, and return each account's previous group, new group and ``action``."""
    sources = open_sources(spark, input_root, settings)
    group_table = CustomerGroupTable(
        resolve_output_folder(spark, output_root) / "group_register"
    )
    group_table.create(sources.groups)
    return group_table.refresh(
        rfm.compute_customer_groups(
            rfm.score_customers(sources.addresses, sources.transactions, settings)
        )
    )


def incremental_rfm_refresh(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
    months: int = 3,
) -> DataFrame:
    """Build the segment table as of ``months`` months before the as-of date, then refresh it monthly up to that date."""
    sources = open_sources(spark, input_root, settings)
    table = SegmentTable(resolve_output_folder(spark, output_root) / "segment_table")
    for as_of in [
        *(
            month_end(settings.as_of, -months_back)
            for months_back in range(months, 0, -1)
        ),
        settings.as_of,
    ]:
        new_transactions = sources.dated(
            TRANSACTIONS, (table.as_of() or date.min) + timedelta(days=1), as_of
        )
        table.refresh(
            sources.addresses, new_transactions, replace(settings, as_of=as_of)
        )
    return table.read()


def erase_dormant_customers(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    settings: Settings = QUARTER_CLOSE,
    limit: date | None = None,
) -> DataFrame:
    """Copy the sources, erase accounts last active before ``limit``, and return the remaining rows.

    ``limit`` defaults to the start of the five-year scoring lookback window. The input is never modified.
    """
    store = SourceStore(resolve_output_folder(spark, output_root) / "sources", settings)
    store.purge(
        open_sources(spark, input_root, settings),
        limit or period_start(settings.as_of, OLDER_PERIOD_YEARS),
    )
    return union_with_label(store.read().typed_tables(), "source_table").select(
        "source_table", "row_seq", *ACCOUNT_KEYS, "net_amount"
    )
