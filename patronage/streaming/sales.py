"""Streaming sales jobs: order totals, daily totals that include late data, and an immutable daily close."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.aggregates import sum_counts
from patronage.functions.dates import MIN_DATE
from patronage.functions.money import sum_money
from patronage.operators.reshape import union_with_label, union_all
from patronage.paths import SharedPath
from patronage.plans import customers
from patronage.plans.accounts import (
    ACCOUNT_KEYS,
    accounts,
    group_by_account,
    filter_until,
)
from patronage.session import run_concurrently
from patronage.settings import Settings
from patronage.sources.schemas import typed
from patronage.sources.tables import AppendTable, UpsertTable
from patronage.streaming.job import AggregateJob, StreamJob
from patronage.workspace import materialize

SALES_DAY_KEYS = ["country_code", "sales_date"]


class OrderTotals(AggregateJob):
    """Maintains one row per order, updated as its invoices, later shipments and credit notes arrive."""

    def __init__(self, folder: SharedPath) -> None:
        super().__init__(folder, [*ACCOUNT_KEYS, "order_id"])

    def plan(self, transactions: DataFrame) -> DataFrame:
        order_lines_df = typed(transactions).filter(F.col("order_number").isNotNull())
        return group_by_account(
            order_lines_df, F.col("order_number").alias("order_id")
        ).agg(
            F.min("transaction_date").alias("order_date"),
            F.max("transaction_date").alias("last_date"),
            F.count("*").alias("line_count"),
            sum_money("net_amount").alias("total_net_sales"),
        )


class DailySales(StreamJob):
    """Maintains net sales per country, day and acquisition channel, updated whenever late rows arrive.

    Each micro-batch is pre-aggregated by account and day before the join with customers, which a plain
    stream-static join could not do. The totals table is the only state.
    """

    def __init__(
        self, folder: SharedPath, addresses: DataFrame, settings: Settings
    ) -> None:
        super().__init__(folder)
        self.date_layouts = settings.date_layouts
        self.channels = materialize(
            customers.profiles(addresses, settings).select(
                *ACCOUNT_KEYS, "channel_type"
            )
        )
        self.totals = UpsertTable(
            folder / "daily_sales", [*SALES_DAY_KEYS, "channel_type"]
        )

    def plan(self, transactions: DataFrame) -> DataFrame:
        sales_df = typed(transactions, self.date_layouts).withColumnRenamed(
            "transaction_date", "sales_date"
        )
        return sales_df.select(*ACCOUNT_KEYS, "sales_date", "net_amount").filter(
            F.col("sales_date").isNotNull()
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        account_totals_df = batch_df.groupBy(*ACCOUNT_KEYS, "sales_date").agg(
            F.count("*").alias("row_count"),
            sum_money("net_amount").alias("net_sales"),
            sum_money("net_amount", F.col("net_amount") < 0).alias("refunds"),
        )
        channels_df = self.channels.join(accounts(batch_df), ACCOUNT_KEYS, "left_semi")
        increments_df = (
            account_totals_df.join(channels_df, ACCOUNT_KEYS, "left")
            .groupBy(*self.totals.keys)
            .agg(
                F.sum("row_count").alias("row_count"),
                sum_money("net_sales").alias("net_sales"),
                sum_money("refunds").alias("refunds"),
            )
        )
        self.totals.accumulate(increments_df, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


class DailyClose(StreamJob):
    """Finalizes a day's totals once a row dated more than ``grace_days`` later has arrived.

    Late rows for a closed day are recorded as adjustments. A watermark would drop them, so the few open days are
    tracked in a table instead. Rows with a null date or a date after the as-of date are quarantined and never
    close a day.

    Batch ``n`` closes days in commit ``2n``. If the stream ends after that batch, commit ``2n + 1`` closes the
    remaining days, and they stay closed if the stream is resumed.
    """

    def __init__(
        self, folder: SharedPath, settings: Settings, grace_days: int = 7
    ) -> None:
        super().__init__(folder)
        self.as_of = settings.as_of
        self.date_layouts = settings.date_layouts
        self.grace = timedelta(days=grace_days)
        self.open_days = AppendTable(folder / "open_days")
        self.closed_days = AppendTable(folder / "closed_days")
        self.adjustments = AppendTable(folder / "adjustments")
        self.set_aside = AppendTable(folder / "set_aside")

    def plan(self, transactions: DataFrame) -> DataFrame:
        return typed(
            transactions.withColumn("delivered_date", F.col("transaction_date")),
            self.date_layouts,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        sales_df = filter_until(batch_df, self.as_of).withColumnRenamed(
            "transaction_date", "sales_date"
        )
        final_commits = [
            commit
            for commit in self.closed_days.commits(before=2 * batch_id)
            if commit % 2
        ]
        open_commits = (
            []
            if 2 * batch_id - 1 in final_commits
            else self.open_days.commits(before=batch_id)[-1:]
        )
        open_dfs = [self.open_days.read([commit]) for commit in open_commits]
        resume_date = _get_latest_sales_date(
            *(self.closed_days.read([commit]) for commit in final_commits)
        ) + timedelta(days=1)
        is_late = F.col("sales_date") < max(
            _get_latest_sales_date(*open_dfs) - self.grace, resume_date
        )
        on_time_df = sales_df.filter(~is_late).select(
            *SALES_DAY_KEYS, F.lit(1).alias("row_count"), "net_amount"
        )
        daily_totals_df = (
            union_all([on_time_df, *open_dfs])
            .groupBy(*SALES_DAY_KEYS)
            .agg(
                F.sum("row_count").alias("row_count"),
                sum_money("net_amount").alias("net_amount"),
            )
        )
        should_close = (
            F.col("sales_date")
            < _get_latest_sales_date(sales_df, *open_dfs) - self.grace
        )
        has_invalid_date = F.col("transaction_date").isNull() | (
            F.col("transaction_date") > self.as_of
        )
        writes = [
            partial(
                self.closed_days.append,
                daily_totals_df.filter(should_close),
                2 * batch_id,
            ),
            partial(
                self.open_days.append, daily_totals_df.filter(~should_close), batch_id
            ),
            partial(self.adjustments.append, sales_df.filter(is_late), batch_id),
            partial(self.set_aside.append, batch_df.filter(has_invalid_date), batch_id),
        ]
        run_concurrently(self.spark, writes)

    def close_remaining_days(self) -> None:
        """Close the days that are still open when the stream has ended."""
        batch_id = self.open_days.commits()[-1]
        self.closed_days.append(
            self.open_days.read([batch_id]).select(
                *SALES_DAY_KEYS, "row_count", "net_amount"
            ),
            2 * batch_id + 1,
        )

    def result(self) -> DataFrame:
        ledgers = {
            "closed": self.closed_days.read(),
            "late": self.adjustments.read().withColumn("row_count", F.lit(1)),
        }
        conditions = {
            "total": None,
            **{ledger: F.col("book") == ledger for ledger in ledgers},
        }
        agg_exprs = []
        for prefix, condition in conditions.items():
            agg_exprs += [
                sum_counts("row_count", condition).alias(f"{prefix}_rows"),
                sum_money("net_amount", condition).alias(f"{prefix}_net"),
            ]
        return (
            union_with_label(ledgers, "book").groupBy(*SALES_DAY_KEYS).agg(*agg_exprs)
        )


def _get_latest_sales_date(*dfs: DataFrame) -> date:
    """Return the latest sales date across ``dfs``, or the day before ``MIN_DATE`` if there is none."""
    latest_date = union_all(dfs).agg(F.max("sales_date")).first()[0] if dfs else None
    return latest_date or date.fromisoformat(MIN_DATE) - timedelta(days=1)
