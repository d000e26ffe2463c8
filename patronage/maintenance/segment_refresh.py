"""Incremental refresh of the customer segment table, using only new transactions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import (
    get_half_year_ends,
    half_year_start,
    scoring_periods,
)
from patronage.functions.money import MONEY_TYPE
from patronage.operators.reshape import add_optimizer_barrier
from patronage.paths import SharedPath
from patronage.plans import rfm
from patronage.plans.accounts import ACCOUNT_KEYS, accounts, filter_until
from patronage.plans.snapshots import build_ledger_entries, ledger_metrics
from patronage.settings import Settings
from patronage.sources.tables import AppendTable, UpsertTable

OUTCOME_COLUMNS = (
    *rfm.LIFETIME_COLUMNS,
    "r_score",
    "f_score",
    "m_score",
    "customer_segment",
    "segment_since",
)
STORED_COLUMNS = (*ACCOUNT_KEYS, *OUTCOME_COLUMNS, *rfm.PERIOD_COLUMNS, "is_customer")


class SegmentTable:
    """The segment table, plus an order ledger used to rebuild it when the scoring periods roll over.

    Both tables use the as-of date as their commit ID, which makes refreshes idempotent.
    Accounts without an address are stored but hidden from reads, so their sales are available once it arrives.
    """

    def __init__(self, folder: SharedPath) -> None:
        self.ledger = AppendTable(folder / "order_ledger")
        self.table = UpsertTable(folder / "segments", ACCOUNT_KEYS)

    def as_of(self) -> date | None:
        """Return the as-of date of the last completed refresh."""
        return _get_last_commit_date(self.table.commits())

    def read(self) -> DataFrame:
        """Return each customer's metrics, scores and segment, and the refresh date they entered that segment."""
        return (
            self.table.read()
            .filter("is_customer")
            .select(*ACCOUNT_KEYS, *OUTCOME_COLUMNS)
        )

    def refresh(
        self, addresses: DataFrame, transactions: DataFrame, settings: Settings
    ) -> None:
        """Advance to ``settings.as_of`` with the transactions dated since the last refresh; others are ignored."""
        as_of, last_refresh = settings.as_of, self.as_of()
        if last_refresh is not None and as_of <= last_refresh:
            return
        self._extend_ledger(transactions, as_of)
        # If the scoring periods are unchanged, only entries that are new to a period are added to the stored metrics.
        same_periods = last_refresh is not None and get_half_year_ends(
            last_refresh, 1
        ) == get_half_year_ends(as_of, 1)
        metrics = self._metrics(as_of, since=last_refresh if same_periods else None)
        rows = (
            accounts(addresses)
            .withColumn("is_customer", F.lit(True))
            .join(metrics, ACCOUNT_KEYS, "full")
        )
        if last_refresh is None:
            changed = rfm.add_scores(
                rfm.fill_missing_metrics(rows), settings
            ).withColumn("segment_since", F.lit(as_of))
        else:
            stored = self.table.read().select(
                *ACCOUNT_KEYS, F.struct(*STORED_COLUMNS).alias("stored")
            )
            rows = rfm.fill_missing_metrics(rows.join(stored, ACCOUNT_KEYS, "full"))
            scored = rfm.add_scores(
                _add_stored_totals(rows) if same_periods else rows, settings
            )
            same_segment = F.col("stored.is_customer") & (
                F.col("customer_segment") == F.col("stored.customer_segment")
            )
            since = F.when(same_segment, F.col("stored.segment_since")).otherwise(as_of)
            updated = add_optimizer_barrier(
                scored.withColumn("segment_since", since).select(
                    *STORED_COLUMNS, "stored"
                )
            )
            changed = updated.filter(
                ~F.struct(*STORED_COLUMNS).eqNullSafe(F.col("stored"))
            )
        self.table.upsert(changed.select(*STORED_COLUMNS), _date_to_commit_id(as_of))

    def _extend_ledger(self, transactions: DataFrame, as_of: date) -> None:
        watermark = _get_last_commit_date(self.ledger.commits())
        if watermark is not None and as_of <= watermark:
            return
        day = F.col("transaction_date")
        new_transactions = filter_until(transactions, as_of)
        slot_start = half_year_start(day)
        existing_entries = None
        if watermark is not None:
            new_transactions = new_transactions.filter(day > watermark)
            existing_entries = self.ledger.read()
            slot_start = F.greatest(slot_start, F.lit(watermark + timedelta(days=1)))
        # The as-of date gets its own slot because it only enters the recent period at the next refresh.
        slot = F.when(day == as_of, day).otherwise(slot_start)
        self.ledger.append(
            build_ledger_entries(new_transactions, slot, existing_entries),
            _date_to_commit_id(as_of),
        )

    def _metrics(self, as_of: date, since: date | None) -> DataFrame:
        entries = self.ledger.read()
        previous_periods = None
        if since is not None:
            entries = entries.filter(F.col("slot") >= since)
            previous_periods = scoring_periods(F.lit(since))
        return entries.groupBy(*ACCOUNT_KEYS).agg(
            *ledger_metrics(scoring_periods(F.lit(as_of)), previous_periods)
        )


def _date_to_commit_id(day: date) -> int:
    return int(f"{day:%Y%m%d}")


def _get_last_commit_date(commits: Sequence[int]) -> date | None:
    return date.fromisoformat(str(commits[-1])) if commits else None


def _add_stored_totals(deltas: DataFrame) -> DataFrame:
    def add_stored(name: str) -> Column:
        return F.col(name) + F.zeroifnull(f"stored.{name}")

    return deltas.withColumns(
        {
            "recency": F.greatest("recency", "stored.recency"),
            **{name: add_stored(name) for name in rfm.ORDER_COUNT_COLUMNS},
            **{
                name: add_stored(name).cast(MONEY_TYPE)
                for name in rfm.NET_SALES_COLUMNS
            },
        }
    )
