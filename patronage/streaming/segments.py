"""Streaming RFM segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import scoring_periods
from patronage.functions.money import to_cents
from patronage.paths import SharedPath
from patronage.plans import rfm
from patronage.plans.accounts import ACCOUNT_KEYS, group_by_account, filter_until
from patronage.reporting import create_local_df
from patronage.settings import Settings
from patronage.sources.schemas import TRANSACTIONS, raw_schema, typed
from patronage.sources.tables import AppendTable, UpsertTable
from patronage.streaming.job import StreamJob

OUTCOME_COLUMNS = (
    *ACCOUNT_KEYS,
    *rfm.LIFETIME_COLUMNS,
    "r_score",
    "f_score",
    "m_score",
    "mf_score",
    "customer_segment",
)
STORED_COLUMNS = (*OUTCOME_COLUMNS, *rfm.PERIOD_COLUMNS, "previous_segment")


class LiveSegments(StreamJob):
    """Rescores the customers in each micro-batch as of a fixed date and logs every segment change.

    The state store holds one small row per order, used to detect the first batch in which the order appears in a
    period, and one row per account with its running net sales. An account's orders are never collected in one place.

    Each batch reads only the ``buckets`` of the segments table that contain its customers. This pruning is
    effective when there are several times more buckets than customers in a batch.
    """

    output_mode = "update"

    def __init__(
        self,
        folder: SharedPath,
        addresses: DataFrame,
        settings: Settings,
        buckets: int = 16,
    ) -> None:
        super().__init__(folder)
        self.settings = settings
        self.segments = UpsertTable(folder / "segments", ACCOUNT_KEYS, buckets=buckets)
        self.change_log = AppendTable(folder / "segment_changes")
        empty_sales_df = typed(
            create_local_df(self.spark, [], raw_schema(TRANSACTIONS).toDDL())
        )
        prospects_df = rfm.score_customers(addresses, empty_sales_df, settings)
        initial_df = prospects_df.withColumn(
            "previous_segment", F.col("customer_segment")
        )
        self.segments.upsert(initial_df.select(*STORED_COLUMNS), commit=0)

    def plan(self, transactions: DataFrame) -> DataFrame:
        as_of = F.lit(self.settings.as_of)
        batch_time = F.col("batch_time")
        order_and_account_keys = F.explode(
            F.array_distinct(F.array("order_number", F.lit(None)))
        )
        exploded_df = filter_until(
            typed(transactions, self.settings.date_layouts), as_of
        ).withColumns(
            {
                "order_number": order_and_account_keys,
                "batch_time": F.current_timestamp(),
            }
        )
        account_cents = F.when(F.col("order_number").isNull(), to_cents("net_amount"))
        agg_exprs = [F.max("transaction_date").alias("recency")]
        for period, in_period in rfm.period_conditions(
            scoring_periods(as_of), F.col("transaction_date")
        ).items():
            is_new_in_period = F.min(F.when(in_period, batch_time)) == F.max(batch_time)
            agg_exprs += [
                is_new_in_period.alias(f"in_{period}"),
                F.sum(F.when(in_period, account_cents)).alias(f"{period}_cents"),
            ]
        return group_by_account(exploded_df, "order_number").agg(*agg_exprs)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        commit = batch_id + 1
        matched_df = self.segments.with_stored(
            rfm.roll_up_metrics(batch_df, ACCOUNT_KEYS), commit
        ).filter(F.col("stored").isNotNull())
        metrics_df = matched_df.withColumns(
            {
                name: F.col(name) + F.col(f"stored.{name}")
                for name in rfm.ORDER_COUNT_COLUMNS
            }
        )
        previous_segment = F.col("stored.customer_segment")
        scored_df = rfm.add_scores(metrics_df, self.settings).withColumn(
            "previous_segment", previous_segment
        )
        self.segments.upsert(scored_df.select(*STORED_COLUMNS), commit)
        changed_df = self.segments.changes.read([commit]).filter(
            F.col("customer_segment") != F.col("previous_segment")
        )
        self.change_log.append(
            changed_df.select(*ACCOUNT_KEYS, "previous_segment", "customer_segment"),
            commit,
        )

    def result(self) -> DataFrame:
        return self.segments.read().select(*OUTCOME_COLUMNS)
