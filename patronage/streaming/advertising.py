"""Streaming advertising jobs: each account's latest contact, and the conversions that follow a contact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.advertising.contacts import RESPONSE_WINDOW_DAYS
from patronage.operators.joins import skew_join, date_bucket, explode_following_buckets
from patronage.operators.reshape import union_all
from patronage.paths import SharedPath
from patronage.plans.accounts import ACCOUNT_KEYS, group_by_account, filter_identified
from patronage.plans.customers import latest_advertising_aggregates
from patronage.sources.schemas import typed
from patronage.sources.tables import COMMIT_COLUMN, AppendTable
from patronage.streaming.job import AggregateJob, StreamJob

CONVERSION_COLUMNS = (
    "advertising_seq",
    "transaction_seq",
    *ACCOUNT_KEYS,
    "media_code",
    "days_after",
    "net_amount",
)


class LatestAdvertising(AggregateJob):
    """Maintains each account's latest advertising contact. Late-arriving older rows never overwrite newer ones."""

    def __init__(self, folder: SharedPath) -> None:
        super().__init__(folder, ACCOUNT_KEYS)

    def plan(self, advertising: DataFrame) -> DataFrame:
        return group_by_account(typed(advertising)).agg(
            *latest_advertising_aggregates(), F.count("*").alias("row_count")
        )


class AdConversions(StreamJob):
    """Joins advertising contacts to purchases made 1 to 30 days later, regardless of arrival order.

    Spark cannot mitigate skew in a stream-stream join. Instead, both sides are stored, partitioned by year, and each
    micro-batch is joined to the relevant year partitions in a batch join that splits skewed accounts.
    """

    def __init__(self, folder: SharedPath) -> None:
        super().__init__(folder)
        self.events = AppendTable(folder / "events", ["year"])
        self.pairs = AppendTable(folder / "conversions")

    def plan(self, advertising: DataFrame, transactions: DataFrame) -> DataFrame:
        contacts_df = typed(advertising).select(
            F.col("row_seq").alias("advertising_seq"),
            *ACCOUNT_KEYS,
            "advertising_date",
            "media_code",
        )
        purchases_df = (
            typed(transactions)
            .filter(F.col("net_amount") > 0)
            .select(
                F.col("row_seq").alias("transaction_seq"),
                *ACCOUNT_KEYS,
                "transaction_date",
                "net_amount",
            )
        )
        year = F.year(F.coalesce("advertising_date", "transaction_date"))
        return (
            filter_identified(union_all([contacts_df, purchases_df]))
            .withColumn("year", year)
            .dropna(subset="year")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.events.append(batch_df.hint("rebalance", "year"), batch_id)
        window_bound = F.coalesce(
            F.col("advertising_date") + RESPONSE_WINDOW_DAYS,
            F.col("transaction_date") - RESPONSE_WINDOW_DAYS,
        )
        years = [
            year
            for (year,) in batch_df.select(
                F.explode(F.array("year", F.year(window_bound)))
            )
            .distinct()
            .collect()
        ]
        stored_df = self.events.read().filter(F.col("year").isin(years))
        commit = F.col(COMMIT_COLUMN)
        conversion_dfs = _join_conversions(
            batch_df, stored_df.filter(commit <= batch_id)
        ), _join_conversions(stored_df.filter(commit < batch_id), batch_df)
        self.pairs.append(union_all(conversion_dfs), batch_id)

    def result(self) -> DataFrame:
        return self.pairs.read().select(*CONVERSION_COLUMNS)


def _join_conversions(
    contact_events_df: DataFrame, purchase_events_df: DataFrame
) -> DataFrame:
    """Join contacts to purchases on account and 30-day date bucket, to avoid joining an account's full history."""
    contacts_df = contact_events_df.dropna(subset="advertising_seq").select(
        "advertising_seq",
        *ACCOUNT_KEYS,
        "advertising_date",
        "media_code",
        explode_following_buckets("advertising_date", RESPONSE_WINDOW_DAYS).alias(
            "span"
        ),
    )
    purchases_df = purchase_events_df.dropna(subset="transaction_seq").select(
        "transaction_seq",
        *ACCOUNT_KEYS,
        "transaction_date",
        "net_amount",
        date_bucket("transaction_date", RESPONSE_WINDOW_DAYS).alias("span"),
    )
    days_after = F.datediff("transaction_date", "advertising_date")
    conversions_df = skew_join(
        purchases_df,
        contacts_df,
        [*ACCOUNT_KEYS, "span"],
        where=days_after.between(1, RESPONSE_WINDOW_DAYS),
    )
    return conversions_df.withColumn("days_after", days_after).select(
        *CONVERSION_COLUMNS
    )
