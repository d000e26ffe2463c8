"""Streaming ingestion of transactions and inbound files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.aggregates import sum_counts
from patronage.functions.labels import case_when
from patronage.functions.money import sum_money
from patronage.operators.reshape import union_all
from patronage.paths import SharedPath
from patronage.quality import rules
from patronage.session import run_concurrently
from patronage.sources.deliveries import STATUS_OK, validate_files, extract_raw_fields
from patronage.sources.schemas import SOURCE_COLUMNS, TRANSACTIONS
from patronage.sources.tables import COUNTRY_PARTITION_COLUMNS, AppendTable, UpsertTable
from patronage.streaming.job import StreamJob

SECONDS_PER_DAY = 86_400


class TransactionIngestion(StreamJob):
    """Deduplicates transactions, quarantines invalid ones and appends the rest as typed rows.

    Deduplication uses an aggregation rather than ``dropDuplicates``. This counts the duplicates and partially
    aggregates them before the shuffle, so a heavily duplicated row does not overload a single task.
    """

    output_mode = "update"

    def __init__(self, folder: SharedPath) -> None:
        super().__init__(folder)
        self.accepted = AppendTable(folder / "accepted", COUNTRY_PARTITION_COLUMNS)
        self.quarantined = AppendTable(folder / "quarantined")
        self.repeats = UpsertTable(
            folder / "repeats", ["country_code", *SOURCE_COLUMNS[TRANSACTIONS]]
        )

    def plan(self, transactions: DataFrame) -> DataFrame:
        return (
            transactions.withColumn("batch_time", F.current_timestamp())
            .groupBy(*self.repeats.keys)
            .agg(
                F.min("row_seq").alias("row_seq"),
                (F.count("*") - 1).alias("repeats"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.filter("is_new").select("row_seq", *self.repeats.keys)
        duplicates_df = batch_df.filter(F.col("repeats") > 0).select(
            *self.repeats.keys, "repeats"
        )
        writes = [
            partial(self.accepted.append, rules.accepted_rows(new_df), batch_id),
            partial(self.quarantined.append, rules.quarantined_rows(new_df), batch_id),
            partial(self.repeats.upsert, duplicates_df, batch_id),
        ]
        run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        outcomes_df = union_all(
            [
                self.repeats.read().select(
                    "country_code", F.col("repeats").alias("repeated")
                ),
                self.quarantined.read().select(
                    "country_code", F.lit(1).alias("quarantined")
                ),
                self.accepted.read().select(
                    "country_code", F.lit(1).alias("accepted"), "net_amount"
                ),
            ]
        )
        counts = {
            outcome: sum_counts(outcome)
            for outcome in ("repeated", "quarantined", "accepted")
        }
        return outcomes_df.groupBy("country_code").agg(
            sum(counts.values()).alias("rows_read"),
            *(count.alias(f"rows_{outcome}") for outcome, count in counts.items()),
            sum_money("net_amount").alias("accepted_net"),
        )


class FileMonitor(StreamJob):
    """Counts rejected files and invalid records per day and source, and writes an alert for each rejected file."""

    def __init__(self, folder: SharedPath) -> None:
        super().__init__(folder)
        self.counts = UpsertTable(
            folder / "daily_counts", ["received_date", "source_table"]
        )
        self.alerts = AppendTable(folder / "alerts")

    def plan(self, files: DataFrame) -> DataFrame:
        """Return one row per file, plus one with a null ``file_id`` per record that violates a data quality rule."""
        utc_date = F.date_from_unix_date(
            F.floor(F.unix_seconds("received_at") / SECONDS_PER_DAY)
        )
        dated_df = files.withColumn("received_date", utc_date)
        checked_columns = {
            table: list(rules.broken_rules(columns))
            for table, columns in SOURCE_COLUMNS.items()
        }
        is_invalid = case_when(
            (F.col("source_table") == table, rules.has_violation(columns))
            for table, columns in checked_columns.items()
        )
        return union_all(
            [
                validate_files(dated_df),
                extract_raw_fields(dated_df, checked_columns)
                .filter(is_invalid)
                .select(*self.counts.keys),
            ]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_rejected = F.col("status") != STATUS_OK
        increments_df = batch_df.groupBy(*self.counts.keys).agg(
            F.count("file_id").alias("files"),
            F.count_if(is_rejected).alias("rejected_files"),
            sum_counts("records").alias("records"),
            F.count_if(F.col("file_id").isNull()).alias("bad_records"),
        )
        writes = [
            partial(
                self.alerts.append,
                batch_df.filter(is_rejected).drop("records"),
                batch_id,
            ),
            partial(self.counts.accumulate, increments_df, batch_id),
        ]
        run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        return self.counts.read()
