"""The transaction history, in which a corrected or resent invoice supersedes its earlier lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.money import sum_money
from patronage.maintenance.quarantine import RecordQuarantine
from patronage.operators.joins import skew_join
from patronage.paths import SharedPath
from patronage.sources.schemas import SOURCE_COLUMNS, TRANSACTIONS
from patronage.sources.tables import (
    COUNTRY_PARTITION_COLUMNS,
    COMMIT_COLUMN,
    AppendTable,
)

INVOICE_KEY = ["country_code", "invoice_number"]
LINE_COLUMNS = (
    "file_id",
    "country_code",
    *SOURCE_COLUMNS[TRANSACTIONS],
    "customer_id",
    "net_amount",
)


class InvoiceHistory:
    """Merge-on-read invoice table. Delivered lines are appended, so the much larger history is never rewritten.

    The current version of an invoice is the one from the latest file.
    """

    def __init__(self, folder: SharedPath) -> None:
        self.versions = AppendTable(folder / "lines", COUNTRY_PARTITION_COLUMNS)
        self.quarantine = RecordQuarantine(folder / "quarantine")

    def create(self, transactions: DataFrame) -> None:
        """Initialize the history with the typed transactions. No-op if it exists."""
        self.versions.append(
            transactions.withColumn("file_id", F.lit(None).cast("bigint")).select(
                *LINE_COLUMNS
            ),
            0,
        )

    def merge(self, records: DataFrame) -> None:
        """Append each delivered invoice's lines from its latest file, unless that or a newer version is stored."""
        self.quarantine.add(
            records.filter(F.col("invoice_number").isNull()), "missing_invoice_number"
        )
        latest_files = _get_latest_file_ids(records)
        if merge_commits := self.versions.commits()[1:]:
            merged_files = _get_latest_file_ids(
                self.versions.read(merge_commits)
            ).withColumnRenamed("newest_file", "merged_file")
            latest_files = skew_join(
                latest_files,
                merged_files,
                INVOICE_KEY,
                "left_anti",
                F.col("merged_file") >= F.col("newest_file"),
            )
        lines = skew_join(
            records,
            latest_files,
            INVOICE_KEY,
            "left_semi",
            F.col("file_id") == F.col("newest_file"),
        )
        self.versions.append(lines.select(*LINE_COLUMNS), self.versions.next_commit())

    def lines(self) -> DataFrame:
        """Return the lines of each invoice's current version."""
        stored = self.versions.read().drop(COMMIT_COLUMN)
        if not (merge_commits := self.versions.commits()[1:]):
            return stored
        is_superseded = ~F.col("file_id").eqNullSafe(F.col("newest_file"))
        return skew_join(
            stored,
            _get_latest_file_ids(self.versions.read(merge_commits)),
            INVOICE_KEY,
            "left_anti",
            is_superseded,
        )

    def invoices(self) -> DataFrame:
        """Return each current invoice's line count, net amount and action (``kept``, ``replaced`` or ``inserted``)."""
        versions = (
            self.versions.read()
            .groupBy(*INVOICE_KEY, "file_id")
            .agg(
                F.count("*").alias("line_count"),
                sum_money("net_amount").alias("net_amount"),
                F.max(COMMIT_COLUMN).alias(COMMIT_COLUMN),
            )
        )
        action = (
            F.when(F.max(COMMIT_COLUMN) == 0, "kept")
            .when(F.min(COMMIT_COLUMN) == 0, "replaced")
            .otherwise("inserted")
        )
        return versions.groupBy(*INVOICE_KEY).agg(
            *(
                F.max_by(name, COMMIT_COLUMN).alias(name)
                for name in ("line_count", "net_amount", "file_id")
            ),
            action.alias("action"),
        )


def _get_latest_file_ids(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*INVOICE_KEY).agg(F.max("file_id").alias("newest_file"))
