"""Quarantine for delivered records that cannot be applied and need manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.sources.tables import AppendTable


class RecordQuarantine(AppendTable):
    """Stores each rejected record once, even if its file is reprocessed."""

    def add(self, records: DataFrame, reason: str) -> None:
        if self.commits():
            records = records.join(self.read(), ["file_id", "record_no"], "left_anti")
        self.append(records.withColumn("reason", F.lit(reason)), self.next_commit())
