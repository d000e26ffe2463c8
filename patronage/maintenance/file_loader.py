"""Exactly-once ingestion of delivered files into one typed table per source."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.reshape import union_with_label
from patronage.paths import SharedPath
from patronage.plans.accounts import ACCOUNT_KEYS
from patronage.session import run_concurrently
from patronage.sources.deliveries import STATUS_OK, validate_files, extract_raw_fields
from patronage.sources.schemas import SOURCE_COLUMNS, typed
from patronage.sources.tables import COUNTRY_PARTITION_COLUMNS, AppendTable
from patronage.workspace import materialize, materialized


class FileLoader:
    """Records each load's files in a write-ahead ledger, then writes every table under the same commit number.

    An interrupted load is completed from its ledger entry before the next one starts. File contents are
    read twice: once for validation and once to parse all sources together.
    """

    def __init__(self, folder: SharedPath) -> None:
        self.ledger = AppendTable(folder / "ledger")
        self.quarantine = AppendTable(folder / "quarantine")
        self.tables = {
            table: AppendTable(folder / table, COUNTRY_PARTITION_COLUMNS)
            for table in SOURCE_COLUMNS
        }

    def load(self, files: DataFrame) -> None:
        """Load the files not yet in the ledger. ``files`` must still include those of any interrupted load."""
        new_files = files
        if commits := self.ledger.commits():
            if any(
                commits[-1] not in table.commits()
                for table in (self.quarantine, *self.tables.values())
            ):
                pending_files = self.ledger.read(commits[-1:])
                if not pending_files.join(files, "file_id", "left_anti").isEmpty():
                    raise ValueError(
                        f"load {commits[-1]} was stopped and some of its files are gone"
                    )
                self._write_tables(_filter_files(files, pending_files), commits[-1])
            new_ids = files.select("file_id").join(
                self.ledger.read(), "file_id", "left_anti"
            )
            if new_ids.isEmpty():
                return
            new_files = _filter_files(files, new_ids)
        commit = self.ledger.next_commit()
        validated = validate_files(
            new_files.withColumn("rejected_bytes", F.col("file_bytes"))
        )
        rejected_bytes = F.when(F.col("status") != STATUS_OK, F.col("rejected_bytes"))
        self.ledger.append(
            validated.withColumn("rejected_bytes", rejected_bytes), commit
        )
        self._write_tables(new_files, commit)

    def summary(self) -> DataFrame:
        """Count loaded and rejected files, stored records, null ids and accounts per source and country."""
        keys = ["source_table", "country_code"]
        is_loaded = F.col("status") == STATUS_OK
        file_counts = (
            self.ledger.read()
            .dropna(subset=keys)
            .groupBy(*keys)
            .agg(
                F.count_if(is_loaded).alias("files_loaded"),
                F.count_if(~is_loaded).alias("files_rejected"),
            )
        )
        stored = union_with_label(
            {
                name: table.read().select(*ACCOUNT_KEYS)
                for name, table in self.tables.items()
            },
            "source_table",
        )
        record_counts = stored.groupBy(*keys).agg(
            F.count("*").alias("records"),
            F.count_if(F.col("customer_id").isNull()).alias("null_ids"),
            F.count_distinct("customer_id").alias("accounts"),
        )
        return file_counts.join(record_counts, keys, "left").fillna(0)

    def _write_tables(self, files: DataFrame, commit: int) -> None:
        rejected = self.ledger.read([commit]).filter(F.col("status") != STATUS_OK)
        renamed = rejected.withColumnsRenamed(
            {"rejected_bytes": "file_bytes", "status": "reason"}
        )
        writes = [
            partial(
                self.quarantine.append,
                renamed.select(*files.columns, "reason", "missing_columns"),
                commit,
            )
        ]
        with materialized(
            extract_raw_fields(files, SOURCE_COLUMNS), files.sparkSession
        ) as records:
            metadata_columns = [
                *records.columns[: records.columns.index("source_table")],
                "country_code",
            ]
            for name, table in self.tables.items():
                table_records = records.filter(F.col("source_table") == name).select(
                    *metadata_columns, *SOURCE_COLUMNS[name]
                )
                writes.append(partial(table.append, typed(table_records), commit))
            run_concurrently(files.sparkSession, writes)


def _filter_files(files: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Filter ``files`` to the selected ids. These are usually contiguous, so a range filter avoids joining the files."""
    in_range = files.filter(
        F.col("file_id").between(
            *selected_ids.agg(F.min("file_id"), F.max("file_id")).first()
        )
    )
    excluded_ids = in_range.select("file_id").join(selected_ids, "file_id", "left_anti")
    return (
        in_range
        if excluded_ids.isEmpty()
        else in_range.join(materialize(excluded_ids), "file_id", "left_anti")
    )
