"""The customer master: one current record per account, updated from delivered address files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.aggregates import first_known, last_non_null
from patronage.maintenance.quarantine import RecordQuarantine
from patronage.operators.joins import skew_join
from patronage.paths import SharedPath
from patronage.plans.accounts import ACCOUNT_KEYS, group_by_account
from patronage.sources.schemas import ADDRESSES, SOURCE_COLUMNS
from patronage.sources.tables import COUNTRY_PARTITION_COLUMNS, UpsertTable

ATTRIBUTE_COLUMNS = tuple(
    name for name in SOURCE_COLUMNS[ADDRESSES] if name != "customer_id"
)


class CustomerMaster:
    """Upserts customer records: non-null values overwrite stored ones, nulls keep them, new accounts are inserted."""

    def __init__(self, folder: SharedPath) -> None:
        self.table = UpsertTable(
            folder / "master", ACCOUNT_KEYS, COUNTRY_PARTITION_COLUMNS
        )
        self.quarantine = RecordQuarantine(folder / "quarantine")

    def create(self, addresses: DataFrame) -> None:
        """Initialize the master with the first non-null value of each customer attribute. No-op if it exists."""
        initial = group_by_account(addresses).agg(*map(first_known, ATTRIBUTE_COLUMNS))
        self.table.upsert(
            initial.withColumn("last_file_id", F.lit(None).cast("bigint")), commit=0
        )

    def apply(self, records: DataFrame) -> None:
        """Upsert delivered records in ``file_id`` and ``record_no`` order. Deliveries are applied as they arrive.

        A record from a file that is not newer than the account's ``last_file_id`` is skipped as already
        applied, so replaying old files cannot undo later changes.
        """
        self.quarantine.add(records.filter(F.col("customer_id").isNull()), "missing_id")
        commit = self.table.next_commit()
        order_key = F.struct("file_id", "record_no")
        watermarks = self.table.read().select(*ACCOUNT_KEYS, "last_file_id").dropna()
        new_records = skew_join(
            records,
            watermarks,
            ACCOUNT_KEYS,
            "left_anti",
            F.col("file_id") <= F.col("last_file_id"),
        )
        latest_values = group_by_account(new_records).agg(
            *(last_non_null(name, order_key) for name in ATTRIBUTE_COLUMNS),
            F.max("file_id").alias("last_file_id"),
        )
        changes = self.table.with_stored(latest_values, commit)
        merged = changes.withColumns(
            {name: F.coalesce(name, f"stored.{name}") for name in ATTRIBUTE_COLUMNS}
        )
        self.table.upsert(merged.drop("stored"), commit)

    def with_actions(self) -> DataFrame:
        """Return the master with each row marked ``inserted``, ``updated`` or ``unchanged`` since the initial load."""
        initial = self.table.read(before=1).select(
            *ACCOUNT_KEYS, F.struct(*ATTRIBUTE_COLUMNS).alias("at_start")
        )
        initial_values = F.col("at_start")
        action = F.when(initial_values.isNull(), "inserted").when(
            initial_values == F.struct(*ATTRIBUTE_COLUMNS), "unchanged"
        )
        return (
            self.table.read()
            .join(initial, ACCOUNT_KEYS, "left")
            .select(
                *ACCOUNT_KEYS,
                *ATTRIBUTE_COLUMNS,
                action.otherwise("updated").alias("action"),
                "last_file_id",
            )
        )
