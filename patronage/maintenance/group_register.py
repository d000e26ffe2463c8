"""The customer group table, refreshed from the computed classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.paths import SharedPath
from patronage.plans.accounts import ACCOUNT_KEYS
from patronage.plans.rfm import deduplicate_groups
from patronage.sources.tables import COUNTRY_PARTITION_COLUMNS, UpsertTable
from patronage.workspace import materialize


class CustomerGroupTable:
    """Stores one group per account. Accounts that are not reclassified keep their manually assigned group."""

    def __init__(self, folder: SharedPath) -> None:
        self.table = UpsertTable(folder, ACCOUNT_KEYS, COUNTRY_PARTITION_COLUMNS)

    def create(self, groups: DataFrame) -> None:
        """Initialize the table with each account's manually assigned group. No-op if it exists."""
        self.table.upsert(deduplicate_groups(groups), commit=0)

    def refresh(self, computed_groups: DataFrame) -> DataFrame:
        """Upsert new and changed groups, and return every account's previous group, new group and ``action``."""
        stored = self.table.read().select(
            *ACCOUNT_KEYS,
            F.col("customer_group").alias("previous_group"),
            F.lit(True).alias("was_stored"),
        )
        previous_group = F.col("previous_group")
        new_group = F.col("customer_group")
        action = (
            F.when(F.col("was_stored").isNull(), "inserted")
            .when(new_group.isNull(), "kept")
            .when(new_group == previous_group, "unchanged")
            .otherwise("updated")
        )
        result = materialize(
            stored.join(computed_groups, ACCOUNT_KEYS, "full").select(
                *ACCOUNT_KEYS,
                previous_group,
                F.coalesce(new_group, previous_group).alias("customer_group"),
                action.alias("action"),
            )
        )
        self.table.upsert(
            result.filter(F.col("action").isin("inserted", "updated")).select(
                *ACCOUNT_KEYS, new_group
            )
        )
        return result
