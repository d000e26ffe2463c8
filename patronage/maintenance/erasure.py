"""Erase dormant accounts from the stored source tables, retaining their transactions without a customer reference."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.text import clean_customer_id, id_from_reference
from patronage.operators.joins import skew_join
from patronage.operators.reshape import union_all
from patronage.paths import ScratchFolder, SharedPath
from patronage.plans.accounts import ACCOUNT_KEYS, group_by_account
from patronage.reporting import log
from patronage.settings import Settings
from patronage.sources import ParquetTables, Sources
from patronage.sources.schemas import (
    ADDRESSES,
    ADVERTISING,
    EMAILS,
    GROUPS,
    PREFERENCES,
    TRANSACTIONS,
)
from patronage.sources.tables import REPLACED_DIR, publish, recover_outputs
from patronage.workspace import StagingArea

# The tables that identify dormant accounts are purged last, so an interrupted purge can still find them on retry.
PURGE_ORDER = (EMAILS, ADVERTISING, PREFERENCES, GROUPS, ADDRESSES, TRANSACTIONS)


def find_dormant_accounts(
    addresses: DataFrame, transactions: DataFrame, limit: date
) -> DataFrame:
    """Return accounts last registered or transacting before ``limit``. Accounts with no dates are excluded."""
    activity_date = F.coalesce("registration_date", "transaction_date")
    last_activity = group_by_account(union_all([addresses, transactions])).agg(
        F.max(activity_date).alias("last_active")
    )
    return last_activity.filter(F.col("last_active") < limit).select(*ACCOUNT_KEYS)


class SourceStore:
    """A copy of the six source tables, laid out like an input root, from which accounts are erased.

    The library only deletes data it wrote in the same run. A table written by this purge is therefore permanently
    deleted when replaced, while one from an earlier run is moved to ``_replaced`` with a warning to remove it manually.
    """

    def __init__(self, folder: SharedPath, settings: Settings) -> None:
        self.folder = folder
        self.settings = settings

    def read(self) -> ParquetTables:
        """Return the currently stored tables."""
        return ParquetTables(self.folder, self.settings)

    def purge(self, sources: Sources, limit: date) -> dict[str, dict[str, int]]:
        """Copy any missing source tables, erase dormant accounts, and return affected row counts by table and country.

        The customer reference is set to null in their transactions, and their other rows are deleted. Each table is
        replaced atomically, and tables with nothing to erase are not rewritten.
        """
        recover_outputs(self.folder)
        staging_dir = ScratchFolder(self.folder, "_arrived")
        erased_counts = {}
        try:
            table_roots = {
                table: self._place_of(table, sources, staging_dir)
                for table in PURGE_ORDER
            }
            tables = {
                table: ParquetTables(root, self.settings)
                for table, root in table_roots.items()
            }
            with StagingArea(self.folder.spark) as stage:
                dormant_accounts = stage(
                    find_dormant_accounts(
                        tables[ADDRESSES].addresses,
                        tables[TRANSACTIONS].transactions,
                        limit,
                    )
                )
                for table, root in table_roots.items():
                    erased_counts[table] = self._purge_table(
                        table, root, dormant_accounts, staging_dir / "purged"
                    )
        finally:
            staging_dir.discard()
        if (self.folder / REPLACED_DIR).names():
            log.warning(
                "erased data remains in %s until that folder is removed",
                self.folder / REPLACED_DIR,
            )
        return erased_counts

    def _place_of(
        self, table: str, sources: Sources, staging_dir: SharedPath
    ) -> SharedPath:
        if (self.folder / f"{table}.parquet").exists():
            return self.folder
        sources.raw(table).write.parquet(str(staging_dir / f"{table}.parquet"))
        return staging_dir

    def _purge_table(
        self,
        table: str,
        place: SharedPath,
        dormant_accounts: DataFrame,
        scratch_dir: SharedPath,
    ) -> dict[str, int]:
        raw = ParquetTables(place).raw(table)
        file_name = f"{table}.parquet"
        is_transactions = table == TRANSACTIONS
        account_id = (
            id_from_reference(F.col("customer_reference"))
            if is_transactions
            else clean_customer_id(F.col("customer_id"))
        )
        dormant_keys = dormant_accounts.select(
            "country_code",
            F.col("customer_id").alias("account"),
            F.lit(True).alias("dormant"),
        )
        flagged = skew_join(
            raw.withColumn("account", account_id),
            dormant_keys,
            ["country_code", "account"],
            "left",
        )
        counts = dict(
            flagged.filter("dormant").groupBy("country_code").count().collect()
        )
        if counts:
            is_retained = F.isnull("dormant")
            redacted_reference = F.when(is_retained, F.col("customer_reference"))
            remaining = (
                flagged.withColumn("customer_reference", redacted_reference)
                if is_transactions
                else flagged.filter(is_retained)
            )
            remaining.select(*raw.columns).write.parquet(str(scratch_dir / file_name))
            place = scratch_dir
        if place is not self.folder:
            publish(place / file_name, self.folder / file_name)
        log.info(
            "%s rows %s: %s",
            table,
            "blanked" if is_transactions else "deleted",
            dict(sorted(counts.items())),
        )
        return counts
