"""Parquet tables with atomic writes.

Spark writes to a staging folder, which is then renamed. This is atomic wherever directory renames are:
on HDFS, shared POSIX file systems and object stores with a hierarchical namespace. Each table assumes a
single writer at a time. Data written by earlier runs is never deleted.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from patronage.operators.ordering import keep_first
from patronage.operators.reshape import union_all
from patronage.paths import ScratchFolder, SharedPath

COUNTRY_PARTITION_COLUMNS = ("country_code",)
COMMIT_COLUMN = "commit"
REPLACED_DIR = "_replaced"
SCHEMA_FILE = "_schema.json"
_PENDING_BACKUP_DIR = "_making_way"
_BUCKET_COLUMN = "key_bucket"


def publish(staged: SharedPath, target: SharedPath) -> None:
    """Rename staged output to ``target``. Existing output is archived under ``_replaced``, or restored on failure."""
    _archive_or_restore_backup(target)
    try:
        if target.exists():
            target.move_to(target.parent / _PENDING_BACKUP_DIR / target.name)
        staged.move_to(target)
    finally:
        _archive_or_restore_backup(target)


def recover_outputs(folder: SharedPath) -> None:
    """Restore any output in ``folder`` left missing by a crash between the two renames in ``publish``."""
    for name in (folder / _PENDING_BACKUP_DIR).names():
        _archive_or_restore_backup(folder / name)


def _archive_or_restore_backup(target: SharedPath) -> None:
    backup_path = target.parent / _PENDING_BACKUP_DIR / target.name
    if backup_path.exists():
        archive_path = (
            target.parent
            / REPLACED_DIR
            / f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
            / target.name
        )
        backup_path.move_to(archive_path if target.exists() else target)


def _write_to_staging(
    rows: DataFrame, parent: SharedPath, partition_by: Sequence[str]
) -> SharedPath:
    staging_dir = ScratchFolder(parent, "_staging")
    rows.write.partitionBy(*partition_by).parquet(str(staging_dir))
    # Store the schema explicitly: an empty partitioned table has no Parquet file to infer it from.
    (staging_dir / SCHEMA_FILE).write_bytes(rows.schema.json().encode())
    return staging_dir


def _read_stored_schema(folder: SharedPath) -> StructType:
    return StructType.fromJson(json.loads((folder / SCHEMA_FILE).read_bytes()))


def replace_table(
    rows: DataFrame, path: SharedPath, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the stored table."""
    publish(_write_to_staging(rows, path.parent, partition_by), path)
    return read_table(path)


def replace_file(content: bytes, path: SharedPath) -> None:
    """Overwrite the file at ``path`` with ``content``, such as a small serialized model."""
    staging_dir = ScratchFolder(path.parent, "_staging")
    (staging_dir / path.name).write_bytes(content)
    publish(staging_dir / path.name, path)
    staging_dir.discard()


def read_table(path: SharedPath) -> DataFrame:
    """Read a table written by ``replace_table``."""
    schema = _read_stored_schema(path)
    return path.spark.read.schema(schema).parquet(path.pattern).select(*schema.names)


class AppendTable:
    """An append-only table of numbered commits, each stored in a ``commit=N`` folder.

    Appends are idempotent: writing an existing commit is a no-op, so retrying a failed step adds no duplicates.
    """

    def __init__(self, path: SharedPath, partition_by: Sequence[str] = ()) -> None:
        self.path = path
        self.partition_by = partition_by

    def commits(self, before: int | None = None) -> list[int]:
        """Return the existing commit IDs in ascending order, optionally only those below ``before``."""
        commit_ids = sorted(int(name.partition("=")[2]) for name in self.path.names())
        return [
            commit_id
            for commit_id in commit_ids
            if before is None or commit_id < before
        ]

    def next_commit(self) -> int:
        return max(self.commits(), default=-1) + 1

    def append(self, rows: DataFrame, commit: int) -> None:
        target = self._folder(commit)
        if not target.exists():
            _write_to_staging(rows, self.path, self.partition_by).move_to(target)

    def read(self, commits: Sequence[int] | None = None) -> DataFrame:
        """Read the given commits (all by default), with each row's commit ID in the ``commit`` column."""
        folders = [
            self._folder(commit_id)
            for commit_id in (self.commits() if commits is None else commits)
        ]
        if not folders:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        schema = _read_stored_schema(folders[-1]).add(COMMIT_COLUMN, LongType())
        reader = self.path.spark.read.schema(schema).option("basePath", str(self.path))
        return reader.parquet(*(folder.pattern for folder in folders)).select(
            *schema.names
        )

    def _folder(self, commit: int) -> SharedPath:
        return self.path / f"{COMMIT_COLUMN}={commit}"


class UpsertTable:
    """A merge-on-read table with one row per key, whose upserts write only the changed rows.

    Reads return the latest row for each key. A full snapshot is written every ``snapshot_every`` commits,
    which limits how many commits a read has to merge. With ``buckets`` > 1, keys are hash-partitioned into
    that many folders, so lookups scan only the matching buckets. The bucket count must never change.
    """

    def __init__(
        self,
        path: SharedPath,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        snapshot_every: int = 20,
        buckets: int = 1,
    ) -> None:
        self.keys = list(keys)
        self.buckets = buckets
        partition_by = [*partition_by, _BUCKET_COLUMN] if buckets > 1 else partition_by
        self.changes = AppendTable(path / "changes", partition_by)
        self.snapshots = AppendTable(path / "snapshots", partition_by)
        self.snapshot_every = snapshot_every

    def commits(self, before: int | None = None) -> list[int]:
        return self.changes.commits(before)

    def next_commit(self) -> int:
        return self.changes.next_commit()

    def upsert(self, rows: DataFrame, commit: int | None = None) -> None:
        """Upsert ``rows``, which must be unique by key, as the given commit (the next one by default)."""
        commit = self.next_commit() if commit is None else commit
        self.changes.append(self._bucketed(rows), commit)
        if len(self._parts(commit + 1)[1]) >= self.snapshot_every:
            self.snapshots.append(self._bucketed(self.read(before=commit + 1)), commit)

    def accumulate(self, increments_df: DataFrame, commit: int) -> None:
        """Add the non-key columns of ``increments_df`` to the stored totals for each key."""
        if self.commits(before=commit):
            totals = {
                name: (F.col(name) + F.zeroifnull(f"stored.{name}")).cast(dtype)
                for name, dtype in increments_df.dtypes
                if name not in self.keys
            }
            increments_df = (
                self.with_stored(increments_df, commit)
                .withColumns(totals)
                .drop("stored")
            )
        self.upsert(increments_df, commit)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state before the given commit."""
        return self._newest(self._versions(before), self.keys, before)

    def with_stored(self, rows: DataFrame, before: int) -> DataFrame:
        """Add a ``stored`` struct column with each key's latest row before the given commit. The join is null-safe.

        A semi join filters out other keys first, so for small inputs the table is scanned but not shuffled.
        """
        keyed_df = rows.withColumn("_key", F.struct(*self.keys))
        versions_df = self._versions(before).withColumn("_key", F.struct(*self.keys))
        if self.buckets > 1:
            bucket_ids = [
                bucket for (bucket,) in rows.select(self._bucket()).distinct().collect()
            ]
            versions_df = versions_df.filter(F.col(_BUCKET_COLUMN).isin(bucket_ids))
        latest_df = self._newest(
            versions_df.join(keyed_df, "_key", "left_semi"), ["_key"], before
        )
        stored_df = latest_df.select(
            "_key", F.struct(*latest_df.drop("_key").columns).alias("stored")
        )
        return keyed_df.join(stored_df, "_key", "left").drop("_key")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets))

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(_BUCKET_COLUMN, self._bucket()).hint(
                "rebalance", _BUCKET_COLUMN
            )
            if self.buckets > 1
            else rows
        )

    def _versions(self, before: int | None) -> DataFrame:
        table_commits = zip((self.snapshots, self.changes), self._parts(before))
        dfs = [table.read(commits) for table, commits in table_commits if commits]
        if not dfs:
            raise FileNotFoundError(f"nothing has been written to {self.changes.path}")
        return union_all(dfs)

    def _newest(
        self, versions_df: DataFrame, keys: Sequence[str], before: int | None
    ) -> DataFrame:
        needs_dedup = sum(map(len, self._parts(before))) > 1
        return (
            keep_first(versions_df, keys, -F.col(COMMIT_COLUMN))
            if needs_dedup
            else versions_df
        ).drop(COMMIT_COLUMN, _BUCKET_COLUMN)

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the commit IDs of the latest snapshot, if any, and of the changes after it."""
        snapshot = self.snapshots.commits(before)[-1:]
        return snapshot, [
            commit_id
            for commit_id in self.commits(before)
            if not snapshot or commit_id > snapshot[0]
        ]
