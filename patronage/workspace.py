"""Shared scratch storage that lets intermediate results survive the loss of an executor."""

from __future__ import annotations

import io
import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from patronage.paths import ScratchFolder, SharedPath
from patronage.session import default_options

# Shuffle files are never read again once a step's result is materialized.
_SHUFFLE_CLEANUP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Row groups are not splittable, so small ones give readers finer control over the input size per task.
ROW_GROUP_BYTES = 8 << 20
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def get_shared_folder(spark: SparkSession) -> SharedPath:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="patronage-"))
        folder = sc.getCheckpointDir()
    return SharedPath(spark, folder)


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> SharedPath:
    """Return the ``chosen`` path if given, otherwise a unique path under the shared folder."""
    return (
        SharedPath(spark, chosen)
        if chosen
        else get_shared_folder(spark) / f"output-{uuid4().hex}"
    )


def ship_package(spark: SparkSession) -> None:
    """Zip and distribute this package so that tasks can import it on executors where it is not installed."""
    package_dir = Path(__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = ScratchFolder(get_shared_folder(spark), "code")
    zip_path = folder / f"{folder.name}.zip"
    zip_path.write_bytes(buffer.getvalue())
    folder.discard_at_exit()
    spark.sparkContext.addPyFile(str(zip_path.parent / zip_path.name))
    _shipped_contexts.add(spark.sparkContext)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage. The files are retained until the application exits.

    Uses Parquet rather than a checkpoint so that downstream reads get column pruning and accurate size statistics.
    ``compression`` overrides the session's Parquet codec.
    """
    folder = ScratchFolder(get_shared_folder(rows.sparkSession), "stage")
    materialized_df = _write_and_reload(folder, rows, compression)
    folder.discard_at_exit()
    return materialized_df


@contextmanager
def materialized(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like ``materialize``, but read the result through ``spark`` and delete it when the ``with`` block exits."""
    folder = ScratchFolder(get_shared_folder(spark), "stage")
    try:
        yield _write_and_reload(folder, rows)
    finally:
        folder.discard()


class StagingArea:
    """Context manager that tracks the intermediate results of a computation and deletes them on exit.

    Calling the instance stages a DataFrame in the same way as ``materialize``. Results that are needed after the
    ``with`` block must be passed to ``keep`` or ``materialize``.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, ScratchFolder] = {}

    def __enter__(self) -> StagingArea:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def __call__(self, rows: DataFrame) -> DataFrame:
        folder = ScratchFolder(get_shared_folder(self._spark), "stage")
        try:
            with default_options(rows.sparkSession, _SHUFFLE_CLEANUP_OPTIONS):
                staged_df = _write_and_reload(folder, rows)
        except BaseException:
            folder.discard()
            raise
        self._folders[staged_df] = folder
        return staged_df

    def keep(self, staged_df: DataFrame) -> DataFrame:
        """Retain a staged result beyond the ``with`` block, until the application exits."""
        self._folders.pop(staged_df).discard_at_exit()
        return staged_df

    def release(self, *staged_dfs: DataFrame) -> None:
        """Delete staged results that are no longer needed, without waiting for the ``with`` block to exit."""
        for df in staged_dfs:
            self._folders.pop(df).discard()


def _write_and_reload(
    folder: ScratchFolder, rows: DataFrame, compression: str | None = None
) -> DataFrame:
    rows.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        str(folder), compression=compression
    )
    return folder.spark.read.schema(rows.schema).parquet(folder.pattern)
