"""Readers for the six source tables, and writers for exports and output tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from patronage.paths import SharedPath
from patronage.settings import QUARTER_CLOSE, Settings
from patronage.sources.base import MissingInput, Sources
from patronage.sources.csv_folders import CsvFolders
from patronage.sources.dialect import SHOP_DIALECT, CsvDialect
from patronage.sources.parquet_tables import ParquetTables

__all__ = ["CsvFolders", "MissingInput", "ParquetTables", "Sources", "open_sources"]


def open_sources(
    spark: SparkSession,
    root: str,
    settings: Settings = QUARTER_CLOSE,
    dialect: CsvDialect = SHOP_DIALECT,
) -> Sources:
    """Open the sources under ``root`` as Parquet tables if any exist, otherwise as per-country CSV folders.

    Date formats and file names are taken from ``settings``.
    """
    folder = SharedPath(spark, root)
    if not folder.is_folder():
        raise MissingInput(f"{root} is not a folder")
    return (
        ParquetTables(folder, settings)
        if ParquetTables.lie_in(folder)
        else CsvFolders(folder, settings, dialect)
    )
