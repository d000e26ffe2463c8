"""Per-country CSV exports, ``{name}_{country}.csv``, sorted and written in the shop's CSV dialect.

A single Spark job writes all countries to a staging folder. Each country is then published by
renaming, so readers never see a partial export and other countries' exports are unaffected.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.operators.reshape import union_all
from patronage.operators.spreading import repartition_by_range
from patronage.paths import ScratchFolder, SharedPath
from patronage.reporting import create_local_df
from patronage.sources.dialect import SHOP_DIALECT, CsvDialect
from patronage.sources.tables import publish


@dataclass(frozen=True)
class ExportSpec:
    """An export's contract with its consumers: name, DDL schema and SQL sort expressions."""

    name: str
    fields: str
    order: Sequence[str] = ("customer_id",)

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.fields).names


@dataclass(frozen=True)
class ExportFolder:
    """Output location and format for exports. Characters that cannot be encoded are written as ``?``.

    An export is a folder of ordered part files, each with a header, written in parallel.
    ``single_file`` produces one plain file for consumers that need it, using a single task per country.
    """

    root: SharedPath
    single_file: bool = False
    dialect: CsvDialect = SHOP_DIALECT
    names: Mapping[str, str] = field(default_factory=dict)

    def file_name(self, export: ExportSpec, country: str) -> str:
        """Return a country's file name from the template in ``names``, defaulting to ``{name}_{country}.csv``."""
        name = self.names.get(export.name, f"{export.name}_{{country}}.csv").replace(
            "{country}", country
        )
        if not country or "/" in name:
            raise ValueError(f"{name!r} cannot be a file name")
        return name

    def write(
        self, df: DataFrame, export: ExportSpec, countries: Collection[str] = ()
    ) -> dict[str, str]:
        """Publish the export for every country in ``df`` or ``countries``, and return the paths by country."""
        staged = self.stage(df, export)
        paths = {
            country: staged.publish(country)
            for country in sorted({*staged.folders, *countries})
        }
        staged.scratch.discard()
        return paths

    def stage(self, df: DataFrame, export: ExportSpec) -> StagedExport:
        """Write the export to a staging folder. Part files are read whole, so their number scales with row count."""
        sort_columns = [F.col("country_code"), *map(F.expr, export.order)]
        partitioned_df = (
            df.repartition("country_code")
            if self.single_file
            else repartition_by_range(df, sort_columns, df.count())
        )
        writer = (
            partitioned_df.sortWithinPartitions(*sort_columns)
            .select("country_code", *export.columns)
            .write
        )
        if self.single_file:
            writer = writer.option("maxRecordsPerFile", 0)
        staging_dir = ScratchFolder(self.root, "_staging")
        writer.options(**self.dialect.options(df.sparkSession)).partitionBy(
            "country_code"
        ).csv(str(staging_dir))
        partition_dirs = {
            unquote(name.partition("=")[2]): staging_dir / name
            for name in staging_dir.names()
        }
        return StagedExport(self, export, staging_dir, partition_dirs)

    def read(self, export: ExportSpec, countries: Collection[str]) -> DataFrame:
        """Read the given countries' exports as typed records. Empty fields are read as null."""
        return self._records(export, countries).select("country_code", *export.columns)

    def read_numbered(
        self, export: ExportSpec, countries: Collection[str]
    ) -> DataFrame:
        """Like ``read``, but add each record's ``file_name`` and its 1-based ``record_no`` within that export."""
        records_df = self._records(export, countries)
        part_keys = ["country_code", "_piece"]
        part_window = Window.partitionBy("country_code").orderBy(
            F.length("_piece"), "_piece"
        )
        offsets_df = (
            records_df.groupBy(*part_keys)
            .count()
            .select(
                *part_keys,
                (F.sum("count").over(part_window) - F.col("count")).alias("_earlier"),
            )
        )
        joined_df = records_df.join(
            F.broadcast(offsets_df), part_keys
        ).withColumnRenamed("_earlier", "record_no")
        return _add_record_numbers(
            joined_df.select("country_code", "file_name", "record_no", *export.columns)
        )

    def _records(self, export: ExportSpec, countries: Collection[str]) -> DataFrame:
        spark = self.root.spark
        if not countries:
            return create_local_df(
                spark,
                [],
                f"{export.fields}, country_code string, file_name string, _piece string",
            )
        reader = spark.read.schema(export.fields).options(
            **self.dialect.options(spark), lineSep="\n", mode="FAILFAST"
        )
        return union_all(
            reader.csv(
                (self.root / self.file_name(export, country)).pattern
            ).withColumns(
                {
                    "country_code": F.lit(country),
                    "file_name": F.lit(self.file_name(export, country)),
                    "_piece": F.col("_metadata.file_name"),
                }
            )
            for country in countries
        )


def _add_record_numbers(df: DataFrame) -> DataFrame:
    """Add each record's position in its part file to ``record_no``, which holds the record count of earlier parts.

    A single task reads each part file sequentially, so no shuffle or sort is needed.
    """

    def number_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_record_no = {}
        for batch in filter(len, batches):
            countries = batch["country_code"]
            offsets = batch["record_no"].to_numpy()
            part_boundaries = np.diff(offsets) | np.diff(
                countries.dictionary_encode().indices.to_numpy()
            )
            record_numbers = np.empty(len(batch), np.int64)
            for start, end in pairwise(
                [0, *(np.flatnonzero(part_boundaries) + 1), len(batch)]
            ):
                part_key = countries[start].as_py(), offsets[start]
                record_numbers[start:end] = last_record_no.get(
                    part_key, offsets[start]
                ) + np.arange(1, end - start + 1)
                last_record_no[part_key] = record_numbers[end - 1]
            yield batch.set_column(
                batch.schema.get_field_index("record_no"),
                "record_no",
                pa.array(record_numbers),
            )

    return df.mapInArrow(number_records, df.schema)


@dataclass(frozen=True)
class StagedExport:
    """An export that is written but not yet published. ``folders`` maps each country to its partition directory."""

    destination: ExportFolder
    export: ExportSpec
    scratch: ScratchFolder
    folders: Mapping[str, SharedPath]

    def publish(self, country: str) -> str:
        """Move one country's export to its final path. A country with no rows gets a header-only file."""
        name = self.destination.file_name(self.export, country)
        folder = self.folders.get(country)
        if folder is None:
            dialect = self.destination.dialect
            folder = self.scratch / name
            header = dialect.separator.join(self.export.columns) + "\n"
            (folder / "part-00000.csv").write_bytes(header.encode(dialect.encoding))
        target = self.destination.root / name
        publish(
            folder / folder.names()[0] if self.destination.single_file else folder,
            target,
        )
        return str(target)
