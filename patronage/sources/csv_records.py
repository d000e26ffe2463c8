"""Split CSV files of any size into records in parallel, with support for multiline quoted fields.

A task that starts mid-file cannot tell whether it is inside a quoted field. The first scan therefore computes each
block's ending quote state for both possible starting states, and the driver resolves these in file order. The second
scan assembles lines into records. Only records that span a block or batch boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.reshape import union_all
from patronage.paths import SharedPath
from patronage.session import default_options
from patronage.sources.dialect import CsvDialect
from patronage.workspace import materialize, ship_package

_FRAGMENT_SCHEMA = "file int, row_seq long, record string, is_header boolean, begins boolean, ends boolean"


class _Block(NamedTuple):
    file: int
    first_line: int
    lines: int
    starts_inside: bool
    header_line: int


def parse_records(
    files: Sequence[SharedPath],
    dialect: CsvDialect,
    parse_fields: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Materialize and return the files' non-empty records, with the columns added by ``parse_fields``.

    Each row has ``file`` (an index into ``files``), ``row_seq`` (its starting line number, counted across all files)
    and ``is_header``. ``parse_fields`` reads the text from ``record`` and must preserve rows where it is null.
    """
    spark = files[0].spark
    lines = union_all(
        _read_lines(path, file_index, dialect) for file_index, path in enumerate(files)
    )
    # Both scans must produce the same file splits, even if executors are added or removed between them.
    with default_options(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    ):
        blocks = _resolve_block_states(lines, files)
        broadcast_blocks = spark.sparkContext.broadcast(blocks)
        ship_package(spark)
        flagged_lines = lines.select("block", "line", "opens", "stays")
        assembled = flagged_lines.mapInArrow(
            lambda batches: _assemble_records(batches, broadcast_blocks.value),
            _FRAGMENT_SCHEMA,
        )
        is_complete = F.col("begins") & F.col("ends")
        text = F.col("record")
        classified = assembled.withColumns(
            {
                "record": F.when(is_complete, text),
                "fragment": F.when(~is_complete, text),
            }
        )
        materialized = materialize(parse_fields(classified).drop("record"), "zstd")

    records = materialized.filter(is_complete).drop("begins", "ends", "fragment")
    if materialized.filter(~is_complete).isEmpty():
        return records
    record_start = F.max(F.when(F.col("begins"), F.col("row_seq"))).over(
        Window.partitionBy("file").orderBy("row_seq")
    )
    fragments = materialized.filter(~is_complete).select(
        "file",
        "is_header",
        F.struct("row_seq", "fragment").alias("part"),
        record_start.alias("row_seq"),
    )
    reassembled = fragments.groupBy("file", "row_seq").agg(
        F.bool_or("is_header").alias("is_header"),
        F.array_join(F.sort_array(F.collect_list("part"))["fragment"], "\n").alias(
            "record"
        ),
    )
    return records.unionByName(materialize(parse_fields(reassembled).drop("record")))


def _read_lines(path: SharedPath, file_index: int, dialect: CsvDialect) -> DataFrame:
    """Read lines, flagging whether each ends inside quotes if it starts outside (``opens``) or inside (``stays``)."""
    part_name = F.col("_metadata.file_name")
    block_start = F.col("_metadata.file_block_start")
    lines = path.spark.read.text(path.pattern, lineSep="\n").select(
        F.lit(file_index).alias("file"),
        part_name.alias("piece"),
        block_start.alias("start"),
        F.xxhash64(F.lit(file_index), part_name, block_start).alias("block"),
        dialect.decode(path.spark, F.col("value").cast("binary")).alias("line"),
    )
    line = F.col("line")
    has_quote = line.contains('"')
    return lines.withColumns(
        {
            "opens": has_quote & dialect.ends_inside_quotes(line),
            "stays": ~has_quote
            | dialect.ends_inside_quotes(F.concat(F.lit('"'), line)),
        }
    )


def _resolve_block_states(
    lines: DataFrame, files: Sequence[SharedPath]
) -> dict[int, _Block]:
    """Resolve the starting quote state and line offset of each block.

    Collects one small row per block to the driver, which is less than Spark already holds to plan the scan.
    """
    line_id = F.col("place")
    opens = F.col("opens")
    stays = F.col("stays")
    block_stats = (
        lines.withColumn("place", F.monotonically_increasing_id())
        .groupBy("file", "piece", "start", "block")
        .agg(
            F.count("*").alias("lines"),
            (
                F.min(F.when(~F.col("line").isin("", "\r"), line_id)) - F.min(line_id)
            ).alias("first_filled"),
            # A line either sets the quote state regardless of its previous value, toggles it, or leaves it unchanged.
            F.max(F.when(opens == stays, line_id)).alias("settled_at"),
            F.max_by(opens, F.when(opens == stays, line_id)).alias("settled"),
            F.collect_list(F.when(opens & ~stays, line_id)).alias("flips"),
        )
    )
    toggles_since_reset = F.size(
        F.filter(
            "flips", lambda toggle_id: toggle_id > F.coalesce("settled_at", F.lit(-1))
        )
    )
    part_order = {
        (file_index, part_file.encoded_name): i
        for file_index, path in enumerate(files)
        for i, part_file in enumerate(path.entries())
    }
    block_rows = block_stats.withColumn("flips", toggles_since_reset).collect()
    block_rows.sort(key=lambda row: (row.file, part_order[row[:2]], row.start))

    blocks, first_line = {}, 0
    for _, part_rows in groupby(block_rows, key=lambda row: row[:2]):
        in_quotes, header_line = False, -1
        for row in part_rows:
            if header_line < 0 and row.first_filled is not None:
                header_line = first_line + row.first_filled
            blocks[row.block] = _Block(
                row.file, first_line, row.lines, in_quotes, header_line
            )
            in_quotes = (in_quotes if row.settled is None else row.settled) != (
                row.flips % 2 == 1
            )
            first_line += row.lines
    return blocks


def _assemble_records(
    batches: Iterable[pa.RecordBatch], blocks: Mapping[int, _Block]
) -> Iterator[pa.RecordBatch]:
    """Yield complete records, plus fragments of records that span a block or batch boundary."""
    for block_id, slices in groupby(
        _split_by_block(batches), key=lambda lines: lines["block"][0].as_py()
    ):
        block = blocks.get(block_id, _Block(0, 0, 0, False, -1))
        line_number = block.first_line
        in_quotes = block.starts_inside
        for lines in slices:
            states = _quote_states(
                in_quotes,
                *(
                    lines[name].to_numpy(zero_copy_only=False)
                    for name in ("opens", "stays")
                ),
            )
            offsets = np.concatenate(
                [[0], np.flatnonzero(~states[1:-1]) + 1, [len(lines)]]
            )
            assembled = pa.record_batch(
                {
                    "file": np.full(len(offsets) - 1, block.file, np.int32),
                    "row_seq": line_number + offsets[:-1],
                    "record": pc.binary_join(
                        pa.ListArray.from_arrays(
                            offsets.astype(np.int32), lines["line"]
                        ),
                        "\n",
                    ),
                    "is_header": line_number + offsets[:-1] == block.header_line,
                    "begins": ~states[offsets[:-1]],
                    "ends": ~states[offsets[1:]],
                }
            )
            is_blank = pc.is_in(assembled["record"], pa.array(["", "\r"])).to_numpy(
                zero_copy_only=False
            )
            yield assembled.filter(~is_blank | states[offsets[:-1]])
            line_number = line_number + len(lines)
            in_quotes = states[-1]
        if line_number != block.first_line + block.lines:
            raise OSError("a source file changed while it was read")


def _split_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        block_ids = batch["block"].to_numpy()
        for start, end in pairwise(
            [0, *(np.flatnonzero(block_ids[1:] != block_ids[:-1]) + 1), len(block_ids)]
        ):
            yield batch.slice(start, end - start)


def _quote_states(in_quotes: bool, opens: np.ndarray, stays: np.ndarray) -> np.ndarray:
    """Return the quote state (True if inside quotes) before the first line and after each line."""
    opens = np.append(in_quotes, opens)
    stays = np.append(in_quotes, stays)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays, np.arange(len(opens)), 0)
    )
    toggle_counts = np.cumsum(opens & ~stays)
    return opens[last_reset] != ((toggle_counts - toggle_counts[last_reset]) % 2 == 1)
