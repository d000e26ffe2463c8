"""Helpers for running NumPy and Arrow code inside Spark tasks on batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.workspace import ship_package

DEFAULT_SLICE_SIZE = 1 << 20
_ROW_OVERHEAD = 64

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to the non-empty batches of each partition. It must yield lists of columns in ``schema`` order."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def with_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Columns],
    added_ddl: str,
    slice_size: int = DEFAULT_SLICE_SIZE,
) -> DataFrame:
    """Add the columns declared in ``added_ddl``, which ``func`` computes from Arrow arrays of the ``input_cols``.

    Each call receives about ``slice_size`` bytes or elements of the first input column, or one row if that is larger.
    Existing columns with the same name as an added column are replaced.
    """
    added_schema = StructType.fromDDL(added_ddl)
    names = [name.lower() for name in df.columns]
    input_indices = [names.index(name) for name in input_cols]
    passthrough_indices = [
        i for i, name in enumerate(names) if name not in added_schema.names
    ]
    positional_df = df.toDF(*(f"_{i}" for i in range(len(names))))

    def append_columns(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, input_indices[0], slice_size):
            yield [
                *(batch.column(i) for i in passthrough_indices),
                *func(*(batch.column(i) for i in input_indices)),
            ]

    schema = StructType(
        [*(positional_df.schema[i] for i in passthrough_indices), *added_schema]
    )
    return map_batches(positional_df, append_columns, schema).toDF(
        *(df.columns[i] for i in passthrough_indices), *added_schema.names
    )


def slice_batches(
    batches: Batches, column: int | str, slice_size: int = DEFAULT_SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that hold about ``slice_size`` bytes or list elements of ``column``."""
    for batch in batches:
        values = batch.column(column)
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        slice_ids = (
            np.cumsum(lengths.fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD)
            // slice_size
        )
        for start, end in pairwise(find_run_offsets(slice_ids)):
            yield batch.slice(start, end - start)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to many complete groups at once. Groups must be bounded in size and keys must be non-null integers.

    ``func`` receives a batch and the offsets of its group boundaries. This avoids the per-group function call and
    Arrow stream of ``applyInArrow``, which are expensive for groups of two or three rows.
    """

    def get_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return find_run_offsets(*(batch[key].to_numpy() for key in keys))

    def process_groups(batches: Batches) -> Iterator[Columns]:
        pending_group = None
        for batch in batches:
            buffered = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            complete_offsets = get_group_offsets(buffered)[:-1]
            if complete_offsets[-1]:
                yield from func(
                    buffered.slice(0, complete_offsets[-1]), complete_offsets
                )
            pending_group = buffered.slice(complete_offsets[-1])
        if pending_group is not None:
            yield from func(pending_group, get_group_offsets(pending_group))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), process_groups, schema
    )


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the total row count."""
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return (
        np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(keys[0])]])
        if len(keys[0])
        else np.zeros(1, int)
    )
