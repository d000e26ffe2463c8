"""Tests for table storage and the shared working directory."""

from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from patronage.paths import SharedPath
from patronage.reporting import create_local_df
from patronage.sources.tables import (
    COUNTRY_PARTITION_COLUMNS,
    AppendTable,
    UpsertTable,
    publish,
    read_table,
    recover_outputs,
    replace_table,
)
from patronage.workspace import StagingArea, materialize, get_shared_folder
from tests.failures import Outage
from tests.shop import collect_sorted_rows


@pytest.fixture
def values(spark):
    return lambda *rows: create_local_df(
        spark, rows, "country_code string, value bigint"
    )


def inject_write_failure(df):
    return df.repartition(2).withColumn(
        "value", F.when(F.col("value") < 0, F.raise_error("disk full")).otherwise(1)
    )


def test_replace_table_is_atomic(folder, values):
    path = folder / "table"
    replace_table(values(("07", 1)), path, COUNTRY_PARTITION_COLUMNS)
    with pytest.raises(Exception, match="disk full"):
        replace_table(
            inject_write_failure(values(("a", 2), ("b", -1))),
            path,
            COUNTRY_PARTITION_COLUMNS,
        )
    assert collect_sorted_rows(read_table(path)) == [("07", 1)]
    assert (
        collect_sorted_rows(replace_table(values(), path, COUNTRY_PARTITION_COLUMNS))
        == []
    )
    assert list(Path(str(folder)).glob("_replaced/*/table/country_code=07"))


@pytest.mark.parametrize("failing_renames", [[2], [2, 3]])
def test_failed_publish_keeps_or_restores_previous_output(
    folder, monkeypatch, failing_renames
):
    target = folder / "export"
    staged = folder / "staged"
    original_move = SharedPath.move_to
    rename_counter = count(1)
    target.write_bytes(b"old" * 500_000)
    staged.write_bytes(b"new")

    def flaky_move(source, destination):
        if next(rename_counter) in failing_renames:
            raise Outage
        original_move(source, destination)

    monkeypatch.setattr(SharedPath, "move_to", flaky_move)
    with pytest.raises(Outage):
        publish(staged, target)
    if 3 in failing_renames:
        recover_outputs(folder)
    assert target.read_bytes() == b"old" * 500_000


def test_duplicate_or_failed_commit_appends_no_rows(folder, values):
    table = AppendTable(folder, COUNTRY_PARTITION_COLUMNS)
    table.append(values(("a", 1)), 0)
    table.append(values(("a", 99)), 0)
    with pytest.raises(Exception, match="disk full"):
        table.append(inject_write_failure(values(("a", 2), ("b", -1))), 1)
    table.append(values(), 1)
    table.append(values(("b", 2)), 10)
    assert collect_sorted_rows(table.read()) == [("a", 1, 0), ("b", 2, 10)]
    assert collect_sorted_rows(table.read([1])) == []


def test_upsert_reads_are_consistent_with_and_without_snapshots(folder, values):
    table = UpsertTable(folder, ["country_code"], snapshot_every=2)
    for rows in (
        [("a", 1), ("b", 1)],
        [("a", None)],
        [(None, 3)],
        [("b", 4), (None, 4)],
        [("c", 5)],
    ):
        table.upsert(values(*rows))
    assert table.snapshots.commits() == [1, 3]
    assert collect_sorted_rows(table.read(before=2)) == [("a", None), ("b", 1)]
    assert collect_sorted_rows(table.read(before=3)) == [
        (None, 3),
        ("a", None),
        ("b", 1),
    ]
    assert collect_sorted_rows(table.read()) == [
        (None, 4),
        ("a", None),
        ("b", 4),
        ("c", 5),
    ]


@pytest.mark.parametrize("buckets", [1, 8])
def test_accumulate_is_idempotent_including_null_keys(folder, values, buckets):
    table = UpsertTable(folder, ["country_code"], snapshot_every=2, buckets=buckets)
    for commit_id in (0, 1, 1):
        table.accumulate(values(("a", 2), (None, 5)), commit_id)
    assert collect_sorted_rows(table.read()) == [(None, 10), ("a", 4)]


def test_materialize_writes_to_shared_folder(spark, values):
    file, *_ = materialize(values(("a", 1))).inputFiles()
    assert str(get_shared_folder(spark)).removeprefix("file:") in file


def test_staging_area_cleans_up_unless_result_is_retained(spark, values):
    initial_entries = set(get_shared_folder(spark).names())
    with StagingArea(spark) as stage:
        retained_df = stage.keep(stage(stage(values(("a", 1))).distinct()))
    assert (
        collect_sorted_rows(retained_df) == [("a", 1)]
        and len(set(get_shared_folder(spark).names()) - initial_entries) == 1
    )


def test_cluster_without_shared_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
