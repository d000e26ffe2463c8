"""Tests for the CSV exports as read by downstream consumers."""

from pathlib import Path

import pytest

from patronage.jobs import queries
from patronage.jobs.export_jobs import GROUP_EXPORT
from patronage.reporting import create_local_df
from patronage.sources.exports import ExportFolder
from tests.comparison import run_sql_definition
from tests.shop import sort_rows, collect_sorted_rows


@pytest.fixture
def groups(spark):
    return lambda *rows: create_local_df(
        spark, rows, f"country_code string, {GROUP_EXPORT.fields}"
    )


def as_exported(value):
    return (
        (value.encode("cp850", "replace").decode("cp850") or None)
        if isinstance(value, str)
        else value
    )


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.write_customer_analysis, "customer_analysis"),
        (queries.write_rfm_segments, "rfm_segments"),
    ],
)
def test_multipart_export_round_trips_in_sorted_order(
    spark, awkward, like_a_cluster, query, name
):
    rows = run_sql_definition(name, awkward)
    rows.sort(
        key=lambda row: (
            row.get("order_id") is None,
            row["customer_id"],
            row.get("order_id"),
        )
    )
    expected = []
    for country in {row["country_code"] for row in rows}:
        for row_number, row in enumerate(
            (row for row in rows if row["country_code"] == country), 1
        ):
            expected.append(
                (
                    country,
                    f"{name}_{country}.csv",
                    row_number,
                    *map(as_exported, list(row.values())[1:]),
                )
            )
    assert collect_sorted_rows(query(spark, awkward)) == sort_rows(expected)


def test_single_file_export_writes_expected_bytes(folder, groups):
    groups_df = groups(
        ("F01", "3", None), ("F01", "2", ' a;"b" '), ("F01", "1", "Gefährdet €")
    )
    paths = ExportFolder(folder, single_file=True).write(
        groups_df, GROUP_EXPORT, ["F02"]
    )
    assert paths == {
        country: f"{folder}/customer_groups_{country}.csv" for country in ("F01", "F02")
    }
    assert (
        Path(paths["F01"]).read_bytes()
        == b'customer_id;customer_group\n1;Gef\x84hrdet ?\n2;" a;""b"" "\n3;\n'
    )
    assert Path(paths["F02"]).read_bytes() == b"customer_id;customer_group\n"


@pytest.mark.parametrize("single_file", [False, True])
def test_rerun_overwrites_only_exported_countries(folder, groups, single_file):
    ExportFolder(folder).write(
        groups(("F01", "1", "old"), ("F01", "2", "old"), ("F02", "1", "old")),
        GROUP_EXPORT,
    )
    output = ExportFolder(folder, single_file)
    output.write(groups(("F01", "1", "new")), GROUP_EXPORT)
    assert collect_sorted_rows(output.read(GROUP_EXPORT, ["F01", "F02"])) == [
        ("F01", "1", "new"),
        ("F02", "1", "old"),
    ]
    assert not list(Path(str(folder)).glob("_staging*"))


def test_rejects_path_traversal_in_country_code(folder, groups):
    with pytest.raises(ValueError, match="file name"):
        ExportFolder(folder).write(groups(("x/../../y", "1", "a")), GROUP_EXPORT)
