"""Tests for reading Parquet tables, CSV folders and inbound files."""

import csv
import io
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patronage.sources import (
    CsvFolders,
    MissingInput,
    ParquetTables,
    open_sources,
    queries,
)
from patronage.sources.deliveries import extract_raw_records
from patronage.sources.dialect import CsvDialect
from patronage.sources.schemas import (
    ADDRESSES,
    EMAILS,
    GROUPS,
    INBOUND_FILES,
    PREFERENCES,
    TRANSACTIONS,
)
from patronage.sources.tables import read_table
from tests import by_hand
from tests.shop import sort_rows, padded, make_raw_df, collect_sorted_rows, write_file

HEADER = b"customer_id;email_type"
# Synthetic CSV edge cases: case name -> (file content, expected records).
EDGE_CASE_FILES = {
    "accents": (HEADER + b"\n01;K\x94ln\n", [("01", "Köln")]),
    "quotes": (
        HEADER + b'\n"1";"a ""b"" ;c"\n2;5" disc\n3;""""\n',
        [("1", 'a "b" ;c'), ("2", '5" disc'), ("3", '"')],
    ),
    "line breaks": (
        HEADER + b'\r\n1;"a\nb"\r\n2;"c\r\nd"\r\n',
        [("1", "a\nb"), ("2", "c\r\nd")],
    ),
    "mixed endings": (
        HEADER + b'\n1;a\r\n2;"b"\r\n3;c\n4;d',
        [("1", "a"), ("2", "b"), ("3", "c"), ("4", "d")],
    ),
    "empty lines": (
        b"\r\n\n" + HEADER + b"\r\n\r\n1;a\r\n\n;\r\n",
        [("1", "a"), (None, None)],
    ),
    "ragged": (HEADER + b"\r\n1\r\n2;a;surplus\r\n", [("1", None), ("2", "a")]),
    "null words": (HEADER + b'\nNA;"null"\n"";na\n', [(None, None), (None, "na")]),
    "spaces": (HEADER + b"\n 1 ; a\\ \n#2;b\n", [(" 1 ", " a\\ "), ("#2", "b")]),
    "reordered": (b'x.y;"email_type";customer_id\n0;a;1\n', [("1", "a")]),
    "repeated name": (
        b"customer_id;;email_type;Email_Type;email_type\n1;2;a;b;c\n",
        [("1", "a")],
    ),
    "byte order mark": (b"\xef\xbb\xbfnote;" + HEADER + b"\n0;1;a\n", [("1", "a")]),
    "header only": (HEADER, []),
    "long note": (
        HEADER + b'\n1;"' + b'ab;""\n' * 20_000 + b'"\n',
        [("1", 'ab;"\n' * 20_000)],
    ),
}


def collect_in_file_order(df, order_col):
    records_by_case = {name: [] for name in EDGE_CASE_FILES}
    for row in df.orderBy(order_col).collect():
        records_by_case[row.country_code].append((row.customer_id, row.email_type))
    return records_by_case


@pytest.mark.parametrize("block_bytes", [701, 4096])
def test_multi_partition_file_matches_python_csv_reader(
    spark, tmp_path, configure, block_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": block_bytes,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
        }
    )
    # Synthetic fields covering quoting, newline and encoding edge cases.
    fields = [
        'Jo 5" x',
        '"Meier\nHinterhaus"',
        '"a\r\n\r\nb"',
        '"ß;""\n"";"',
        '"\n"',
        '"x"y"',
        '""',
        "Köln",
        "",
    ]
    rng = Random(block_bytes)
    records = [
        ";".join(rng.choices(fields, k=3)) + rng.choice(["\n", "\r\n", "\n\n"])
        for _ in range(400)
    ]
    records.insert(200, '1;"' + 'no record;""\n' * 400 + '";Y\n')
    text = "customer_id;email_address;is_primary\n" + "".join(records)
    write_file(tmp_path / "F01" / f"{EMAILS}.csv", text.encode("cp850"))

    assert spark.read.text(str(tmp_path / "F01")).rdd.getNumPartitions() >= 4
    actual = open_sources(spark, tmp_path).raw(EMAILS).orderBy("row_seq").collect()
    expected = filter(
        None, csv.reader(io.StringIO("".join(records), newline=""), delimiter=";")
    )
    assert [row[2:] for row in actual] == [
        tuple(field or None for field in record) for record in expected
    ]


def test_reads_long_header_after_many_empty_lines(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "32k"})
    write_file(
        tmp_path / "F01" / f"{PREFERENCES}.csv",
        b"\n" * 70_000 + b"x" * 70_000 + b";" + HEADER + b"\n0;1;a",
    )
    assert collect_sorted_rows(
        open_sources(spark, tmp_path).raw(PREFERENCES), "customer_id", "email_type"
    ) == [("1", "a")]


def test_reads_custom_csv_dialect(spark, tmp_path):
    write_file(
        tmp_path / "F01" / f"{PREFERENCES}.csv",
        "customer_id,email_type\nNA,€;\n-,".encode(),
    )
    df = open_sources(
        spark, tmp_path, dialect=CsvDialect(",", "utf-8", null_words=["-"])
    ).raw(PREFERENCES)
    assert collect_sorted_rows(df, "customer_id", "email_type") == [
        (None, None),
        ("NA", "€;"),
    ]


def test_parses_csv_edge_cases_from_disk(spark, tmp_path):
    for name, (content, _) in EDGE_CASE_FILES.items():
        write_file(tmp_path / name / f"{PREFERENCES}.csv", content)
    actual = collect_in_file_order(
        open_sources(spark, tmp_path).raw(PREFERENCES), "row_seq"
    )
    assert actual == {name: records for name, (_, records) in EDGE_CASE_FILES.items()}


def test_parses_csv_edge_cases_from_inbound_files(spark):
    files = [
        {"file_path": f"{name}/{PREFERENCES}.csv", "file_bytes": content}
        for name, (content, _) in EDGE_CASE_FILES.items()
    ]
    actual = collect_in_file_order(
        extract_raw_records(make_raw_df(spark, INBOUND_FILES, files), PREFERENCES),
        "record_no",
    )
    assert actual == {name: records for name, (_, records) in EDGE_CASE_FILES.items()}


def test_preserves_row_order_across_part_files_and_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "64k"})
    for part_name, customer_ids in {
        "part 2": range(30_000),
        "part 10": range(30_000, 50_000),
        "part 11": [],
    }.items():
        content = HEADER + b"".join(
            b"\n%d;newsletter" % customer_id for customer_id in customer_ids
        )
        write_file(tmp_path / "F01" / f"{PREFERENCES}.csv" / part_name, content)
    table = open_sources(spark, tmp_path).raw(PREFERENCES).toArrow()
    assert len(table["row_seq"].unique()) == 50_000
    assert table.sort_by("row_seq")["customer_id"].to_pylist() == [
        str(customer_id) for customer_id in range(50_000)
    ]


def test_part_file_with_mismatched_header_raises(spark, tmp_path):
    write_file(tmp_path / "F01" / f"{PREFERENCES}.csv" / "1", HEADER + b"\n1;a\n")
    write_file(
        tmp_path / "F01" / f"{PREFERENCES}.csv" / "2", b"email_type;customer_id\nb;2\n"
    )
    with pytest.raises(Exception, match="header"):
        open_sources(spark, tmp_path).raw(PREFERENCES)


def test_reports_missing_files_and_columns_per_country(spark, tmp_path):
    write_file(tmp_path / "F01" / f"{PREFERENCES}.csv", HEADER)
    write_file(tmp_path / "F02" / f"{PREFERENCES}.csv", b"customer_id\n7")
    write_file(tmp_path / "F03" / f"{PREFERENCES}.csv", b"")
    write_file(tmp_path / GROUPS / f"{GROUPS}_F09.csv", b"customer_id;customer_group")
    sources = open_sources(spark, tmp_path)
    assert isinstance(sources, CsvFolders)
    assert sources.countries() == ["F01", "F02", "F03", "F09"]
    assert sources.problems(
        {PREFERENCES: ["customer_id", "email_type"]}, sources.countries()
    ) == {
        "F02": "email_preferences lacks email_type",
        "F03": "email_preferences lacks customer_id, email_type",
        "F09": "email_preferences is missing",
    }
    assert collect_sorted_rows(
        sources.raw(PREFERENCES, ["customer_id"], ["F02"]), "customer_id"
    ) == [("7",)]
    with pytest.raises(MissingInput, match="email_type"):
        sources.raw(PREFERENCES)


def test_unreadable_file_affects_only_its_country(spark, tmp_path):
    write_file(tmp_path / "F01" / f"{PREFERENCES}.csv", HEADER)
    write_file(
        tmp_path / "F02" / f"{PREFERENCES}.csv" / "not a piece" / "deeper", HEADER
    )
    problems = open_sources(spark, tmp_path).problems(
        {PREFERENCES: ["customer_id"]}, ["F01", "F02"]
    )
    assert list(problems) == ["F02"] and "cannot be read" in problems["F02"]


def test_parquet_columns_are_validated_and_cast_to_schema(spark, tmp_path):
    table = pa.table(
        {
            "row_seq": [1],
            "country_code": ["F01"],
            "customer_id": [12345678.0],
            "email_type": ["a"],
        }
    )
    pq.write_table(table, tmp_path / f"{PREFERENCES}.parquet")
    pq.write_table(table, tmp_path / f"{EMAILS}.parquet")
    sources = open_sources(spark, tmp_path)
    assert isinstance(sources, ParquetTables)
    assert collect_sorted_rows(sources.preferences, "customer_id") == [
        (padded(12345678),)
    ]
    with pytest.raises(MissingInput, match="lacks email_address, is_primary"):
        sources.raw(EMAILS)
    with pytest.raises(MissingInput, match=GROUPS):
        sources.raw(GROUPS)


@pytest.mark.parametrize("shop", ["awkward", "small"])
def test_inbound_file_check_matches_reference(spark, request, shop):
    root = request.getfixturevalue(shop)
    expected = []
    for file in by_hand.read_files(root):
        if file.table is None:
            expected.append((file.file_id, "unknown_path", None, None, None, None))
        elif file.missing:
            expected.append(
                (
                    file.file_id,
                    "missing_columns",
                    file.table,
                    file.country,
                    ",".join(file.missing),
                    None,
                )
            )
        else:
            expected.append(
                (file.file_id, "ok", file.table, file.country, "", len(file.records))
            )
    assert collect_sorted_rows(queries.inbound_file_check(spark, root)) == expected


@pytest.mark.parametrize("shop", ["awkward", "small"])
@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.read_address_files, ADDRESSES),
        (queries.read_transaction_files, TRANSACTIONS),
    ],
)
def test_inbound_records_match_reference(spark, request, shop, query, table):
    root = request.getfixturevalue(shop)
    actual_df = query(spark, root)
    assert collect_sorted_rows(actual_df) == sort_rows(
        tuple(map(record.get, actual_df.columns))
        for record in by_hand.read_typed_records(root, table)
    )


def test_lists_files_rejected_for_missing_columns(spark, awkward, folder):
    queries.read_address_files(spark, awkward, str(folder))
    rejected = [
        (file.file_id,)
        for file in by_hand.read_files(awkward)
        if file.table == ADDRESSES and file.missing
    ]
    assert (
        rejected
        and collect_sorted_rows(
            read_table(folder / "rejected_files" / ADDRESSES), "file_id"
        )
        == rejected
    )
