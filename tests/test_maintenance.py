"""Test stored tables against reference implementations, including batched, repeated and interrupted updates."""

from collections import defaultdict
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from patronage.maintenance import queries
from patronage.maintenance.customer_master import ATTRIBUTE_COLUMNS, CustomerMaster
from patronage.maintenance.file_loader import FileLoader
from patronage.maintenance.invoice_history import InvoiceHistory
from patronage.maintenance.segment_refresh import SegmentTable
from patronage.plans import rfm
from patronage.settings import QUARTER_CLOSE
from patronage.sources import open_sources
from patronage.sources.deliveries import inbound_files, read_delivered_records
from patronage.sources.schemas import ADDRESSES, EMAILS, INBOUND_FILES, TRANSACTIONS
from patronage.workspace import materialize
from tests import by_hand
from tests.comparison import run_sql_definition
from tests.failures import Outage, failing_write
from tests.shop import (
    make_delivered_file_row,
    sort_rows,
    make_customer_row,
    make_raw_df,
    collect_sorted_rows,
    make_typed_df,
)


def load_summary_by_hand(root):
    files = defaultdict(list)
    for file in by_hand.read_files(root):
        if file.table:
            files[file.table, file.country].append(file)
    rows = []
    for key, group in files.items():
        ids = [
            by_hand.parse_record(record)["customer_id"]
            for file in group
            for record in file.records or []
        ]
        rejected_count = sum(bool(file.missing) for file in group)
        rows.append(
            (
                *key,
                len(group) - rejected_count,
                rejected_count,
                len(ids),
                ids.count(None),
                len(set(ids) - {None}),
            )
        )
    return sort_rows(rows)


def master_by_hand(root):
    def get_non_null_attributes(row):
        return {name: row[name] for name in ATTRIBUTE_COLUMNS if row[name] is not None}

    initial_master, last_file_ids = {}, {}
    for row in sorted(
        run_sql_definition("typed_addresses", root), key=lambda row: row["row_seq"]
    ):
        key = row["country_code"], row["customer_id"]
        initial_master[key] = get_non_null_attributes(row) | initial_master.get(key, {})
    master = dict(initial_master)
    for record in by_hand.read_typed_records(root, ADDRESSES):
        key = record["country_code"], record["customer_id"]
        master[key], last_file_ids[key] = (
            master.get(key, {}) | get_non_null_attributes(record),
            record["file_id"],
        )
    actions = {
        key: "unchanged" if master[key] == values else "updated"
        for key, values in initial_master.items()
    }
    return sort_rows(
        (
            *key,
            *map(values.get, ATTRIBUTE_COLUMNS),
            actions.get(key, "inserted"),
            last_file_ids.get(key),
        )
        for key, values in master.items()
        if key[1] is not None
    )


def invoices_by_hand(root):
    existing = defaultdict(list)
    incoming = defaultdict(list)
    for line in run_sql_definition("typed_transactions", root):
        existing[line["country_code"], line["invoice_number"]].append(line)
    for line in by_hand.read_typed_records(root, TRANSACTIONS):
        key = line["country_code"], line["invoice_number"]
        if key[1] is not None:
            incoming[key] = [
                *(
                    other
                    for other in incoming[key]
                    if other["file_id"] == line["file_id"]
                ),
                line,
            ]
    actions = {key: "replaced" if key in existing else "inserted" for key in incoming}
    return sort_rows(
        (
            *key,
            len(lines),
            sum(line["net_amount"] or 0 for line in lines),
            lines[0].get("file_id"),
            actions.get(key, "kept"),
        )
        for key, lines in (existing | incoming).items()
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.load_source_files, load_summary_by_hand),
        (queries.upsert_customer_master, master_by_hand),
        (queries.merge_delivered_invoices, invoices_by_hand),
    ],
)
def test_query_matches_reference_and_is_idempotent(
    spark, small, folder, query, expected
):
    for _ in range(2):
        assert collect_sorted_rows(query(spark, small, str(folder))) == expected(small)


def test_interrupted_load_completes_before_ingesting_new_files(spark, awkward, folder):
    loader = FileLoader(folder)
    files_df = inbound_files(spark, awkward)
    with failing_write(loader.tables[EMAILS]), pytest.raises(Outage):
        loader.load(files_df.filter(F.col("file_id") <= 60))
    with pytest.raises(ValueError, match="gone"):
        loader.load(files_df.filter(F.col("file_id") > 60))
    loader.load(files_df)
    assert collect_sorted_rows(loader.summary()) == load_summary_by_hand(awkward)
    assert collect_sorted_rows(loader.quarantine.read(), "file_id", "reason") == [
        (file.file_id, "missing_columns" if file.table else "unknown_path")
        for file in by_hand.read_files(awkward)
        if file.records is None
    ]


def test_customer_master_matches_reference_after_batching_failure_and_replay(
    spark, awkward, folder
):
    master = CustomerMaster(folder)
    records_df = materialize(
        read_delivered_records(inbound_files(spark, awkward), ADDRESSES)
    )
    first_batch_df = records_df.filter(F.col("file_id") <= 60)
    master.create(open_sources(spark, awkward).addresses)
    master.apply(first_batch_df)
    with failing_write(master.table.changes), pytest.raises(Outage):
        master.apply(records_df.subtract(first_batch_df))
    master.apply(records_df.filter(~F.col("file_id").between(30, 60)))
    master.apply(first_batch_df)
    assert collect_sorted_rows(master.with_actions()) == master_by_hand(awkward)
    assert (
        master.quarantine.read().count()
        == records_df.filter(F.col("customer_id").isNull()).count()
        > 0
    )


def test_replaying_old_file_with_new_file_does_not_revert_updates(spark, folder):
    changes = [{"city": "Bonn"}, {"city": "Köln"}, {"title": "Dr."}]
    files_df = make_raw_df(
        spark,
        INBOUND_FILES,
        [
            make_delivered_file_row(ADDRESSES, [make_customer_row(1, **change)])
            for change in changes
        ],
    )
    master = CustomerMaster(folder)
    master.create(make_typed_df(spark, ADDRESSES, [make_customer_row(1)]))
    for file_ids in ([1, 2], [1, 3]):
        master.apply(
            read_delivered_records(
                files_df.filter(F.col("file_id").isin(file_ids)), ADDRESSES
            )
        )
    assert collect_sorted_rows(master.with_actions(), "title", "city", "action") == [
        ("Dr.", "Köln", "updated")
    ]


def test_invoice_merge_keeps_latest_version_regardless_of_file_order(
    spark, awkward, folder
):
    history = InvoiceHistory(folder)
    records_df = materialize(
        read_delivered_records(inbound_files(spark, awkward), TRANSACTIONS)
    )
    history.create(open_sources(spark, awkward).transactions)
    for min_file_id, max_file_id in ((40, 80), (0, 50), (70, 200)):
        history.merge(
            records_df.filter(F.col("file_id").between(min_file_id, max_file_id))
        )
    expected = invoices_by_hand(awkward)
    assert collect_sorted_rows(history.invoices()) == expected
    assert collect_sorted_rows(
        history.lines().groupBy("country_code", "invoice_number").count()
    ) == [row[:3] for row in expected]
    assert (
        history.quarantine.read().count()
        == records_df.filter(F.col("invoice_number").isNull()).count()
        > 0
    )


def test_customer_group_upsert_is_idempotent(spark, small, folder):
    first_df, second_df = (
        queries.upsert_customer_groups(spark, small, str(folder)) for _ in range(2)
    )
    columns = "country_code", "customer_id", "customer_group"
    assert collect_sorted_rows(second_df, *columns) == collect_sorted_rows(
        first_df, *columns
    )
    assert set(collect_sorted_rows(second_df, "action")) == {("kept",), ("unchanged",)}


def test_segment_table_matches_full_recompute_after_each_refresh(
    spark, awkward, folder
):
    sources = open_sources(spark, awkward)
    table = SegmentTable(folder)
    addresses_df = sources.addresses.filter(F.col("row_seq") % 2 == 0)
    for as_of in (
        date(2024, 12, 31),
        date(2025, 6, 30),
        date(2025, 7, 1),
        date(2025, 9, 29),
        date(2025, 9, 30),
    ):
        settings = replace(QUARTER_CLOSE, as_of=as_of)
        if as_of == date(2025, 9, 29):
            with failing_write(table.table.changes), pytest.raises(Outage):
                table.refresh(
                    addresses_df,
                    sources.transactions,
                    replace(settings, as_of=date(2025, 8, 31)),
                )
            addresses_df = sources.addresses.filter(F.col("row_seq") % 3 > 0)
        for _ in range(2):
            table.refresh(addresses_df, sources.transactions, settings)
        stored_df = table.read().drop("segment_since")
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(
            rfm.score_customers(addresses_df, sources.transactions, settings),
            *stored_df.columns
        )
