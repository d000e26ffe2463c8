"""Tests for erasing dormant customers. All customer data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from patronage.maintenance import erasure
from patronage.maintenance.queries import erase_dormant_customers
from patronage.settings import QUARTER_CLOSE
from patronage.sources.schemas import (
    ADDRESSES,
    ADVERTISING,
    EMAILS,
    GROUPS,
    TRANSACTIONS,
)
from tests.failures import Outage
from tests.shop import (
    sort_rows,
    padded,
    make_customer_row,
    collect_sorted_rows,
    make_transaction_row,
    write_parquet_tables,
)

# Accounts 7771 and 7772 are dormant. Account 2 has a refund on the cutoff date, 3 has no valid date,
# and 4 has a future-dated purchase.
TABLES = {
    ADDRESSES: [
        make_customer_row(7771, registration_date="2019-01-01"),
        make_customer_row("7771.0"),
        make_customer_row(2, registration_date="2019-01-01"),
        make_customer_row(3, registration_date="01.01.2019"),
        make_customer_row(None, registration_date="2019-01-01"),
    ],
    TRANSACTIONS: [
        make_transaction_row(7771, "2020-06-30", 10),
        make_transaction_row(7771, None, 20),
        make_transaction_row(7772, "2018-01-01", 30),
        make_transaction_row(2, "2020-07-01", -5),
        make_transaction_row(4, "2018-01-01", 40),
        make_transaction_row(4, "2030-01-01", 50),
    ],
    EMAILS: [
        make_customer_row(padded(7771)),
        make_customer_row(2),
        make_customer_row(2),
    ],
    ADVERTISING: [make_customer_row(7772, advertising_date="2025-01-01")],
    GROUPS: [make_customer_row(2, country_code="F02")],
}
EXPECTED_REMAINING_ROWS = sort_rows(
    [
        *(
            (ADDRESSES, customer_id, None)
            for customer_id in (padded(2), padded(3), None)
        ),
        *((TRANSACTIONS, None, net) for net in (10, 20, 30)),
        *(
            (TRANSACTIONS, padded(customer_id), net)
            for customer_id, net in ((2, -5), (4, 40), (4, 50))
        ),
        *((table, padded(2), None) for table in (EMAILS, EMAILS, GROUPS)),
    ]
)


def get_parquet_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(str(folder)).rglob("*.parquet")
        if path.is_file()
    }


def test_interrupted_erasure_resumes_leaves_no_copies_and_is_idempotent(
    spark, tmp_path, folder, monkeypatch
):
    root = write_parquet_tables(tmp_path / "in", TABLES)
    original_publish = erasure.publish
    source_mtimes = get_parquet_mtimes(root)

    def fail_on_last_table(staged, target):
        if TRANSACTIONS in target.name:
            raise Outage
        original_publish(staged, target)

    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(erasure, "publish", fail_on_last_table)
        erase_dormant_customers(spark, root, str(folder))
    remaining_df = erase_dormant_customers(spark, root, str(folder))
    assert (
        collect_sorted_rows(remaining_df, "source_table", "customer_id", "net_amount")
        == EXPECTED_REMAINING_ROWS
    )

    output_mtimes = get_parquet_mtimes(folder)
    assert not any(
        "777" in str(pq.read_table(path).to_pylist()) for path in output_mtimes
    )
    erase_dormant_customers(spark, root, str(folder))
    assert (
        get_parquet_mtimes(folder) == output_mtimes
        and get_parquet_mtimes(root) == source_mtimes
    )


def test_rerun_with_later_cutoff_warns_about_replaced_tables(
    spark, tmp_path, folder, caplog
):
    root = write_parquet_tables(tmp_path / "in", TABLES)
    erase_dormant_customers(spark, root, str(folder))
    assert "_replaced" not in caplog.text
    remaining_df = erase_dormant_customers(
        spark, root, str(folder), limit=QUARTER_CLOSE.as_of
    )
    assert set(
        collect_sorted_rows(
            remaining_df.dropna(subset="customer_id"), "country_code", "customer_id"
        )
    ) == {("F01", padded(3)), ("F01", padded(4)), ("F02", padded(2))}
    assert "_replaced" in caplog.text
