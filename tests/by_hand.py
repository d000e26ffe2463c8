"""Naive Python reference implementations for verifying Spark logic that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import io
import re
from dataclasses import dataclass
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from patronage.sources.dialect import NULL_TOKENS
from patronage.sources.schemas import (
    AMOUNT_COLUMNS,
    DATE_COLUMNS,
    GROUPS,
    SOURCE_COLUMNS,
    TAX_COLUMNS,
)


@dataclass
class DeliveredFile:
    file_id: int
    received_at: datetime
    table: str | None = None
    country: str | None = None
    missing: list[str] | None = None
    records: list[dict] | None = None


def read_files(folder: str) -> list[DeliveredFile]:
    """Return the inbound files in arrival order. Only recognized files with no missing columns have ``records``."""
    files = []
    for row in (
        pq.read_table(f"{folder}/inbound_files.parquet").sort_by("file_id").to_pylist()
    ):
        file = DeliveredFile(row["file_id"], row["received_at"])
        files.append(file)
        if match := re.fullmatch(
            r"customer_groups/customer_groups_([^/]+)\.csv", row["file_path"]
        ):
            file.table, file.country = GROUPS, match[1]
        elif match := re.fullmatch(
            rf"([^/]+)/({'|'.join(SOURCE_COLUMNS.keys() - {GROUPS})})\.csv",
            row["file_path"],
        ):
            file.country, file.table = match.groups()
        else:
            continue
        lines = filter(
            None,
            csv.reader(
                io.StringIO(row["file_bytes"].decode("cp850"), newline=""),
                delimiter=";",
            ),
        )
        header, columns = next(lines, []), SOURCE_COLUMNS[file.table]
        file.missing = [name for name in columns if name not in header]
        if not file.missing:
            null_tokens = {"", *NULL_TOKENS}
            padded_lines = (
                [None if field in null_tokens else field for field in line]
                + [None] * len(header)
                for line in lines
            )
            file.records = [
                {name: line[header.index(name)] for name in columns}
                for line in padded_lines
            ]
    return files


def read_typed_records(folder: str, table: str) -> list[dict]:
    """Return the parsed records of one source table in arrival order."""
    return [
        {
            "file_id": file.file_id,
            "record_no": record_no,
            "country_code": file.country,
            **parse_record(record),
        }
        for file in read_files(folder)
        if file.table == table
        for record_no, record in enumerate(file.records or [], 1)
    ]


def parse_record(raw: dict) -> dict:
    record = raw | {
        name: _parse_date(raw[name]) for name in DATE_COLUMNS if name in raw
    }
    if "customer_reference" not in raw:
        raw_id = raw["customer_id"]
        return record | {
            "customer_id": (
                None if raw_id is None else raw_id.removesuffix(".0").zfill(10)
            )
        }
    record |= {name: _parse_amount(raw[name]) for name in AMOUNT_COLUMNS}
    total_tax = sum(record[name] or 0 for name in TAX_COLUMNS)
    return record | {
        "customer_id": raw["customer_reference"] and raw["customer_reference"][2:12],
        "net_amount": (
            None
            if record["gross_amount"] is None
            else record["gross_amount"] - total_tax
        ),
    }


def breaks_a_rule(raw: dict) -> bool:
    record = parse_record(raw)
    patterns = {
        "marketing_consent": "[YN]",
        "is_primary": "[YN]",
        "salutation": r"0*[1-7X](\.0)?",
    }
    return (
        not re.fullmatch("[0-9]{10}", record["customer_id"] or "")
        or any(
            value is not None and record[name] is None for name, value in raw.items()
        )
        or any(
            raw.get(name) is not None and not re.fullmatch(pattern, raw[name])
            for name, pattern in patterns.items()
        )
    )


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def _parse_date(text: str | None) -> date | None:
    try:
        parsed = date.fromisoformat(text or "")
    except ValueError:
        return None
    return (
        parsed if parsed.isoformat() == text and 1678 <= parsed.year <= 2261 else None
    )


def _parse_amount(text: str | None) -> Decimal | None:
    if not re.fullmatch(r"[+-]?[0-9]{1,12}(\.[0-9]+)?", text or ""):
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
