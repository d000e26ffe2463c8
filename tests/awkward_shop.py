"""A small synthetic dataset in which nearly every row has a boundary value or is malformed."""

from __future__ import annotations

import csv
from datetime import UTC, date, datetime, timedelta
from random import Random

from patronage.sources.schemas import (
    ADDRESSES,
    ADVERTISING,
    EMAILS,
    GROUPS,
    INBOUND_FILES,
    PREFERENCES,
    SOURCE_COLUMNS,
    TRANSACTIONS,
    source_path,
)
from tests.shop import make_csv_bytes

# "DE" is also F01's label, "07" looks like a number, and the last one needs escaping in paths and globs.
COUNTRIES = ["F01"] * 6 + ["F02"] * 2 + ["DE", "07", "Ö [x]=%"]
EDGE_CASE_IDS = [
    None,
    "",
    ".0",
    "-12",
    "+12.0",
    "12 ",
    " 12",
    "K12",
    "1.05",
    "12.0.0",
    "12.0\n",
    "123456789012",
    "١٢",
]
EDGE_CASE_REFERENCES = [
    None,
    "",
    "W",
    "WS",
    "WS12",
    "0000000012",
    "WS0000000012-X",
    "WS-000000012",
    "😀😀0000000012",
]
BOUNDARY_DATES = [
    "2020-06-30",
    "2020-07-01",
    "2022-12-31",
    "2023-01-01",
    "2023-06-30",
    "2023-07-01",
    "2023-07-02",
    "2024-02-29",
    "2024-09-30",
    "2024-10-01",
    "2024-12-31",
    "2025-06-30",
    "2025-07-01",
    "2025-07-31",
    "2025-08-31",
    "2025-09-01",
    "2025-09-29",
    "2025-09-30",
    "2025-10-01",
]
EDGE_CASE_DATES = [
    None,
    "",
    "offen",
    "2023-02-29",
    "2023-1-5",
    "2023-01-1 ",
    "2023-01-05\n",
    "2023-01-05T10",
    "20230105",
    "2023",
    "0000-00-00",
    "1677-12-31",
    "1678-01-01",
    "1900-01-01",
    "2261-12-31",
    "2262-01-01",
    "9999-12-31",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "12,50",
    "1e3",
    ".5",
    "5.",
    " 5",
    "5\n",
    "NaN",
    "٣",
    "1234567890123",
    "+7",
    "007.10",
    "-0.00",
    "0",
    "0.005",
    "-0.005",
    "2.674999999999999999999999999999999999999999",
    "100",
    "199",
    "200",
    "201",
    "999.50",
]
NAMES = [
    "Müller",
    "müller ",
    "Muller",
    "Mülelr",
    "MÜLLERS",
    "Öztürk",
    "Łukasz 😀",
    "NA",
    "",
    None,
]
EDGE_CASE_TEXT = [
    'Gasthof "Post"',
    "a;b",
    "one\ntwo",
    "one\r\ntwo",
    " padded ",
    "back\\slash\\",
    '"',
    "#hash",
]
SOURCES = [
    None,
    "AMAZON",
    "google-amazon",
    "awin_7",
    "Social",
    "social_media offline",
    "newſletter",
    "offlıne",
    "x",
]
MEDIA = ["catalog", "catalog", "newsletter", "sms", "SMS", "sms ", "", None]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)

    def maybe_replace(
        value: object, edge_cases: list, probability: float = 0.1
    ) -> object:
        return rng.choice(edge_cases) if rng.random() < probability else value

    def make_date(start_date: date = date(2019, 1, 1)) -> str | None:
        random_date = start_date + timedelta(
            days=rng.randrange((date(2025, 11, 1) - start_date).days)
        )
        return maybe_replace(
            maybe_replace(random_date.isoformat(), BOUNDARY_DATES, 0.25),
            EDGE_CASE_DATES,
        )

    def make_account() -> dict:
        customer_id = rng.randrange(1, 60)
        formatted_id = rng.choice(
            [f"{customer_id}", f"{customer_id}.0", f"{customer_id:010}"]
        )
        return {
            "country_code": rng.choice(COUNTRIES),
            "customer_id": maybe_replace(formatted_id, EDGE_CASE_IDS),
        }

    def make_address() -> dict:
        return make_account() | {
            "salutation": rng.choice(
                [
                    None,
                    "1",
                    "02",
                    "3.0",
                    "004.0",
                    "5",
                    "6",
                    "7",
                    "X",
                    "0X",
                    "x",
                    "0",
                    "1.00",
                ]
            ),
            "title": maybe_replace(None, ["Dr."]),
            "first_name": rng.choice([None, "Anna", "ANNA ", "Ana", "Jörg"]),
            "last_name": maybe_replace(rng.choice(NAMES), EDGE_CASE_TEXT, 0.3),
            "source": rng.choice(SOURCES),
            "postal_code": rng.choice(["01067", "01067", "1067", None]),
            "city": maybe_replace("Köln", [None, "Zürich", *EDGE_CASE_TEXT], 0.4),
            "marketing_consent": rng.choice(["Y", "Y", "Y", "N", "y", None]),
            "phone": rng.choice(
                [None, "000 000 0000", "123456", f"+49 (30) {rng.randrange(90):04}"]
            ),
            "registration_date": make_date(),
            "birth_date": maybe_replace(
                "1980-05-03",
                [
                    *EDGE_CASE_DATES,
                    "2006-09-30",
                    "2006-10-01",
                    "1959-09-30",
                    "1959-10-01",
                ],
                0.5,
            ),
        }

    def make_transaction() -> dict:
        customer_id = maybe_replace(int(rng.triangular(1, 64, 1)), [7], 0.3)
        return {
            "country_code": maybe_replace(rng.choice(COUNTRIES), ["only sales"], 0.01),
            "invoice_number": maybe_replace(f"I{rng.randrange(300)}", [None]),
            "order_number": maybe_replace(f"O{rng.randrange(25)}", [None, None, ""]),
            "customer_reference": maybe_replace(
                f"WS{customer_id:010}", EDGE_CASE_REFERENCES
            ),
            "transaction_date": make_date(),
            "gross_amount": maybe_replace(
                f"{rng.randrange(-6000, 20000) / 100:.2f}", EDGE_CASE_AMOUNTS, 0.3
            ),
            **{
                tax: maybe_replace(
                    rng.choice([None, "0.00", "1.90"]), EDGE_CASE_AMOUNTS, 0.03
                )
                for tax in ("tax1", "tax2", "tax3")
            },
        }

    def make_email() -> dict:
        suffix = rng.randrange(150)
        variants = [
            f"k{suffix}@shop.example",
            f" K{suffix}@SHOP.example",
            "none@shop.example",
            "Ä@x",
            "ä@x",
            "x",
            None,
        ]
        return make_account() | {
            "email_address": rng.choice(variants),
            "is_primary": rng.choice(["Y", "N", "y", None]),
        }

    table_specs = {
        ADDRESSES: (320, make_address),
        TRANSACTIONS: (1500, make_transaction),
        EMAILS: (400, make_email),
        ADVERTISING: (
            1200,
            lambda: make_account()
            | {
                "advertising_date": make_date(date(2023, 1, 1)),
                "media_code": rng.choice(MEDIA),
            },
        ),
        PREFERENCES: (
            300,
            lambda: make_account()
            | {
                "email_type": rng.choice(["newsletter", "promotional", "Service", None])
            },
        ),
        GROUPS: (
            200,
            lambda: make_account()
            | {
                "customer_group": rng.choice(
                    ["Champions", "Lost Customers", "Groß;", None]
                )
            },
        ),
    }

    def make_inbound_file(index: int) -> dict:
        table = rng.choice([ADDRESSES, TRANSACTIONS, *SOURCE_COLUMNS])
        columns = SOURCE_COLUMNS[table]
        header = maybe_replace(
            columns,
            [("note", *columns[::-1]), columns[1:], (*columns, columns[0])],
            0.5,
        )
        rows = [table_specs[table][1]() for _ in range(rng.randrange(12))]
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        content = make_csv_bytes(
            header, rows, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        malformed_contents = [
            b"",
            b"\r\n\n" + content + b"\n\r\n5\n \n;;;;;;;;;;;;;;x",
            content.rstrip(),
            content.replace(b";", b","),
        ]
        path = source_path(table, rng.choice(COUNTRIES))
        return {
            "file_path": maybe_replace(
                path,
                [
                    f"{path}.bak",
                    path.upper(),
                    f"old/{path}",
                    f"{path}\n",
                    f"F01/{GROUPS}.csv",
                ],
            ),
            "received_at": datetime(2025, 9, 1, 22, tzinfo=UTC)
            + timedelta(minutes=30 * index),
            "file_bytes": maybe_replace(content, malformed_contents, 0.3),
        }

    tables = {
        table: [make_row() for _ in range(num_rows)]
        for table, (num_rows, make_row) in table_specs.items()
    }
    for rows in tables.values():
        rows += [*rng.sample(rows, len(rows) // 20), {"country_code": "only nulls"}]
    tables[ADVERTISING].append({"country_code": "only ads", "customer_id": "1"})
    return tables | {INBOUND_FILES: [make_inbound_file(index) for index in range(120)]}
