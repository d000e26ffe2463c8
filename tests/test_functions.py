"""Boundary value tests for the column expressions."""

from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from patronage import settings
from patronage.functions import dates, labels, money, scoring, text
from patronage.reporting import create_local_df


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function and maps each input to its result.

    Each input is a single value or a tuple of arguments of the same data type.
    """

    def evaluate(function, inputs, data_type="string"):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        df = create_local_df(
            spark,
            rows,
            ", ".join(f"c{index} {data_type}" for index in range(len(rows[0]))),
        )
        return dict(
            zip(
                inputs,
                (
                    row[0]
                    for row in df.select(function(*map(F.col, df.columns))).collect()
                ),
            )
        )

    return evaluate


def test_customer_ids_are_zero_padded_without_truncation(apply):
    cases = {
        "123": "0000000123",
        "456.0": "0000000456",
        "7890": "0000007890",
        "12345": "0000012345",
        "12345678901": "12345678901",
        "-12": "-000000012",
        "+12.0": "+000000012",
        "1.05": "0000001.05",
        "1.0.0": "00000001.0",
        "12 ": "000000012 ",
        "": "0000000000",
        None: None,
    }
    assert apply(text.clean_customer_id, cases) == cases


def test_id_from_transaction_reference_is_not_padded(apply):
    cases = {
        "XX0000001234": "0000001234",
        "XX0000001234ZZ": "0000001234",
        "XX1234": "1234",
        "X": "",
        None: None,
    }
    assert apply(text.id_from_reference, cases) == cases


def test_floats_are_formatted_without_scientific_notation(apply):
    cases = {12345678.0: "12345678", 100.0: "100", 0.0: "0", 19.9: "19.9", None: None}
    assert apply(text.float_as_text, cases, "double") == cases


def test_null_becomes_empty_string(apply):
    assert apply(text.text_or_empty, [5, None], "int") == {5: "5", None: ""}


def test_emails_and_phones_are_normalized(apply):
    emails = {
        " Jo@Shop.Example ": "jo@shop.example",
        "ÄB@x": "Äb@x",
        "no address": None,
    }
    phones = {"+49 (30) 123-45": "493012345", "123456": None, "١٢٣٤٥٦٧": None}
    assert apply(text.normalized_email, emails) == emails
    assert apply(text.normalized_phone, phones) == phones


def test_parse_date_accepts_only_valid_iso_dates_by_default(apply):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "1678-01-01": date(1678, 1, 1),
        "2261-12-31": date(2261, 12, 31),
    }
    invalid = [
        "invalid_date",
        "2023-02-29",
        "2023",
        "2023-1-05",
        "2023-01-05 ",
        "2023-01-05\n",
        "2262-01-01",
        None,
    ]
    assert apply(dates.parse_date, [*valid, *invalid]) == valid | dict.fromkeys(invalid)


def test_parse_date_accepts_additional_formats(apply):
    cases = dict.fromkeys(
        ["2024-11-04", "04.11.2024"], date(2024, 11, 4)
    ) | dict.fromkeys(["31.12.9999", "31.02.2024"])
    assert apply(lambda column: dates.parse_date(column, "dd.MM.yyyy"), cases) == cases


def test_parse_date_supports_optional_time_and_rejects_unsupported_format(apply):
    cases = dict.fromkeys(["20241104", "20241104T23:59:59"], date(2024, 11, 4))
    cases |= dict.fromkeys(
        [
            "20241104T24:00:00",
            "20241104 10:00:00",
            "2024114",
            "20241104\n",
            "16771231",
            None,
        ]
    )
    assert (
        apply(lambda column: dates.parse_date(column, "yyyyMMdd['T'HH:mm:ss]"), cases)
        == cases
    )
    with pytest.raises(ValueError, match="layout"):
        dates.parse_date(F.lit(""), "d.M.yy")


def test_amounts_round_half_away_from_zero(apply):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.0049": "1.00",
        "+7": "7.00",
        "999999999999.995": "1000000000000.00",
    }
    invalid = ["1,50", "1e3", ".5", "5.", " 5", "5 EUR", "1234567890123", "", None]
    expected = {raw: Decimal(amount) for raw, amount in valid.items()} | dict.fromkeys(
        invalid
    )
    assert apply(money.parse_amount, expected) == expected


def test_net_amount_requires_gross_and_treats_null_tax_as_zero(apply):
    cases = {
        (100, 19, 0, 0): 81,
        (200, 38, 0, 0): 162,
        (300, 57, 0, 0): 243,
        (100, None, None, None): 100,
        (None, 19, 0, 0): None,
        (-119, -19, 0, 0): -100,
    }
    assert apply(money.net_amount, cases, "int") == cases


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(apply):
    birth_date = date(2000, 2, 29)
    cases = {
        (birth_date, date(2019, 2, 28)): 18,
        (birth_date, date(2019, 3, 1)): 19,
        (birth_date, date(1999, 3, 1)): -1,
        (None, birth_date): None,
    }
    assert apply(dates.age_on, cases, "date") == cases


def test_age_group_upper_bounds_are_inclusive(apply):
    cases = {
        -1: "0-18",
        18: "0-18",
        19: "19-30",
        30: "19-30",
        31: "31-50",
        50: "31-50",
        65: "51-65",
        66: "65+",
        None: "Unknown",
    }
    assert apply(labels.age_group, cases, "int") == cases


def test_age_groups_from_birth_dates(apply):
    cases = {
        "2000-01-01": "19-30",
        "1990-01-01": "31-50",
        "1980-01-01": "31-50",
        "1970-01-01": "51-65",
        "1960-01-01": "65+",
        "invalid_date": "Unknown",
        None: "Unknown",
    }
    as_of = F.lit(date(2026, 6, 30))
    assert (
        apply(
            lambda birth_date: labels.age_group(
                dates.age_on(dates.parse_date(birth_date), as_of)
            ),
            cases,
        )
        == cases
    )


def test_last_matching_source_rule_takes_precedence(apply):
    cases = {
        "amazon123": "Amazon",
        "google456": "Google",
        "newsletter789": "Newsletter",
        "social_media": "Social Media",
        "offline_store": "Offline",
        "GOOGLE_offline": "Offline",
        "google-amazon": "Google",
        "Ä GOOGLE": "Google",
        "awin": "",
        "OFFLİNE": "",
        None: "",
    }
    assert apply(labels.source_name, cases) == cases
    assert apply(labels.channel_type, ["Google", "Offline", ""]) == {
        "Google": "Online",
        "Offline": "Offline",
        "": "",
    }


def test_source_keywords_ignore_ascii_case_and_regex_is_opt_in(apply):
    rules = [
        settings.SourceRule("Österreich", "Fair", "Offline"),
        settings.SourceRule("^tv.$", "TV", "Offline"),
    ]
    cases = {
        "Österreich-Messe": "Fair",
        "ÖSTERREICH": "Fair",
        "österreich": "",
        "TV1": "",
        "a^TV.$": "TV",
    }
    assert apply(lambda code: labels.source_name(code, rules), cases) == cases
    regex_rules = [rule._replace(is_pattern=True) for rule in rules]
    assert apply(lambda code: labels.source_name(code, regex_rules), cases) == cases | {
        "TV1": "TV",
        "a^TV.$": "",
    }


def test_salutation_codes_map_to_labels(apply):
    cases = settings.SALUTATIONS | {
        "1.0": "Mr.",
        "001.0": "Mr.",
        "0X": "Diverse",
        "0": "",
        "x": "",
        "10": "",
        "1.00": "",
        None: "",
    }
    assert apply(labels.salutation_label, cases) == cases


def test_unknown_country_label_falls_back_to_code(apply):
    assert apply(labels.country_label, ["F01", "F04", "F05"]) == {
        "F01": "DE",
        "F04": "CH",
        "F05": "F05",
    }


def test_scoring_periods_roll_over_on_july_first(apply):
    periods_by_date = apply(
        dates.scoring_periods, [date(2025, 6, 30), date(2025, 7, 1)], "date"
    )
    for start_field, years in (("older_start", 5), ("recent_start", 2)):
        cases = {
            date(2025, 6, 30): date(2025 - years, 1, 1),
            date(2025, 7, 1): date(2025 - years, 7, 1),
        }
        assert {
            as_of: periods[start_field] for as_of, periods in periods_by_date.items()
        } == cases
        assert {as_of: dates.period_start(as_of, years) for as_of in cases} == cases


def test_calendar_arithmetic():
    assert dates.get_half_year_ends(date(2025, 6, 30), 2) == [
        date(2024, 6, 30),
        date(2024, 12, 31),
    ]
    assert dates.month_end(date(2024, 3, 15), -1) == date(2024, 2, 29)
    assert dates.subtract_years(date(2024, 2, 29), 1) == date(2023, 2, 28)


def test_weighted_totals_and_combined_scores_round_half_to_even(apply):
    weighted = {(1, 0): 0, (3, 0): 2, (5, 0): 2, (1, 6): 6, (1, 15): 16}
    combined = {
        (1, 1): 1,
        (1, 2): 2,
        (2, 3): 2,
        (3, 3): 3,
        (3, 4): 4,
        (4, 5): 4,
        (5, 5): 5,
    }
    assert apply(scoring.weighted_total, weighted, "bigint") == weighted
    assert apply(scoring.combined_score, combined, "int") == combined


@pytest.mark.parametrize(
    ("bins", "cases"),
    [
        (
            settings.MONETARY_BINS,
            {
                -5: 1,
                99: 1,
                100: 2,
                199: 2,
                200: 3,
                499: 3,
                500: 4,
                999: 4,
                1000: 5,
                None: None,
            },
        ),
        (
            settings.FREQUENCY_BINS,
            {0: 1, 1: 1, 2: 2, 3: 2, 4: 3, 6: 3, 7: 4, 15: 4, 16: 5},
        ),
        (
            settings.RECENCY_BINS,
            {0: 5, 30: 5, 31: 4, 90: 4, 91: 3, 180: 3, 181: 2, 365: 2, 366: 1, 9999: 1},
        ),
    ],
)
def test_score_bins(apply, bins, cases):
    assert apply(lambda value: labels.bin_label(value, bins), cases, "int") == cases


def test_every_score_pair_maps_to_a_segment(apply):
    grid = {
        5: "03 02 02 01 01",
        4: "06 02 02 01 01",
        3: "06 05 04 04 04",
        2: "11 10 04 04 04",
        1: "12 09 09 08 08",
    }
    segments = apply(
        scoring.segment_of_scores,
        [*product(grid, range(1, 6)), (None, 1), (9, 1)],
        "int",
    )
    assert {
        mf: " ".join(segments[mf, r][:2] for r in range(1, 6)) for mf in grid
    } == grid
    assert (segments[None, 1], segments[9, 1]) == ("Unknown", "Nicht klassifiziert")


def test_prospect_segment_requires_zero_lifetime_net(apply):
    cases = {(5, 5, 0): "13-Interessenten", (1, 1, -50): "12-Verlorene Kunden"}
    assert apply(scoring.customer_segment, cases, "int") == cases


def test_every_score_triple_maps_to_a_group(apply):
    groups = apply(
        scoring.customer_group, [*product(range(1, 6), repeat=3), (5, None, 5)], "int"
    )
    assert [groups[s, s, s] for s in (5, 4, 3, 2, 1)] == [
        "Champions",
        "Champions",
        "Loyal Customers",
        "Potential Loyalists",
        "Lost Customers",
    ]
    assert Counter(groups.values()) == {
        "Champions": 8,
        "Loyal Customers": 19,
        "Potential Loyalists": 53,
        "New Customers": 15,
        "At Risk": 15,
        "Lost Customers": 15,
        "Unknown": 1,
    }
