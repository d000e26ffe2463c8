"""Test report behavior not covered by the SQL definitions: pseudonymization, parameters and written outputs."""

import hmac
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import pytest

from patronage.advertising.queries import markov_attribution
from patronage.reports import audiences, queries
from patronage.settings import QUARTER_CLOSE
from patronage.sources import open_sources
from patronage.sources.exports import ExportFolder
from patronage.sources.schemas import ADDRESSES, ADVERTISING, EMAILS, PREFERENCES
from tests.comparison import assert_matches_sql, run_sql_definition
from tests.shop import (
    padded,
    make_customer_row,
    collect_sorted_rows,
    write_parquet_tables,
)

# Dummy secrets for testing. The second exceeds the SHA-256 block size.
SECRETS = ["made-up-secret", "made-up-" * 20]


@pytest.mark.parametrize("secret", SECRETS)
def test_pseudonym_is_hmac_of_account_key(spark, awkward, folder, secret):
    result = queries.pseudonymized_export(spark, awkward, str(folder), secret=secret)
    assert_matches_sql(result.drop("pseudonym"), "anonymous_attributes", awkward)
    accounts = [
        tuple(row.values()) for row in run_sql_definition("customer_accounts", awkward)
    ]
    expected = [
        hmac.digest(secret.encode(), f"{len(c)}/{c}/{i}".encode(), "sha256").hex()
        for c, i in accounts
    ]
    exported_df = ExportFolder(folder).read(
        audiences.PSEUDONYMOUS_EXPORT, {country for country, _ in accounts}
    )
    assert (
        collect_sorted_rows(result, "pseudonym")
        == collect_sorted_rows(exported_df, "pseudonym")
        == [(value,) for value in sorted(expected)]
    )


def test_secret_does_not_leak_into_query_plans(spark, small, capsys):
    sources = open_sources(spark, small)
    secret = SECRETS[0]
    audiences.pseudonymize_customers(
        sources.addresses, sources.transactions, QUARTER_CLOSE, secret
    ).explain("extended")
    plans = capsys.readouterr().out.lower()
    for secret_variant in (
        secret,
        *(
            bytes(byte ^ pad for byte in secret.encode()).hex()
            for pad in (0, 0x36, 0x5C)
        ),
    ):
        assert secret_variant not in plans


def test_pseudonymized_export_requires_secret(spark, small, monkeypatch):
    monkeypatch.delenv(queries.SECRET_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match=queries.SECRET_ENV_VAR):
        queries.pseudonymized_export(spark, small)


def test_rejects_scenario_with_non_increasing_bin_edges(spark, small):
    with pytest.raises(ValueError, match="rise"):
        queries.rfm_threshold_what_if(
            spark,
            small,
            scenarios={"typo": {"recency_bins": {"edges": (60, 30, 365, 730)}}},
        )


def test_winback_audience_applies_target_segments_and_cooldown(spark, tmp_path, folder):
    root = write_parquet_tables(
        tmp_path / "in",
        {
            ADDRESSES: [
                *(make_customer_row(n, marketing_consent="Y") for n in (1, 2, 3)),
                make_customer_row(1),
                make_customer_row(3, marketing_consent="N"),
            ],
            PREFERENCES: [
                make_customer_row(n, email_type="newsletter") for n in (1, 2, 3)
            ],
            EMAILS: [
                *(make_customer_row(n, email_address="old@x") for n in (1, 2, 3)),
                make_customer_row(1, email_address=" Main@X", is_primary="Y"),
            ],
            ADVERTISING: [
                make_customer_row(
                    n, advertising_date=f"2025-09-{22 + n}", media_code="sms"
                )
                for n in (1, 2)
            ],
        },
    )
    queries.winback_audience(
        spark, root, str(folder), target_segments=["13-Interessenten"], rest_days=7
    )
    exported_df = ExportFolder(folder).read(audiences.WINBACK_EXPORT, ["F01"])
    assert collect_sorted_rows(exported_df, "customer_id", "email_address") == [
        (padded(1), "main@x")
    ]
    queries.winback_audience(spark, root, str(folder))
    assert ExportFolder(folder).read(audiences.WINBACK_EXPORT, ["F01"]).isEmpty()


@pytest.mark.parametrize("shop", ["awkward", "small"])
def test_markov_removal_effects_match_iterative_reference(spark, request, shop):
    root = request.getfixturevalue(shop)
    order_dates = defaultdict(set)
    journeys = defaultdict(list)
    for order in run_sql_definition("customer_orders", root):
        order_dates[order["country_code"], order["customer_id"]].add(
            order["order_date"]
        )
    for country, customer, contact_date, medium in sorted(
        tuple(row.values()) for row in run_sql_definition("customer_contacts", root)
    ):
        later_order_dates = [
            order_date
            for order_date in order_dates[country, customer]
            if contact_date < order_date <= QUARTER_CLOSE.as_of
        ]
        if contact_date <= QUARTER_CLOSE.as_of:
            journeys[
                country, customer, min(later_order_dates, default=date.max)
            ].append(medium)
    start, order, lost = range(3)
    transitions = defaultdict(lambda: defaultdict(Counter))
    journey_counts = Counter()
    for (country, _, end_date), media in journeys.items():
        journey_counts.update((country, medium) for medium in set(media))
        for state, next_state in pairwise(
            [start, *media, lost if end_date == date.max else order]
        ):
            transitions[country][state][next_state] += 1

    def compute_conversion_probability(country, removed_medium=None):
        probabilities = {}
        for _ in range(400):
            probabilities = {order: 1} | {
                state: sum(
                    count * probabilities.get(next_state, 0)
                    for next_state, count in outgoing.items()
                )
                / outgoing.total()
                for state, outgoing in transitions[country].items()
                if state != removed_medium
            }
        return probabilities[start]

    result = {row[:2]: row for row in markov_attribution(spark, root).collect()}
    assert {key: row.journeys for key, row in result.items()} == journey_counts
    for (country, medium), row in result.items():
        baseline = compute_conversion_probability(country)
        without_medium = compute_conversion_probability(country, medium)
        assert row[3:] == pytest.approx(
            (
                baseline,
                without_medium,
                1 - without_medium / baseline if baseline else None,
            ),
            abs=1e-9,
        )
