"""Tests for duplicate detection, households and learned matching. All names and contact details are synthetic."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations
from random import Random
from string import ascii_lowercase

import pytest

from patronage.identity import queries
from patronage.identity.households import MAX_CUSTOMERS_PER_CONTACT_POINT
from patronage.identity.matching import MatchModel
from patronage.sources.schemas import ADDRESSES, EMAILS, TRANSACTIONS
from tests.awkward_shop import generate_edge_case_tables
from tests.by_hand import edit_distance
from tests.comparison import run_sql_definition
from tests.shop import (
    sort_rows,
    padded,
    make_customer_row,
    collect_sorted_rows,
    write_parquet_tables,
)


@pytest.mark.parametrize("shop", ["awkward", "small"])
def test_duplicate_pairs_match_brute_force_comparison(spark, request, shop):
    root = request.getfixturevalue(shop)
    attributes_by_account = defaultdict(dict)
    for row in sorted(
        run_sql_definition("typed_addresses", root), key=lambda row: -row["row_seq"]
    ):
        non_null_attributes = {
            name: row[name]
            for name in ("first_name", "last_name", "birth_date", "postal_code")
            if row[name] is not None
        }
        attributes_by_account[
            row["country_code"], row["customer_id"]
        ] |= non_null_attributes
    customers = sorted(
        (
            (country, attrs["birth_date"], attrs["postal_code"]),
            customer_id,
            f"{attrs['first_name'].strip(' ')} {attrs['last_name'].strip(' ')}".lower(),
        )
        for (country, customer_id), attrs in attributes_by_account.items()
        if customer_id is not None and len(attrs) == 4
    )
    pairs = (
        (a[0][0], a[1], b[1], edit_distance(a[2], b[2]))
        for a, b in combinations(customers, 2)
        if a[0] == b[0]
    )
    expected = sort_rows(pair for pair in pairs if pair[3] <= 2)
    assert (
        expected
        and collect_sorted_rows(queries.duplicate_customer_pairs(spark, root))
        == expected
    )


def test_contact_point_shared_by_too_many_customers_creates_no_links(spark, tmp_path):
    addresses = [
        make_customer_row(n, phone="030 1111111")
        for n in range(MAX_CUSTOMERS_PER_CONTACT_POINT)
    ] * 2
    addresses += [
        make_customer_row(100 + n, phone="030 2222222")
        for n in range(MAX_CUSTOMERS_PER_CONTACT_POINT + 1)
    ]
    emails = [
        make_customer_row(100, email_address="a@x"),
        make_customer_row(999, email_address="a@x"),
        make_customer_row(999, email_address="b@x"),
    ]
    root = write_parquet_tables(
        tmp_path,
        {
            ADDRESSES: addresses,
            EMAILS: [*emails, make_customer_row(101, email_address="b@x")],
        },
    )
    sizes = collect_sorted_rows(queries.identity_clusters(spark, root), "cluster_size")
    assert Counter(sizes) == {
        (MAX_CUSTOMERS_PER_CONTACT_POINT,): MAX_CUSTOMERS_PER_CONTACT_POINT,
        (1,): MAX_CUSTOMERS_PER_CONTACT_POINT + 1,
    }


def test_household_rfm_matches_single_customer_with_combined_sales(
    spark, awkward, tmp_path
):
    def get_rows_by_account(name, root):
        return {
            (row["country_code"], row["customer_id"]): row
            for row in run_sql_definition(name, root)
        }

    members_by_cluster = defaultdict(list)
    for account, row in get_rows_by_account("identity_clusters", awkward).items():
        members_by_cluster[row["country_code"], row["cluster_id"]].append(account)
    household_ids = {
        account: padded(index)
        for index, members in enumerate(members_by_cluster.values())
        for account in members
    }
    remapped_transactions = [
        line | {"customer_reference": f"WS{household_ids[account]}"}
        for line in generate_edge_case_tables()[TRANSACTIONS]
        if (
            account := (
                line["country_code"],
                (line.get("customer_reference") or "")[2:12],
            )
        )
        in household_ids
    ]
    merged_tables = {
        ADDRESSES: [
            make_customer_row(household_id, country_code=account_key[0])
            for account_key, household_id in household_ids.items()
        ],
        TRANSACTIONS: remapped_transactions,
    }
    customer_rfm = get_rows_by_account("rfm_today", awkward)
    household_rfm = get_rows_by_account(
        "rfm_today", write_parquet_tables(tmp_path, merged_tables)
    )
    expected = []
    for cluster, members in members_by_cluster.items():
        row = household_rfm[cluster[0], household_ids[members[0]]]
        changed_count = sum(
            customer_rfm[account]["customer_segment"] != row["customer_segment"]
            for account in members
        )
        expected.append(
            (
                *cluster,
                len(members),
                row["frequency"],
                row["monetary"],
                row["recency"],
                row["customer_segment"],
                changed_count,
            )
        )
    assert collect_sorted_rows(
        queries.household_rfm_segments(spark, awkward)
    ) == sort_rows(expected)


def test_learned_matching_merges_injected_duplicates_but_not_housemates(
    spark, tmp_path, folder
):
    rng = Random(5)

    def make_random_person():
        first_name, last_name, city = (
            "".join(rng.choices(ascii_lowercase, k=7)) for _ in range(3)
        )
        birth_date = date(1940, 1, 1) + timedelta(days=rng.randrange(24_000))
        contact = {
            "postal_code": f"{rng.randrange(300):05}",
            "city": city,
            "phone": f"0{rng.randrange(10**9):09}",
        }
        return {
            "first_name": first_name,
            "last_name": last_name,
            "birth_date": birth_date.isoformat(),
            **contact,
        }

    people = [make_random_person() for _ in range(1500)]
    addresses = [
        make_customer_row(customer_id, **attributes)
        for customer_id, attributes in enumerate(people)
    ]
    expected_duplicates = set()
    for customer_id, attributes in enumerate(people[:200]):
        other = make_random_person()
        typo = {"last_name": attributes["last_name"][1:]}
        overrides = {
            "typo": typo | {"phone": other["phone"]},
            "moved": {"postal_code": other["postal_code"], "city": other["city"]},
            "no birth date": typo | {"birth_date": "1900-01-01", "phone": None},
            "housemate": {
                "first_name": other["first_name"],
                "birth_date": other["birth_date"],
            },
        }
        scenario = list(overrides)[customer_id % len(overrides)]
        addresses.append(
            make_customer_row(5000 + customer_id, **attributes | overrides[scenario])
        )
        if scenario != "housemate":
            expected_duplicates.add(
                (padded(customer_id), padded(5000 + customer_id), padded(customer_id))
            )

    pairs_df = queries.learned_customer_matching(
        spark,
        write_parquet_tables(tmp_path / "in", {ADDRESSES: addresses}),
        str(folder),
    )

    assert (
        set(
            collect_sorted_rows(
                pairs_df.dropna(), "customer_id", "other_customer_id", "merged_id"
            )
        )
        == expected_duplicates
    )
    assert MatchModel.load(folder / "models" / "matching.json").pairs[
        "housemates"
    ] == pytest.approx(50, abs=5)


def test_learned_matching_returns_valid_probabilities_on_edge_cases(spark, awkward):
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted_rows(
            queries.learned_customer_matching(spark, awkward), "match_probability"
        )
    )


def test_merges_only_the_duplicate_pair_within_a_household(spark, tmp_path):
    shared_attributes = {
        "postal_code": "53111",
        "city": "Bonn",
        "phone": "0228 5550100",
    }
    addresses = [
        make_customer_row(
            1,
            first_name="Klaus",
            last_name="Schneider",
            birth_date="1958-02-11",
            **shared_attributes,
        ),
        make_customer_row(
            2,
            first_name="Katharina",
            last_name="Schneider",
            birth_date="1961-07-30",
            **shared_attributes,
        ),
        make_customer_row(
            3,
            first_name="Katarina",
            last_name="Schneidr",
            birth_date="1961-07-30",
            **shared_attributes,
        ),
    ]
    for customer_id in range(10, 99):
        attributes = {
            "first_name": str(customer_id) * 3,
            "last_name": str(customer_id) * 4,
            "postal_code": str(customer_id),
        }
        addresses.append(
            make_customer_row(
                customer_id,
                birth_date=str(date(1930, 1, 1) + timedelta(days=211 * customer_id)),
                **attributes,
            )
        )
    pairs_df = queries.learned_customer_matching(
        spark, write_parquet_tables(tmp_path, {ADDRESSES: addresses})
    )
    housemate_id, original_id, duplicate_id = map(padded, (1, 2, 3))
    assert collect_sorted_rows(
        pairs_df, "customer_id", "other_customer_id", "merged_id"
    ) == [
        (housemate_id, original_id, None),
        (housemate_id, duplicate_id, None),
        (original_id, duplicate_id, original_id),
    ]


def test_compares_all_pairs_of_customers_with_similar_names(spark, tmp_path):
    shared_attributes = {"first_name": "Anna", "postal_code": "53111", "city": "Bonn"}
    similar_customers = [
        ("Schneider", "1940-11-02"),
        ("Schneider", "1961-07-30"),
        ("Schneider", "1961-07-20"),
        ("Schneider", None),
        ("Schneidr", "1988-03-15"),
        ("Schneidr", "1961-07-31"),
    ]
    addresses = [
        make_customer_row(n, last_name=name, birth_date=birth_date, **shared_attributes)
        for n, (name, birth_date) in enumerate(similar_customers, 1)
    ]
    for customer_id in range(10, 99):
        attributes = {
            "first_name": str(customer_id) * 3,
            "last_name": str(customer_id) * 4,
            "postal_code": str(customer_id),
        }
        addresses.append(
            make_customer_row(
                customer_id,
                birth_date=str(date(1930, 1, 1) + timedelta(days=211 * customer_id)),
                **attributes,
            )
        )
    pairs_df = queries.learned_customer_matching(
        spark, write_parquet_tables(tmp_path, {ADDRESSES: addresses})
    )
    probabilities = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            pairs_df, "customer_id", "other_customer_id", "match_probability"
        )
    }
    assert probabilities.keys() == set(combinations(map(padded, range(1, 7)), 2))
    assert probabilities[padded(2), padded(3)] > max(
        probabilities[padded(1), padded(2)], 0.9
    )


def test_scores_are_independent_of_partition_count_and_cover_rule_based_pairs(
    spark, small, configure
):
    scores = []
    for num_partitions in (4, 7):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        scores.append(
            {
                row[:3]: row[3]
                for row in collect_sorted_rows(
                    queries.learned_customer_matching(spark, small)
                )
            }
        )
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)
    addresses = run_sql_definition("typed_addresses", small)
    placeholder_birth_date_ids = {
        row["customer_id"] for row in addresses if row["birth_date"] == date(1900, 1, 1)
    }
    rule_based_pairs = {
        row[:3]
        for row in collect_sorted_rows(queries.duplicate_customer_pairs(spark, small))
        if row[1] not in placeholder_birth_date_ids
    }
    assert rule_based_pairs and rule_based_pairs <= scores[0].keys()
