"""Customer exports shared outside the analytics team: a mailing list and a pseudonymized extract."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.advertising.contacts import contacts
from patronage.functions.text import normalized_email
from patronage.operators.joins import skew_join
from patronage.operators.reshape import add_optimizer_barrier
from patronage.plans import customers, rfm
from patronage.plans.accounts import ACCOUNT_KEYS, accounts, group_by_account
from patronage.reporting import create_local_df
from patronage.settings import Settings
from patronage.sources.exports import ExportSpec

# Segments of high-value lapsed customers, and the subscription types that permit marketing emails.
WINBACK_SEGMENTS = (
    "03-Nicht zu verlieren",
    "05-Brauchen Aufmerksamkeit",
    "06-Gefährdete Kunden",
)
ADVERTISING_EMAIL_TYPES = ("newsletter", "promotional")

# Suppress the city unless it has at least this many customers in the same age group.
MIN_CITY_CUSTOMERS = 5

WINBACK_EXPORT = ExportSpec(
    "winback_audience",
    "customer_id string, customer_segment string, email_address string, monetary decimal(18,2)",
)
PSEUDONYMOUS_EXPORT = ExportSpec(
    "pseudonymized_customers",
    "pseudonym string, age_group string, city string, source_name string, customer_segment string, "
    "frequency bigint, monetary decimal(18,2)",
    order=("pseudonym",),
)


def build_mailing_list(
    addresses: DataFrame,
    transactions: DataFrame,
    emails: DataFrame,
    advertising: DataFrame,
    preferences: DataFrame,
    settings: Settings,
    segments: Sequence[str],
    cooldown_start: date,
) -> DataFrame:
    """Return customers in ``segments`` who have given consent, are subscribed and have an email address.

    Customers contacted on or after ``cooldown_start`` are excluded.
    """
    consenting = (
        group_by_account(addresses).agg(customers.has_consent()).filter("has_consent")
    )
    scored = rfm.add_scores(
        rfm.add_metrics(consenting, transactions, settings.as_of), settings
    )
    subscribed = accounts(
        preferences.filter(F.col("email_type").isin(*ADVERTISING_EMAIL_TYPES))
    )
    recently_contacted = accounts(
        contacts(advertising).filter(F.col("contact_date") >= cooldown_start)
    )
    primary_first = F.struct(~F.col("is_primary").eqNullSafe("Y"), "row_seq")
    preferred_emails = group_by_account(
        emails.filter(F.col("email_address").contains("@"))
    ).agg(
        normalized_email(F.min_by("email_address", primary_first)).alias(
            "email_address"
        )
    )
    return (
        add_optimizer_barrier(
            scored.select(*ACCOUNT_KEYS, "customer_segment", "monetary")
        )
        .filter(F.col("customer_segment").isin(*segments))
        .join(subscribed, ACCOUNT_KEYS, "left_semi")
        .join(recently_contacted, ACCOUNT_KEYS, "left_anti")
        .join(preferred_emails, ACCOUNT_KEYS)
        .select("country_code", *WINBACK_EXPORT.columns)
    )


def hmac_sha256(spark: SparkSession, secret: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 (RFC 2104) of ``message``.

    The key is passed through scalar subqueries because literals would be exposed in query plans and logs.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    block_size = hashlib.sha256().block_size
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > block_size else key).ljust(
        block_size, b"\0"
    )
    inner_key, outer_key = (
        create_local_df(spark, [[bytes(b ^ pad for b in key)]], "pad binary").scalar()
        for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def pseudonymize_customers(
    addresses: DataFrame, transactions: DataFrame, settings: Settings, secret: str
) -> DataFrame:
    """Return one row per customer, replacing the ID with an HMAC and suppressing cities that risk re-identification."""
    profiles = customers.profiles(addresses, settings)
    quasi_identifiers = ["country_code", "city", "age_group"]
    large_groups = (
        profiles.groupBy(*quasi_identifiers)
        .count()
        .filter(F.col("count") >= MIN_CITY_CUSTOMERS)
    )
    scored = rfm.add_scores(
        rfm.add_metrics(profiles, transactions, settings.as_of), settings
    )
    account_key = F.concat_ws("/", F.length("country_code"), *ACCOUNT_KEYS)
    return skew_join(scored, large_groups, quasi_identifiers, "left").select(
        hmac_sha256(addresses.sparkSession, secret, account_key).alias("pseudonym"),
        "country_code",
        "age_group",
        F.when(F.col("count").isNotNull(), F.col("city")).alias("city"),
        "source_name",
        "customer_segment",
        "frequency",
        "monetary",
    )
