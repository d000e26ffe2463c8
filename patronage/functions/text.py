"""Normalization of customer IDs and other string columns."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_WIDTH = 10
REFERENCE_PREFIX_WIDTH = 2
MIN_PHONE_DIGITS = 7


def strip_float_suffix(text: Column) -> Column:
    """Remove a single trailing ``.0``, which spreadsheet exports add to numeric codes."""
    return F.when(
        text.endswith(".0"), F.substring(text, 1, F.length(text) - 2)
    ).otherwise(text)


def clean_customer_id(text: Column, width: int = ID_WIDTH) -> Column:
    """Normalize ``4711``, ``4711.0`` and ``0000004711`` to one zero-padded ID, keeping any sign and never truncating."""
    stripped_id = strip_float_suffix(text)
    first_digit_pos = F.when(F.substring(text, 1, 1).isin("+", "-"), 2).otherwise(1)
    return F.overlay(
        stripped_id,
        F.repeat(F.lit("0"), width - F.length(stripped_id)),
        first_digit_pos,
        0,
    )


def id_from_reference(customer_reference: Column) -> Column:
    """Extract the customer ID that follows the sales-channel prefix in a transaction's customer reference."""
    return F.substring(customer_reference, REFERENCE_PREFIX_WIDTH + 1, ID_WIDTH)


def is_well_formed_id(customer_id: Column) -> Column:
    """Return whether a cleaned ID consists of exactly ten ASCII digits."""
    return customer_id.rlike(rf"\A\d{{{ID_WIDTH}}}\z")


def float_as_text(value: Column) -> Column:
    """Format a float without an exponent or trailing zeros, as it would appear in a source file."""
    return F.regexp_replace(
        value.try_cast("decimal(38,6)").cast("string"), r"\.?0{1,6}\z", ""
    )


def text_or_empty(value: Column) -> Column:
    """Cast a value to string, replacing null with an empty string."""
    return F.coalesce(value.cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def normalized_email(text: Column) -> Column:
    """Trim and lowercase an email address, returning null if it has no ``@``."""
    return F.when(text.contains("@"), ascii_lower(F.trim(text)))


def normalized_phone(text: Column) -> Column:
    """Strip non-digits from a phone number, returning null if fewer than ``MIN_PHONE_DIGITS`` remain."""
    digits = F.regexp_replace(text, r"\D+", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)
