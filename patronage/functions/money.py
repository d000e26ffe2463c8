"""Exact monetary arithmetic. Amounts are decimals, so totals and scores do not depend on summation order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions import as_column

MONEY_TYPE = "decimal(18,2)"
AMOUNT_PATTERN = r"\A[+-]?+\d{1,12}+(?:\.\d++)?+\z"


def is_valid_amount(text: Column) -> Column:
    """Return whether the text is a plain number with an optional sign and decimal point."""
    return text.rlike(AMOUNT_PATTERN)


def parse_amount(text: Column) -> Column:
    """Parse an amount to cents, rounding half away from zero. Decimal commas, units and other text yield null."""
    # Fast path: most tax fields are zero, and an equality check is much cheaper than the regex.
    return F.when(text == "0.00", F.lit(0).cast(MONEY_TYPE)).when(
        is_valid_amount(text), text.try_cast(MONEY_TYPE)
    )


def amount_or_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0.00."""
    return F.coalesce(amount, F.lit(0).cast(MONEY_TYPE))


def net_amount(gross: Column, *taxes: Column) -> Column:
    """Subtract taxes from the gross amount. Null taxes count as 0; a null gross amount yields null."""
    net = gross
    for tax in taxes:
        net = net - amount_or_zero(tax)
    return net.cast(MONEY_TYPE)


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents."""
    return (as_column(amount) * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount, treating null as 0.00."""
    return (F.coalesce(cents, F.lit(0)) * F.lit(Decimal("0.01"))).cast(MONEY_TYPE)


def sum_money(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum amounts exactly, optionally filtered by ``condition``. Return 0.00 if there are no values.

    Summing cents keeps the accumulator in a long; a decimal sum would allocate a heap object per row.
    """
    cents = to_cents(amount)
    return from_cents(F.sum(cents if condition is None else F.when(condition, cents)))


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, which keeps more digits than decimal division. Return null if ``denominator`` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
