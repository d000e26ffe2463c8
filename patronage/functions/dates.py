"""Date parsing, age calculation and the half-year calendar that anchors the scoring periods."""

from __future__ import annotations

import re
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dates outside this range are placeholders such as 9999-12-31. The range also bounds the cardinality of date keys.
MIN_DATE = "1678-01-01"
MAX_DATE = "2261-12-31"

# Lookback in years for each scoring period, measured from the start of the as-of date's half-year.
OLDER_PERIOD_YEARS = 5
RECENT_PERIOD_YEARS = 2

# Regex fragment for each date format token.
_DATE_FORMAT_TOKENS = {
    "yyyy": r"(?<year>\d{4})",
    "MM": r"(?<month>\d\d)",
    "dd": r"(?<day>\d\d)",
    "HH": r"(?:[01]\d|2[0-3])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
    "SSS": r"\d{3}",
    "[": "(?:",
    "]": ")?",
}


def parse_date(text: Column, *other_layouts: str) -> Column:
    """Parse a date in strict YYYY-MM-DD format or one of ``other_layouts``, discarding any time component.

    Formats are written like ``dd.MM.yyyy['T'HH:mm:ss]``, with optional parts in brackets and literal letters in quotes.
    """
    is_iso_date = text.between(MIN_DATE, MAX_DATE) & text.rlike(r"\A\d{4}-\d\d-\d\d\z")
    parsed_date = F.when(is_iso_date, text.try_cast("date"))
    if not other_layouts:
        return parsed_date
    iso_candidates = (
        F.when(
            text.rlike(pattern),
            F.regexp_replace(text, pattern, "${year}-${month}-${day}"),
        )
        for pattern in map(_date_format_to_regex, other_layouts)
    )
    iso_text = F.coalesce(*iso_candidates)
    return parsed_date.when(
        iso_text.between(MIN_DATE, MAX_DATE), iso_text.try_cast("date")
    )


def _date_format_to_regex(layout: str) -> str:
    tokens = [match[0] for match in re.finditer(r"'[^']*'|([A-Za-z])\1*|.", layout)]
    if not {"yyyy", "MM", "dd"} <= set(tokens) or any(
        token.isalpha() and token not in _DATE_FORMAT_TOKENS for token in tokens
    ):
        raise ValueError(
            f"the date layout {layout!r} needs yyyy, MM and dd, and may add only HH, mm, ss and SSS"
        )
    return (
        r"\A"
        + "".join(
            _DATE_FORMAT_TOKENS.get(token) or re.escape(token.strip("'"))
            for token in tokens
        )
        + r"\z"
    )


def age_on(birth_date: Column, day: Column) -> Column:
    """Return the age in completed years on ``day``. A 29 February birthday falls on 1 March in non-leap years."""

    def to_month_day(date_col: Column) -> Column:
        return F.month(date_col) * 100 + F.dayofmonth(date_col)

    return (
        F.year(day)
        - F.year(birth_date)
        - (to_month_day(birth_date) > to_month_day(day)).cast("int")
    )


def half_year_start(day: Column) -> Column:
    """Return the latest 1 January or 1 July on or before ``day``."""
    return F.make_date(F.year(day), F.when(F.month(day) <= 6, 1).otherwise(7), F.lit(1))


def scoring_periods(as_of: Column) -> Column:
    """Return a struct of ``as_of`` and the period start dates ``older_start`` and ``recent_start``.

    The older period ends where the recent period starts. The recent period ends the day before the as-of date.
    """
    anchor = half_year_start(as_of)
    return F.struct(
        as_of.alias("as_of"),
        F.add_months(anchor, -12 * OLDER_PERIOD_YEARS).alias("older_start"),
        F.add_months(anchor, -12 * RECENT_PERIOD_YEARS).alias("recent_start"),
    )


def month_end(day: date, month_offset: int = 0) -> date:
    """Return the last day of the month that is ``month_offset`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month + month_offset, 12)
    return date(year, month + 1, 1) - timedelta(days=1)


def subtract_years(day: date, years: int) -> date:
    """Subtract ``years`` from a date, clamping 29 February to the 28th in non-leap years."""
    target_month_end = month_end(day, -12 * years)
    return target_month_end.replace(day=min(day.day, target_month_end.day))


def get_half_year_ends(before: date, count: int) -> list[date]:
    """Return the last ``count`` half-year ends (30 June or 31 December) strictly before a date, oldest first."""
    months_back = (before.month - 1) % 6 + 1
    return [
        month_end(before, -months_back - 6 * step) for step in reversed(range(count))
    ]


def period_start(as_of: date, years: int) -> date:
    """Return the start of the as-of date's half-year, shifted back by ``years``."""
    return subtract_years(get_half_year_ends(as_of, 1)[0] + timedelta(days=1), years)
