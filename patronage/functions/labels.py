"""Column expressions that map codes and numbers to display labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions.text import ascii_lower, text_or_empty, strip_float_suffix
from patronage.settings import (
    AGE_BINS,
    COUNTRY_LABELS,
    EXPORT_SOURCES,
    SALUTATIONS,
    Bins,
    SourceRule,
)

UNKNOWN = "Unknown"


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs. The first match takes precedence."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)


def map_code(code: Column, mapping: Mapping) -> Column:
    """Look up the code in ``mapping``, returning null if it is not found."""
    return F.try_element_at(
        F.create_map(*(F.lit(part) for entry in mapping.items() for part in entry)),
        code,
    )


def bin_label(value: Column, bins: Bins) -> Column:
    """Return the label of the bin containing the value, or null for null input."""
    cases = [
        (value <= edge if bins.closed_above else value < edge, label)
        for edge, label in zip(bins.edges, bins.labels)
    ]
    return case_when([*cases, (value.isNotNull(), bins.labels[-1])])


def age_group(age: Column, bins: Bins = AGE_BINS) -> Column:
    """Return the age group label, or ``Unknown`` if the age is null."""
    return F.coalesce(bin_label(age, bins), F.lit(UNKNOWN))


def normalize_salutation_code(text: Column) -> Column:
    """Strip leading zeros and a trailing ``.0`` from a salutation code."""
    return strip_float_suffix(F.regexp_replace(text, r"\A0+", ""))


def salutation_label(text: Column) -> Column:
    """Map a salutation code to ``Mr.``, ``Ms.``, ``Company``, etc., or an empty string if unknown or null."""
    return text_or_empty(map_code(normalize_salutation_code(text), SALUTATIONS))


def source_name(code: Column, rules: Sequence[SourceRule] = EXPORT_SOURCES) -> Column:
    """Return the name of the last rule whose keyword or pattern occurs in the code, or an empty string.

    Matching ignores ASCII case.
    """

    def matches_rule(rule: SourceRule) -> Column:
        if rule.is_pattern:
            return code.rlike(f"(?i){rule.keyword}")
        return lowercase_code.contains(rule.keyword.encode().lower().decode())

    lowercase_code = ascii_lower(code)
    return case_when([(matches_rule(rule), rule.name) for rule in reversed(rules)], "")


def channel_type(name: Column, rules: Sequence[SourceRule] = EXPORT_SOURCES) -> Column:
    """Map an acquisition source name to its channel, or an empty string if the source is unknown."""
    return text_or_empty(map_code(name, {rule.name: rule.channel for rule in rules}))


def country_label(code: Column, labels: Mapping[str, str] = COUNTRY_LABELS) -> Column:
    """Return the country's label, falling back to its code."""
    return F.coalesce(map_code(code, labels), code) if labels else code
