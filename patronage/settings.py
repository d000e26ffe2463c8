"""Business settings: the as-of date, score bins and label mappings."""

from __future__ import annotations

import json
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from itertools import pairwise
from typing import NamedTuple


@dataclass(frozen=True)
class Bins:
    """Labelled bins defined by strictly increasing ``edges``; the first and last bins are unbounded.

    If ``closed_above`` is true, bins are right-inclusive: a value equal to an edge falls in the lower bin.
    """

    edges: Sequence[float]
    labels: Sequence[int | str]
    closed_above: bool = True

    def __post_init__(self) -> None:
        if not self.edges or any(low >= high for low, high in pairwise(self.edges)):
            raise ValueError(f"bin edges must rise, got {self.edges}")
        if len(self.labels) != len(self.edges) + 1:
            raise ValueError(
                f"{len(self.edges)} edges need {len(self.edges) + 1} labels, got {self.labels}"
            )


class SourceRule(NamedTuple):
    """Maps acquisition codes containing ``keyword`` (ASCII case-insensitive) to a source and channel.

    If ``is_pattern`` is true, the keyword is a regular expression that can match anywhere in the code.
    """

    keyword: str
    name: str
    channel: str
    is_pattern: bool = False


# Maps country folder names to the labels used in exports.
COUNTRY_LABELS = {"F01": "DE", "F02": "FR", "F03": "AT", "F04": "CH"}
DEFAULT_COUNTRIES = tuple(COUNTRY_LABELS)

# Salutation codes used in the address files.
SALUTATIONS = {
    "1": "Mr.",
    "2": "Ms.",
    "3": "Mr./Ms.",
    "4": "Company",
    "5": "Company Address",
    "6": "Miss",
    "7": "Family",
    "X": "Diverse",
}

# Acquisition source rules for the customer export. If several match, the last one takes precedence.
EXPORT_SOURCES = (
    SourceRule("amazon", "Amazon", "Online"),
    SourceRule("google", "Google", "Online"),
    SourceRule("newsletter", "Newsletter", "Online"),
    SourceRule("social", "Social Media", "Online"),
    SourceRule("offline", "Offline", "Offline"),
)

# Acquisition source rules for the marketing reports, which also include the affiliate network.
MARKETING_SOURCES = (
    SourceRule("amazon", "Amazon", "Online"),
    SourceRule("awin", "AWIN", "Online"),
    SourceRule("google", "Google", "Online"),
    SourceRule("newsletter", "Newsletter", "Online"),
    SourceRule("social_media", "Social Media", "Online"),
    SourceRule("offline", "Offline", "Offline"),
)

# Units: years (age), weighted net sales (monetary), weighted orders (frequency), days since last purchase (recency).
AGE_BINS = Bins((18, 30, 50, 65), ("0-18", "19-30", "31-50", "51-65", "65+"))
MONETARY_BINS = Bins((100, 200, 500, 1000), (1, 2, 3, 4, 5), closed_above=False)
FREQUENCY_BINS = Bins((1, 3, 6, 15), (1, 2, 3, 4, 5))
RECENCY_BINS = Bins((30, 90, 180, 365), (5, 4, 3, 2, 1))


@dataclass(frozen=True)
class Settings:
    """All configuration that affects a run's results. ``as_of`` is fixed when the instance is created.

    ``legacy`` reproduces older exports for reconciliation during a migration: sales are inflated by join
    fan-out on a customer's address, email or preference rows, the last advertising medium is chosen by
    file order, rows without an order have no advertising data, and scoring ignores the last two years.

    ``date_layouts`` lists date formats accepted in addition to YYYY-MM-DD. ``file_names`` and ``export_names``
    override the default path of a source or export, with ``{country}`` as the country code placeholder.
    """

    as_of: date = field(default_factory=date.today)
    legacy: bool = False
    monetary_bins: Bins = MONETARY_BINS
    frequency_bins: Bins = FREQUENCY_BINS
    recency_bins: Bins = RECENCY_BINS
    age_bins: Bins = AGE_BINS
    source_rules: Sequence[SourceRule] = EXPORT_SOURCES
    country_labels: Mapping[str, str] = field(default_factory=COUNTRY_LABELS.copy)
    date_layouts: Sequence[str] = ()
    file_names: Mapping[str, str] = field(default_factory=dict)
    export_names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for template in (*self.file_names.values(), *self.export_names.values()):
            if "{country}" not in template:
                raise ValueError(f"the file name {template!r} lacks {{country}}")

    def updated(self, overrides: Mapping[str, object]) -> Settings:
        """Return a copy with overrides applied, e.g. ``{"monetary_bins": {"edges": [150, 300, 750, 1500]}}``."""
        if unknown_keys := overrides.keys() - vars(self).keys():
            raise ValueError(f"unknown settings: {', '.join(sorted(unknown_keys))}")
        values = dict(overrides)
        for name, value in overrides.items():
            if name.endswith("_bins"):
                values[name] = replace(getattr(self, name), **value)
            elif name == "source_rules":
                values[name] = tuple(SourceRule(**rule) for rule in value)
        return replace(self, **values)

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Load settings from a TOML document keyed by field name, using defaults for omitted fields."""
        return cls().updated(tomllib.loads(text))

    def to_json(self) -> str:
        """Serialize all fields to JSON so they can be stored with a run."""
        rules = [rule._asdict() for rule in self.source_rules]
        return json.dumps(
            asdict(self) | {"as_of": self.as_of.isoformat(), "source_rules": rules},
            indent=2,
        )

    @classmethod
    def from_json(cls, text: str | bytes) -> Settings:
        """Deserialize settings written by ``to_json``."""
        fields = json.loads(text)
        return cls().updated(fields | {"as_of": date.fromisoformat(fields["as_of"])})


# Default settings for the named queries, which report as of the end of Q3 2025.
QUARTER_CLOSE = Settings(as_of=date(2025, 9, 30))
