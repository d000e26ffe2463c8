from datetime import date

import pytest

from patronage import Bins, Settings, SourceRule


@pytest.mark.parametrize(
    ("edges", "labels"), [((1, 1), "abc"), ((2, 1), "abc"), ((), "a"), ((1, 2), "ab")]
)
def test_bins_require_increasing_edges_and_one_label_per_bin(edges, labels):
    with pytest.raises(ValueError):
        Bins(edges, labels)


def test_toml_overrides_only_specified_settings():
    settings = Settings.from_toml("""
        as_of = 2024-06-30
        source_rules = [{ keyword = "fair", name = "Trade Fair", channel = "Offline" }]
        monetary_bins.edges = [150, 300, 750, 1500]
        country_labels = { F05 = "NL" }
    """)
    assert settings == Settings(
        as_of=date(2024, 6, 30),
        source_rules=(SourceRule("fair", "Trade Fair", "Offline"),),
        monetary_bins=Bins([150, 300, 750, 1500], (1, 2, 3, 4, 5), closed_above=False),
        country_labels={"F05": "NL"},
    )


def test_rejects_unknown_setting():
    with pytest.raises(ValueError, match="monetry_bins"):
        Settings.from_toml("monetry_bins.edges = [1]")


def test_settings_json_round_trip():
    settings = Settings(
        legacy=True,
        date_layouts=["yyyyMMdd"],
        source_rules=[SourceRule("^a", "A", "Online", True)],
    )
    restored = Settings.from_json(settings.to_json())
    assert (
        restored.to_json() == settings.to_json() and restored.source_rules[0].is_pattern
    )
