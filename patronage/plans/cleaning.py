"""Row-level standardisation of typed source data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions import labels
from patronage.functions.dates import age_on
from patronage.functions.money import amount_or_zero
from patronage.functions.text import text_or_empty
from patronage.settings import Settings


def label_addresses(addresses: DataFrame, settings: Settings) -> DataFrame:
    """Map salutation codes to labels and add age, age group, acquisition source, channel and country label."""
    return addresses.withColumns(
        {
            "salutation": labels.salutation_label(F.col("salutation")),
            "age": age_on(F.col("birth_date"), F.lit(settings.as_of)),
            "source_name": labels.source_name(F.col("source"), settings.source_rules),
            "country": labels.country_label(
                F.col("country_code"), settings.country_labels
            ),
        }
    ).withColumns(
        {
            "age_group": labels.age_group(F.col("age"), settings.age_bins),
            "channel_type": labels.channel_type(
                F.col("source_name"), settings.source_rules
            ),
        }
    )


def fill_missing(
    df: DataFrame, amount_columns: Sequence[str], text_columns: Sequence[str]
) -> DataFrame:
    """Fill null amounts with 0 and null text with an empty string. ``filled_values`` counts the fills per row."""
    null_flags = (
        F.col(name).isNull().cast("int") for name in (*amount_columns, *text_columns)
    )
    return df.withColumns(
        {
            **{name: amount_or_zero(name) for name in amount_columns},
            **{name: text_or_empty(F.col(name)) for name in text_columns},
            "filled_values": sum(null_flags, F.lit(0)),
        }
    )
