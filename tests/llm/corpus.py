"""Synthetic document generators for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.reporting import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th er an re on at en nd ing ly wh ou".split(),
    "de": "en er ch ung ein sch ge ver keit ä ü tz".split(),
    "fr": "ou eau é que ment ai le eux ier è oi tre".split(),
    "fi": "kka ss yy ja lli pu mm vi uu sto nen hy".split(),
}


def words(rng: random.Random, num_words: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate random sentences with ``num_words`` words in total."""
    sentences = []
    while num_words:
        sentence_length = min(num_words, rng.randint(4, 14))
        sentences.append(
            " ".join(words(rng, sentence_length, lang)).capitalize()
            + "."
            + rng.choice("   \n")
        )
        num_words -= sentence_length
    return "".join(sentences).rstrip()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return create_local_df(spark, full_rows, DOCUMENTS_SCHEMA).coalesce(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.select("*", *(F.lit("extra").alias(name) for name in (*names, "a.b")))
