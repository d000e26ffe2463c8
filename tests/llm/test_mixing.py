"""Test weighted fair queueing of sources against hand-computed targets and its invariants."""

import random
from collections import Counter
from itertools import accumulate

import pytest

from patronage.llm.mixing import plan_mix, weights_by_name
from patronage.llm.queries import plan_production_mix
from tests.llm.corpus import documents, add_conflicting_columns

# Sorted by code point with nulls last, the sources have weights 5, 2, 1 and 5. The budget is 1.5 x 6,000 words: "B"
# and null are capped at twice their size, and the remaining 7,000 words are split 2:1.
SIZES = {"B": 400, "a": 3000, "é": 2000, None: 600}
TARGETS = {"B": 800, "a": 14_000 / 3, "é": 7000 / 3, None: 1200}


def corpus():
    rng = random.Random(1)
    rows = [(None, None, "en", "a"), (-1, " \t\n", None, "a"), (-2, "", "en", None)]
    for source, remaining in SIZES.items():
        while remaining:
            size = min(remaining, rng.randint(1, 20))
            rows.append((len(rows), "w w\x0b" * size, "en", source))
            remaining -= size
    return rows


@pytest.fixture(scope="module")
def mix(spark):
    return plan_production_mix(
        add_conflicting_columns(
            documents(spark, corpus()), "size", "item", "row", "position"
        )
    )


def test_source_totals_approximate_capped_targets(mix):
    usage = mix.usage().collect()
    words_by_source = Counter()
    assert Counter(row.doc_id for row in usage) == Counter(row[0] for row in corpus())
    for row in usage:
        assert (row.source_size, row.target) == (
            SIZES[row.source],
            pytest.approx(TARGETS[row.source]),
        )
        assert row.taken == row.size * row.copies and row.copies in (
            (1, 2) if row.size else (0,)
        )
        words_by_source[row.source] += row.taken
    assert all(
        abs(words_by_source[source] - target) <= 20
        for source, target in TARGETS.items()
    )
    assert abs(words_by_source.total() - 9000) <= 10


def test_every_stream_prefix_matches_target_proportions(mix):
    stream = sorted(mix.stream().collect(), key=lambda row: row.position)
    sizes = [row.text.count("\x0b") for row in stream]
    assert [row.position for row in stream] == [0, *accumulate(sizes[:-1])]
    assert {(row["size"], row["a.b"]) for row in stream} == {("extra", "extra")}
    words_by_source = Counter()
    for row, size in zip(stream, sizes):
        words_by_source[row.source] += size
        assert all(
            abs(words_by_source[source] - words_by_source.total() * target / 9000) < 45
            for source, target in TARGETS.items()
        )


def test_physical_plan_has_no_arrow_udfs(mix):
    assert "Arrow" not in mix.stream()._jdf.queryExecution().executedPlan().toString()


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix, like_a_cluster):
    repartitioned_mix = plan_production_mix(
        documents(spark, corpus()[::-1]).repartition(5)
    )
    assert Counter(repartitioned_mix.usage().collect()) == Counter(
        mix.usage().collect()
    )


def test_duplicate_rows_long_text_and_source_without_weight(spark):
    rows = [(1, "a b", "en", "x")] * 2 + [
        (1, "w " * 200_000, "en", "x"),
        (2, "c", "en", "y"),
    ]
    usage = (
        plan_mix(documents(spark, rows), weights_by_name({"x": 1}), budget=5, epochs=3)
        .usage()
        .collect()
    )
    assert sorted((row.doc_id, row.taken) for row in usage) == [
        (1, 6),
        (1, 6),
        (1, 600_000),
        (2, 0),
    ]


def test_empty_input(spark):
    assert plan_production_mix(documents(spark, [])).usage().collect() == []
