"""Test the generic operators against brute-force results, with input spread across many partitions."""

from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from patronage.operators import near_matches
from patronage.operators.components import connected_components
from patronage.operators.joins import skew_join, join_child_tables
from patronage.operators.near_matches import (
    SIGNATURE_AFFIX_LENGTH,
    find_similar_pairs,
    find_similar_texts,
)
from patronage.operators.ordering import (
    RunningAggregate,
    keep_first,
    compute_value_ranks,
    add_running_aggregates,
)
from patronage.reporting import create_local_df
from tests.by_hand import edit_distance
from tests.shop import sort_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def pair_of_tables(spark):
    left = create_local_df(
        spark,
        [("a", 1, 1), ("a", 1, 2), ("a", None, 3), ("b", 1, 4), ("b", 1, 4)],
        "c string, k int, x int",
    )
    right = create_local_df(
        spark,
        [("a", 1, 7), ("a", 1, 8), ("a", None, 9), ("a", 2, 10)],
        "c string, k int, y int",
    )
    return left, right


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(pair_of_tables, how):
    left, right = pair_of_tables
    assert collect_sorted_rows(
        skew_join(left, right, ["c", "k"], how)
    ) == collect_sorted_rows(left.join(right, ["c", "k"], how))


def test_join_child_tables_matches_left_join(pair_of_tables):
    left, right = pair_of_tables
    assert collect_sorted_rows(
        join_child_tables(left, ["c", "k"], right), *"ckxy"
    ) == collect_sorted_rows(left.join(right, ["c", "k"], "left"))


def test_keep_first_preserves_entire_row_including_nulls(spark):
    df = create_local_df(
        spark,
        [(2, "a", "late"), (1, "a", None), (4, None, "y"), (3, None, "x")],
        "row_seq int, k string, v string",
    )
    assert collect_sorted_rows(keep_first(df, ["k"])) == [
        (1, "a", None),
        (3, None, "x"),
    ]


def test_running_aggregates_carry_across_range_partitions(spark):
    rng = Random(1)
    groups = {
        "huge": [rng.randrange(-50, 900) for _ in range(600)],
        "single": [5],
        "small": [3, 1, 2],
    }
    rows = [
        (name, index * 3, value)
        for name, values in groups.items()
        for index, value in enumerate(values)
    ]
    df = create_local_df(
        spark, rng.sample(rows, len(rows)), "g string, place int, value int"
    )
    result = add_running_aggregates(
        df,
        ["g"],
        ["place"],
        total=RunningAggregate.sum(F.col("value")),
        peak=RunningAggregate.max(F.col("value")),
    )
    expected = [
        (name, index * 3, *measures)
        for name, values in groups.items()
        for index, measures in enumerate(
            zip(values, accumulate(values, initial=0), [None, *accumulate(values, max)])
        )
    ]
    assert collect_sorted_rows(
        result, "g", "place", "value", "total", "peak"
    ) == sort_rows(expected)


def test_value_ranks_return_min_and_max_rank_for_ties(spark):
    df = create_local_df(
        spark, [("a", 5), ("a", 1), ("a", 5), ("a", 9), ("b", 5)], "g string, v int"
    )
    assert collect_sorted_rows(compute_value_ranks(df, ["g"], "v")) == [
        ("a", 1, 1, 1, 4),
        ("a", 5, 2, 3, 4),
        ("a", 9, 4, 4, 4),
        ("b", 5, 1, 1, 1),
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(2)
    path_nodes = rng.sample(range(200), 200)
    edges = [("chain", *pair) for pair in zip(path_nodes, path_nodes[1:])]
    edges += [("hub", 50, leaf) for leaf in range(100)]
    edges += [("tangle", rng.randrange(150), rng.randrange(150)) for _ in range(100)]
    components = {
        (graph, node): {node} for graph, *endpoints in edges for node in endpoints
    }
    for graph, src, dst in edges:
        merged = components[graph, src] | components[graph, dst]
        components |= {(graph, node): merged for node in merged}
    result = connected_components(
        create_local_df(spark, edges, "g string, a int, b int"), "g", "a", "b"
    )
    assert collect_sorted_rows(result) == sort_rows(
        (*key, min(nodes)) for key, nodes in components.items() if key[1] != min(nodes)
    )


def test_connected_components_is_empty_with_only_self_loops(spark):
    assert connected_components(
        create_local_df(spark, [("g", 1, 1)], "g string, a int, b int"), "g", "a", "b"
    ).isEmpty()


def test_find_similar_pairs_matches_brute_force(spark):
    rng = Random(3)

    def add_typos(text):
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "é", "😀"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    lengths = [
        0,
        1,
        3,
        8,
        *range(2 * SIGNATURE_AFFIX_LENGTH - 1, 2 * SIGNATURE_AFFIX_LENGTH + 4),
        60,
    ]
    originals = ["".join(rng.choices("abcé", k=length)) for length in lengths]
    rows = [(key % 2, key, add_typos(rng.choice(originals))) for key in range(160)]
    distances = (
        (a[0], a[1], b[1], edit_distance(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[0] == b[0]
    )
    df = create_local_df(
        spark,
        [*rows, (0, 998, None), (None, 999, "a")],
        "block int, key int, name string",
    )
    assert collect_sorted_rows(
        find_similar_pairs(df, ["block"], "key", "name", 2)
    ) == sort_rows(pair for pair in distances if pair[3] <= 2)


def test_longer_signatures_distinguish_texts_with_same_prefix_and_suffix(spark):
    rng = Random(6)
    texts = {
        (block, f"ab{''.join(rng.choices('xyz', k=6))}cd")
        for block in [1] * 40 + [2] * 3
    }
    result = find_similar_texts(
        create_local_df(spark, texts, "block int, text string"),
        ["block"],
        "text",
        2,
        outline_end=2,
    )
    pairs = (
        (a[0], a[1], b[1]) for a, b in combinations(sorted(texts), 2) if a[0] == b[0]
    )
    assert sorted((row[0], *sorted(row[1:3])) for row in result.collect()) == [
        pair for pair in pairs if edit_distance(*pair[1:]) <= 2
    ]


def test_generates_variants_only_for_large_blocks_without_missing_pairs(
    spark, monkeypatch
):
    rng = Random(7)
    blocks_with_variants = set()
    original_fn = near_matches._meeting_outlines

    def record_blocks(entries, max_edits):
        blocks_with_variants.update(
            block for (block,) in entries.select("block.*").collect()
        )
        return original_fn(entries, max_edits)

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "é", "😀"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    monkeypatch.setattr(near_matches, "_meeting_outlines", record_blocks)
    lengths = [
        0,
        1,
        3,
        8,
        *range(2 * SIGNATURE_AFFIX_LENGTH - 1, 2 * SIGNATURE_AFFIX_LENGTH + 4),
    ]
    originals = ["".join(rng.choices("abcé", k=length)) for length in lengths]
    texts = [
        (block, add_typos(rng.choice(originals)))
        for block in [1] * (SIGNATURE_AFFIX_LENGTH**2 + 1) + [2] * 40 + [3]
    ]
    result = find_similar_texts(
        create_local_df(spark, texts, "block int, text string"), ["block"], "text", 2
    )
    pairs = (
        (*a, b[1], edit_distance(a[1], b[1]))
        for a, b in combinations(sorted(set(texts)), 2)
        if a[0] == b[0]
    )
    assert sorted((row[0], *sorted(row[1:3]), row[3]) for row in result.collect()) == [
        p for p in pairs if p[3] <= 2
    ]
    assert blocks_with_variants == {1}
