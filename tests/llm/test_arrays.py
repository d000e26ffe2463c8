"""Tests for the helpers shared by the LLM operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm.batches import slice_batches
from patronage.llm.graphs import find_global_roots, find_local_roots
from patronage.llm.multikey import common_prefix_lengths, multikey_quicksort
from patronage.llm.texts import TokenizedTexts, encode_characters, to_utf8_bytes

TEXTS = st.lists(
    st.none() | st.text("aB é😀\n\t", max_size=12), min_size=2, max_size=12
)
fast_settings = settings(max_examples=150, deadline=None, database=None)


@fast_settings
@given(TEXTS)
def test_extracts_bytes_characters_and_tokens_from_sliced_column(texts):
    column = pa.array(texts, pa.string()).slice(1)
    expected = [text or "" for text in texts[1:]]
    data, offsets = to_utf8_bytes(column)
    assert [
        part.tobytes().decode() for part in np.split(data, offsets[1:-1])
    ] == expected
    codes, offsets = encode_characters(column, str.isalpha)
    assert [part.tolist() for part in np.split(codes, offsets[1:-1])] == [
        [*map(str.isalpha, t)] for t in expected
    ]
    tokenized = TokenizedTexts.of(column)
    actual_tokens = [
        tokenized.vocabulary.take(part).to_pylist()
        for part in np.split(tokenized.codes, tokenized.offsets[1:-1])
    ]
    assert actual_tokens == [text.lower().split() for text in expected]


@fast_settings
@given(TEXTS, st.booleans())
def test_ngram_hashes_match_iff_ngrams_match(texts, portable):
    token_lists = [(text or "").lower().split() for text in texts]
    expected = [
        tuple(tokens[i : i + 2])
        for tokens in token_lists
        for i in range(max(len(tokens) - 1, bool(tokens)))
    ]
    hashes = (
        TokenizedTexts.of(pa.array(texts, pa.string())).ngrams(2, portable)[0].tolist()
    )
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


@fast_settings
@given(
    st.lists(
        st.lists(st.sampled_from([0, 0, 0, 0, 7, 255]), min_size=19, max_size=19),
        min_size=1,
        max_size=40,
    )
)
def test_multikey_quicksort_order_and_common_prefix_lengths(rows):
    strings = np.array(rows, np.uint8)
    sorted_strings = strings[multikey_quicksort(strings)]
    assert sorted_strings.tolist() == sorted(rows)
    for lcp, left, right in zip(
        common_prefix_lengths(sorted_strings)[1:], sorted_strings, sorted_strings[1:]
    ):
        assert (left[:lcp] == right[:lcp]).all() and (
            lcp == 19 or left[lcp] != right[lcp]
        )


def test_slice_batches_limits_size_and_preserves_rows():
    batch = pa.record_batch(
        {"text": ["x" * 300, None, "y" * 5000, "", *["z" * 200] * 30]}
    )
    slices = list(slice_batches([batch], "text", 1000))
    assert pa.concat_batches(slices).equals(batch) and max(map(len, slices)) <= 6


def test_find_local_roots_resolves_shuffled_chain():
    chain = np.random.default_rng(1).permutation(np.arange(1, 200))
    assert find_local_roots(200, chain[1:], chain[:-1]).tolist() == [0] + [1] * 199


@pytest.mark.parametrize("links_per_task", [0, 100])
def test_find_global_roots_is_independent_of_task_count(
    spark, like_a_cluster, links_per_task
):
    edges = [(bytes([i + 2, 0]), bytes([i, 0])) for i in range(8)]
    roots_df = find_global_roots(
        spark.createDataFrame([*edges, (b"x", b"x")], "node binary, root binary"),
        links_per_task,
    )
    assert dict(roots_df.collect()) == {
        node: bytes([node[0] % 2, 0]) for node, _ in edges
    }
