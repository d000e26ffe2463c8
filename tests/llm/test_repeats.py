"""Test removal of repeated passages against a brute-force count of byte n-grams."""

import random
import re
from collections import Counter

import pytest

from patronage.llm.repeats import remove_repeats
from tests.llm.corpus import documents, generate_text, add_conflicting_columns


def remove_repeats_brute_force(texts, length):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + length] for text in encoded for i in range(len(text) - length + 1)
    )
    for text in encoded:
        removed_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removed_mask[i : i + length] = b"\1" * length
        yield [match.span() for match in re.finditer(b"\1+", removed_mask)], bytes(
            b for b, is_removed in zip(text, removed_mask) if not is_removed
        )


def assert_matches_brute_force(df, length, **options):
    actual = remove_repeats(df, length, **options).collect()
    assert len(actual) == df.count()
    for row, (expected_spans, expected_bytes) in zip(
        actual, remove_repeats_brute_force([row.text for row in actual], length)
    ):
        assert (row.removed, row.kept) == (expected_spans, expected_bytes)
    return actual


def test_length_threshold_and_edge_case_rows(spark):
    rng = random.Random(4)

    def random_text(size):
        return "".join(rng.choices("abcdefghij", k=size))

    at_threshold = random_text(400)
    too_short = random_text(399)
    text_to_split = random_text(500)
    long_text = generate_text(rng, 50_000, "de")
    texts = [
        None,
        "",
        "tiny",
        "tiny",
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        at_threshold,
        f"5{too_short}6",
        f"7{too_short}8",
        text_to_split,
        text_to_split[:250],
        text_to_split[250:],
        "z" * 400,
        "y" * 401,
        "ab" * 3000,
        "é" + random_text(450) * 2 + "è",
        f"é{long_text[:700]}é",
        f"ũ{long_text[:700]}è",
        long_text,
        long_text[255_000:270_000],
    ]
    rows = [*enumerate(texts), *[(None, random_text(600))] * 2, (3, random_text(700))]
    actual = assert_matches_brute_force(
        add_conflicting_columns(
            documents(spark, rows), "origin", "spans", "kept", "removed", "row"
        ),
        400,
    )
    assert {row.doc_id: row.kept for row in actual}[4] == b"12"


@pytest.mark.parametrize("length", [1, 7, 13, 40])
def test_many_small_buckets_with_two_character_alphabet(spark, length):
    rng = random.Random(length)
    blocks = ["".join(rng.choices("a\0", k=rng.randint(3, 14))) for _ in range(4)]
    texts = [
        "".join(rng.choices(blocks, k=rng.randint(0, 9))) + rng.choice(["", "b"])
        for _ in range(60)
    ]
    assert_matches_brute_force(
        documents(spark, enumerate(texts)), length, bucket_bytes=length * 25
    )


def test_matches_rare_contexts_of_common_passage_across_buckets(spark):
    rng = random.Random(5)
    passage = generate_text(rng, 100)[:370]
    prefixes, suffixes = (
        [generate_text(rng, 15) for _ in range(150)] for _ in range(2)
    )
    texts = [rng.choice(prefixes) + passage + rng.choice(suffixes) for _ in range(200)]
    texts += [prefixes[i][-10 - i :] + passage + suffixes[0][:25] for i in range(20)]
    actual = assert_matches_brute_force(
        documents(spark, enumerate(texts)), 400, bucket_bytes=400 * 30
    )
    assert 0 < sum(not row.removed for row in actual) < 100


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
