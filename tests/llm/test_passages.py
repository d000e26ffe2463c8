"""Test detection of passages shared between documents against a brute-force count of word n-grams."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from patronage.llm.passages import find_shared_passages
from tests.llm.corpus import documents, generate_text, add_conflicting_columns


def brute_force(texts, length):
    tokenized = [(text or "").lower().encode().split() for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        for words in tokenized
    ]
    doc_frequency = Counter(ngram for ngrams in ngrams_by_doc for ngram in set(ngrams))
    for text, words, ngrams in zip(texts, tokenized, ngrams_by_doc):
        shared_mask = bytearray(len(words))
        for i, ngram in enumerate(ngrams):
            if doc_frequency[ngram] > 1:
                shared_mask[i : i + length] = b"\1" * length
        yield from (
            (sha256(text.encode()).digest()[:16], *match.span())
            for match in re.finditer(b"\1+", shared_mask)
        )


def assert_matches_brute_force(spark, texts, length):
    df = add_conflicting_columns(
        documents(spark, enumerate(texts)), "document", "text_digest", "start"
    )
    actual = sorted(find_shared_passages(df, length).collect())
    assert actual and actual == sorted(set(brute_force(texts, length)))


def test_length_threshold_and_edge_case_rows(spark):
    rng = random.Random(6)
    at_threshold, too_short, self_repeated, duplicated, long_text = (
        generate_text(rng, count, "de") for count in (51, 50, 70, 60, 5_000)
    )
    words = generate_text(rng, 80).split()
    texts = [
        None,
        "",
        " " * 200,
        "tiny",
        "tiny",
        f"1 {at_threshold} 2",
        f"3 {at_threshold} 4",
        "\t ".join(at_threshold.upper().split()),
        f"5 {too_short} 6",
        f"7 {too_short} 8",
        too_short,
        too_short,
        f"{self_repeated} 9 {self_repeated}",
        duplicated,
        duplicated,
        f"{at_threshold} {duplicated}",
        *map(" ".join, (words, words[:40], words[40:])),
        "z " * 300,
        "y " * 300,
        "y " * 51,
        long_text,
        long_text[900:9_000],
    ]
    assert_matches_brute_force(spark, texts, 51)


@pytest.mark.parametrize("length", [1, 7, 20, 51])
def test_overlapping_passages_with_two_word_vocabulary(spark, like_a_cluster, length):
    rng = random.Random(length)
    blocks = [" ".join(rng.choices("ab", k=rng.randint(3, 14))) for _ in range(4)]
    texts = [
        " ".join([*rng.choices(blocks, k=rng.randint(0, 30)), str(i)])
        for i in range(60)
    ]
    assert_matches_brute_force(spark, texts, length)


def test_detects_shared_passage_excerpts_repeated_in_same_document(spark):
    words = generate_text(random.Random(7), 400).split()
    excerpts = [
        f"<{start} {' '.join(words[start : start + 51])} {start}>"
        for start in range(60, 300, 10)
    ]
    assert_matches_brute_force(
        spark, [" ".join(words + excerpts[::2]), " ".join(words + excerpts[1::2])], 51
    )


def test_handles_invalid_utf8(spark):
    # The corrupted text is synthetic.
    df = documents(spark, [(1, " a b c d"), (2, " a b c e")])
    corrupted_df = df.withColumn(
        "text", F.concat(F.lit(b"\xff").cast("string"), "text")
    )
    assert (
        find_shared_passages(corrupted_df, 3).select("start", "end").collect()
        == [(0, 4)] * 2
    )


@pytest.mark.parametrize("texts", [[], ["x" * 200, "x" * 200, " " * 200]])
def test_too_few_words_returns_no_passages(spark, texts):
    assert find_shared_passages(documents(spark, enumerate(texts))).collect() == []
