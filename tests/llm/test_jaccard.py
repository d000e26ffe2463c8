"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from patronage.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_similar_documents,
)
from tests.llm.corpus import documents, add_conflicting_columns, words


def corpus():
    rng = random.Random(3)
    texts = [None, None, "", " \n", "one", "One ", "two words", "words two"]
    base = words(rng, 150)
    passage = words(rng, 60)
    chain = words(rng, 400)
    for _ in range(70):
        edited = list(base)
        for i in rng.sample(range(150), rng.randint(0, 3)):
            edited[i] = rng.choice(["x", "y", "z"])
        texts.append(" ".join(edited))
    texts += [" ".join(passage + words(rng, rng.randint(3, 40))) for _ in range(40)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    at_threshold = [f"w{i}" for i in range(14)]
    long_doc = words(rng, 30_000, "de")
    texts += [
        " ".join(tokens)
        for tokens in (at_threshold, at_threshold[:12], long_doc, long_doc[500:])
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    return rows + rows[:6] + [(None, " ".join(base)), (None, "alone without an id")]


def brute_force(rows):
    tokenized = [(text or "").lower().split() for _, text in rows]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized
    ]
    link_counts = Counter()
    clusters = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 5 * overlap >= 4 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            link_counts.update((left, right))
            merged = clusters[left] | clusters[right]
            for i in merged:
                clusters[i] = merged
    cluster_ids = [
        min((rows[i][0] for i in cluster if rows[i][0] is not None), default=None)
        for cluster in clusters
    ]
    return [(row[0], cluster_ids[i], link_counts[i]) for i, row in enumerate(rows)]


@pytest.mark.parametrize("block_ngrams", [1 << 19, 3000])
def test_clusters_and_link_counts_match_brute_force(spark, block_ngrams):
    df = add_conflicting_columns(
        documents(spark, corpus()), "node", "buckets", "n_links"
    )
    actual = cluster_similar_documents(
        df, SimilarityConfig(block_ngrams=block_ngrams)
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force(corpus()))


def test_keeps_one_full_row_per_cluster(spark, like_a_cluster):
    df = add_conflicting_columns(documents(spark, corpus()), "node", "row", "leads")
    deduplicated_df = drop_near_duplicates(df)
    expected = {
        row
        for row, (doc_id, cluster_id, _) in zip(corpus(), brute_force(corpus()))
        if doc_id == cluster_id
    }
    assert deduplicated_df.columns == df.columns
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(expected)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1])
def test_lsh_banding_meets_target_recall(threshold):
    bands, rows_per_band = SimilarityConfig(threshold).banding()
    assert (
        bands * rows_per_band <= 192
        and 1 - (1 - threshold**rows_per_band) ** bands >= 0.9999
    )


def test_empty_input_and_null_text(spark):
    assert cluster_similar_documents(documents(spark, [])).collect() == []
    assert cluster_similar_documents(documents(spark, [(7, None)])).collect() == [
        (7, 7, 0)
    ]


def test_large_clusters_merge_with_each_other_and_with_outliers(spark):
    rng = random.Random(17)
    chain, texts = words(rng, 400), []
    for start in (0, 23, 48, 150):
        for i in range(60):
            edited = chain[start : start + 200]
            edited[rng.randrange(20, 180)] = f"edit{i}"
            texts.append(" ".join(edited))
    # The first added text is the only link between two clusters; the rest each match a single cluster member.
    texts += [
        " ".join(chain[11:211]),
        *(f"{text} {' '.join(words(rng, 45))}" for text in texts[::25]),
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows), SimilarityConfig(block_ngrams=3000)
    )
    cluster_ids = {cluster_id for _, cluster_id, _ in brute_force(rows)}
    assert len(cluster_ids) == 3 and sorted(
        row.doc_id for row in deduplicated_df.collect()
    ) == sorted(cluster_ids)
