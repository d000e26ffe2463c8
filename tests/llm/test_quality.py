"""Test positive-unlabelled learning on a corpus with a known fraction of synthetic low-quality documents."""

import random

import numpy as np
import pytest

from patronage.llm.quality import score_quality, train_quality_model
from tests.llm.corpus import documents, generate_text, add_conflicting_columns, words


def corpus(seed, count):
    """Generate documents, of which 30% (ids ending in 0, 1 or 2) are low quality."""
    rng = random.Random(seed)
    corruptions = [
        lambda tokens: " > ".join(tokens),
        lambda tokens: " ".join(
            f"{word.upper()} {rng.randint(0, 9999)}" for word in tokens
        ),
        lambda tokens: " ".join(tokens[:3] * (len(tokens) // 3)),
    ]
    sizes = enumerate(rng.choices(range(20, 300), k=count))
    return [
        (
            n,
            (
                corruptions[n % 10](words(rng, size))
                if n % 10 < 3
                else generate_text(rng, size)
            ),
        )
        for n, size in sizes
    ]


def train(spark, df):
    trusted_ids = [(doc_id,) for doc_id in range(400) if doc_id % 10 >= 3] * 2 + [
        (None,),
        (-5,),
    ]
    return train_quality_model(
        df, spark.createDataFrame(trusted_ids, "doc_id long"), sample_rows=800
    )


TRAINING_ROWS = corpus(10, 1500) + [(None, "no id"), (3, None), (4, " ")]


@pytest.fixture(scope="module")
def model(spark):
    return train(
        spark,
        add_conflicting_columns(
            documents(spark, TRAINING_ROWS), "trusted", "lot", "signals"
        ),
    )


def test_estimates_prior_and_classifies_unseen_documents(spark, model):
    assert model.prior == pytest.approx(0.7, abs=0.04)
    scored = score_quality(documents(spark, corpus(11, 500)), model).collect()
    assert (
        np.mean([(row.score >= 0.7) == (row.doc_id % 10 >= 3) for row in scored])
        >= 0.99
    )


def test_model_is_independent_of_row_order_and_partitioning(spark, model):
    assert train(
        spark, documents(spark, TRAINING_ROWS[::-1]).repartition(7)
    ).weights == pytest.approx(model.weights)


def test_scores_edge_case_texts_and_penalizes_low_quality_suffix(spark, model):
    clean_text = generate_text(random.Random(12), 300)
    df = documents(
        spark,
        [
            (None, text)
            for text in (
                None,
                "",
                " \n",
                clean_text,
                clean_text,
                clean_text + " > x" * 400_000,
            )
        ],
    )
    scores = [
        row.score
        for row in score_quality(add_conflicting_columns(df, "Score"), model).collect()
    ]
    assert scores[:3] == [0, 0, 0] and scores[3] == scores[4] > 0.7 > scores[5]


def test_accepts_all_texts_without_trusted_documents(spark):
    fallback_model = train(spark, documents(spark, []))
    assert (
        score_quality(documents(spark, [(1, "> > >")]), fallback_model).first().score
        == 1
    )
    assert score_quality(documents(spark, []), fallback_model).collect() == []
