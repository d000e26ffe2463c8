"""Queries that run each operator with production settings on its full input table in a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding, label) and ``conversations`` (conv_id, turn, role, text). Large outputs are
reported as counts and SHA-256 digests, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import (
    bpe,
    chats,
    jaccard,
    mixing,
    neighbour_descent,
    pii,
    prefix_forest,
    quality,
    repeats,
)
from patronage.llm.passages import find_shared_passages
from patronage.llm.texts import digest
from patronage.operators.joins import skew_join

QUALITY_THRESHOLD = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, input_root: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``input_root``."""
    return spark.read.parquet(f"{input_root}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def plan_production_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5x the corpus, with round-robin source weights 5, 2 and 1 and at most two epochs per document."""
    return mixing.plan_mix(
        documents, mixing.weights_round_robin([5, 2, 1]), budget=1.5, epochs=2
    )


def load_production_codec(tokenizer_dir: str | None = None) -> bpe.BpeCodec:
    """Load the word-level tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.BpeCodec(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def train_production_quality_model(
    spark: SparkSession, input_root: str
) -> quality.QualityModel:
    """Train the quality classifier on the training split, using documents labelled as good as positive examples."""
    trusted = read_table(spark, input_root, "labels").filter(F.col("quality") == 1)
    return quality.train_quality_model(
        read_table(spark, input_root, "documents").filter(~is_held_out()), trusted
    )


def source_mix(spark: SparkSession, input_root: str) -> DataFrame:
    """Return the number of words the production mix uses from each document, with its source's size and target."""
    return plan_production_mix(read_table(spark, input_root, "documents")).usage()


def embedding_duplicates(spark: SparkSession, input_root: str) -> DataFrame:
    """Return each embedding's edges and connected component within its label, at a cosine threshold of 0.98."""
    embeddings = read_table(spark, input_root, "embeddings")
    return neighbour_descent.find_near_duplicate_vectors(
        embeddings, neighbour_descent.NNDescentConfig(threshold=0.98)
    )


def personal_data(spark: SparkSession, input_root: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's plain PII, and all its spans, including obfuscated ones."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_plain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("pii", lambda span: ~span.disguised)
    return pii.find_pii(_texts(spark, input_root)).select(
        "doc_id",
        *map(count_plain_spans, pii.DETECTORS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
        (F.size("pii") - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def embedding_neighbours(spark: SparkSession, input_root: str) -> DataFrame:
    """Search all embeddings for the top 20 neighbours by inner product of each one whose id is divisible by 20."""
    embeddings = read_table(spark, input_root, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 20 == 0)
    return prefix_forest.find_nearest_neighbours(
        queries, embeddings, prefix_forest.SearchConfig(neighbours=20)
    )


def formatted_chats(spark: SparkSession, input_root: str) -> DataFrame:
    """Format conversations as ChatML with assistant spans, dropping any that are a snapshot of a longer one."""
    return chats.format_chats(read_table(spark, input_root, "conversations"))


def token_round_trip(
    spark: SparkSession, input_root: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        _texts(spark, input_root), load_production_codec(tokenizer_dir)
    ).select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, input_root: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and return per-document stats and a digest of the remainder.

    ``n_shared_words`` counts the input words in passages of over 50 words that also occur in another document. Such a
    passage may be shorter than 400 bytes, in which case it is reported but not removed.
    """
    texts = _texts(spark, input_root)
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    removal_stats = repeats.remove_repeats(texts, min_bytes=400).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        digest(F.col("text")).alias("text_digest"),
    )
    n_shared_words = F.sum(F.col("end") - F.col("start")).alias("n_shared_words")
    shared_word_counts = (
        find_shared_passages(texts, min_words=51)
        .groupBy("text_digest")
        .agg(n_shared_words)
    )
    return (
        skew_join(removal_stats, shared_word_counts, ["text_digest"], "left")
        .drop("text_digest")
        .fillna(0, "n_shared_words")
    )


def quality_scores(spark: SparkSession, input_root: str) -> DataFrame:
    """Return each document's quality score and whether it meets ``QUALITY_THRESHOLD``."""
    scored = quality.score_quality(
        _texts(spark, input_root), train_production_quality_model(spark, input_root)
    )
    meets_threshold = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        meets_threshold.alias("predicted"),
    )


def similar_documents(spark: SparkSession, input_root: str) -> DataFrame:
    """Return each document's cluster and edge count, at a Jaccard similarity threshold of 0.8 on 5-word shingles."""
    return jaccard.cluster_similar_documents(
        _texts(spark, input_root), jaccard.SimilarityConfig(threshold=0.8, words=5)
    )


def _texts(spark: SparkSession, input_root: str) -> DataFrame:
    return read_table(spark, input_root, "documents").select("doc_id", "text")
