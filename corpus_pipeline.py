"""Pipeline that turns raw documents into the token IDs of a training mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All but the last
return only the columns of the ``documents`` table. Every stage returns an empty DataFrame for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import bpe, jaccard, pii, quality, queries
from patronage.session import build_session
from patronage.workspace import StagingArea, materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the tables in ``sf_dir``.

    Null and blank texts are dropped. Nulls in other columns are ignored. Duplicate rows are all kept or all dropped.
    """
    scored_df = quality.score_quality(
        docs.select(*COLUMNS), queries.train_production_quality_model(spark, sf_dir)
    )
    return scored_df.filter(F.col("score") >= queries.QUALITY_THRESHOLD).select(
        *COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID from each group.

    Null IDs sort last. Null and blank texts never match other documents.
    """
    return jaccard.drop_near_duplicates(
        docs.select(*COLUMNS), jaccard.SimilarityConfig(threshold=0.8, words=5)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with type placeholders and recompute ``n_chars``. All rows are kept; null text stays null."""
    return pii.redact_pii(docs.select(*COLUMNS)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the source mix, preserving its ID.

    Null is treated as a separate source. Texts without words are excluded, and duplicate rows are sampled together.
    """
    return queries.plan_production_mix(docs.select(*COLUMNS)).stream().select(*COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into doc_id, lang, source, token_ids and n_tokens. Null or empty text has no tokens."""
    encoded_df = bpe.encode(
        docs.select("doc_id", "lang", "source", "text"), queries.load_production_codec()
    )
    return encoded_df.drop("text").withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    staged_dfs = []
    with StagingArea(spark) as stage:
        for _, transform in STAGES[:-1]:
            docs = stage(transform(spark, docs, sf_dir))
            stage.release(*staged_dfs)
            staged_dfs = [docs]
        return materialize(STAGES[-1][1](spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
