"""Test the pipeline and the table-level queries on the sample corpus."""

import random
from hashlib import sha256

import numpy as np

import corpus_pipeline
from patronage.llm import bpe, queries
from patronage.workspace import materialize
from tests.llm.corpus import documents, generate_text, add_conflicting_columns


def test_every_stage_transforms_edge_case_rows(spark, small):
    # The email address, low-quality text and duplicates are synthetic.
    rng = random.Random(16)
    texts = [generate_text(rng, 200) for _ in range(12)]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (20, texts[1]),
        (21, texts[2] + " One more."),
        (22, None),
        (23, ""),
        (24, " ".join(word + "$$$" for word in texts[3].split())),
        (None, generate_text(rng, 200), None, None),
        (
            25,
            generate_text(rng, 100)
            + " Write to ann [at] example [dot] com. "
            + generate_text(rng, 100),
        ),
    ]
    df, results = documents(spark, rows), {}
    for name, run_stage in corpus_pipeline.STAGES:
        df = materialize(
            run_stage(
                spark,
                add_conflicting_columns(df, "score", "node", "epoch", "token_ids"),
                small,
            )
        )
        results[name] = df.collect()
        assert name == "tokens" or tuple(df.columns) == corpus_pipeline.COLUMNS
    ids = {
        name: sorted((row.doc_id for row in stage_rows), key=str)
        for name, stage_rows in results.items()
    }

    assert ids["quality"] == sorted([*range(12), 0, 20, 21, 25, None], key=str)
    assert (
        ids["near_duplicates"]
        == ids["personal_data"]
        == sorted([*range(12), 25, None], key=str)
    )
    assert [
        row.doc_id
        for row in results["personal_data"]
        if "Write to [EMAIL]. " in row.text
    ] == [25]
    assert all(row.n_chars == len(row.text) for row in results["personal_data"])
    assert len(ids["source_mix"]) == 21 and set(results["source_mix"]) == set(
        results["personal_data"]
    )
    assert ids["tokens"] == ids["source_mix"]
    assert all(row.n_tokens == len(row.token_ids) >= 200 for row in results["tokens"])


def test_every_stage_accepts_empty_input(spark, small):
    for _, run_stage in corpus_pipeline.STAGES:
        assert run_stage(spark, documents(spark, []), small).collect() == []


def test_pipeline_output_is_deduplicated_and_redacted(spark, small):
    actual = bpe.decode(
        corpus_pipeline.run(spark, small), queries.load_production_codec()
    ).collect()
    texts = {row.doc_id: row.decoded for row in actual}
    assert 100 < len(texts) == len(set(texts.values())) < len(actual)
    assert not any("@" in text for text in texts.values())


def test_queries_return_expected_digests(spark, tmp_path):
    # The identifiers are synthetic.
    text = "é a@b.cd 192.0.2.1 x [at] y [dot] com"
    df = documents(spark, [(1, text), (2, None), (3, "<" + "z" * 401 + ">")])
    df.write.parquet(str(tmp_path / "documents.parquet"))
    empty_digest = sha256().hexdigest()
    assert sorted(queries.personal_data(spark, str(tmp_path)).collect())[:2] == [
        (
            1,
            1,
            1,
            0,
            0,
            sha256(b"email:2:8,ip:9:18").hexdigest(),
            "email:2:8,ip:9:18,email:19:37",
            1,
        ),
        (2, 0, 0, 0, 0, empty_digest, "", 0),
    ]
    assert sorted(queries.repeated_passages(spark, str(tmp_path)).collect())[1:] == [
        (2, 0, 0, 0, empty_digest, 0),
        (3, 403, 401, 1, sha256(b"<>").hexdigest(), 0),
    ]
    assert sorted(queries.token_round_trip(spark, str(tmp_path)).collect())[1] == (
        2,
        0,
        empty_digest,
        empty_digest,
    )


def test_reports_shared_passages_below_removal_threshold(spark, tmp_path):
    # The passages are synthetic.
    def make_passage(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    at_threshold = make_passage("a", 51)
    too_short = make_passage("b", 50)
    long_text = make_passage("c", 120)
    texts = [
        f"one {at_threshold} two",
        f"three {at_threshold}",
        f"four {too_short} five",
        f"six {too_short} seven",
        long_text,
        None,
    ]
    rows = [*enumerate(texts), (4, long_text), (None, at_threshold)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.repeated_passages(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "n_shared_words",
    ]
    assert result_df.select("doc_id", "n_removed", "n_shared_words").orderBy(
        "doc_id"
    ).collect() == [
        (None, 0, 51),
        (0, 0, 51),
        (1, 0, 51),
        (2, 0, 0),
        (3, 0, 0),
        *[(4, len(long_text), 120)] * 2,
        (5, 0, 0),
    ]
