"""Tests that each corpus pipeline stage removes exactly the test data that targets it."""

import random

import pytest

import corpus_pipeline
from flowsentry.llm.pieces import PieceModel
from flowsentry.operators.frames import create_local_df
from tests.faults import InjectedFailure, stopping_at
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    random_words,
    results,
    sha256,
)


def write_corpus(spark, data_dir, rows, benchmark_rows) -> str:
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(spark, benchmark_rows, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_stage_outputs_are_correct_after_resuming_failed_run(spark, tmp_path):
    rng = random.Random(19)
    sizes = (90, 10, 5, *[40] * 5, 50_000)
    original, benchmark_text, footer, *other_texts = (
        " the ".join(random_words(rng, n, vocabulary=10**6)) for n in sizes
    )
    near_duplicate = original.replace(" the ", " a ", 1)
    clean_rows = [(None, other_texts[3]), (40, other_texts[4]), (41, other_texts[5])]
    footer_rows = [
        (20, f"{original}\n{footer}"),
        (21, f"{near_duplicate}\n{footer}"),
        (22, f"{other_texts[0]}\n{footer}"),
    ]
    duplicate_rows = [(doc_id, other_texts[1]) for doc_id in (30, 31, 32)]
    contaminated_rows = [(35, f"{other_texts[2]} {benchmark_text}")]
    expected_by_stage = {
        "quality_rules": [
            *clean_rows,
            *clean_rows,
            *footer_rows,
            *duplicate_rows,
            *contaminated_rows,
        ],
        "line_dedup": [
            *clean_rows,
            *clean_rows,
            (20, original),
            (21, near_duplicate),
            footer_rows[2],
            duplicate_rows[2],
            *contaminated_rows,
        ],
        "ngram_jaccard_join": [
            *clean_rows,
            (20, original),
            footer_rows[2],
            duplicate_rows[2],
            *contaminated_rows,
        ],
        "benchmark_decontamination": [
            *clean_rows,
            (20, original),
            footer_rows[2],
            duplicate_rows[2],
        ],
    }
    # Add synthetic spam alongside the edge-case texts.
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "buy now " * 50]),
        *expected_by_stage["quality_rules"],
    ]
    data_dir = write_corpus(spark, tmp_path, rows, [(1, benchmark_text), (None, None)])
    out_dir = str(tmp_path / "out")

    with stopping_at("line_dedup", finished=True), pytest.raises(InjectedFailure):
        corpus_pipeline.run(spark, data_dir, out_dir)
    encoded_df = corpus_pipeline.run(spark, data_dir, out_dir)
    for stage, expected_rows in expected_by_stage.items():
        stage_df = spark.read.parquet(f"{out_dir}/{stage}")
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        )
        assert results(stage_df, "doc_id", "text", "n_chars") == sort_rows(
            (*row, len(row[1])) for row in expected_rows
        ), stage
    model = PieceModel.load()
    assert results(encoded_df, "doc_id", "token_ids", "decoded_sha256") == sort_rows(
        (doc_id, [*model.encoder.encode(text), model.end_id], sha256(text))
        for doc_id, text in expected_rows
    )


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
