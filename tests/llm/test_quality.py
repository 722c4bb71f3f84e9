"""Tests for the quality rules: metric counts, configured thresholds and agreement with human labels."""

import random
import re
from collections import Counter

import pytest

from flowsentry.llm.jobs import quality_verdicts
from flowsentry.llm.quality import Threshold, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    get_physical_plan,
    random_words,
    results,
    word_ngrams,
    read_rows,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = word_ngrams(words, 3)
    frequencies = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if frequencies[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_report_has_exact_counts_and_agrees_with_labels(spark, data_dir):
    counts_by_doc = {
        doc_id: compute_expected_counts(text)
        for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text")
    }
    actual = results(
        quality_verdicts(spark, data_dir),
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
    )
    expected = (
        (doc_id, *counts, counts[0] < 50 or 2 * counts[-1] > counts[0])
        for doc_id, counts in counts_by_doc.items()
    )
    assert [row[:-1] for row in actual] == sort_rows(expected)
    assert not any(base_failed and is_kept for *_, base_failed, is_kept in actual)
    labels = dict(read_rows(data_dir, "labels", "doc_id", "quality"))
    label_matches = [
        is_kept == labels[doc_id]
        for doc_id, n_words, *_, is_kept in actual
        if doc_id in labels and n_words >= 50
    ]
    assert sum(label_matches) >= 0.97 * len(label_matches)


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_text = " ".join(random_words(random.Random(4), 200_000, 60))
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a a a",
                "a a a a",
                "a b c x a b c",
                "x\n x\nx\n \n \n<#>",
                long_text,
            ]
        )
    ]
    rows += [(None, "a")] * 2
    actual = results(
        evaluate_quality(documents(spark, rows)), "doc_id", *COUNT_COLUMNS, "kept"
    )
    assert actual == sort_rows(
        (doc_id, *compute_expected_counts(text), False) for doc_id, text in rows
    )


def test_each_rule_flags_only_its_own_violation(spark):
    unique_words = [f"word{i}" for i in range(100)]
    words = [word for unique_word in unique_words for word in ("the", unique_word)]
    # Synthetic texts, keyed by the single rule each one violates.
    texts = {
        "": " ".join(words),
        "n_words": " ".join(words[:49]),
        "repeat_word_share": " ".join(words * 2),
        "mean_word_length": " ".join(words).replace("word", "w" * 20),
        "symbols_per_word": "# ".join(words[:30]) + " ".join(words[30:]),
        "stop_word_share": " ".join(unique_words),
        "upper_case_word_share": " ".join(unique_words).upper() + " the of and to",
        "duplicate_line_share": " ".join(words) + "\nMenu" * 9,
        "bullet_line_share": "\n".join(f"- the {word}" for word in unique_words),
        "ellipsis_line_share": "\n".join(f"the {word}... " for word in unique_words),
    }
    failed_rules = dict(
        results(
            evaluate_quality(documents(spark, enumerate(texts.values()))),
            "doc_id",
            "failed_rules",
        )
    )
    assert [",".join(failed_rules[doc_id]) for doc_id in range(len(texts))] == list(
        texts
    )


def test_custom_thresholds_compile_to_native_projection(spark):
    docs_df = spark.range(5).selectExpr(
        "id AS doc_id", "repeat('a ', int(id)) AS text", "'old' AS kept"
    )
    evaluated_df = evaluate_quality(docs_df, [Threshold("n_words", 1, 3)])
    assert results(evaluated_df, "doc_id", "kept") == list(
        enumerate([False, True, True, True, False])
    )
    assert not re.search("Exchange|Python|Generate", get_physical_plan(evaluated_df))
    assert evaluate_quality(docs_df, []).filter("kept").count() == 5
    with pytest.raises(ValueError, match="Unknown measure"):
        evaluate_quality(docs_df, [Threshold("beauty", 1)])


def test_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
