"""Tests that seed-and-extend substring deduplication removes the same words as brute-force n-gram counting."""

import random
from collections import Counter

import pytest

from flowsentry.llm.jobs import repeated_passages
from flowsentry.llm.repeats import RepeatSearchConfig, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    sort_rows,
    random_words,
    results,
    word_ngrams,
    sha256,
    read_rows,
    split_words,
)


def brute_force_substring_dedup(rows, n: int) -> list[tuple]:
    counts = Counter(
        ngram for _, text in rows for ngram in word_ngrams(split_words(text), n)
    )
    expected = []
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, ngram in enumerate(word_ngrams(words, n))
            if counts[ngram] > 1
        ]
        removed_positions = {
            position for start in starts for position in range(start, start + n)
        }
        expected.append(
            (
                doc_id,
                [
                    word
                    for position, word in enumerate(words)
                    if position not in removed_positions
                ],
                len(removed_positions),
            )
        )
    return sort_rows(expected)


def assert_matches_brute_force(spark, rows, config: RepeatSearchConfig) -> None:
    actual = results(
        remove_repeats(documents(spark, rows), config), "doc_id", "text", "n_removed"
    )
    assert sort_rows(
        (doc_id, split_words(text), n) for doc_id, text, n in actual
    ) == brute_force_substring_dedup(rows, config.min_words)


def test_report_matches_brute_force(spark, data_dir):
    expected = brute_force_substring_dedup(
        read_rows(data_dir, "documents", "doc_id", "text"), 35
    )
    assert any(
        0 < n_removed and retained_words for _, retained_words, n_removed in expected
    )
    actual = results(
        repeated_passages(spark, data_dir),
        "doc_id",
        "n_words",
        "n_removed",
        "kept_sha256",
    )
    assert actual == sort_rows(
        (doc_id, len(retained_words) + n, n, sha256(" ".join(retained_words)))
        for doc_id, retained_words, n in expected
    )


@pytest.mark.parametrize(
    "search",
    [RepeatSearchConfig(12, 2, group_seeds=3), RepeatSearchConfig(11, 11)],
    ids=str,
)
def test_finds_all_repeats_when_skewed_anchors_span_groups_and_batches(
    spark, small_batches, many_partitions, search
):
    rng = random.Random(1)
    assert_matches_brute_force(
        spark,
        [
            (doc_id, " ".join(random_words(rng, rng.randrange(90), 2)))
            for doc_id in range(60)
        ],
        search,
    )


def test_handles_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(2)
    passage = random_words(rng, 60)
    long_doc_words = random_words(rng, 400_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, " ".join([*long_doc_words, *passage[:35]])),
        (None, "\n\t".join(passage)),
        (None, " ".join(apply_random_edits(rng, passage, 1))),
        (21, " ".join(long_doc_words[1000:1034])),
        (21, "spam " * 5000),
        *[(22, " ".join(random_words(rng, 40)))] * 2,
    ]
    assert_matches_brute_force(spark, rows, RepeatSearchConfig())


def test_removes_maximal_repeats_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "x\ty\na b c d e z"),
        (2, "a b c d"),
        (3, "c d e"),
        (4, None),
        (5, " p  q "),
    ]
    assert results(
        remove_repeats(documents(spark, rows), RepeatSearchConfig(3, 1)),
        "doc_id",
        "text",
        "repeats",
    ) == [
        (1, "x\ty\nz", [{"start": 2, "end": 7}]),
        (2, "", [{"start": 0, "end": 4}]),
        (3, "", [{"start": 0, "end": 3}]),
        (4, None, []),
        (5, " p  q ", []),
    ]


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], RepeatSearchConfig())
