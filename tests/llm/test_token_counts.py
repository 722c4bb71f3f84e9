"""Tests that incremental token counts match a full re-encoding of the edited text."""

import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken

from flowsentry.llm.jobs import token_counts_after_masking
from flowsentry.llm.personal_data import find_pattern_spans
from flowsentry.llm.token_counts import (
    DEFAULT_RANKS,
    PRE_TOKEN_PATTERN,
    TokenCounter,
    TokenTree,
    apply_edits,
    count_tokens,
    with_edits,
)
from flowsentry.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    random_words,
    results,
    read_rows,
)

EDITS_SCHEMA = "doc_id bigint, start int, end int, replacement string"


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter.load()


@pytest.fixture(scope="module")
def whole_count():
    lines = Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=PRE_TOKEN_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


def test_report_matches_full_encoding(spark, data_dir, whole_count):
    expected = []
    for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text"):
        masked, prev_end = "", 0
        for kind, start, end in sorted(
            find_pattern_spans(text), key=lambda span: span[1:]
        ):
            if start >= prev_end:
                masked = f"{masked}{text[prev_end:start]}[{kind.upper()}]"
                prev_end = end
        expected.append(
            (doc_id, whole_count(text), whole_count(masked + text[prev_end:]))
        )
    assert any(before != after for _, before, after in expected)
    report_df = token_counts_after_masking(spark, data_dir)
    assert results(report_df, "doc_id", "n_tokens", "n_tokens_masked") == sort_rows(
        expected
    )


@pytest.mark.parametrize("seed", range(4))
def test_token_tree_counts_stay_exact_after_random_edits(counter, whole_count, seed):
    rng = random.Random(seed)
    # Fragments that merge and split pre-tokens: contractions, whitespace runs and character class changes.
    fragments = [
        " ",
        " ",
        "\n",
        "'",
        "r",
        "e",
        "l",
        "s",
        "the",
        "12",
        "!",
        "é",
        "\u00a0",
        "\U0001f600",
    ]
    text = "".join(rng.choices(fragments, k=400))
    tree = TokenTree.of(text, counter)
    for _ in range(2000):
        start = rng.choice([0, len(text), *[rng.randint(0, len(text))] * 20])
        end = min(start + rng.choice([0, 1, 1, 3] * 20 + [50, 10_000]), len(text))
        text = (
            text[:start]
            + "".join(rng.choices(fragments, k=rng.choice([0, 1, 2] * 20 + [300])))
            + text[end:]
        )
        tree.follow_edit(text, start, end, counter)
        assert (tree.chars[1], tree.tokens[1]) == (len(text), whole_count(text))


def test_persisted_token_trees_update_incrementally_on_long_text(
    spark, counter, whole_count, tmp_path
):
    text = " ".join(random_words(random.Random(13), 200_000))
    counts_df = count_tokens(documents(spark, [(1, text)]), counter)
    for version, offset in enumerate([500_000, 17]):
        counts_df.write.parquet(path := str(tmp_path / str(version)))
        edits_df = create_local_df(
            spark, [(1, offset, offset + 9, " new words")], EDITS_SCHEMA
        )
        counts_df = apply_edits(with_edits(spark.read.parquet(path), edits_df), counter)
        text = text[:offset] + " new words" + text[offset + 9 :]
    [(actual_text, n_tokens, n_reencoded_chars)] = results(
        counts_df, "text", "n_tokens", "n_reencoded_chars"
    )
    assert (actual_text, n_tokens) == (text, whole_count(text))
    assert n_reencoded_chars < 300


def test_handles_edge_case_rows_and_invalid_edits(spark, counter, whole_count):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), *[(20, "abcdef")] * 2]
    invalid_edits = [
        (20, 2, 4, "overlaps"),
        (20, None, 1, ""),
        (20, 5, 4, ""),
        (20, 6, 9, ""),
        (20, -1, 0, ""),
    ]
    invalid_edits.append((None, 0, 1, ""))
    edits = [
        (0, 0, 0, "first"),
        (4, 0, 3, None),
        *[(20, 1, 3, " x ")] * 2,
        (20, 6, 6, "2"),
        (20, 6, 6, "1"),
        *invalid_edits,
    ]
    counts_df = count_tokens(documents(spark, rows), counter)
    assert results(counts_df, "doc_id", "n_tokens") == sort_rows(
        (doc_id, whole_count(text)) for doc_id, text in rows
    )
    expected_rows = [
        (doc_id, {0: "first", 4: "", 20: "a x def12"}.get(doc_id, text))
        for doc_id, text in rows
    ]
    edited_df = apply_edits(
        with_edits(counts_df, create_local_df(spark, edits, EDITS_SCHEMA)), counter
    )
    assert results(edited_df, "doc_id", "text", "n_tokens") == sort_rows(
        (*row, whole_count(row[1])) for row in expected_rows
    )


def test_empty_input(spark, counter):
    counts_df = count_tokens(documents(spark, []), counter)
    assert (
        apply_edits(
            with_edits(counts_df, create_local_df(spark, [], EDITS_SCHEMA)), counter
        ).collect()
        == []
    )
