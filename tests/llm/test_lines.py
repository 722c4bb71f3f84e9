"""Tests that line deduplication using range partitions and bitmaps matches a brute-force reference."""

import random
from collections import defaultdict

import pytest

from flowsentry.llm.jobs import repeated_lines
from flowsentry.llm.lines import drop_repeated_lines, build_keep_bitmaps
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    sort_rows,
    results,
    sha256,
    read_rows,
)

FOOTER = "A footer that many pages carry"


def brute_force_line_dedup(rows, keep_last: bool = True) -> list[tuple]:
    def normalize(line: str) -> str:
        return lower(line).strip(" \t\n\v\f\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(-1 if doc_id is None else doc_id)
    select_id = max if keep_last else min
    canonical_ids = {
        line: select_id(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) > 19 and len(ids) > 2
    }
    expected = []
    for doc_id, text in rows:
        lines, doc_key = (text or "").split("\n"), -1 if doc_id is None else doc_id
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_key) == doc_key
        ]
        expected.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(expected)


def test_report_matches_brute_force(spark, data_dir):
    expected = brute_force_line_dedup(
        read_rows(data_dir, "documents", "doc_id", "text")
    )
    actual = results(
        repeated_lines(spark, data_dir), "doc_id", "kept_sha256", "n_lines", "n_dropped"
    )
    assert any(row[-1] for row in expected)
    assert actual == sort_rows(
        (doc_id, sha256(text or ""), *counts) for doc_id, text, *counts in expected
    )


@pytest.mark.parametrize("keep_last", [True, False])
def test_handles_cross_partition_duplicates_and_edge_cases(
    spark, many_partitions, keep_last
):
    rng = random.Random(3)
    line_pool = [f"{i:020}" for i in range(150)]
    line_pool += [
        "x" * 19,
        "É" * 20,
        "é" * 20,
        "\U0001f600" * 10,
        f" {FOOTER.upper()}\r",
    ]
    rows = [
        (doc_id, "\n".join([FOOTER, *rng.choices(line_pool, k=5), FOOTER]))
        for doc_id in range(100, 180)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, rows[0][1]),
        (None, FOOTER),
        rows[5],
        rows[5],
        rows[-1],
        (100, "other"),
    ]
    rows.append(
        (50, "\n".join(FOOTER if i % 63 == 0 else str(i) for i in range(20_000)))
    )
    deduped_df = drop_repeated_lines(documents(spark, rows), keep_last=keep_last)
    assert results(
        deduped_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == brute_force_line_dedup(rows, keep_last)


def test_bitmaps_store_only_words_with_dropped_lines(spark):
    rows = [(1, "\n" * 130 + FOOTER), (2, FOOTER), (3, FOOTER), (4, "clean")]
    bitmaps_df = build_keep_bitmaps(documents(spark, rows)).selectExpr("doc.id", "keep")
    assert results(bitmaps_df, "id", "keep") == [(1, [(2, ~0b100)]), (2, [(0, ~0b1)])]


def test_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
