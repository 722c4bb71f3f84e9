"""Tests that the positional index returns exactly the same matches as a brute-force scan."""

import random
import re
from collections import defaultdict

import pytest

from flowsentry.llm.contamination import drop_contaminated, measure_contamination
from flowsentry.llm.jobs import benchmark_contamination
from flowsentry.llm.phrase_index import PhraseIndex
from flowsentry.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    sort_rows,
    random_words,
    results,
    word_ngrams,
    sha256,
    read_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def build_ngram_index(items, n: int) -> dict[tuple, set[str]]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if terms := extract_terms(text):
            for ngram in word_ngrams(terms, min(n, len(terms))):
                item_ids_by_ngram[ngram] |= {str(item_id)} - {"None"}
    return dict(item_ids_by_ngram)


def brute_force_contamination(rows, items) -> list[tuple]:
    ngram_index = build_ngram_index(items, 13)
    expected = []
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        terms, hit_positions, item_ids = extract_terms(text), set(), set()
        for start, ngram in (
            pair for n in lengths for pair in enumerate(word_ngrams(terms, n))
        ):
            if ngram in ngram_index:
                hit_positions.update(range(start, start + len(ngram)))
                item_ids |= ngram_index[ngram]
        expected.append(
            (
                doc_id,
                len(terms),
                len(hit_positions),
                sorted(item_ids),
                bool(hit_positions) and 20 * len(hit_positions) >= len(terms),
            )
        )
    return sort_rows(expected)


def test_report_matches_brute_force_scan(spark, data_dir):
    items = read_rows(data_dir, "benchmark", "item_id", "text")
    expected = brute_force_contamination(
        read_rows(data_dir, "documents", "doc_id", "text"), items
    )
    report = benchmark_contamination(spark, data_dir)
    assert any(row[-1] for row in expected)
    assert results(report, *report.columns) == sort_rows(
        (*counts, len(item_ids), sha256(",".join(item_ids)), contaminated)
        for *counts, item_ids, contaminated in expected
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_persisted_index_finds_phrase_and_proximity_matches(spark, tmp_path, slop):
    rng = random.Random(5)
    rows = [(i, " ".join(random_words(rng, rng.randrange(40), 5))) for i in range(40)]
    items = [(i, " ".join(random_words(rng, rng.randrange(8), 6))) for i in range(12)]
    expected = set()
    for doc_id, text in rows:
        terms = extract_terms(text)
        for ngram, item_ids in build_ngram_index(items, 4).items():
            for start in (
                position for position, term in enumerate(terms) if term == ngram[0]
            ):
                remaining_terms = enumerate(
                    terms[start : start + len(ngram) + slop], start + 1
                )
                ends = [
                    next((end for end, term in remaining_terms if term == target), None)
                    for target in ngram
                ]
                if end := ends[-1]:
                    expected |= {
                        (doc_id, start, end, end - start == len(ngram), item_id)
                        for item_id in item_ids
                    }

    PhraseIndex.build(
        documents(spark, rows), str(tmp_path / "index"), segment_bytes=300
    )
    matches = PhraseIndex.load(spark, str(tmp_path / "index")).search(
        create_local_df(spark, items, ITEMS_SCHEMA), 4, slop, 60
    )
    actual = matches.selectExpr(
        "doc.id", "start", "end", "is_exact", "explode(item_ids)"
    )
    assert set(map(tuple, actual.collect())) == expected
    assert {row[3] for row in expected} == {True, not slop}


def test_handles_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(6)
    item_words = random_words(rng, 13)
    items = [
        (9, " ".join(item_words)),
        (10, "-".join(item_words).upper()),
        *[(11, "É x")] * 2,
    ]
    items += [(None, "one"), (12, None), (13, "?")]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (30, " ".join(item_words[:7])),
        (31, " ".join(item_words[7:])),
    ]
    rows += [(None, "é x, É X"), (None, "É x")]
    rows += [
        (40, " ".join([*random_words(rng, n), *item_words]))
        for n in (247, 247, 248, 300_000)
    ]
    docs = documents(spark, rows)
    benchmark = create_local_df(spark, items, ITEMS_SCHEMA)
    actual = measure_contamination(PhraseIndex.build(docs), benchmark)
    assert results(
        actual, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == brute_force_contamination(rows, items)
    clean_rows = [
        row for row in rows if not brute_force_contamination([row], items)[0][-1]
    ]
    assert results(drop_contaminated(docs, benchmark), "doc_id", "text") == sort_rows(
        clean_rows
    )


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_handles_empty_input(spark, rows, items):
    clean_docs = drop_contaminated(
        documents(spark, rows), create_local_df(spark, items, ITEMS_SCHEMA)
    )
    assert results(clean_docs, "doc_id", "text") == rows
