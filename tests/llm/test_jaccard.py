"""Tests that the Jaccard join produces the same edges and groups as a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsentry.llm.components import connected_components
from flowsentry.llm.divide_skip import SetSimilaritySearch, merge_skip
from flowsentry.llm.jaccard import JaccardJoin, SimilarityConfig, drop_near_duplicates
from flowsentry.llm.jobs import CLOSE_COPIES, near_copy_groups
from flowsentry.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    lower,
    sort_rows,
    random_words,
    results,
    word_ngrams,
    read_rows,
    split_words,
)

GROUP_COLUMNS = ("doc_id", "n_shingles", "component_id")
SMALL_SETS = st.lists(
    st.sets(st.integers(0, 15), min_size=1).map(sorted), min_size=1, max_size=12
)


def brute_force_groups_and_edges(
    rows, similarity: SimilarityConfig
) -> tuple[list[tuple], list[tuple]]:
    """Return the expected groups and edges. Edges only connect the lowest doc IDs of distinct shingle sets."""
    shingle_sets = {}
    for doc_id, text in sorted(rows):
        words = split_words(lower(text))
        shingle_sets[doc_id] = frozenset(
            word_ngrams(words, min(similarity.shingle_words, len(words)))
            if words
            else ()
        )
    canonical_ids = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    edges = []
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        if (
            overlap := len(left_set & right_set)
        ) and overlap >= similarity.exact_threshold * (
            len(left_set) + len(right_set) - overlap
        ):
            groups.update(
                dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)
            )
            if (canonical_ids[left_set], canonical_ids[right_set]) == (
                left_id,
                right_id,
            ):
                edges.append((left_id, right_id, overlap))
    return sort_rows(
        (doc_id, len(shingles), min(groups[doc_id]))
        for doc_id, shingles in shingle_sets.items()
    ), sort_rows(edges)


def make_near_duplicate_docs(rng: random.Random) -> list[tuple[int, str | None]]:
    """Generate star clusters with and without their original, an edit chain, and boilerplate and two-word-vocabulary texts."""
    original = random_words(rng, 70)
    omitted_original = random_words(rng, 50)
    boilerplate = random_words(rng, 40)
    word_lists = [
        original,
        original,
        *(apply_random_edits(rng, original, rng.randint(1, 7)) for _ in range(70)),
    ]
    word_lists += [
        apply_random_edits(rng, omitted_original, rng.randint(1, 3)) for _ in range(50)
    ]
    word_lists += [
        boilerplate + random_words(rng, rng.randint(3, 20)) for _ in range(40)
    ]
    word_lists += [random_words(rng, rng.randint(1, 14), 2) for _ in range(50)]
    word_lists.append(random_words(rng, 60))
    word_lists.extend(apply_random_edits(rng, word_lists[-1], 2) for _ in range(50))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\n".join(original).upper(),
        *map(" ".join, word_lists),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_report_matches_brute_force(spark, small_dir):
    expected, edges = brute_force_groups_and_edges(
        read_rows(small_dir, "documents", "doc_id", "text"), CLOSE_COPIES
    )
    assert edges
    assert results(near_copy_groups(spark, small_dir), *GROUP_COLUMNS) == expected


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 0.8, chunk_shingles=1500), SimilarityConfig(4, 0.6)],
    ids=str,
)
def test_groups_and_edges_match_brute_force_near_threshold(spark, similarity):
    rows = make_near_duplicate_docs(random.Random(7))
    groups, edges = brute_force_groups_and_edges(rows, similarity)
    join = JaccardJoin(documents(spark, rows), similarity)
    assert results(join.groups(), *GROUP_COLUMNS) == groups
    assert results(join.links(), "left_id", "right_id", "overlap") == edges


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rng = random.Random(8)
    long_doc_words = random_words(rng, 150_000)
    expected = [
        (1, " ".join(long_doc_words)),
        (1, "another text"),
        (3, "a b"),
        (None, "nameless"),
        (4, None),
        (5, None),
        (6, ""),
    ]
    duplicates = [
        (2, " ".join(apply_random_edits(rng, long_doc_words, 900))),
        (3, "a b"),
        (None, "A  B"),
        (None, "nameless"),
        (4, None),
    ]
    assert results(
        drop_near_duplicates(documents(spark, expected + duplicates)), "doc_id", "text"
    ) == sort_rows(expected)


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_on_long_paths(spark):
    nodes = random.Random(9).sample(range(1000), 80)
    edges = [
        *pairwise(nodes[:60]),
        *pairwise(nodes[60:]),
        (nodes[1], nodes[0]),
        (2000, 2000),
    ]
    roots = dict(
        connected_components(
            create_local_df(spark, edges, "node bigint, other bigint")
        ).collect()
    )
    assert [roots.get(node, node) for node in nodes] == [min(nodes[:60])] * 60 + [
        min(nodes[60:])
    ] * 20


@settings(deadline=None)
@given(SMALL_SETS, st.integers(1, 8))
def test_merge_skip_matches_counter(lists, min_count):
    counts = Counter(value for values in lists for value in values)
    assert merge_skip(lists, min_count) == {
        value: n for value, n in counts.items() if n >= min_count
    }


@settings(deadline=None)
@given(SMALL_SETS, st.fractions(Fraction(1, 10), 1, max_denominator=10))
def test_search_finds_similar_sets_after_removals(lists, threshold):
    # Expand each value into 20 shingles so that there are both short and long posting lists.
    shingle_sets = [
        {20 * value + offset for value in values for offset in range(20)}
        for values in lists
    ]
    search = SetSimilaritySearch(
        [np.array(sorted(shingles)) for shingles in shingle_sets], threshold
    )
    for query_idx, shingles in enumerate(shingle_sets):
        search.remove(query_idx)
        overlaps = {
            i: len(shingles & other)
            for i, other in enumerate(shingle_sets)
            if i > query_idx
        }
        assert search.similar_to(query_idx) == {
            i: n
            for i, n in overlaps.items()
            if n >= threshold * len(shingles | shingle_sets[i])
        }
