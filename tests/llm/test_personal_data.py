"""Tests for PII detection: regex matching, exact CRF inference and learning from token shapes."""

import random
import re
import string
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsentry.llm.crf import SequenceBatch
from flowsentry.llm.jobs import build_pii_report
from flowsentry.llm.personal_data import detect_pii, find_pattern_spans
from flowsentry.llm.span_tagger import SpanTagger
from flowsentry.operators.frames import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, results, sha256

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def make_labelled_examples(rng: random.Random, n: int) -> list[tuple[str, list[tuple]]]:
    """Generate labelled sentences containing synthetic names, phone numbers or non-PII hard negatives."""

    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=3)) + rng.choice(
            ["", "é", "ton"]
        )

    def random_digits(template: str) -> str:
        return re.sub("9", lambda _: rng.choice(string.digits), template)

    rows = []
    for _ in range(n):
        name = f"{random_word()} {random_word()}".title()
        kind, honorific, value = rng.choice(
            [
                ("name", "Dr. ", name),
                ("phone", "", random_digits("999-9999")),
                (None, "", name),
                (None, "", random_digits("9999-99")),
            ]
        )
        prefix = " ".join(
            [*(random_word() for _ in range(rng.randrange(6))), honorific]
        )
        spans = [(kind, len(prefix), len(prefix + value))] if kind else []
        rows.append(
            (
                " ".join(
                    [prefix + value, *(random_word() for _ in range(rng.randrange(6)))]
                ),
                spans,
            )
        )
    return rows


@pytest.fixture(scope="module")
def labelled(spark):
    invalid_rows = [
        (None, None),
        ("", []),
        ("plain", None),
        ("plain too", [None, (None, 0, 5)]),
    ]
    return create_local_df(
        spark,
        make_labelled_examples(random.Random(15), 300) + invalid_rows,
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def tagger(labelled) -> SpanTagger:
    return SpanTagger.fit(labelled)


@settings(deadline=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [*"..@ -+(_aé019", "1.2.", "256", "00", "a@b.c", "4111", "1111 1111"]
        )
    ).map("".join)
)
def test_linear_time_patterns_match_reference_regexes(text):
    def passes_luhn_check(digits: str) -> bool:
        doubled = "".join(
            str(int(digit) * (1 + position % 2))
            for position, digit in enumerate(reversed(digits))
        )
        return sum(map(int, doubled)) % 10 == 0

    reference_patterns = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn_check(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    assert find_pattern_spans(text) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in reference_patterns.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(16)
    lengths = np.array([3, 1, 5, 3, 2])
    emissions = rng.normal(size=(3, lengths.sum()))
    transitions = rng.normal(size=(3, 3))
    best_labels = []
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for tokens in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        paths = list(product(range(3), repeat=len(tokens)))
        weights = np.exp(
            [
                emissions[path, tokens].sum()
                + transitions[(0, *path), (*path, 0)].sum()
                for path in paths
            ]
        )
        best_labels.extend(paths[weights.argmax()])
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[path, tokens] += probability
            for transition in pairwise((0, *path, 0)):
                transition_counts[transition] += probability
    batch = SequenceBatch(lengths)
    assert (
        batch.viterbi(emissions[:, batch.order], transitions).tolist()
        == np.take(best_labels, batch.order).tolist()
    )
    actual_marginals, actual_transition_counts = batch.expectations(
        emissions[:, batch.order], transitions
    )
    assert actual_marginals == pytest.approx(marginals[:, batch.order])
    assert actual_transition_counts == pytest.approx(transition_counts)


def test_tagger_accuracy_on_held_out_sentences(tagger):
    texts, expected_spans = zip(
        *make_labelled_examples(random.Random(17), 500), strict=True
    )
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(
                    tagger.tag(pa.array(texts)), expected_spans, strict=True
                )
            ]
        )
        >= 0.98
    )


def test_report_combines_pattern_and_tagger_spans(spark, labelled):
    # Synthetic PII: a reserved domain and IP address, and a published test card number.
    pii_values = {
        "email": "a@example.org",
        "ip": "192.0.2.1",
        "card": "4111 1111 1111 1111",
        "phone": "+1 202 555-0100",
    }
    text = f"\U0001f600 ask Dr. Abby Smith about\n{' and '.join(reversed(pii_values.values()))}"
    spans = [
        f"{kind}:{text.index(value)}:{text.index(value) + len(value)}"
        for kind, value in pii_values.items()
    ]
    report_df = build_pii_report(documents(spark, [(1, text), (2, None)]), labelled)
    assert results(report_df, *report_df.columns) == [
        (1, 1, 1, 1, 1, sha256(",".join(spans)), ",".join([*spans, "name:10:20"])),
        (2, 0, 0, 0, 0, sha256(""), ""),
    ]


def test_handles_edge_case_long_and_duplicate_rows(spark, tagger):
    clean_rows = list(
        enumerate([*EDGE_CASE_TEXTS, "7" * 300_000 + " @", "1." + "0" * 5000])
    )
    phone_rows = [(None, "some words " * 20_000 + "555-0100"), *[(30, "555-0100")] * 2]
    expected = [(doc_id, []) for doc_id, _ in clean_rows]
    for doc_id, text in phone_rows:
        expected.append(
            (
                doc_id,
                [
                    {
                        "kind": "phone",
                        "start": len(text) - 8,
                        "end": len(text),
                        "by_pattern": False,
                    }
                ],
            )
        )
    pii_df = detect_pii(documents(spark, clean_rows + phone_rows), tagger)
    assert results(pii_df, "doc_id", "personal_data") == sort_rows(expected)


def test_empty_input(spark, tagger):
    assert detect_pii(documents(spark, []), tagger).collect() == []
    assert tagger.tag(pa.array([None, ""], pa.string())) == [[], []]
    assert SpanTagger.fit(create_local_df(spark, [], LABELLED_SCHEMA)).tag(
        pa.array(["555-0100"])
    ) == [[]]
