"""Tests that the backtracking encoder and the decoder match the sentencepiece library exactly."""

import os
import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsentry.llm.jobs import piece_round_trip
from flowsentry.llm.pieces import (
    DEFAULT_MODEL,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from flowsentry.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    results,
    sha256,
    read_rows,
)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load()


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def test_report_matches_sentencepiece(spark, small_dir, library):
    expected = []
    for doc_id, text in read_rows(small_dir, "documents", "doc_id", "text"):
        ids = library.encode(text or "", add_eos=True)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(library.decode(ids)),
            )
        )
    report_df = piece_round_trip(spark, small_dir)
    assert results(
        report_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    ) == sort_rows(expected)


@settings(deadline=None, max_examples=500)
@given(st.text() | st.text(" ▁\n\r\t-=*.,;_)1aelnst"))
def test_encodes_arbitrary_text(model, library, text):
    assert model.encoder.encode(text).tolist() == library.encode(text)


def test_encodes_tied_merges_and_concatenated_pieces(model, library):
    rng = random.Random(10)
    pieces = list(model.piece_ids)
    texts = [
        char * n + suffix for char in " -=a" for n in range(70) for suffix in ("", "x")
    ]
    texts += pieces + ["".join(rng.choices(pieces, k=3)) for _ in range(10_000)]
    assert [model.encoder.encode(text).tolist() for text in texts] == library.encode(
        texts
    )


def test_handles_edge_case_long_and_duplicate_rows(spark, model, library):
    long_word = "".join(random.Random(11).choices("etaoinshr", k=200_000))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "<s> ▁x </s>", long_word, " " * 5000]),
        *[(None, "twice")] * 2,
    ]
    decoded_df = decode_pieces(
        encode_pieces(documents(spark, rows), model, add_start=True), model
    )
    expected_ids = [
        library.encode(text or "", add_bos=True, add_eos=True) for _, text in rows
    ]
    expected = (
        (doc_id, ids, library.decode(ids))
        for (doc_id, _), ids in zip(rows, expected_ids, strict=True)
    )
    assert results(decoded_df, "doc_id", "token_ids", "decoded") == sort_rows(expected)


def test_decodes_arbitrary_and_invalid_token_ids(spark, model, library):
    rng = random.Random(12)
    id_pool = [*range(300), *[0, 1, 2, model.piece_ids[" "]] * 20]
    valid_sequences = [rng.choices(id_pool, k=rng.randint(1, 6)) for _ in range(3000)]
    token_ids_df = create_local_df(
        spark,
        enumerate([*valid_sequences, None, [], [None, -1, 10**6]]),
        "no int, token_ids array<int>",
    )
    expected = [
        *library.decode(valid_sequences),
        "",
        "",
        library.decode([model.unknown_id] * 3),
    ]
    assert results(decode_pieces(token_ids_df, model), "no", "decoded") == sort_rows(
        enumerate(expected)
    )


def test_empty_input(spark, model):
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )
