"""Span tagging with a conditional random field (CRF) over word-shape features.

A token is an alphanumeric run or any other single non-whitespace character; each line is a sequence.
Features are the token shapes in a context window, whether whitespace separates the tokens, and a few
cue words. There are no other lexical features, so the model retains no PII from its training data.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.batches import (
    WHITESPACE,
    to_binary_array,
    concat_utf8,
    lengths_to_offsets,
)
from flowsentry.llm.crf import SequenceBatch

# Context words that indicate PII, one group per line: titles, names, addresses, numbers and secrets.
CUE_WORDS = """
    mr mrs ms miss dr prof herr frau mme madame monsieur sr sra
    name dear regards sincerely
    street road avenue lane drive boulevard
    phone tel call fax card account ssn passport born token password secret key
""".split()

_CONTEXT_RADIUS = 3
_INVALID_TRANSITION_SCORE = -1e4
_BOUNDARY_FEATURES = ("border", "", "")
# Non-ASCII bytes are treated as lowercase letters.
_LETTERS = string.ascii_lowercase.encode() + bytes(range(128, 256))
_SHAPE_TRANSLATION = bytes.maketrans(
    string.ascii_uppercase.encode() + string.digits.encode() + WHITESPACE + _LETTERS,
    b"X" * 26 + b"9" * 10 + b" " * len(WHITESPACE) + b"x" * len(_LETTERS),
)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1+")


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on a deterministic sample of ``max_examples`` texts no longer than ``max_chars``."""

    max_examples: int = 5_000
    max_chars: int = 1_000
    n_steps: int = 60
    step_size: float = 0.25
    l2: float = 0.05


@dataclass(frozen=True)
class SpanTagger:
    """A trained CRF with BIO tags: state 0 is O, and states 2k + 1 and 2k + 2 are B and I for span kind k.

    ``weights`` is indexed by context offset, feature id and state. Feature 0 represents all features
    not seen during training.
    """

    kinds: Sequence[str]
    attributes: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "SpanTagger":
        """Train on ``text`` and ``spans`` (``kind``, ``start``, ``end``) by maximising the L2-regularised likelihood.

        Rows are deduplicated; null texts and spans with a null field are dropped. A tagger trained
        without any spans predicts none.
        """
        valid_df = (
            labelled_df.select("text", "spans")
            .filter(f"length(text) <= {config.max_chars}")
            .distinct()
        )
        sample = (
            valid_df.orderBy(F.xxhash64("text", "spans"))
            .limit(config.max_examples)
            .toArrow()
        )
        spans = [
            _drop_incomplete_spans(text_spans)
            for text_spans in sample["spans"].to_pylist()
        ]
        kinds = sorted({span.kind for text_spans in spans for span in text_spans})
        tokens = _Tokens(sample["text"].combine_chunks())
        feature_names = sorted(
            {name for features in tokens.type_attributes for name in features} | {""}
        )
        n_states = 2 * len(kinds) + 1
        weights = np.zeros((2 * _CONTEXT_RADIUS + 1, len(feature_names), n_states))
        tagger = cls(
            kinds,
            {name: idx for idx, name in enumerate(feature_names)},
            weights,
            _build_transition_mask(n_states),
        )
        if kinds:
            tagger._descend(tokens, tokens.states_of(spans, kinds), config)
        return tagger

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's spans from Viterbi decoding, ordered by position."""
        tokens = _Tokens(texts)
        emissions = self._emissions(tokens, self._attribute_numbers(tokens), np.float32)
        states = np.zeros(len(tokens) + 1, np.intp)
        states[tokens.chains.order] = tokens.chains.viterbi(
            emissions, self.transitions.astype(np.float32)
        )
        first_tokens = np.flatnonzero(states % 2)
        last_tokens = np.flatnonzero(
            (states[:-1] > 0) & ((states[1:] % 2 == 1) | (states[1:] == 0))
        )
        text_indices, starts, ends = tokens.locate(first_tokens, last_tokens)
        spans = [[] for _ in range(len(texts))]
        for text_idx, state, start, end in np.column_stack(
            [text_indices, states[first_tokens], starts, ends]
        ).tolist():
            spans[text_idx].append(Span(self.kinds[state // 2], start, end))
        return spans

    def _attribute_numbers(self, tokens: "_Tokens") -> np.ndarray:
        return np.array(
            [
                [self.attributes.get(name, 0) for name in features]
                for features in tokens.type_attributes
            ]
        )

    def _emissions(
        self, tokens: "_Tokens", feature_ids: np.ndarray, dtype: type
    ) -> np.ndarray:
        scores_by_type = self.weights[:, feature_ids].sum(axis=2).astype(dtype)
        emissions = np.zeros((len(tokens), len(self.transitions)), dtype)
        for scores, types in zip(scores_by_type, tokens.neighbour_types, strict=True):
            emissions += scores.take(types, axis=0)
        return emissions.T

    def _descend(
        self, tokens: "_Tokens", states: np.ndarray, config: TrainingConfig
    ) -> None:
        """Optimise with full-batch Adam. The gradient is the expected minus the observed count of each feature."""
        feature_ids = self._attribute_numbers(tokens)
        has_feature = np.eye(len(self.attributes))[feature_ids].sum(axis=1).T
        has_feature[0] = 0
        observed = np.eye(len(self.transitions))[:, states[tokens.chains.order]]
        observed_transitions = tokens.chains.count_transitions(observed)
        is_valid_transition = self.transitions > _INVALID_TRANSITION_SCORE
        parameters = (self.weights, self.transitions)
        moments = [np.zeros((2, *param.shape)) for param in parameters]
        for step in range(1, config.n_steps + 1):
            marginals, expected_transitions = tokens.chains.expectations(
                self._emissions(tokens, feature_ids, float), self.transitions
            )
            errors = np.ascontiguousarray(marginals - observed)
            errors_by_type = [
                [
                    np.bincount(types, state_errors, len(feature_ids))
                    for state_errors in errors
                ]
                for types in tokens.neighbour_types
            ]
            gradients = (
                has_feature @ np.transpose(errors_by_type, (0, 2, 1))
                + config.l2 * self.weights,
                (
                    expected_transitions
                    - observed_transitions
                    + config.l2 * self.transitions
                )
                * is_valid_transition,
            )
            for param, gradient, (first_moment, second_moment) in zip(
                parameters, gradients, moments, strict=True
            ):
                first_moment += 0.2 * (gradient - first_moment)
                second_moment += 0.1 * (gradient**2 - second_moment)
                learning_rate = config.step_size * (1 - (step - 1) / config.n_steps)
                param -= (
                    learning_rate
                    * first_moment
                    / (1 - 0.8**step)
                    / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
                )


class _Tokens:
    """A tokenized batch of texts.

    Tokens with the same ``type_attributes`` share a type id. ``neighbour_types`` has one row per context
    offset and one column per token, in ``chains`` order; type 0 is padding beyond the line boundary.
    """

    def __init__(self, texts: pa.Array):
        content, self._text_offsets = concat_utf8(texts)
        self._bytes = np.frombuffer(content, np.uint8)
        shapes = np.frombuffer(content.translate(_SHAPE_TRANSLATION), np.uint8)
        is_non_space = shapes != ord(" ")
        is_word = (shapes == ord("x")) | (shapes == ord("X")) | (shapes == ord("9"))
        continues_word = is_word & np.roll(is_word, 1)
        self._starts = np.flatnonzero(is_non_space & ~continues_word)
        self._ends = np.flatnonzero(is_non_space & ~np.roll(continues_word, -1)) + 1

        offsets = lengths_to_offsets(self._ends - self._starts)
        token_bytes = self._bytes[is_non_space].tobytes()
        token_shapes = to_binary_array(
            token_bytes.translate(_SHAPE_TRANSLATION), offsets
        ).dictionary_encode()
        cues = ["", *CUE_WORDS]
        cue_ids = pc.index_in(
            to_binary_array(token_bytes.lower(), offsets),
            pa.array(cues, pa.large_binary()),
        ).fill_null(0)
        dims = (len(token_shapes.dictionary) + 1, len(cues), 2)
        keys = np.ravel_multi_index(
            (token_shapes.indices, cue_ids, is_non_space[self._starts - 1]), dims
        )
        types = pa.array(keys).dictionary_encode()
        shape_strings = [
            shape.decode() for shape in token_shapes.dictionary.to_pylist()
        ]
        type_components = np.column_stack(
            np.unravel_index(types.dictionary.to_numpy(), dims)
        ).tolist()
        self.type_attributes = [
            _BOUNDARY_FEATURES,
            *(
                _extract_token_features(
                    shape_strings[shape_id], cues[cue_id], no_space_before
                )
                for shape_id, cue_id, no_space_before in type_components
            ),
        ]

        lengths = np.diff(
            np.searchsorted(self._starts, np.flatnonzero(self._bytes == ord("\n"))),
            prepend=0,
        )
        lengths = lengths[lengths > 0]
        self.chains = SequenceBatch(lengths)
        self._line_firsts = lengths_to_offsets(lengths)[:-1]
        positions = np.arange(len(self)) + _CONTEXT_RADIUS * np.repeat(
            np.arange(len(lengths)), lengths
        )
        padded_types = np.zeros(
            len(self) + _CONTEXT_RADIUS * (len(lengths) + 1), np.int32
        )
        padded_types[positions + _CONTEXT_RADIUS] = types.indices.to_numpy() + 1
        positions = positions[self.chains.order]
        self.neighbour_types = [
            padded_types[shift:].take(positions)
            for shift in range(2 * _CONTEXT_RADIUS + 1)
        ]

    def __len__(self) -> int:
        return len(self._starts)

    def locate(
        self, first_tokens: np.ndarray, last_tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token range's text index and its start and end code point offsets within that text."""
        continuation_offsets = np.flatnonzero(self._bytes & 0xC0 == 0x80)
        text_indices = (
            np.searchsorted(self._text_offsets, self._starts[first_tokens], "right") - 1
        )
        byte_offsets = np.stack(
            [
                self._text_offsets[text_indices],
                self._starts[first_tokens],
                self._ends[last_tokens],
            ]
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return text_indices, starts - text_starts, ends - text_starts

    def states_of(
        self, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
    ) -> np.ndarray:
        """Convert labelled spans to one BIO state per token. A span restarts after a line break or a nested span."""
        text_indices, starts, ends = self.locate(
            np.arange(len(self)), np.arange(len(self))
        )
        bounds = np.searchsorted(text_indices, np.arange(len(spans) + 1))
        states, span_ids = np.zeros((2, len(self)), np.intp)
        for first, stop, text_spans in zip(bounds[:-1], bounds[1:], spans, strict=True):
            for span_id, span in enumerate(text_spans, 1):
                covered = first + np.flatnonzero(
                    (starts[first:stop] < span.end) & (ends[first:stop] > span.start)
                )
                states[covered], span_ids[covered] = (
                    2 * kinds.index(span.kind) + 2,
                    span_id,
                )
        is_span_start = np.diff(span_ids, prepend=0) != 0
        is_span_start[self._line_firsts] = True
        return states - (is_span_start & (states > 0))


def _extract_token_features(
    shape: str, cue: str, no_space_before: bool
) -> tuple[str, str, str]:
    """Return a token's CRF features: short shape with spacing, short shape with length, and cue word."""
    short_shape = _REPEATED_CHAR_PATTERN.sub(r"\1", shape)
    short_shape = short_shape if len(short_shape) < 4 else "mixed"
    use_exact_length = short_shape == "9" or len(shape) < 3
    length_bucket = (
        "long" if len(shape) >= 20 else len(shape) if use_exact_length else "usual"
    )
    return (
        f"{'+' if no_space_before else ' '}{short_shape}",
        f"{short_shape}:{length_bucket}",
        cue and f"cue:{cue}",
    )


def _build_transition_mask(n_states: int) -> np.ndarray:
    """Return a score mask that is 0 for valid BIO transitions: I may only follow B or I of the same kind."""
    from_state, to_state = np.ogrid[:n_states, :n_states]
    return np.where(
        (to_state == 0)
        | (to_state % 2 == 1)
        | (from_state == to_state)
        | (from_state == to_state - 1),
        0.0,
        _INVALID_TRANSITION_SCORE,
    )


def _drop_incomplete_spans(spans: Sequence[dict | None] | None) -> list[Span]:
    parsed_spans = (
        Span(span["kind"], span["start"], span["end"]) for span in spans or [] if span
    )
    return [span for span in parsed_spans if None not in span]
