"""Backtracking encoder and batch decoder for SentencePiece BPE models with byte fallback.

BPE produces the unique sequence of pieces in which every adjacent pair, when re-encoded on its own,
yields the same two pieces. The encoder therefore does not need to replay the merges. It greedily
picks the longest piece compatible with the previous one and backtracks when there is none.
"""

import codecs
import os
import re
from array import array
from collections.abc import Sequence
from dataclasses import dataclass, fields
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from flowsentry.llm.batches import (
    BoundedMethodCache,
    to_list_array,
    lengths_to_offsets,
    slice_by_weight,
)
from flowsentry.llm.frames import pack_row, prepare_workers, unpack_row
from flowsentry.operators.vectors import model_udf

DEFAULT_MODEL = "piece_bpe_32k.model"

# The model file's space marker, and the decoded text of the unknown token.
_SPACE_MARKER = "▁"
_UNKNOWN_TEXT = " ⁇ "
# Text can be encoded word by word, provided that no piece spans one of these word boundaries.
_WORD_PATTERN = re.compile(r" *+(?:[^ \n.,;:!?]++(?<=[A-Za-z])|[^ \n]++)| ++|\n")
_WORD_BOUNDARY_PATTERN = re.compile(r"[^ ] |\n|[A-Za-z][.,;:!?]")
# Neither byte is valid UTF-8. 0xFF marks a control token: it separates adjacent bytes and is dropped
# during decoding. 0xFE replaces a literal 0xFF and, like any invalid byte, decodes to U+FFFD.
_CONTROL_BYTE, _STRAY_BYTE = b"\xff", b"\xfe"
# Used to detect any normalisation other than replacing spaces with the space marker.
_PROBE_TEXT = "  Ａ ﬁne\ttext,  é \n\U0001fae0 12 unbelievable  "
_START = -1
_MAX_CACHE_ENTRIES = 340_000
_MAX_CACHE_KEY_CHARS = 64
_DECODE_BATCH_TOKENS = 2**20


@dataclass(frozen=True)
class PieceModel:
    """SentencePiece vocabulary: ids of regular pieces and bytes, plus scores and decoded bytes indexed by id."""

    piece_ids: dict[str, int]
    byte_ids: Sequence[int]
    scores: Sequence[float]
    surfaces: Sequence[bytes]
    start_id: int
    end_id: int
    unknown_id: int

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a local model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

        Raises ValueError if the model normalises text, lacks byte fallback, has cross-word pieces or is not BPE.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(processor.get_piece_size())
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        special_tokens = {
            token_id: _CONTROL_BYTE
            for token_id in ids
            if processor.is_control(token_id)
        }
        special_tokens |= {
            token_id: bytes([byte]).replace(_CONTROL_BYTE, _STRAY_BYTE)
            for byte, token_id in enumerate(byte_ids)
        }
        special_tokens[processor.unk_id()] = _UNKNOWN_TEXT.encode()
        pieces = [
            processor.id_to_piece(token_id).replace(_SPACE_MARKER, " ")
            for token_id in ids
        ]
        model = cls(
            {
                piece: token_id
                for token_id, piece in enumerate(pieces)
                if token_id not in special_tokens
            },
            byte_ids,
            [processor.get_score(token_id) for token_id in ids],
            [
                special_tokens.get(token_id, piece.encode())
                for token_id, piece in enumerate(pieces)
            ],
            processor.bos_id(),
            processor.eos_id(),
            processor.unk_id(),
        )
        is_supported = (
            processor.unk_id() not in byte_ids
            and set("".join(model.piece_ids)) <= model.piece_ids.keys()
            and not any(map(_WORD_BOUNDARY_PATTERN.search, model.piece_ids))
            and PieceEncoder(model).encode(_PROBE_TEXT).tolist()
            == processor.encode(_PROBE_TEXT)
        )
        if not is_supported:
            raise ValueError(
                f"{path} is not a merge-type model with byte fallback and without normalisation."
            )
        return model

    @cached_property
    def encoder(self) -> "PieceEncoder":
        return PieceEncoder(self)

    @cached_property
    def decoder(self) -> "PieceDecoder":
        return PieceDecoder(self)

    def __getstate__(self) -> dict:
        """Pickle only the dataclass fields; each worker builds its own encoder and decoder."""
        return {field.name: getattr(self, field.name) for field in fields(self)}


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    add_start: bool = False,
    add_end: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize ``text`` into ``token_ids`` without truncation. Null or empty text gets only the requested BOS/EOS ids.

    With ``round_trip``, also add the ``decoded`` column of ``decode_pieces`` in the same pass.
    """
    prepare_workers(docs.sparkSession)
    prefix_ids = [model.start_id] * add_start
    suffix_ids = [model.end_id] * add_end
    output_types = {"token_ids": "array<int>"} | (
        {"decoded": "string"} if round_trip else {}
    )

    def encode_batch(worker_model: PieceModel, texts: pa.Array) -> pa.Array:
        # Release memory that Arrow's pool retains from earlier batches and tasks; the encoder caches cannot reuse it.
        pa.default_memory_pool().release_unused()
        ids, offsets = array("i"), [0]
        for text in texts:
            ids.extend(prefix_ids)
            ids.extend(worker_model.encoder.encode(text.as_py() or ""))
            ids.extend(suffix_ids)
            offsets.append(len(ids))
        sequences = to_list_array(np.frombuffer(ids, np.int32), np.diff(offsets))
        return pa.StructArray.from_arrays(
            (
                [sequences, worker_model.decoder.decode(sequences)]
                if round_trip
                else [sequences]
            ),
            list(output_types),
        )

    result_type = ", ".join(
        f"{name} {data_type}" for name, data_type in output_types.items()
    )
    encoded_df = pack_row(
        docs,
        encoded=model_udf(docs.sparkSession, model, encode_batch, result_type)("text"),
    )
    return unpack_row(encoded_df, **{name: f"encoded.{name}" for name in output_types})


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. A null array decodes to an empty string.

    Control tokens are dropped, invalid UTF-8 bytes become U+FFFD, and null or out-of-vocabulary
    ids are treated as the unknown token.
    """
    decode_udf = model_udf(
        df.sparkSession,
        model,
        lambda worker_model, ids: worker_model.decoder.decode(ids),
        "string",
    )
    return df.withColumn("decoded", decode_udf("token_ids"))


class PieceEncoder:
    """Encodes one text at a time, with bounded caches for encoded words and piece-pair compatibility."""

    def __init__(self, model: PieceModel):
        self._byte_ids = model.byte_ids
        self._scores = {
            piece: model.scores[token_id] for piece, token_id in model.piece_ids.items()
        }
        self._texts = {
            token_id: piece for piece, token_id in model.piece_ids.items()
        } | {_START: ""}
        self._automaton = ahocorasick.Automaton()
        # Map each piece to the (length, id) of all its in-vocabulary prefixes, longest first.
        for piece in sorted(model.piece_ids, key=len):
            prefixes = (
                self._automaton.get(piece[:stop], ())
                for stop in range(len(piece) - 1, 0, -1)
            )
            self._automaton.add_word(
                piece,
                (
                    (len(piece), model.piece_ids[piece]),
                    *next(filter(None, prefixes), ()),
                ),
            )
        self._automaton.make_automaton()
        self._n_ids = len(model.scores)
        self._is_compatible = BoundedMethodCache(
            self._survives_merging, _MAX_CACHE_ENTRIES
        )
        self._words = BoundedMethodCache(self._encode_word, _MAX_CACHE_ENTRIES)

    def encode(self, text: str) -> array:
        """Return the token ids of ``text``, without BOS or EOS."""
        words = (
            _WORD_PATTERN.findall(" " + text.replace(_SPACE_MARKER, " "))
            if text
            else []
        )
        cache = self._words
        encoded = [
            (
                cache[word]
                if len(word) <= _MAX_CACHE_KEY_CHARS
                else self._encode_word(word)
            )
            for word in words
        ]
        return array("i", b"".join(encoded))

    def _encode_word(self, word: str) -> bytes:
        # Matches are ordered by end position, so the last one written at each start is the longest.
        candidates = [()] * (len(word) + 1)
        for end_idx, pieces in self._automaton.iter(word):
            candidates[end_idx + 1 - pieces[0][0]] = pieces
        ids, start = [], 0
        # No piece contains an out-of-vocabulary character, so split there and use byte fallback.
        while (stop := candidates.index((), start)) < len(word):
            ids += self._backtrack(candidates, start, stop)
            ids += [self._byte_ids[byte] for byte in word[stop].encode()]
            start = stop + 1
        return array("i", ids + self._backtrack(candidates, start, stop)).tobytes()

    def _backtrack(
        self, candidates: Sequence[Sequence[tuple[int, int]]], start: int, stop: int
    ) -> list[int]:
        """Return the token ids for the characters from ``start`` to ``stop``.

        Only one compatible sequence ends at any position, so a position that failed never needs to be
        revisited. Tracking failed positions in a bitset keeps the search linear.
        """
        is_compatible = self._is_compatible
        vocab_size = self._n_ids
        failed = bytearray((stop - start) // 8 + 1)
        ids, offset = [_START], 0
        while start + offset < stop:
            pair_key_base = ids[-1] * vocab_size
            for length, token_id in candidates[start + offset]:
                end = offset + length
                if (
                    not failed[end >> 3] >> (end & 7) & 1
                    and is_compatible[pair_key_base + token_id]
                ):
                    ids.append(token_id)
                    offset = end
                    break
            else:
                failed[offset >> 3] |= 1 << (offset & 7)
                offset -= len(self._texts[ids.pop()])
        return ids[1:]

    def _survives_merging(self, pair_key: int) -> bool:
        """Return whether BPE (highest score first, leftmost on ties) reproduces two pieces from their characters."""
        pieces = [
            text
            for token_id in divmod(pair_key, self._n_ids)
            if (text := self._texts[token_id])
        ]
        symbols = list("".join(pieces))
        get_score = self._scores.get
        no_merge_score = -np.inf
        scores = [
            get_score(left + right, no_merge_score) for left, right in pairwise(symbols)
        ]
        while scores and (best_score := max(scores)) > no_merge_score:
            idx = scores.index(best_score)
            symbols[idx] += symbols.pop(idx + 1)
            del scores[idx]
            if idx:
                scores[idx - 1] = get_score(
                    symbols[idx - 1] + symbols[idx], no_merge_score
                )
            if idx < len(scores):
                scores[idx] = get_score(symbols[idx] + symbols[idx + 1], no_merge_score)
        return symbols == pieces


class PieceDecoder:
    """Decodes batches of token id sequences."""

    def __init__(self, model: PieceModel):
        self._unknown_id = model.unknown_id
        self._n_ids = len(model.surfaces)
        self._is_silent = np.array(
            [surface == _CONTROL_BYTE for surface in model.surfaces]
        )
        # The second half of the lookup table is for a text's first piece and omits the space that encoding prepends.
        regular_ids = set(model.piece_ids.values())
        initial_surfaces = [
            surface.removeprefix(b" ") if token_id in regular_ids else surface
            for token_id, surface in enumerate(model.surfaces)
        ]
        self._surfaces = pa.array([*model.surfaces, *initial_surfaces], pa.binary())

    def decode(self, sequences: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(sequences).fill_null(0).to_numpy()
        slices = slice_by_weight(lengths, _DECODE_BATCH_TOKENS)
        chunks = [
            self._join(sequences[rows].flatten(), lengths[rows]) for rows in slices
        ]
        return pa.concat_arrays([pa.array([], pa.string()), *chunks])

    def _join(self, flat_ids: pa.Array, lengths: np.ndarray) -> pa.Array:
        ids = flat_ids.fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._n_ids), ids, self._unknown_id)
        offsets = lengths_to_offsets(lengths)
        non_control_positions = np.flatnonzero(np.append(~self._is_silent[ids], True))
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        ids[first_positions[first_positions < offsets[1:]]] += self._n_ids
        joined = pc.binary_join(
            to_list_array(self._surfaces.take(ids), lengths), pa.scalar(b"")
        )
        return pa.array(
            [content.decode(errors=__name__) for content in joined.to_pylist()],
            pa.string(),
        )


def _replace_invalid_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return (
        "" if error.object.startswith(_CONTROL_BYTE, error.start) else "\ufffd"
    ), error.start + 1


codecs.register_error(__name__, _replace_invalid_byte)
