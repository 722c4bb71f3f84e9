"""Helpers for Arrow text batches within a task: size-bounded slicing, word splitting and hashing."""

from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from weakref import WeakMethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2**21
WHITESPACE = b" \t\n\v\f\r"

_SPACE_BYTE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_translation_table(separators: bytes, lower: bool = False) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive non-empty slices whose total weight, excluding the last item, is below ``limit``."""
    slice_ids = (np.cumsum(weights, dtype=np.int64) - weights) // limit
    boundaries = np.flatnonzero(np.diff(slice_ids, prepend=-1, append=-1))
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Group whole texts into slices of about ``limit`` bytes to bound the size of intermediate arrays."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(content: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of ``content`` split at the given byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return one UTF-8 buffer of newline-terminated texts, and their offsets. Nulls are treated as empty."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    return b"\n".join([*encoded.to_pylist(), b""]), lengths_to_offsets(
        pc.binary_length(encoded).to_numpy() + 1
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    ``content`` holds each word followed by one space, ``offsets`` the byte offset of each word,
    and ``firsts`` the index of each text's first word. Both arrays end with their respective total.
    """

    content: bytes
    offsets: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        translation_table: bytes = build_translation_table(WHITESPACE),
    ) -> "Words":
        content, text_offsets = concat_utf8(texts)
        data = np.frombuffer(content.translate(translation_table), np.uint8)
        mask = data != _SPACE_BYTE
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        mask[ends] = True
        return cls(
            data[mask].tobytes(),
            lengths_to_offsets(ends - starts + 1),
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def passages(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the words in each non-empty range, joined by single spaces."""
        bounds = zip(
            self.offsets[starts].tolist(),
            (self.offsets[stops] - 1).tolist(),
            strict=True,
        )
        return [self.content[start:stop] for start, stop in bounds]

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the vocabulary."""
        encoded = to_binary_array(self.content, self.offsets).dictionary_encode()
        vocab = pc.binary_replace_slice(encoded.dictionary, -1, 2**31 - 1, "")
        return encoded.indices.to_numpy(), vocab

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        word_ids, vocab = self.coded()
        vocab_words = vocab.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_words), np.uint64, len(vocab_words)
        )[word_ids]


def hash_ngrams(word_hashes: np.ndarray, n_words: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``n_words`` consecutive words."""
    hashes = np.zeros(max(len(word_hashes) - n_words + 1, 0), np.uint64)
    for offset in range(n_words):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


class BoundedMethodCache(dict):
    """Memoizes a method by argument. The cache is cleared when full to bound memory use.

    The method is weakly referenced, so a worker frees its instance and the cache as soon as the job ends.
    """

    def __init__(self, method: Callable, max_entries: int):
        super().__init__()
        self._method = WeakMethod(method)
        self._max_entries = max_entries

    def __missing__(self, key: Hashable):
        if len(self) >= self._max_entries:
            self.clear()
        result = self[key] = self._method()(key)
        return result
