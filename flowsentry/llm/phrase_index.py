"""Positional inverted index for exact and proximity phrase search over a corpus.

The index is partitioned by document. Each segment holds the postings for a few megabytes of text, so
posting lists stay short even for frequent terms and indexing needs no shuffle. The index is persisted
once and reused across benchmarks. A search reads only the posting lists of its query terms.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm.batches import (
    Words,
    to_binary_array,
    to_list_array,
    build_translation_table,
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
    slice_texts,
)
from flowsentry.llm.expressions import DOC_KEY, DOC_KEY_TYPE
from flowsentry.llm.frames import map_batches, prepare_workers
from flowsentry.operators.frames import aggregate_by, union_all
from flowsentry.sources.workspace import Workspace

SEGMENT_BYTES = 6 * 2**20
BLOCK_BYTES = 4 * 2**20

# A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
_TERM_TRANSLATION = build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower=True
)
# Each row is either a posting list (delta-encoded 32-bit positions) or a document's position range.
_INDEX_SCHEMA = f"segment bigint, term string, gaps binary, doc {DOC_KEY_TYPE}, first int, n_words int"
_MATCH_SCHEMA = (
    f"doc {DOC_KEY_TYPE}, start int, end int, is_exact boolean, item_ids array<string>"
)
_MAX_CANDIDATES = 2**20
_POSITION_SENTINEL = 2**62


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted phrase index. Each corpus row is a separate document; null and empty texts have no terms."""

    entries: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PhraseIndex":
        """Index every word and write the index to a new ``path``, by default in the shared directory."""
        spark = docs.sparkSession
        path = path or Workspace.open(spark, "phrase_index", None).folder.root
        entries = map_batches(
            docs.selectExpr(f"{DOC_KEY} AS doc", "text"),
            partial(_build_inverted_index, segment_bytes),
            _INDEX_SCHEMA,
        )
        entries.write.option("compression", "zstd").parquet(path)
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(path))

    @property
    def documents(self) -> DataFrame:
        """The ``doc`` key and ``n_words`` of every indexed document."""
        return self.entries.filter("term IS NULL").select("doc", "n_words")

    def search(
        self,
        items: DataFrame,
        window_words: int = 13,
        slop: int = 0,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Find all occurrences of the word n-grams in ``items`` (``item_id``, ``text``).

        An n-gram is ``window_words`` consecutive terms, or the whole item if shorter; null and empty items
        have none. It matches where its terms appear in order with at most ``slop`` intervening words in
        total. Each output row has ``doc``, the word range from ``start`` to ``end``, ``is_exact``, and
        ``item_ids``: the non-null ids, as strings, of the items containing the n-gram.

        Items are broadcast in blocks of about ``block_bytes``, with one pass over the index per block.
        """
        if window_words < 1 or slop < 0:
            raise ValueError(
                "window_words must be positive and slop must not be negative."
            )
        prepare_workers(items.sparkSession)
        items = items.selectExpr(
            "CAST(item_id AS STRING) AS item_id", "text"
        ).distinct()
        n_bytes = (
            aggregate_by(
                items,
                [],
                n="coalesce(sum(octet_length(concat_ws(' ', item_id, text))), 0)",
            )
            .first()
            .n
        )
        n_blocks = max(math.ceil(n_bytes / block_bytes), 1)
        blocks = (
            items.filter(f"pmod(xxhash64(item_id, text), {n_blocks}) = {block}")
            for block in range(n_blocks)
        )
        return union_all(
            self._search_block(_Phrases.of(block.toArrow(), window_words), slop)
            for block in blocks
        )

    def _search_block(self, phrases: "_Phrases", slop: int) -> DataFrame:
        spark = self.entries.sparkSession
        terms = F.broadcast(spark.createDataFrame(pa.table({"term": phrases.terms})))
        relevant_entries = self.entries.join(terms, "term", "left_semi").unionByName(
            self.entries.filter("term IS NULL")
        )
        broadcast_phrases = spark.sparkContext.broadcast(phrases)
        return relevant_entries.groupBy("segment").applyInArrow(
            lambda entries: _search(entries, broadcast_phrases.value, slop),
            _MATCH_SCHEMA,
        )


def _build_inverted_index(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segments = (
        batch[rows]
        for batch in batches
        for rows in slice_texts(batch["text"], segment_bytes)
    )
    for segment_id, segment in enumerate(
        segments, TaskContext.get().partitionId() << 32
    ):
        words = Words.of(segment["text"], _TERM_TRANSLATION)
        codes, terms = words.coded()
        positions = np.sort(
            codes.astype(np.int64) << 32 | np.arange(len(codes))
        ).astype("<i4")
        offsets = lengths_to_offsets(np.bincount(codes))
        gaps = np.diff(positions, prepend=np.int32(0))
        gaps[offsets[:-1]] = positions[offsets[:-1]]
        posting_lists = pa.table(
            {
                "term": terms.cast(pa.string()),
                "gaps": to_binary_array(gaps, offsets * 4).cast(pa.binary()),
            }
        )
        doc_offsets = words.firsts[:-1].astype(np.int32)
        word_counts = words.counts.astype(np.int32)
        doc_ranges = pa.table(
            {"doc": segment["doc"], "first": doc_offsets, "n_words": word_counts}
        )
        entries = pa.concat_tables(
            [posting_lists, doc_ranges], promote_options="default"
        )
        yield from entries.add_column(
            0, "segment", [np.full(len(entries), segment_id)]
        ).to_batches()


@dataclass(frozen=True)
class _Phrases:
    """Distinct query n-grams and their item ids. Each row of ``codes`` indexes ``terms`` and is padded with -1."""

    terms: pa.Array
    codes: np.ndarray
    item_ids: pa.ListArray

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_Phrases":
        words = Words.of(items["text"].combine_chunks(), _TERM_TRANSLATION)
        codes, terms = words.coded()
        ngram_counts = np.maximum(
            words.counts - window_words + 1, np.minimum(words.counts, 1)
        )
        item_indices = np.repeat(np.arange(len(items)), ngram_counts)
        positions = concat_ranges(words.firsts[:-1], ngram_counts)[:, None] + np.arange(
            window_words
        )
        ngrams = np.where(
            positions < words.firsts[item_indices + 1, None],
            codes.take(positions, mode="clip"),
            -1,
        )
        distinct_ngrams, phrase_ids = np.unique(ngrams, axis=0, return_inverse=True)
        phrase_items = pa.table(
            {
                "phrase": phrase_ids.ravel(),
                "item_id": items["item_id"].take(item_indices),
            }
        ).drop_null()
        phrase_items = (
            phrase_items.group_by(phrase_items.column_names)
            .aggregate([])
            .sort_by("item_id")
            .sort_by("phrase")
        )
        item_counts = np.bincount(
            phrase_items["phrase"].to_numpy(), minlength=len(distinct_ngrams)
        )
        return cls(
            terms.cast(pa.string()),
            distinct_ngrams,
            to_list_array(phrase_items["item_id"].combine_chunks(), item_counts),
        )


class _Postings:
    """A segment's posting lists for the given terms, as one sorted array of packed (term code, position) keys."""

    def __init__(self, posting_lists: pa.Table, terms: pa.Array):
        gaps = (
            posting_lists["gaps"]
            .take(pc.index_in(terms, posting_lists["term"]))
            .fill_null(b"")
        )
        self.counts = pc.binary_length(gaps).to_numpy() // 4
        self._offsets = lengths_to_offsets(self.counts)
        prefix_sums = lengths_to_offsets(
            np.frombuffer(b"".join(gaps.to_pylist()), "<i4")
        )
        bases = (np.arange(len(terms)) << 32) - prefix_sums[self._offsets[:-1]]
        self._keys = np.append(
            prefix_sums[1:] + np.repeat(bases, self.counts), _POSITION_SENTINEL
        )

    def positions(self, codes: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return (
            self._keys[concat_ranges(self._offsets[codes], self.counts[codes])]
            & 2**32 - 1
        )

    def next_position(self, codes: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or a value far past the segment if none."""
        bases = codes.astype(np.int64) << 32
        return self._keys[np.searchsorted(self._keys, bases + min_positions)] - bases


def _search(entries: pa.Table, phrases: _Phrases, slop: int) -> pa.Table:
    is_posting_list = entries["term"].is_valid()
    postings = _Postings(entries.filter(is_posting_list), phrases.terms)
    doc_ranges = entries.filter(pc.invert(is_posting_list)).sort_by(
        [("first", "ascending"), ("n_words", "ascending")]
    )

    # The padding code -1 indexes the appended maximum frequency, so padding sorts after the real terms.
    frequencies = np.append(postings.counts, np.int32(2**31 - 1))[phrases.codes]
    min_frequencies = frequencies.min(axis=1)
    candidate_ids = np.flatnonzero(min_frequencies)
    groups = (
        candidate_ids[rows]
        for rows in slice_by_weight(
            min_frequencies[candidate_ids], _MAX_CANDIDATES // (slop + 1) + 1
        )
    )
    hits = [
        _intersect_postings(
            postings, phrases.codes, group, frequencies[group].argsort(axis=1), slop
        )
        for group in groups
    ]
    phrase_ids, starts, ends = np.concatenate(
        [np.empty((3, 0), np.int64), *hits], axis=1
    )

    doc_offsets = doc_ranges["first"].to_numpy()
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    starts = starts - doc_offsets[doc_indices]
    ends = ends - doc_offsets[doc_indices]
    matches = {
        "doc": doc_ranges["doc"].take(doc_indices),
        "start": starts.astype(np.int32),
        "end": ends.astype(np.int32),
        "is_exact": ends - starts == (phrases.codes[phrase_ids] >= 0).sum(axis=1),
        "item_ids": phrases.item_ids.take(phrase_ids),
    }
    return pa.table(matches).filter(
        ends <= doc_ranges["n_words"].to_numpy()[doc_indices]
    )


def _intersect_postings(
    postings: _Postings,
    all_codes: np.ndarray,
    phrase_ids: np.ndarray,
    term_order: np.ndarray,
    slop: int,
):
    """Return the matches for ``phrase_ids`` as an array with three rows: phrase id, start and end.

    Candidate starts are the rarest term's positions minus its offset in the phrase. The remaining
    posting lists then filter the candidates in order of ascending term frequency.
    """
    codes = all_codes[phrase_ids]
    rarest_terms = codes[np.arange(len(codes)), term_order[:, 0]]
    rows = np.repeat(np.arange(len(codes)), postings.counts[rarest_terms])
    starts = (postings.positions(rarest_terms) - term_order[rows, 0])[
        :, None
    ] - np.arange(slop + 1)
    rows, starts = np.divmod(
        np.unique((rows[:, None] << 32 | starts)[starts >= 0]), 2**32
    )
    for offsets in term_order.T[1:]:
        terms = codes[rows, offsets[rows]]
        expected_positions = starts + offsets[rows]
        is_match = (terms < 0) | (
            postings.next_position(terms, expected_positions)
            <= expected_positions + slop
        )
        rows, starts = rows[is_match], starts[is_match]
    # Each term is now near its expected position. Scan in phrase order to check the total slop and find the end.
    ends = starts
    for offset, column in enumerate(codes.T):
        ends = np.where(
            column[rows] < 0, ends, postings.next_position(column[rows], ends) + 1
        )
        within_slop = ends <= starts + offset + 1 + (slop if offset else 0)
        rows = rows[within_slop]
        starts = starts[within_slop]
        ends = ends[within_slop]
    return np.stack([phrase_ids[rows], starts, ends])
