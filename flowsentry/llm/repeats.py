"""Exact substring deduplication: find and remove long repeated passages using seed-and-extend.

1. **Winnow.** In each window of ``min_words`` words, the ``seed_words``-gram with the minimum hash is
   the anchor. Identical windows have the same anchor, and adjacent windows usually share one.
2. **Seed.** For each anchor that occurs more than once, extract the words covered by its windows.
3. **Extend.** Sort each anchor's seeds and compare each seed with the previous one, word by word in
   both directions. The work is linear regardless of the number of duplicates.
4. **Verify.** With three or more seeds, identical windows may not be adjacent in sort order. Windows
   left unresolved by extension are matched by digest, which makes the result exact.
5. **Merge** the matches in each document into maximal repeats.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.batches import (
    Words,
    to_list_array,
    concat_ranges,
    hash_ngrams,
    slice_texts,
)
from flowsentry.llm.expressions import (
    DOC_KEY,
    DOC_KEY_TYPE,
    WORD_PATTERN,
    merge_spans,
    sum_span_lengths,
)
from flowsentry.llm.frames import (
    join_group_aggregates,
    pack_row,
    prepare_workers,
    checkpoint_and_release_shuffles,
    unpack_row,
)
from flowsentry.operators.frames import extend, aggregate_by

_ANCHOR_SCHEMA = f"doc {DOC_KEY_TYPE}, anchors array<bigint>"
_SEED_SCHEMA = f"anchor bigint, n_seeds bigint, doc {DOC_KEY_TYPE}, starts array<int>, lead int, passage binary"
_MATCH_SCHEMA = (
    f"doc {DOC_KEY_TYPE}, starts array<int>, start int, end int, digest binary"
)
_POSITION_MASK = np.uint64(2**32 - 1)
_WORD_WITH_SPACE_PATTERN = re.compile(rf"{WORD_PATTERN}[\x20\x09-\x0D]*")


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Search settings. ``min_words`` is the minimum repeat length; the others affect only performance.

    To limit skew, the seeds of a frequent anchor are salted into groups of about ``group_seeds``.
    """

    min_words: int = 35
    seed_words: int = 10
    group_seeds: int = 512

    def __post_init__(self):
        if not 1 <= self.seed_words <= self.min_words:
            raise ValueError("seed_words must lie between 1 and min_words.")


def remove_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, and add ``repeats`` and ``n_removed``.

    All occurrences are removed, including the first. Remaining words keep their trailing whitespace.
    Null texts and texts without repeats are unchanged; a fully duplicated text becomes empty.
    """
    joined_df = pack_row(docs, doc=DOC_KEY).join(
        find_repeats(docs, search), "doc", "left"
    )
    return unpack_row(
        joined_df,
        text=F.arrow_udf(_remove_spans, "string")("row.text", "repeats"),
        repeats="coalesce(repeats, array())",
        n_removed=sum_span_lengths("repeats"),
    )


def find_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return ``doc`` (the row key) and ``repeats``, sorted (start, end) word ranges, for documents with repeats.

    Words are split on ASCII whitespace and compared exactly. A word is part of a repeat if it falls in
    a window of ``min_words`` words that also occurs elsewhere, in the same row or any other.
    Duplicate rows therefore count as repeats too.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.selectExpr(f"{DOC_KEY} AS doc", "text")
    seeds_df = texts.join(_find_shared_anchors(texts, search), "doc").mapInArrow(
        partial(_extract_seeds, search), _SEED_SCHEMA
    )
    salt = F.expr(
        f"pmod(xxhash64(doc, starts), (n_seeds - 1) DIV {max(search.group_seeds, 2)} + 1)"
    )
    sorted_seeds_df = seeds_df.repartition("anchor", salt).sortWithinPartitions(
        "anchor", "passage"
    )
    matches_df = checkpoint_and_release_shuffles(
        sorted_seeds_df.mapInArrow(partial(_extend_seeds, search), _MATCH_SCHEMA)
    )

    unresolved_df = matches_df.filter("digest IS NOT NULL")
    duplicate_digests_df = (
        aggregate_by(unresolved_df, ["digest"], n="count(*)").filter("n > 1").drop("n")
    )
    confirmed_df = matches_df.filter("digest IS NULL").unionByName(
        join_group_aggregates(unresolved_df, duplicate_digests_df, "digest")
    )
    spans_expr = "collect_set(struct(place + start AS start, place + end AS end))"
    spans_df = aggregate_by(
        extend(confirmed_df, place="explode(starts)"), ["doc"], spans=spans_expr
    )
    return checkpoint_and_release_shuffles(
        spans_df.selectExpr("doc", f"{merge_spans('spans')} AS repeats")
    )


def _find_shared_anchors(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return ``doc`` and ``shared``, a map of anchor to seed count for its anchors that repeat in the corpus."""
    anchors_df = checkpoint_and_release_shuffles(
        texts.mapInArrow(partial(_emit_anchors, search), _ANCHOR_SCHEMA)
    )
    counts_df = aggregate_by(
        anchors_df.selectExpr("explode(anchors) AS anchor"),
        ["anchor"],
        n_seeds="count(*)",
    )
    doc_anchors_df = anchors_df.selectExpr(
        "doc", "explode(array_distinct(anchors)) AS anchor"
    )
    anchor_map_expr = "map_from_entries(collect_set(struct(anchor, n_seeds)))"
    return checkpoint_and_release_shuffles(
        aggregate_by(
            join_group_aggregates(
                doc_anchors_df, counts_df.filter("n_seeds > 1"), "anchor"
            ),
            ["doc"],
            shared=anchor_map_expr,
        )
    )


@dataclass(frozen=True)
class _WinnowResult:
    """Parallel arrays of each anchor's hash, text index, word position and the word range its windows cover."""

    anchors: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def _winnow(words: Words, search: RepeatSearchConfig) -> _WinnowResult:
    hashes = hash_ngrams(words.hashes(), search.seed_words)
    # Pack the position into the low bits so the minimum also gives its index, with ties going to the leftmost.
    min_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = search.min_words - search.seed_words + 1
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    window_starts = concat_ranges(
        words.firsts[:-1], np.maximum(words.counts - search.min_words + 1, 0)
    )
    min_positions = (min_hashes[window_starts] & _POSITION_MASK).astype(np.int64)
    run_bounds = np.flatnonzero(np.diff(min_positions, prepend=-1, append=-1))
    anchor_positions = min_positions[run_bounds[:-1]]
    text_indices = np.searchsorted(words.firsts, anchor_positions, "right") - 1
    starts = window_starts[run_bounds[:-1]]
    stops = window_starts[run_bounds[1:] - 1] + search.min_words
    return _WinnowResult(
        hashes[anchor_positions].view(np.int64),
        text_indices,
        anchor_positions,
        starts,
        stops,
    )


def _emit_anchors(
    search: RepeatSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_texts(batch["text"]):
            chunk = batch[rows]
            winnowed = _winnow(Words.of(chunk["text"]), search)
            anchors = to_list_array(
                winnowed.anchors, np.bincount(winnowed.owners, minlength=len(chunk))
            )
            yield pa.record_batch({"doc": chunk["doc"], "anchors": anchors})


def _extract_seeds(
    search: RepeatSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the passage around each shared anchor, deduplicated per text, with all its offsets in ``starts``."""
    for batch in batches:
        shared = batch["shared"]
        for rows in slice_texts(batch["text"]):
            chunk = batch[rows]
            words = Words.of(chunk["text"])
            winnowed = _winnow(words, search)
            entry_indices = (
                pc.index_in(winnowed.anchors, shared.keys).fill_null(-1).to_numpy()
            )
            seed_indices = np.flatnonzero(entry_indices >= 0)
            passages = words.passages(
                winnowed.starts[seed_indices], winnowed.stops[seed_indices]
            )
            seeds_by_passage = defaultdict(list)
            for seed_idx, text_idx, passage in zip(
                seed_indices.tolist(),
                winnowed.owners[seed_indices].tolist(),
                passages,
                strict=True,
            ):
                seeds_by_passage[text_idx, passage].append(seed_idx)
            first_indices = np.array(
                [group[0] for group in seeds_by_passage.values()], np.int64
            )
            groups = pa.array(seeds_by_passage.values(), pa.list_(pa.int64()))
            starts = (winnowed.starts - words.firsts[winnowed.owners]).astype(np.int32)
            yield pa.record_batch(
                {
                    "anchor": winnowed.anchors[first_indices],
                    "n_seeds": shared.items.take(entry_indices[first_indices]),
                    "doc": chunk["doc"].take(winnowed.owners[first_indices]),
                    "starts": pa.ListArray.from_arrays(
                        groups.offsets, starts[groups.values.to_numpy()]
                    ),
                    "lead": (winnowed.places - winnowed.starts)[first_indices].astype(
                        np.int32
                    ),
                    "passage": pa.array(
                        [passage for _, passage in seeds_by_passage], pa.binary()
                    ),
                }
            )


def _extend_seeds(
    search: RepeatSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield passage-relative word ranges: confirmed matches (null digest) and unresolved windows (with a digest)."""
    carryover = []
    for batch in batches:
        seeds = pa.concat_batches([*carryover, batch])
        words = Words.of(seeds["passage"])
        anchor_offsets = seeds["lead"].to_numpy()
        left, right = _compute_match_lengths(words, anchor_offsets, search)

        # Matches with the previous and next seed both contain the anchor, so their union is a single range.
        repeats_within_doc = pc.list_value_length(seeds["starts"]).to_numpy() > 1
        starts = np.where(
            repeats_within_doc, 0, anchor_offsets - np.maximum(left, np.roll(left, -1))
        )
        ends = np.where(
            repeats_within_doc,
            words.counts,
            anchor_offsets + np.maximum(right, np.roll(right, -1)),
        )
        matched = np.flatnonzero(ends > starts)
        yield _build_match_batch(
            seeds, matched, starts[matched], ends[matched], [None] * len(matched)
        )

        window_starts = np.arange(search.min_words - search.seed_words + 1)
        window_stops = window_starts + search.min_words
        is_unresolved = (window_starts < (anchor_offsets - left)[:, None]) | (
            window_stops > (anchor_offsets + right)[:, None]
        )
        is_unresolved &= (window_stops <= words.counts[:, None]) & (
            seeds["n_seeds"].to_numpy() > 2
        )[:, None]
        is_unresolved[: len(carryover)] = False
        rows, starts = np.nonzero(is_unresolved)
        windows = words.passages(
            words.firsts[rows] + starts, words.firsts[rows] + starts + search.min_words
        )
        yield _build_match_batch(
            seeds,
            rows,
            starts,
            starts + search.min_words,
            list(map(xxhash.xxh3_128_digest, windows)),
        )
        carryover = [seeds[-1:]]


def _compute_match_lengths(
    words: Words, anchor_offsets: np.ndarray, search: RepeatSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Count the words each passage shares with the previous one, to the left and right of the anchor's start.

    Both counts are 0 if the combined match is shorter than ``min_words``.
    """
    flank = search.min_words - search.seed_words
    positions = anchor_offsets[:, None] + np.arange(-flank, search.min_words)
    in_bounds = (positions >= 0) & (positions < words.counts[:, None])
    aligned = words.coded()[0].take(words.firsts[:-1, None] + positions, mode="clip")
    is_match = np.zeros_like(in_bounds)
    is_match[1:] = (aligned[1:] == aligned[:-1]) & in_bounds[1:] & in_bounds[:-1]
    left = np.logical_and.accumulate(is_match[:, :flank][:, ::-1], axis=1).sum(axis=1)
    right = np.logical_and.accumulate(is_match[:, flank:], axis=1).sum(axis=1)
    is_repeat = left + right >= search.min_words
    return left * is_repeat, right * is_repeat


def _build_match_batch(
    seeds: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    digests: list[bytes | None],
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc": seeds["doc"].take(rows),
            "starts": seeds["starts"].take(rows),
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: str, text_spans: list[dict]) -> str:
        words = _WORD_WITH_SPACE_PATTERN.findall(text)
        bounds = [
            0,
            *(span[key] for span in text_spans for key in ("start", "end")),
            len(words),
        ]
        return "".join(
            "".join(words[start:stop])
            for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
        )

    pairs = zip(texts, spans.to_pylist(), strict=True)
    return pa.array(
        (
            remove_from_text(text.as_py(), text_spans) if text_spans else text.as_py()
            for text, text_spans in pairs
        ),
        pa.string(),
    )
