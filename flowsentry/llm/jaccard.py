"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering based on it.

Identical shingle sets are deduplicated before the search. Spark assigns candidate sets to blocks so
that every similar pair shares a block, then splits the blocks into tiles of bounded size. Within each
tile, a T-occurrence search over inverted lists (``divide_skip``) finds the similar pairs.

At threshold t, at most n - ceil(t n) of a set's n shingles can be missing from a similar set. The
filters rely on this bound, the set's *slack*, and produce no false negatives:

1. Sketch filter: take the lowest hashes of every set, and prune a set if more than its slack are
   unique to it. This eliminates most of a corpus using only a fraction of its shingles.
2. Prefix and positional filter: with shingles sorted by ascending frequency, similar sets share one
   of their first slack + 1, early enough in both to reach the required overlap. Boilerplate rarely
   appears in this prefix.
3. Blocking: sets that share a prefix shingle join the block of their leader, the most typical of them.

Clustering needs only enough edges to connect each component. The first pass searches each set once,
together with its leader; the second covers the sets still disconnected within each block. A large
near-duplicate cluster therefore takes linear time. Only sets that are close but not connected are
compared tile by tile.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from flowsentry.llm.batches import (
    WHITESPACE,
    Words,
    to_list_array,
    build_translation_table,
    hash_ngrams,
    slice_texts,
)
from flowsentry.llm.components import connected_components
from flowsentry.llm.divide_skip import SetSimilaritySearch
from flowsentry.llm.expressions import DOC_KEY, DOC_KEY_TYPE
from flowsentry.llm.frames import (
    join_group_aggregates,
    map_batches,
    pack_row,
    checkpoint_and_release_shuffles,
    unpack_row,
)
from flowsentry.operators.frames import extend, aggregate_by

_LOWERCASE_TRANSLATION = build_translation_table(WHITESPACE, lower=True)
_SKETCH_SCHEMA = f"doc {DOC_KEY_TYPE}, digest binary, size bigint, lowest array<bigint>, n_certain bigint"
_SHINGLE_SET_SCHEMA = "set_id bigint, size bigint, shingles array<bigint>"
# Fraction of a set that the sketch filter examines in addition to its slack.
_PREFIX_EXTENSION_RATIO = Fraction(1, 12)
# Fixed weight added to each set's shingle count, which limits the number of small sets per tile.
_SET_WEIGHT = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Documents match if their shingle sets have a Jaccard similarity of at least ``threshold``.

    ``chunk_shingles`` only affects performance: a tile consists of two chunks of about that many shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    chunk_shingles: int = 2**17

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.exact_threshold <= 1:
            raise ValueError(
                "shingle_words must be positive and threshold must lie in (0, 1]."
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(str(self.threshold)).limit_denominator()


class JaccardJoin:
    """Similarity self-join of ``docs``. Shared intermediate results are computed once.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
    A text shorter than the shingle size forms a single shingle. A text that is null or has no words
    has no shingles and matches nothing. Matching depends only on the text, not on the id.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ):
        self._texts = docs.selectExpr(f"{DOC_KEY} AS doc", "text")
        self._similarity = similarity
        self._above, self._below = similarity.exact_threshold.as_integer_ratio()

    def groups(self) -> DataFrame:
        """Return each row's ``doc`` (its key), ``doc_id``, ``n_shingles`` and cluster assignment.

        ``copy_of`` is the smallest id with an identical shingle set. ``first_doc`` is the smallest key in the
        row's connected component, including its own, and ``component_id`` is that key's id. Null ids sort last.
        """
        roots = connected_components(self._spanning_links()).selectExpr(
            "node AS set_id", "root"
        )
        components = extend(
            self._sets.join(roots, "set_id", "left"), component="coalesce(root, set_id)"
        )
        representatives = aggregate_by(
            components, ["component"], first_doc=_min_doc_key("doc")
        )
        digest_lookup = join_group_aggregates(
            components, representatives, "component"
        ).selectExpr("digest", "doc AS first_copy", "first_doc")
        return self._sketches.join(digest_lookup, "digest", "left").selectExpr(
            "doc",
            "doc.id AS doc_id",
            "size AS n_shingles",
            "coalesce(first_copy, doc).id AS copy_of",
            "coalesce(first_doc, doc) AS first_doc",
            "coalesce(first_doc, doc).id AS component_id",
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct sets as ``left_id``, ``right_id``, ``overlap`` and ``jaccard``.

        The ids are ``copy_of`` values. Unlike ``groups``, the output is quadratic in the cluster size.
        """
        members = extend(self._blocks, label="set_id")
        pairs = self._search(
            self._tiles(members),
            _find_similar_pairs,
            "one bigint, two bigint, overlap bigint",
        ).distinct()
        for side in ("one", "two"):
            set_metadata = self._sets.selectExpr(
                f"set_id AS {side}", f"doc AS doc_{side}", f"size AS size_{side}"
            )
            pairs = pairs.join(set_metadata, side)
        return pairs.selectExpr(
            "least(doc_one, doc_two).id AS left_id",
            "greatest(doc_one, doc_two).id AS right_id",
            "overlap",
            "overlap / (size_one + size_two - overlap) AS jaccard",
        )

    @cached_property
    def _sketches(self) -> DataFrame:
        return checkpoint_and_release_shuffles(
            map_batches(
                self._texts,
                partial(_compute_sketches, self._similarity),
                _SKETCH_SCHEMA,
            )
        )

    @cached_property
    def _sets(self) -> DataFrame:
        """Distinct non-empty shingle sets, with their ``digest``, ``size``, smallest ``doc`` and ``set_id``."""
        distinct_sets = aggregate_by(
            self._sketches.filter("size > 0"),
            ["digest", "size"],
            doc=_min_doc_key("doc"),
        )
        return checkpoint_and_release_shuffles(
            extend(distinct_sets, set_id="monotonically_increasing_id()")
        )

    @cached_property
    def _candidates(self) -> DataFrame:
        """Full shingle sets of the candidates that pass the sketch filter."""
        sketches = self._sets.select("doc", "set_id").join(self._sketches, "doc")
        shingle_owners = aggregate_by(
            sketches.selectExpr("set_id", "explode(lowest) AS shingle"),
            ["shingle"],
            owner="if(min(set_id) = max(set_id), min(set_id), NULL)",
        )
        unique_counts = aggregate_by(
            shingle_owners.selectExpr("owner AS set_id").dropna(),
            ["set_id"],
            n_own="count(*)",
        )
        unique_limits = self._sketches.selectExpr(
            "doc", "size(lowest) - n_certain AS max_own"
        ).distinct()
        set_stats = self._sets.join(unique_counts, "set_id", "left").join(
            unique_limits, "doc"
        )
        candidate_keys = checkpoint_and_release_shuffles(
            set_stats.filter("coalesce(n_own, 0) <= max_own").select("doc", "set_id")
        )
        texts = aggregate_by(
            self._texts.join(candidate_keys, "doc"), ["set_id"], text="first(text)"
        )
        return checkpoint_and_release_shuffles(
            map_batches(
                texts,
                partial(_emit_shingle_sets, self._similarity),
                _SHINGLE_SET_SCHEMA,
            )
        )

    @cached_property
    def _blocks(self) -> DataFrame:
        """Block members: ``leader``, ``set_id``, ``weight`` and ``crowd`` (the set's largest bucket size in the block)."""
        postings = self._candidates.selectExpr(
            "set_id", "size", "explode(shingles) AS shingle"
        )
        shared_shingles = aggregate_by(postings, ["shingle"], n_sets="count(*)").filter(
            "n_sets > 1"
        )
        sorted_sets = aggregate_by(
            join_group_aggregates(postings, shared_shingles, "shingle"),
            ["set_id", "size"],
            by_rarity="sort_array(collect_list(struct(n_sets, shingle)))",
            # Mean inverse frequency, using integer arithmetic so the result is independent of summation order.
            oddness=f"(sum({2**30} DIV n_sets) + (size - count(*)) * {2**30}) DIV size",
        )
        prefix_length = (
            f"size(by_rarity) - (size * {self._above} - 1) DIV {self._below}"
        )
        prefixes = sorted_sets.selectExpr(
            "*",
            f"posexplode(slice(by_rarity, 1, greatest(int({prefix_length}), 0))) AS (no, entry)",
        )
        prefixes = checkpoint_and_release_shuffles(
            prefixes.selectExpr(
                "entry.shingle",
                "set_id",
                "size",
                "oddness",
                "size(by_rarity) - no AS rest",
            )
        )
        buckets = aggregate_by(
            prefixes,
            ["shingle"],
            n_sets="count(*)",
            least_size="min(size)",
            leader="min(struct(oddness, set_id)).set_id",
        )
        positional_filter = (
            f"rest * {self._above + self._below} >= (size + least_size) * {self._above}"
        )
        members = join_group_aggregates(
            prefixes, buckets.filter("n_sets > 1"), "shingle"
        ).filter(positional_filter)
        weight_expr = f"max(size) + {_SET_WEIGHT}"
        return checkpoint_and_release_shuffles(
            aggregate_by(
                members, ["leader", "set_id"], weight=weight_expr, crowd="max(n_sets)"
            )
        )

    def _spanning_links(self) -> DataFrame:
        """Return edges (``node``, ``other``) with the same connected components as the full similarity graph."""
        edge_schema = "node bigint, other bigint"
        primary_blocks = aggregate_by(
            self._blocks,
            ["set_id", "weight"],
            leader="max(struct(crowd, leader)).leader",
        )
        chunk_counts = checkpoint_and_release_shuffles(
            aggregate_by(
                primary_blocks, ["leader"], n_chunks=self._n_chunks("sum(weight)")
            )
        )
        member_chunks = primary_blocks.join(chunk_counts, "leader").selectExpr(
            "leader", "set_id", "pmod(xxhash64(set_id), n_chunks) AS no"
        )
        leader_chunks = chunk_counts.selectExpr(
            "leader", "leader AS set_id", "explode(sequence(0L, n_chunks - 1)) AS no"
        )
        assignments = extend(
            member_chunks.filter("set_id != leader").unionByName(leader_chunks),
            tile="struct(leader, no)",
        )
        assignments = assignments.selectExpr(
            "tile", "set_id", "set_id AS label", "set_id = leader AS is_main"
        )
        first_pass_edges = checkpoint_and_release_shuffles(
            self._search(assignments, _find_component_edges, edge_schema)
        )

        labels = first_pass_edges.selectExpr("node AS set_id", "other")
        members = extend(
            self._blocks.join(labels, "set_id", "left"), label="coalesce(other, set_id)"
        )
        return first_pass_edges.unionByName(
            self._search(self._tiles(members), _find_component_edges, edge_schema)
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Assign each block's members to tiles so that every pair with different labels shares a tile.

        Chunks of the highest-weight label need not be paired with each other, so a single-label block has no tiles.
        """
        label_weights = aggregate_by(members, ["leader", "label"], weight="sum(weight)")
        blocks = aggregate_by(
            label_weights,
            ["leader"],
            main="max(struct(weight, label)).label",
            n_main=self._n_chunks("max(weight)"),
            n_other=self._n_chunks("sum(weight) - max(weight)"),
        )
        chunked = extend(
            join_group_aggregates(members, blocks.filter("n_other > 0"), "leader"),
            chunk="if(label = main, n_other + pmod(xxhash64(set_id), n_main), pmod(xxhash64(set_id), n_other))",
            facing="explode(sequence(0L, n_other - 1 + if(label = main, 0, n_main)))",
        )
        tile = "struct(leader, least(chunk, facing) AS low, greatest(chunk, facing) AS high)"
        assignments = chunked.filter("chunk != facing")
        return assignments.selectExpr(
            f"{tile} AS tile", "set_id", "label", "label = main AS is_main"
        )

    def _n_chunks(self, weight_expr: str) -> str:
        return f"ceil(({weight_expr}) / {self._similarity.chunk_shingles})"

    def _search(
        self,
        assignments: DataFrame,
        search_func: Callable[[pa.Table, SetSimilaritySearch], pa.Table],
        schema: str,
    ) -> DataFrame:
        threshold = self._similarity.exact_threshold

        def search_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("is_main", "descending"), ("set_id", "ascending")])
            shingles = tile["shingles"].combine_chunks()
            sets = np.split(
                shingles.values.to_numpy(), shingles.offsets[1:-1].to_numpy()
            )
            return search_func(tile, SetSimilaritySearch(sets, threshold))

        with_shingles = assignments.join(
            self._candidates.select("set_id", "shingles"), "set_id"
        )
        return with_shingles.groupBy("tile").applyInArrow(search_tile, schema)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each cluster in ``JaccardJoin.groups``.

    Texts that are null or have no words are not treated as near duplicates and are kept once per id.
    """
    representatives = (
        JaccardJoin(docs, similarity)
        .groups()
        .filter("doc = first_doc")
        .select("doc")
        .distinct()
    )
    unique_docs = aggregate_by(pack_row(docs, doc=DOC_KEY), ["doc"], row="first(row)")
    return unpack_row(
        unique_docs.join(
            checkpoint_and_release_shuffles(representatives), "doc", "left_semi"
        )
    )


def _min_doc_key(key: str) -> str:
    """Build a SQL aggregate for the smallest document key in a group, sorting null ids last."""
    return f"min(struct({key}.id IS NULL AS is_null, {key} AS key)).key"


def _compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = Words.of(texts, _LOWERCASE_TRANSLATION)
    word_hashes = words.hashes()
    shingles = hash_ngrams(word_hashes, shingle_words).view(np.int64)
    sets = []
    for start, n_words in zip(
        words.firsts[:-1].tolist(), words.counts.tolist(), strict=True
    ):
        if n_words < shingle_words:
            sets.append(
                hash_ngrams(word_hashes[start : start + n_words], max(n_words, 1)).view(
                    np.int64
                )
            )
        else:
            hashes = np.sort(shingles[start : start + n_words - shingle_words + 1])
            sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
    return sets


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each set's digest, size and lowest hashes, at least ``n_certain`` of which are in any similar set's sketch.

    A set shares at least k of its lowest slack + k hashes with any similar set, and those are the k lowest
    hashes of the intersection. Since k grows with set size, both sketches contain at least as many shared
    hashes as the k of the smallest possible match.
    """

    def scale_ceil(sizes: np.ndarray, ratio: Fraction) -> np.ndarray:
        return -(-sizes * ratio.numerator // ratio.denominator)

    for batch in batches:
        for rows in slice_texts(batch["text"]):
            sets = _compute_shingle_sets(batch["text"][rows], similarity.shingle_words)
            sizes = np.array(list(map(len, sets)))
            min_overlaps = scale_ceil(sizes, similarity.exact_threshold)
            sketch_sizes = np.minimum(
                sizes - min_overlaps + scale_ceil(sizes, _PREFIX_EXTENSION_RATIO), sizes
            )
            sketch_hashes = np.concatenate(
                [
                    hashes[:n]
                    for hashes, n in zip(sets, sketch_sizes.tolist(), strict=True)
                ]
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"][rows],
                    "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                    "size": sizes,
                    "lowest": to_list_array(sketch_hashes, sketch_sizes),
                    "n_certain": scale_ceil(min_overlaps, _PREFIX_EXTENSION_RATIO),
                }
            )


def _emit_shingle_sets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_texts(batch["text"]):
            sets = _compute_shingle_sets(batch["text"][rows], similarity.shingle_words)
            sizes = np.array(list(map(len, sets)))
            shingles = to_list_array(np.concatenate(sets), sizes)
            yield pa.record_batch(
                {"set_id": batch["set_id"][rows], "size": sizes, "shingles": shingles}
            )


def _find_component_edges(tile: pa.Table, search: SetSimilaritySearch) -> pa.Table:
    """Return edges linking the labels in a tile to the first label of their connected component.

    The breadth-first search removes visited sets from the index, so a single query resolves a tile of
    mutual near duplicates.
    """
    labels = tile["label"].to_pylist()
    members_by_label = defaultdict(list)
    for member, label in enumerate(labels):
        members_by_label[label].append(member)
    roots = {}
    for root, root_members in members_by_label.items():
        if not search.is_present[root_members[0]]:
            continue
        search.remove(root_members)
        queue = list(root_members)
        for query in queue:
            for label in {labels[match] for match in search.similar_to(query)}:
                roots[label] = root
                search.remove(members_by_label[label])
                queue.extend(members_by_label[label])
    return pa.table(
        {
            "node": pa.array(roots.keys(), pa.int64()),
            "other": pa.array(roots.values(), pa.int64()),
        }
    )


def _find_similar_pairs(tile: pa.Table, search: SetSimilaritySearch) -> pa.Table:
    ids = tile["set_id"].to_pylist()
    pairs = []
    for query, query_id in enumerate(ids):
        search.remove(query)
        pairs.extend(
            (*sorted((query_id, ids[match])), overlap)
            for match, overlap in search.similar_to(query).items()
        )
    return pa.table(
        list(np.array(pairs, np.int64).reshape(-1, 3).T), ["one", "two", "overlap"]
    )
