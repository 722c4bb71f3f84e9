"""Incremental token counting that avoids re-encoding a whole document after an edit.

A byte-level BPE tokenizer splits text into pre-tokens and encodes each one independently. Each
document has a segment tree whose leaves are short runs of pre-tokens and whose nodes store the
character and token counts of their subtree. An edit re-tokenizes from just before its start until the
pre-token boundaries realign with the existing leaves, then updates the ancestors of the changed leaves.
"""

import base64
import os
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, zip_longest
from operator import add
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.batches import BoundedMethodCache
from flowsentry.llm.frames import pack_row, prepare_workers, unpack_row
from flowsentry.operators.frames import aggregate_by

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# The pre-tokenization pattern that matches the byte-level BPE rank files.
PRE_TOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pattern has no lookbehind and reads at most this many characters past the end of a pre-token.
_CONTEXT_CHARS = 2
_LEAF_PRE_TOKENS = 32
_MAX_CACHE_ENTRIES = 300_000
_MAX_CACHE_KEY_CHARS = 64
_TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"
_TREE_ARROW_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)
_EDIT_RESULT_SCHEMA = (
    f"text string, tree {_TREE_TYPE}, n_edits bigint, n_reencoded_chars bigint"
)
_EDIT_RESULT_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "tree": _TREE_ARROW_TYPE,
        "n_edits": pa.int64(),
        "n_reencoded_chars": pa.int64(),
    }
)


class TokenCounter:
    """Counts the BPE tokens in pre-tokens. Special token strings are encoded as ordinary text."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks

    @classmethod
    def load(cls, path: str | None = None) -> "TokenCounter":
        """Load a local rank file, defaulting to ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    def __reduce__(self) -> tuple:
        """Pickle only the ranks, so that each worker builds its own encoder."""
        return type(self), (self._ranks,)

    def leaves(
        self, pre_tokens: Sequence[str], leaf_size: int = _LEAF_PRE_TOKENS
    ) -> tuple[list[int], list[int]]:
        """Return the character and token counts for each batch of ``leaf_size`` pre-tokens."""
        cache = self._known
        counts = [
            cache[piece] if len(piece) <= _MAX_CACHE_KEY_CHARS else self._count(piece)
            for piece in pre_tokens
        ]
        return list(map(sum, batched(map(len, pre_tokens), leaf_size))), list(
            map(sum, batched(counts, leaf_size))
        )

    def _count(self, pre_token: str) -> int:
        return len(self._encoding.encode_ordinary(pre_token))

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "pre_token",
            pat_str="(?s).+",
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _known(self) -> BoundedMethodCache:
        return BoundedMethodCache(self._count, _MAX_CACHE_ENTRIES)


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add ``n_tokens`` (0 for null or empty text) and the ``token_tree`` required by ``apply_edits``."""
    prepare_workers(docs.sparkSession)
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)

    def build_trees(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                vars(TokenTree.of(text.as_py() or "", broadcast_counter.value))
                for text in texts
            ],
            _TREE_ARROW_TYPE,
        )

    trees = pack_row(docs, tree=F.arrow_udf(build_trees, _TREE_TYPE)("text"))
    return unpack_row(
        trees, token_tree="tree", n_tokens="CAST(tree.tokens[1] AS BIGINT)"
    )


def with_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Add an ``edits`` array column from a table of ``doc_id``, ``start``, ``end`` and ``replacement``.

    Edits are deduplicated, and those with a null or unmatched ``doc_id`` are ignored.
    """
    edits_by_doc = aggregate_by(
        edits, ["doc_id"], edits="collect_set(struct(start, end, replacement))"
    )
    return unpack_row(
        pack_row(docs, doc_id="doc_id").join(edits_by_doc, "doc_id", "left"),
        edits="edits",
    )


def apply_edits(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Apply the ``edits`` array and update ``text``, ``token_tree`` and ``n_tokens``.

    An edit replaces code points [``start``, ``end``) of the input text with ``replacement`` (null deletes
    them). Edits are sorted by these three fields. An edit is skipped if it has a null bound, is not a
    valid range in the text or overlaps an earlier edit. ``n_edits`` counts the applied edits and
    ``n_reencoded_chars`` the characters re-encoded. Null text is treated as empty, and a null tree is
    built first. The result can be persisted and edited again.
    """
    prepare_workers(docs.sparkSession)
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)

    def edit_document(
        text: str, stored_tree: dict | None, edits: list[dict] | None
    ) -> tuple:
        n_reencoded = 0
        tree = (
            TokenTree(**stored_tree)
            if stored_tree
            else TokenTree.of(text, broadcast_counter.value)
        )
        valid_edits = _filter_valid_edits(edits or [], len(text))
        for start, end, replacement in reversed(valid_edits):
            text = text[:start] + replacement + text[end:]
            n_reencoded += tree.follow_edit(text, start, end, broadcast_counter.value)
        return text, vars(tree), len(valid_edits), n_reencoded

    def edit_batch(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        rows = zip(texts, trees, edits, strict=True)
        results = [
            (
                edit_document(*(value.as_py() for value in row))
                if row[0].is_valid
                else None
            )
            for row in rows
        ]
        return pa.array(results, _EDIT_RESULT_ARROW_TYPE)

    # Pass up-to-date rows to the UDF as nulls, so the cost scales with the edited documents.
    needs_update = "size(edits) > 0 OR token_tree IS NULL"
    inputs = (
        F.expr(f"if({needs_update}, {value}, NULL)")
        for value in ("coalesce(text, '')", "token_tree", "edits")
    )
    return unpack_row(
        pack_row(docs, edited=F.arrow_udf(edit_batch, _EDIT_RESULT_SCHEMA)(*inputs)),
        text="coalesce(edited.text, row.text)",
        token_tree="coalesce(edited.tree, row.token_tree)",
        n_tokens="CAST(coalesce(edited.tree, row.token_tree).tokens[1] AS BIGINT)",
        n_edits="coalesce(edited.n_edits, 0)",
        n_reencoded_chars="coalesce(edited.n_reencoded_chars, 0)",
    )


@dataclass
class TokenTree:
    """Segment tree in heap order: node 1 is the root, node n has children 2n and 2n + 1, the last half are leaves."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, text: str, counter: TokenCounter) -> "TokenTree":
        return cls(
            *map(_build_sum_tree, counter.leaves(PRE_TOKEN_PATTERN.findall(text)))
        )

    def follow_edit(
        self, edited_text: str, start: int, end: int, counter: TokenCounter
    ) -> int:
        """Update the tree in place after one range is replaced, and return the number of characters re-encoded."""
        length_delta = len(edited_text) - self.chars[1]
        first_leaf, offset = self._leaf_at(max(start - _CONTEXT_CHARS, 0))
        last_leaf = first_leaf
        old_boundary = offset + self.chars[first_leaf]
        pre_tokens = []
        for match in PRE_TOKEN_PATTERN.finditer(edited_text, offset):
            pre_tokens.append(match[0])
            old_position = match.end() - length_delta
            if old_position >= end:
                while old_boundary < old_position:
                    last_leaf += 1
                    old_boundary += self.chars[last_leaf]
                if old_boundary == old_position:
                    break
        else:
            last_leaf = len(self.chars) - 1
        self._replace_leaves(range(first_leaf, last_leaf + 1), pre_tokens, counter)
        return sum(map(len, pre_tokens))

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at ``position``."""
        node, offset = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= offset + self.chars[node]:
                offset += self.chars[node]
                node += 1
        return node, offset

    def _replace_leaves(
        self, leaves: range, pre_tokens: Sequence[str], counter: TokenCounter
    ) -> None:
        leaf_size = max(-(-len(pre_tokens) // len(leaves)), 1)
        if leaf_size > 2 * _LEAF_PRE_TOKENS:
            # Oversized leaves would slow down later edits, so rebuild with more leaves, reusing the existing sums.
            for sums, values in zip(
                (self.chars, self.tokens), counter.leaves(pre_tokens), strict=True
            ):
                non_empty_leaves = filter(
                    None,
                    [
                        *sums[len(sums) // 2 : leaves.start],
                        *values,
                        *sums[leaves.stop :],
                    ],
                )
                sums[:] = _build_sum_tree(list(non_empty_leaves))
            return
        for sums, values in zip(
            (self.chars, self.tokens),
            counter.leaves(pre_tokens, leaf_size),
            strict=True,
        ):
            for node, value in zip_longest(leaves, values, fillvalue=0):
                delta = value - sums[node]
                while node and delta:
                    sums[node] += delta
                    node //= 2


def _build_sum_tree(leaves: list[int]) -> list[int]:
    n_leaves = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = level = leaves + [0] * (n_leaves - len(leaves))
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        sums = level + sums
    return [0, *sums]


def _filter_valid_edits(
    edits: Iterable[dict | None], n_chars: int
) -> list[tuple[int, int, str]]:
    candidates = (
        (edit["start"], edit["end"], edit["replacement"] or "")
        for edit in edits
        if edit
    )
    valid_edits, prev_end = [], 0
    for start, end, replacement in sorted(
        edit for edit in candidates if None not in edit
    ):
        if prev_end <= start <= end <= n_chars:
            valid_edits.append((start, end, replacement))
            prev_end = end
    return valid_edits
