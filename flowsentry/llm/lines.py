"""Cross-document deduplication of lines such as menus and footers, using only built-in Spark functions.

Duplicates are detected on line digests and encoded as one small bitmap per document, so the text is
shuffled only once, for the join with the bitmaps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.functions.sql import literal, eval_once
from flowsentry.llm.expressions import DOC_KEY, ascii_lower, digest, let, split_lines
from flowsentry.llm.frames import pack_row, checkpoint_and_release_shuffles, unpack_row
from flowsentry.operators.frames import extend, parse_sort_keys, aggregate_by

_WHITESPACE = " \t\n\v\f\r"


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, keep_last: bool = True
) -> DataFrame:
    """Replace ``text`` with the lines retained by ``build_keep_bitmaps``, and add ``n_lines`` and ``n_dropped``.

    Null or empty text counts as one empty line and is unchanged. If every line is dropped, the text becomes empty.
    """
    return apply_keep_bitmaps(
        docs, build_keep_bitmaps(docs, min_chars, min_docs, keep_last)
    )


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, keep_last: bool = True
) -> DataFrame:
    """Return ``doc`` (the row key) and a ``keep`` bitmap for each document with lines to drop.

    Lines are compared after trimming whitespace and lowercasing A-Z. A line of at least ``min_chars``
    code points that occurs in at least ``min_docs`` documents is kept only in the one with the largest
    id, or the smallest if ``keep_last`` is false. Rows with the same id count as one document, and null
    counts as a distinct id that sorts first.

    ``keep`` maps n to the 64-bit mask for the lines starting at 64 * n. All-ones masks are omitted.
    """
    id_order = "id DESC" if keep_last else "id"
    lines = extend(
        checkpoint_and_release_shuffles(_hash_lines(docs, min_chars)), id="doc.id"
    )
    # Include the secondary keys so a hot key, such as a line in a third of the corpus, spans many partitions.
    range_partitioned = lines.repartitionByRange(
        *parse_sort_keys(["digest", id_order, "position"])
    )
    partitioned_lines = checkpoint_and_release_shuffles(
        extend(range_partitioned, slice="spark_partition_id()")
    )

    window_spec = f"PARTITION BY slice, digest ORDER BY {id_order}"
    ranked_lines = extend(
        extend(partitioned_lines, holder_no=f"dense_rank() OVER ({window_spec})"),
        first_holder=f"first(id) OVER ({window_spec})",
        n_holders=f"max(holder_no) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    )
    dropped_lines = ranked_lines.join(
        F.broadcast(_get_boundary_lines(partitioned_lines, keep_last)), "digest", "left"
    ).filter(
        f"coalesce(n_all_holders, n_holders) >= {min_docs}"
        " AND NOT id <=> if(n_all_holders IS NULL, first_holder, first_of_all)"
    )
    bitmasks = aggregate_by(
        extend(dropped_lines, word_no="shiftright(position, 6)"),
        ["doc", "word_no"],
        bits="~bit_or(shiftleft(1L, position % 64))",
    )
    return checkpoint_and_release_shuffles(
        aggregate_by(
            bitmasks,
            ["doc"],
            keep="map_from_entries(sort_array(collect_list(struct(word_no, bits))))",
        )
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Drop the lines whose bit is 0. See ``drop_repeated_lines`` for the output."""
    joined = pack_row(docs, doc=DOC_KEY).join(bitmaps, "doc", "left")
    filtered_text = let(
        r"array_join(filter(lines, (line, i) -> bit_get(bitmap[shiftright(i, 6)], i % 64) = 1), '\n')",
        lines=split_lines("row.text"),
        bitmap="transform(sequence(0, shiftright(size(lines), 6)), n -> coalesce(keep[n], -1L))",
    )
    return unpack_row(
        joined,
        text=f"if(keep IS NULL, row.text, {filtered_text})",
        n_lines=r"coalesce(octet_length(row.text) - octet_length(replace(row.text, '\n')), 0) + 1L",
        n_dropped="coalesce(aggregate(map_values(keep), 0L, (n, bits) -> n + bit_count(~bits)), 0L)",
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return ``doc``, ``position`` and ``digest`` for each line with a trimmed length of at least ``min_chars``."""
    keyed = docs.selectExpr(f"{eval_once(DOC_KEY)} AS doc", "text")
    lines = keyed.selectExpr(
        "doc", f"posexplode({split_lines('text')}) AS (position, line)"
    )
    trimmed = extend(lines, key=f"btrim(line, {literal(_WHITESPACE)})").filter(
        f"length(key) >= {min_chars}"
    )
    return trimmed.selectExpr(
        "doc", "position", f"{digest(ascii_lower('key'))} AS digest"
    )


def _get_boundary_lines(partitioned_lines: DataFrame, keep_last: bool) -> DataFrame:
    """Return the global document count and id to keep for digests that may span partitions (at most two per partition)."""
    boundary_digests = aggregate_by(
        partitioned_lines, ["slice"], ends="array(min(digest), max(digest))"
    ).selectExpr("explode(ends) AS digest")
    return aggregate_by(
        partitioned_lines.join(F.broadcast(boundary_digests), "digest", "left_semi")
        .select("digest", "id")
        .distinct(),
        ["digest"],
        n_all_holders="count(*)",
        first_of_all=(
            "max(id)" if keep_last else "if(count(id) < count(*), NULL, min(id))"
        ),
    )
