"""Shared SQL expressions for the text operators."""

import string

from flowsentry.functions.sql import literal

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Join key that matches results to rows despite null or duplicate ids; shared only when id and text are equal.
DOC_KEY = "struct(CAST(doc_id AS BIGINT) AS id, xxhash64(text) AS content)"
DOC_KEY_TYPE = "struct<id: bigint, content: bigint>"


def let(body: str, /, **bindings: str) -> str:
    """Wrap ``body`` in named bindings, each evaluated once per row and visible to later bindings.

    Catalyst inlines a column's definition into the lambdas and filters that reference it, but does not
    inline lambda variables. A binding also shadows any input column of the same name.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def split_words(text: str) -> str:
    """Split text into words on ASCII whitespace; null yields an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {literal(WORD_PATTERN)}, 0)"


def split_lines(text: str) -> str:
    """Split text on line feeds; null yields a single empty line."""
    return rf"split(coalesce({text}, ''), '\n')"


def ascii_lower(text: str) -> str:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    translated = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"if(length({text}) = octet_length({text}), lower({text}), {translated})"


def digest(value: str) -> str:
    """Hash a string to 16 bytes for use as a compact shuffle key."""
    return f"substring(unhex(sha2({value}, 256)), 1, 16)"


def merge_spans(spans: str) -> str:
    """Merge overlapping or adjacent (start, end) spans and return them in ascending order.

    With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    """
    return let(
        "zip_with(filter(starts, (x, i) -> i = 0 OR x > get(ends, i - 1)),"
        " filter(ends, (x, i) -> coalesce(get(starts, i + 1) > x, true)),"
        " (x, y) -> struct(x AS start, y AS end))",
        unmerged=spans,
        starts="sort_array(unmerged.start)",
        ends="sort_array(unmerged.end)",
    )


def sum_span_lengths(spans: str) -> str:
    """Sum the lengths of an array of (start, end) spans; null yields 0."""
    return f"coalesce(aggregate({spans}, 0L, (total, span) -> total + span.end - span.start), 0L)"
