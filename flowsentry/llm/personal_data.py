"""PII detection using validated regex matches for structured kinds and a trained tagger for the rest."""

import re
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.batches import slice_texts
from flowsentry.llm.frames import prepare_workers
from flowsentry.llm.span_tagger import Span, SpanTagger

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_pattern": pa.bool_(),
        }
    )
)
_DIGIT_PATTERN = re.compile("[0-9]")
_PREFILTER_PATTERN = re.compile("[0-9@]")


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and octet.isdecimal() and int(octet) <= 255 for octet in octets
    )


def _is_card_number(found: str) -> bool:
    """Return whether the match has 13 to 19 digits and a valid Luhn checksum."""
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(found))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


# Regex and validator for each PII kind. The email and IP patterns also consume incomplete prefixes, which the
# validator rejects; retrying the match at each character of such a prefix would take quadratic time.
_PII_PATTERNS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
        lambda found: "@" in found,
    ),
    "ip": (re.compile(r"[0-9]++(?:\.[0-9]++\.[0-9]++\.[0-9]+)?"), _is_ip_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda found: 9 <= len(_DIGIT_PATTERN.findall(found)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_PII_PATTERNS)
# The tagger uses token shapes rather than values, so its predictions for these kinds also need validation.
_VALIDATORS = {"ip": _is_ip_address, "card": _is_card_number}


def detect_pii(docs: DataFrame, tagger: SpanTagger | None = None) -> DataFrame:
    """Add ``personal_data``: spans with ``kind``, ``start``, ``end`` (code points, exclusive) and ``by_pattern``.

    Spans from ``find_pattern_spans`` are always included. Tagger spans are added unless they overlap
    a regex span or are an invalid IP address or card number. Spans are sorted by kind (``PATTERN_KINDS``
    first, the rest by name), then by start offset. Null and empty texts have no spans. Each row is
    processed independently and without truncation.
    """
    prepare_workers(docs.sparkSession)
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def detect_spans(texts: pa.Array) -> pa.Array:
        spans = []
        for rows in slice_texts(texts):
            chunk = texts[rows].fill_null("")
            tagged = (
                broadcast_tagger.value.tag(chunk)
                if broadcast_tagger.value
                else [[]] * len(chunk)
            )
            spans.extend(map(_combine_spans, chunk.to_pylist(), tagged))
        return pa.array(spans, _SPANS_ARROW_TYPE)

    return docs.withColumn(
        "personal_data", F.arrow_udf(detect_spans, _SPANS_TYPE)("text")
    )


def build_masking_edits(spans: str) -> str:
    """Build a SQL expression for edits that replace each span with a placeholder such as ``[EMAIL]``."""
    placeholder = "concat('[', upper(span.kind), ']')"
    return f"transform({spans}, span -> struct(span.start AS start, span.end AS end, {placeholder} AS replacement))"


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each PII kind, excluding those that fail validation."""
    if not _PREFILTER_PATTERN.search(text):
        return []
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PII_PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def _combine_spans(text: str, tagged: Sequence[Span]) -> list[tuple]:
    pattern_spans = find_pattern_spans(text)
    is_covered = bytearray(len(text) if pattern_spans else 0)
    for _, start, end in pattern_spans:
        is_covered[start:end] = b"\1" * (end - start)
    valid_spans = (
        span
        for span in tagged
        if _VALIDATORS.get(span.kind, bool)(text[span.start : span.end])
    )
    tagger_spans = [
        span for span in valid_spans if not any(is_covered[span.start : span.end])
    ]
    kind_order = {kind: rank for rank, kind in enumerate(PATTERN_KINDS)}
    spans = [(*span, True) for span in pattern_spans] + [
        (*span, False) for span in tagger_spans
    ]
    return sorted(
        spans, key=lambda span: (kind_order.get(span[0], len(kind_order)), span)
    )
