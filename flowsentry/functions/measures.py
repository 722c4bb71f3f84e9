"""SQL expressions for flow measures."""

from collections.abc import Iterable, Mapping

from flowsentry.functions.sql import array
from flowsentry.schema import (
    FEATURE_MEASURES,
    FEATURES,
    FLOAT_MEASURES,
    INDICATORS,
    INTEGER_MEASURES,
    MEASURES,
    NOT_APPLICABLE,
    RECORD_COLUMNS,
)

DIGEST_COLUMNS = ["digest_high", "digest_low"]
# Arbitrary, but deliberately not the minimum integer, which an overflowed measure could contain.
_NULL_INT_SENTINEL = -8_391_726_450_918_273_641


def is_finite(value: str) -> str:
    """False for infinities and for NaN, which Spark orders above infinity; null for null input."""
    return f"abs({value}) < double('inf')"


def is_infinite(value: str) -> str:
    return f"abs({value}) = double('inf')"


def is_missing(value: str) -> str:
    return f"({value} IS NULL OR isnan({value}))"


def all_finite(measures: Iterable[str]) -> str:
    """True if all measures are finite, otherwise false or null."""
    predicates = (
        is_finite(name) if name in FLOAT_MEASURES else f"{name} IS NOT NULL"
        for name in measures
    )
    return f"({' AND '.join(predicates)})"


IS_COMPLETE = f"(label IS NOT NULL AND {all_finite(MEASURES)})"
IS_USABLE = f"(flow_duration >= 0 AND {IS_COMPLETE})"


def digest(columns: Iterable[str] = RECORD_COLUMNS) -> dict[str, str]:
    """Return both halves of a 128-bit digest of the columns, treating null as NaN and -0.0 as 0.0.

    Comparing flows by digest shrinks the shuffle key from 650 bytes to 16. The probability of any
    collision among a trillion distinct flows is about 10^-15.
    """
    # Spark's hash skips nulls, so sentinels are needed to distinguish which column is null.
    sentinels = {
        **dict.fromkeys(FLOAT_MEASURES, "float('nan')"),
        **dict.fromkeys(INTEGER_MEASURES, f"{_NULL_INT_SENTINEL}L"),
    }
    values = ", ".join(
        f"coalesce({name}, {sentinels[name]})" if name in sentinels else name
        for name in columns
    )
    return {
        digest_col: f"xxhash64({seed}, {values})"
        for seed, digest_col in enumerate(DIGEST_COLUMNS)
    }


def build_recode_exprs(measures: Mapping[str, str]) -> dict[str, str]:
    """Return expressions by measure that recode the not-applicable sentinel to 0, plus its indicator columns."""
    exprs = dict(measures)
    for name, indicator in INDICATORS.items():
        is_sentinel = f"{measures[name]} = {NOT_APPLICABLE}"
        exprs[name] = f"IF({is_sentinel}, 0, {measures[name]})"
        exprs[indicator] = f"CAST({is_sentinel} AS INT)"
    return exprs


def feature_vector(measures: Iterable[str] = FEATURE_MEASURES) -> str:
    """Build the model input, an array of 32-bit floats, from measures given in ``FEATURE_MEASURES`` order."""
    exprs = build_recode_exprs(dict(zip(FEATURE_MEASURES, measures, strict=True)))
    return array(f"CAST({exprs[name]} AS FLOAT)" for name in FEATURES)
