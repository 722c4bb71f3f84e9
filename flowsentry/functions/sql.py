"""Generic helpers for building SQL expressions."""

import math
from collections.abc import Iterable, Sequence
from numbers import Integral, Real

# Escape dollar signs because Spark substitutes ${variable} even inside string literals.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def literal(value: str | float | Iterable | None) -> str:
    """Render a Python value as a SQL literal. Floats become doubles and collections become arrays."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, Integral):
        return str(value)
    if isinstance(value, Real):
        return (
            f"{float(value)!r}D"
            if math.isfinite(value)
            else f"double('{float(value)}')"
        )
    return array(literal(item) for item in value)


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def struct(**fields: str) -> str:
    return (
        "struct("
        + ", ".join(f"{value} AS {name}" for name, value in fields.items())
        + ")"
    )


def is_in(value: str, options: Iterable) -> str:
    in_list = ", ".join(literal(option) for option in options)
    return f"{value} IN ({in_list})" if in_list else "false"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def over(partition_keys: Sequence[str] = (), order: Sequence[str] = ()) -> str:
    """Build an OVER clause. With ``order``, the window frame runs from the first row to the current row."""
    clauses = [f"PARTITION BY {', '.join(partition_keys)}"] if partition_keys else []
    if order:
        clauses.append(f"ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING")
    return f"OVER ({' '.join(clauses)})"


def eval_once(expression: str) -> str:
    """Wrap a select expression so that it is evaluated once per row.

    Catalyst inlines a plain projection into the filters and lambdas that reference it, re-evaluating
    an expensive expression for every array element. A generator prevents this inlining.
    """
    return f"explode(array({expression}))"


def value_bucket(value: str) -> str:
    """Map a finite value to a monotonically non-decreasing bucket id; relative bucket width is about 1%.

    The sixteenth root compresses the range much like a logarithm, at a fraction of the cost.
    """
    return f"CAST(signum({value}) * least(sqrt(sqrt(sqrt(sqrt(abs({value}))))), 256) * 1024 AS INT)"
