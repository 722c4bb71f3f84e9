"""Exact and approximate order statistics for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. To avoid that, a first
pass counts values in narrow buckets to locate each requested rank, and a second pass sorts only
the matching buckets. Inputs must have non-null key columns and a finite ``value``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flowsentry.functions.sql import array, literal, over, value_bucket
from flowsentry.operators.frames import (
    broadcast_if_small,
    extend,
    materialise,
    aggregate_by,
)
from flowsentry.operators.ranking import with_running_totals


def count_by_bucket(df: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Count rows (``_size``) per ``keys`` and bucket (``_band``), computing any extra aggregates in the same scan."""
    return aggregate_by(
        extend(df, _band=value_bucket("value")),
        [*keys, "_band"],
        _size="count(*)",
        **aggregates,
    )


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    ranks: Sequence[str],
    bucket_counts_df: DataFrame | None = None,
) -> DataFrame:
    """Return each group's values at the given ranks, with columns ``keys``, n_values, rank and value.

    Ranks are 0-based SQL expressions over the group size, ``n_values``. Pass a precomputed
    ``count_by_bucket`` result as ``bucket_counts_df`` to skip the first pass.
    """
    bucket_keys = [*keys, "_band"]
    bucketed_df = df.selectExpr(*keys, "value", f"{value_bucket('value')} AS _band")
    offsets_df = extend(
        (
            count_by_bucket(df, keys)
            if bucket_counts_df is None
            else bucket_counts_df.selectExpr(*bucket_keys, "_size")
        ),
        n_values=f"sum(_size) {over(keys)}",
        _below=f"sum(_size) {over(keys, ['_band'])} - _size",
    )
    targets_df = extend(offsets_df, rank=f"explode(array_distinct({array(ranks)}))")
    targets_df = broadcast_if_small(
        materialise(targets_df.filter("rank >= _below AND rank < _below + _size"))
    )
    value_counts_df = aggregate_by(
        bucketed_df.join(targets_df, bucket_keys, "left_semi"),
        [*bucket_keys, "value"],
        _copies="count(*)",
    )
    return (
        with_running_totals(value_counts_df, bucket_keys, ["value"], _through="_copies")
        .join(targets_df, bucket_keys)
        .filter("rank - _below >= _through - _copies AND rank - _below < _through")
        .selectExpr(*keys, "n_values", "rank", "value")
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    bucket_counts_df: DataFrame | None = None,
) -> DataFrame:
    """Return ``keys``, n_values and linearly interpolated ``quantiles``, one per probability."""
    positions = [
        f"({literal(probability)} * (n_values - 1))" for probability in probabilities
    ]
    ranks = [
        f"{round_fn}({position})"
        for position in positions
        for round_fn in ("floor", "ceil")
    ]
    rank_values_df = aggregate_by(
        values_at_ranks(df, keys, ranks, bucket_counts_df),
        [*keys, "n_values"],
        _at="map_from_entries(collect_list(struct(rank, value)))",
    )
    quantiles = (
        f"_at[floor({p})] + ({p} - floor({p})) * (_at[ceil({p})] - _at[floor({p})])"
        for p in positions
    )
    return rank_values_df.selectExpr(
        *keys, "n_values", f"{array(quantiles)} AS quantiles"
    )


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Approximate ``exact_quantiles`` in one pass, returning input values within ``rank_error`` of the target rank."""
    # At this size, the standard deviation of the KLL sketch's error is about an eighth of rank_error.
    sketch = f"kll_sketch_agg_double(value, {round(10 / rank_error)})"
    return aggregate_by(
        df,
        keys,
        n_values="count(*)",
        quantiles=f"kll_sketch_get_quantile_double({sketch}, {literal(probabilities)})",
    )
