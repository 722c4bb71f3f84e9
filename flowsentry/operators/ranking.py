"""Row numbers and running totals that avoid shuffling a large group into a single partition.

``order_by`` lists column names, each optionally followed by `` DESC``, and must have no ties.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.functions.sql import array, over
from flowsentry.operators.frames import (
    collect_bounded,
    extend,
    materialise,
    parse_sort_keys,
    aggregate_by,
)

# monotonically_increasing_id() stores the row position in this many low bits, and the partition ID above them.
_POSITION_BITS = 33
_MAX_PARTITIONS = 2**24


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number across the whole DataFrame.

    Sorts with a single range shuffle and collects only the partition sizes to the driver.
    """
    sorted_df = materialise(
        extend(
            df.orderBy(*parse_sort_keys(order_by)),
            _place="monotonically_increasing_id()",
        )
    )
    sorted_df = extend(
        sorted_df, _slice=f"CAST(shiftright(_place, {_POSITION_BITS}) AS INT)"
    )
    sizes = dict(
        collect_bounded(
            aggregate_by(sorted_df, ["_slice"], n_rows="count(*)"), _MAX_PARTITIONS
        )
    )
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=1,
    )
    row_number = f"{array(f'{offset}L' for offset in offsets)}[_slice] + (_place & {2**_POSITION_BITS - 1})"
    return extend(sorted_df, **{output_col: row_number}).drop("_place", "_slice")


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], /, **exprs: str
) -> DataFrame:
    """Add a running total of each named expression per group of ``keys``, including the current row.

    Rows are evenly range-partitioned, so a large group spans many tasks. Totals are computed within
    each partition, then offset by the group's subtotals from earlier partitions.
    """
    repartitioned_df = df.repartitionByRange(*parse_sort_keys([*keys, *order_by]))
    # Range boundaries come from sampling, so materialise the partitions before reading them twice.
    partitioned_df = materialise(
        extend(repartitioned_df, _slice="spark_partition_id()")
    )
    subtotals_df = aggregate_by(
        partitioned_df,
        [*keys, "_slice"],
        **{name: f"sum({sql})" for name, sql in exprs.items()},
    )
    offset_window = over(keys, ["_slice"])
    offsets_df = subtotals_df.selectExpr(
        f"struct({', '.join([*keys, '_slice'])}) AS _piece",
        f"count(*) {offset_window} > 1 AS _continues",
        *(f"sum({name}) {offset_window} - {name} AS _carried_{name}" for name in exprs),
    )
    # At most one row per partition is broadcast, as only its first group can start in an earlier partition.
    offsets_df = F.broadcast(offsets_df.filter("_continues"))
    partition_window = over(["_slice", *keys], order_by)
    local_totals_df = extend(
        partitioned_df,
        _piece=f"struct({', '.join([*keys, '_slice'])})",
        **{name: f"sum({sql}) {partition_window}" for name, sql in exprs.items()},
    )
    return local_totals_df.join(offsets_df, "_piece", "left").selectExpr(
        *df.columns,
        *(f"{name} + coalesce(_carried_{name}, 0) AS {name}" for name in exprs),
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in ``output_col``.

    For ``n`` up to 1,000 Spark applies the group limit before the shuffle, so large groups are safe.
    """
    return extend(df, **{output_col: f"row_number() {over(keys, order_by)}"}).filter(
        f"{output_col} <= {n}"
    )
