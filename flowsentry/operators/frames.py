"""DataFrame helpers shared by all operators. All collects and broadcasts go through this module."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsentry.session import ensure_checkpoint_dir

MAX_COLLECTED_ROWS = 100_000
MAX_BROADCAST_ROWS = 1_000_000


def aggregate_by(
    table: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by the key columns and compute the named SQL aggregates. With no keys, return a single row."""
    # Use one SQL statement instead of a Column per expression: each Column costs several JVM calls,
    # and flows are grouped by up to 80 columns.
    select_list = ", ".join(
        [*keys, *(f"{sql} AS {name}" for name, sql in aggregates.items())]
    )
    select_list = select_list.replace("{", "{{").replace("}", "}}")
    group_by_clause = f"GROUP BY {', '.join(keys)}" if keys else ""
    return table.sparkSession.sql(
        f"SELECT {select_list} FROM {{table}} {group_by_clause}", table=table
    )


def extend(table: DataFrame, /, **columns: str) -> DataFrame:
    """Append new columns given as SQL expressions."""
    return table.selectExpr("*", *(f"{sql} AS {name}" for name, sql in columns.items()))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), tables)


def parse_sort_keys(order: Sequence[str]) -> list[Column]:
    """Parse column names with an optional `` DESC`` suffix into sort expressions."""
    return [
        F.desc(key.removesuffix(" DESC")) if key.endswith(" DESC") else F.expr(key)
        for key in order
    ]


def materialise(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, so it is computed once and survives executor loss."""
    ensure_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def broadcast_if_small(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame of at most ``max_rows`` rows; larger ones use a shuffle join.

    This triggers a count, so pass a stored or materialised table.
    """
    return F.broadcast(table) if table.count() <= max_rows else table


def filter_by_keys(
    stored: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join a large stored table to the keys in ``lookup``, which should be materialised.

    A range filter on the first key is pushed down to the scan for data skipping. The lookup keys are
    broadcast unless they exceed the broadcast limit, which avoids shuffling the stored table.
    """
    n_rows, low, high = aggregate_by(
        lookup, [], n="count(*)", low=f"min({keys[0]})", high=f"max({keys[0]})"
    ).first()
    key_rows = lookup.select(*keys)
    # Naive Python datetimes would be interpreted in the session time zone, so only integer bounds are pushed down.
    in_range = (
        stored.where(F.col(keys[0]).between(low, high))
        if isinstance(low, int)
        else stored
    )
    return in_range.join(
        F.broadcast(key_rows) if n_rows <= MAX_BROADCAST_ROWS else key_rows,
        list(keys),
        "left_semi",
    )


def with_fixed_partitions(scan: DataFrame) -> DataFrame:
    """Pin a scan's file splits so they are identical on every use, even if the cluster size or config changes."""
    spark = scan.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan._jdf.rdd(), scan._jdf.schema()), spark
    )


def with_group_size(table: DataFrame, key: str, name: str) -> DataFrame:
    """Add the row count for each row's key. Unlike a window, a broadcast join avoids shuffling the input rows."""
    return table.join(
        broadcast_if_small(
            materialise(aggregate_by(table, [key], **{name: "count(*)"}))
        ),
        key,
    )


def collect_bounded(table: DataFrame, max_rows: int = MAX_COLLECTED_ROWS) -> list[Row]:
    """Collect a DataFrame whose size is independent of the flow count; raise if it exceeds ``max_rows``."""
    rows = table.take(max_rows + 1)
    _check_row_limit(len(rows), max_rows, table)
    return rows


def collect_arrow_bounded(table: DataFrame, max_rows: int) -> pa.Table:
    """Like ``collect_bounded``, but return an Arrow table. Used for model parameters."""
    arrow_table = table.limit(max_rows + 1).toArrow()
    _check_row_limit(arrow_table.num_rows, max_rows, table)
    return arrow_table


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _check_row_limit(n_rows: int, max_rows: int, table: DataFrame) -> None:
    if n_rows > max_rows:
        raise ValueError(
            f"Expected at most {max_rows:,} rows of ({', '.join(table.columns)})."
        )
