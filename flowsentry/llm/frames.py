"""DataFrame helpers for reading corpus tables, preserving input columns, and checkpointing results."""

import threading
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.operators.frames import materialise
from flowsentry.session import ship_package, apply_default_settings

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Input and output batches are held off-heap in both the JVM and the Python worker, and neither releases the memory.
_TEXT_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_conf_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and limit the Arrow batch size unless it is already configured."""
    ship_package(spark)
    apply_default_settings(spark, _TEXT_SETTINGS)


def map_batches(
    table: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Prepare the workers and run ``mapInArrow``, releasing unused Arrow memory after each task.

    Workers are reused across tasks, so memory retained by one operator would add to the next one's peak usage.
    """

    def map_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    prepare_workers(table.sparkSession)
    return table.mapInArrow(map_and_release, schema)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pack_row(table: DataFrame, /, **columns: str | Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct to avoid name collisions, and add the given columns."""
    return table.select(F.expr("struct(*) AS row"), *_alias_columns(columns))


def unpack_row(table: DataFrame, /, **columns: str | Column) -> DataFrame:
    """Expand the ``row`` struct and append the given columns, replacing any with the same name in place."""
    new_columns = dict(zip(columns, _alias_columns(columns), strict=True))
    row_columns = [
        new_columns.pop(name.lower(), F.col("row")[name].alias(name))
        for name in table.schema["row"].dataType.names
    ]
    return table.select(*row_columns, *new_columns.values())


def checkpoint_and_release_shuffles(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and have Spark clean up its upstream shuffle files.

    Otherwise the files stay on disk until garbage collection and accumulate across the steps of a job.
    """
    conf = table.sparkSession.conf
    with _conf_lock:
        previous_value = conf.get(_FREE_SHUFFLES)
        conf.set(_FREE_SHUFFLES, "true")
        try:
            # A DataFrame captures this setting at creation, so other queries are unaffected.
            cleanup_enabled_df = table.select("*")
        finally:
            conf.set(_FREE_SHUFFLES, previous_value)
    return materialise(cleanup_enabled_df)


def join_group_aggregates(
    rows: DataFrame, aggregates: DataFrame, key: str
) -> DataFrame:
    """Join rows to their group aggregates so that adaptive query execution can split skewed partitions.

    A direct join would reuse the aggregation's partitioning, which keeps each group in a single partition.
    """
    return rows.join(checkpoint_and_release_shuffles(aggregates), key)


def _alias_columns(columns: dict[str, str | Column]) -> list[Column]:
    return [
        (F.expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]
