"""Convert feature vectors between Spark's Arrow batches and NumPy."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from flowsentry.session import ship_package


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector. Null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def rebatch(batches: Iterator[pa.RecordBatch], min_rows: int) -> Iterator[pa.Table]:
    """Concatenate consecutive batches into tables of at least ``min_rows`` rows. The last may be smaller."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def model_udf(
    spark: SparkSession,
    model: object,
    predict_fn: Callable[..., pa.Array],
    return_type: str,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``predict_fn(model, *columns)``. The model must be small enough to broadcast."""
    ship_package(spark)
    model_bc = spark.sparkContext.broadcast(model)

    def apply_model(*columns: pa.Array) -> pa.Array:
        return predict_fn(model_bc.value, *columns)

    # Marked non-deterministic only to stop Catalyst from re-evaluating the UDF for a filter on its result.
    return F.arrow_udf(apply_model, return_type).asNondeterministic()
