"""Settings that make small tables exercise the same code paths as large ones."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession


@pytest.fixture
def small_batches(spark: SparkSession) -> Iterator[None]:
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(key, "7")
    yield
    spark.conf.unset(key)
