"""Helpers for comparing results against DuckDB and reading job output."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsentry.schema import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE TABLE {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order and float rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name for field in actual.schema if not _contains_floats(field.type)
    ]
    sort_columns = exact_columns + [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]

    def sorted_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: [
                (row[name] is not None, row[name]) for name in sort_columns
            ],
        )

    for got, wanted in zip(sorted_rows(actual), sorted_rows(expected)):
        mismatches = {
            name: (got[name], wanted[name])
            for name in got
            if not _values_match(got[name], wanted[name])
        }
        assert (
            not mismatches
        ), f"{mismatches} in row {[got[name] for name in exact_columns[:4]]}"


def read_csv(folder: Path) -> pd.DataFrame:
    """Read and concatenate all CSV part files under a folder, in path order."""
    parts = sorted(Path(folder).rglob("part-*.csv"))
    assert parts, f"no CSV file under {folder}"
    return pd.concat(map(pd.read_csv, parts), ignore_index=True)


def macro_f1(y_true: pd.Series, y_pred: pd.Series) -> float:
    scores = [
        2
        * ((y_true == label) & (y_pred == label)).sum()
        / ((y_true == label).sum() + (y_pred == label).sum())
        for label in {*y_true, *y_pred}
    ]
    return sum(scores) / len(scores)


def _contains_floats(dtype: pa.DataType) -> bool:
    return (
        _contains_floats(dtype.value_type)
        if pa.types.is_list(dtype)
        else pa.types.is_floating(dtype)
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return (
            math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return got == wanted
