"""Helpers for building small input tables."""

import shutil
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flowsentry.operators.vectors import as_vectors
from flowsentry.plans.common_sql import CLEAN_FLOWS_CTE, feature_list_expr
from flowsentry.schema import FEATURES, MEASURES, TABLE_SCHEMAS
from tests.comparison import run_sql

FIXED_TABLES = (
    "model_nodes",
    "model_features",
    "raw_layout",
    "detector_cuts",
    "day_sections",
    "demo_mixes",
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(name: str, rows: Iterable[dict | Sequence]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, from dicts or sequences in column order."""
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, reference_dir: str, **rows: Iterable) -> str:
    """Write all input tables. Those not given are copied from ``reference_dir`` if fixed, and otherwise empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        if name in FIXED_TABLES and name not in rows:
            shutil.copyfile(
                Path(reference_dir, f"{name}.parquet"), folder / f"{name}.parquet"
            )
        else:
            pq.write_table(
                make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
            )
    return str(folder)


def write_csv_files(folder: Path, lines: pd.DataFrame) -> str:
    """Write CSV files to disk from a table of file name, line number and bytes."""
    folder.mkdir(exist_ok=True)
    for name, file_lines in (
        lines.set_axis(["name", "no", "content"], axis=1)
        .sort_values("no")
        .groupby("name")
    ):
        (folder / name).write_bytes(
            b"\n".join(content or b"" for content in file_lines.content)
        )
    return str(folder)


def make_flow(
    flow_id: int,
    source_file: str = "Monday-Day.a.csv",
    label: str | None = "BENIGN",
    **measures,
) -> dict:
    """Build a flow record whose measures default to 1."""
    return {
        "flow_id": flow_id,
        "source_file": source_file,
        **dict.fromkeys(MEASURES, 1),
        "label": label,
    } | measures


def make_features_df(
    spark: SparkSession, features: np.ndarray, **columns: Sequence
) -> DataFrame:
    """Build a DataFrame of flows with ids from 0 and the given features zero-padded to full length."""
    padded = np.zeros((len(features), len(FEATURES)), np.float32)
    padded[:, : features.shape[1]] = features
    table = pa.table(
        {"flow_id": np.arange(len(features)), "features": as_vectors(padded)} | columns
    )
    return spark.createDataFrame(table)


def compute_expected_clean_flows(data_dir: str) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the clean flows indexed by flow_id and their feature matrix, computed without Spark."""
    sql = f"WITH {CLEAN_FLOWS_CTE} SELECT flow_id, source_file, label, {feature_list_expr()} AS features FROM clean ORDER BY flow_id"
    flows = run_sql(sql, data_dir).to_pandas().set_index("flow_id")
    flows["is_baseline"] = (flows.label == "BENIGN") & flows.source_file.str.startswith(
        "Monday"
    )
    return flows, np.stack(flows.pop("features")).astype(np.float64)


def standardize(features: np.ndarray, reference: np.ndarray) -> np.ndarray:
    return (features - reference.mean(axis=0)) / np.where(
        np.ptp(reference, axis=0) > 0, reference.std(axis=0), 1
    )
