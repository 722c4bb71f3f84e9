"""The flow meter's raw CSV layout, and conversion of flows back to that layout."""

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flowsentry.operators.frames import create_local_df
from flowsentry.schema import FEATURE_MEASURES, FLOAT_MEASURES, TABLE_SCHEMAS

LABEL_HEADER = "Label"
# The flow meter writes this column twice.
DUPLICATE_HEADER = "Fwd Header Length"
# The flow meter's CSV header. Each measure maps to a column in the flows table by its snake_case name.
_STANDARD_HEADER = """
    Destination Port, Flow Duration, Total Fwd Packets, Total Backward Packets, Total Length of Fwd Packets,
    Total Length of Bwd Packets, Fwd Packet Length Max, Fwd Packet Length Min, Fwd Packet Length Mean,
    Fwd Packet Length Std, Bwd Packet Length Max, Bwd Packet Length Min, Bwd Packet Length Mean,
    Bwd Packet Length Std, Flow Bytes/s, Flow Packets/s, Flow IAT Mean, Flow IAT Std, Flow IAT Max, Flow IAT Min,
    Fwd IAT Total, Fwd IAT Mean, Fwd IAT Std, Fwd IAT Max, Fwd IAT Min, Bwd IAT Total, Bwd IAT Mean, Bwd IAT Std,
    Bwd IAT Max, Bwd IAT Min, Fwd PSH Flags, const_1, Fwd URG Flags, const_2, Fwd Header Length, Bwd Header Length,
    Fwd Packets/s, Bwd Packets/s, Min Packet Length, Max Packet Length, Packet Length Mean, Packet Length Std,
    Packet Length Variance, FIN Flag Count, SYN Flag Count, RST Flag Count, PSH Flag Count, ACK Flag Count,
    URG Flag Count, CWE Flag Count, ECE Flag Count, Down/Up Ratio, Average Packet Size, Avg Fwd Segment Size,
    Avg Bwd Segment Size, Fwd Header Length, const_3, const_4, const_5, const_6, const_7, const_8,
    Subflow Fwd Packets, Subflow Fwd Bytes, Subflow Bwd Packets, Subflow Bwd Bytes, Init_Win_bytes_forward,
    Init_Win_bytes_backward, act_data_pkt_fwd, min_seg_size_forward, Active Mean, Active Std, Active Max,
    Active Min, Idle Mean, Idle Std, Idle Max, Idle Min, Label
"""


class RawColumn(NamedTuple):
    """A CSV column's raw header name, normalised name, and target column in the flows table."""

    raw_name: str
    name: str
    field: str


@dataclass(frozen=True)
class RawLayout:
    """The ordered columns of the standard CSV header."""

    columns: tuple[RawColumn, ...]

    @classmethod
    def standard(cls) -> "RawLayout":
        names = [name.strip() for name in _STANDARD_HEADER.split(",")]
        return cls(
            tuple(
                RawColumn(name, name, re.sub(r"\W", "_", name.lower()))
                for name in names
            )
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (column_no, column.raw_name, column.field)
            for column_no, column in enumerate(self.columns, 1)
        ]
        return create_local_df(spark, rows, TABLE_SCHEMAS["raw_layout"])

    @property
    def required_names(self) -> list[str]:
        """The header names required to score a file."""
        return [self.name_of(measure) for measure in FEATURE_MEASURES]

    @property
    def measure_columns(self) -> list[RawColumn]:
        return [column for column in self.columns if column.field != "label"]

    def name_of(self, field: str) -> str:
        """Return the normalised header name for a column of the flows table."""
        for column in self.columns:
            if column.field == field:
                return column.name
        raise ValueError(f"The raw layout has no column for {field}.")

    def cells(self) -> list[str]:
        """Return SQL expressions that format the measures as CSV cells, excluding the label.

        Floats are formatted as doubles so that they round-trip exactly at either precision.
        """
        fields = (column.field for column in self.measure_columns)
        return [
            (
                f"string(double({field}))"
                if field in FLOAT_MEASURES
                else f"string({field})"
            )
            for field in fields
        ]

    def project(self, flows: DataFrame, *keys: str) -> DataFrame:
        """Select the key columns, then the formatted measures under their raw names, including duplicate columns."""
        raw_names = (column.raw_name for column in self.measure_columns)
        return flows.selectExpr(*keys, *self.cells()).toDF(*keys, *raw_names)
