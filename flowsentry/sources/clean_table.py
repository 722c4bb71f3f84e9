"""Storage for clean flows: recode, drop constant columns and validate the written table."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame

from flowsentry.operators.cleaning import (
    assert_complete,
    find_constant_columns,
    recode_window_measures,
    restore_measures,
)
from flowsentry.schema import INDICATORS, MEASURES
from flowsentry.sources.workspace import Workspace


@dataclass(frozen=True)
class CleanTable:
    """Stored clean flows and the values of the dropped constant columns."""

    rows: DataFrame
    constants: Mapping[str, float | None]

    @classmethod
    def store(
        cls, workspace: Workspace, get_clean_flows: Callable[[], DataFrame]
    ) -> "CleanTable":
        """Load or build the workspace's clean table. ``get_clean_flows`` must return a materialised DataFrame."""
        get_recoded = cache(lambda: recode_window_measures(get_clean_flows()))
        numeric_columns = [*MEASURES, *INDICATORS.values()]
        constants = workspace.document(
            "constants", lambda: find_constant_columns(get_recoded(), numeric_columns)
        )

        def write_and_validate(path: str) -> None:
            get_recoded().drop(*constants).write.parquet(path)
            assert_complete(workspace.spark.read.parquet(path))

        return cls(
            workspace.spark.read.parquet(workspace.stage("clean", write_and_validate)),
            constants,
        )

    @classmethod
    def load(cls, workspace: Workspace) -> "CleanTable | None":
        """Load the workspace's clean table, or return None if it has none."""
        path = workspace.finished("clean")
        return (
            cls(
                workspace.spark.read.parquet(path),
                workspace.document("constants", dict),
            )
            if path
            else None
        )

    def flows(self) -> DataFrame:
        """Return the clean flows with all measures restored to their original values."""
        return restore_measures(self.rows, self.constants)
