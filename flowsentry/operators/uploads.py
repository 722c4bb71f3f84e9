"""Validation of flow files uploaded for scoring.

Unlike cleaning, validation keeps duplicates and negative values, so every scorable flow is scored.
"""

from pyspark.sql import DataFrame

from flowsentry.functions.cells import trim_whitespace
from flowsentry.functions.measures import feature_vector, is_finite
from flowsentry.functions.sql import array, literal, struct
from flowsentry.operators.csv_files import CsvFiles, with_parsed_doubles
from flowsentry.operators.frames import extend, aggregate_by
from flowsentry.operators.ranking import top_n_per_group
from flowsentry.operators.raw_layout import LABEL_HEADER, RawLayout
from flowsentry.schema import FEATURE_MEASURES

UPLOADED_FLOW_KEY = ["upload_id", "row_no"]
MAX_MISSING_EXAMPLES = 8
MAX_EXCLUDED_EXAMPLES = 10

_IS_VALID = f"forall(numbers, number -> ({is_finite('number')}) IS TRUE)"
_HAS_ROWS = "status NOT IN ('skipped', 'empty', 'unreadable', 'no_rows')"
# (finding, severity, amount, condition) tuples, in display order.
_FINDINGS = (
    ("skipped", "error", "0", "status = 'skipped'"),
    ("empty", "error", "0", "status = 'empty'"),
    ("unreadable", "error", "0", "status = 'unreadable'"),
    ("no_rows", "error", "0", "status = 'no_rows'"),
    ("valid", "ok", "rows_valid", "rows_valid > 0"),
    ("repeated_column", "info", "n_repeated", f"{_HAS_ROWS} AND n_repeated > 0"),
    ("label_ignored", "info", "1", f"{_HAS_ROWS} AND has_label"),
    ("missing_columns", "error", "size(missing_names)", "status = 'missing_columns'"),
    (
        "extra_columns",
        "info",
        "n_extra",
        "status IN ('ok', 'no_valid_rows') AND n_extra > 0",
    ),
    ("text_values", "warning", "text_cells", "text_cells > 0"),
    ("rows_excluded", "warning", "rows_excluded", "rows_excluded > 0"),
    ("no_valid_rows", "error", "0", "status = 'no_valid_rows'"),
)


class Uploads:
    """Validates uploaded files, keyed by upload_id. An invalid file never affects other uploads."""

    def __init__(self, files: CsvFiles, layout: RawLayout):
        self._files = files
        self._required = layout.required_names
        self._missing = f"array_except({literal(self._required)}, names)"
        self._blocker = f"""
            CASE WHEN is_skipped THEN 'skipped'
                 WHEN size(names) = 0 THEN 'empty'
                 WHEN most_cells > size(names) THEN 'unreadable'
                 WHEN n_rows = 0 THEN 'no_rows'
                 WHEN size({self._missing}) > 0 THEN 'missing_columns' END"""

    def checked_rows(self) -> DataFrame:
        """Return upload_id, row_no, is_valid, text_cells and features for each row of the readable files."""
        features = feature_vector(
            f"numbers[{index}]" for index in range(len(FEATURE_MEASURES))
        )
        return self._rows().selectExpr(
            "upload_id",
            "row_no",
            f"{_IS_VALID} AS is_valid",
            "size(filter(numbers, number -> isnan(number))) AS text_cells",
            f"{features} AS features",
        )

    def validation(self, checked_df: DataFrame) -> DataFrame:
        """Return each upload's status and counts. ``checked_df`` is read twice, so materialise it."""
        invalid_df = checked_df.filter("NOT is_valid").select("upload_id", "row_no")
        examples_df = aggregate_by(
            top_n_per_group(
                invalid_df, ["upload_id"], ["row_no"], MAX_EXCLUDED_EXAMPLES, "_place"
            ),
            ["upload_id"],
            examples="sort_array(collect_list(row_no))",
        )
        return (
            self._summaries(checked_df)
            .join(examples_df, "upload_id", "left")
            .selectExpr(
                "upload_id",
                "status",
                "IF(status = 'unreadable', 0, n_rows) AS rows_read",
                "bigint(size(missing_names)) AS n_missing",
                f"slice(missing_names, 1, {MAX_MISSING_EXAMPLES}) AS missing_examples",
                "rows_valid",
                "rows_excluded",
                "text_cells",
                "coalesce(examples, array()) AS excluded_examples",
            )
        )

    def findings(self, checked_df: DataFrame) -> DataFrame:
        """Return the user-facing validation findings for each upload, numbered in display order."""
        candidates = array(
            struct(
                finding=literal(name),
                severity=literal(severity),
                amount=f"bigint({amount})",
                applies=condition,
            )
            for name, severity, amount, condition in _FINDINGS
        )
        findings_df = self._summaries(checked_df).selectExpr(
            "upload_id",
            f"posexplode(filter({candidates}, item -> item.applies)) AS (place, item)",
        )
        return findings_df.selectExpr(
            "upload_id",
            "place + 1 AS finding_no",
            "item.finding",
            "item.severity",
            "item.amount",
        )

    def bad_cells(self) -> DataFrame:
        """Return every required cell that is not a finite number, with the reason it is invalid."""
        cells_df = (
            self._rows()
            .filter(f"NOT {_IS_VALID}")
            .selectExpr("*", "posexplode(numbers) AS (place, number)")
        )
        return cells_df.filter(f"({is_finite('number')}) IS NOT TRUE").selectExpr(
            "upload_id",
            "row_no",
            f"{literal(FEATURE_MEASURES)}[place] AS measure",
            "CASE WHEN number IS NULL THEN 'missing' WHEN isnan(number) THEN 'text' ELSE 'infinite' END AS problem",
            f"coalesce({trim_whitespace('cells[place]')}, '') AS cell_text",
        )

    def _rows(self) -> DataFrame:
        return with_parsed_doubles(
            self._files.rows(self._required, files_where=f"{self._blocker} IS NULL")
        )

    def _summaries(self, checked_df: DataFrame) -> DataFrame:
        aggregates = {
            "rows_valid": "count_if(is_valid)",
            "rows_excluded": "count_if(NOT is_valid)",
            "text_cells": "sum(text_cells)",
        }
        files_df = extend(self._files.headers(), blocker=self._blocker)
        return files_df.join(
            aggregate_by(checked_df, ["upload_id"], **aggregates), "upload_id", "left"
        ).selectExpr(
            "upload_id",
            "coalesce(blocker, IF(rows_valid > 0, 'ok', 'no_valid_rows')) AS status",
            "n_rows",
            f"IF(blocker = 'missing_columns', {self._missing}, array()) AS missing_names",
            "size(names) - size(array_distinct(names)) AS n_repeated",
            f"array_contains(names, {literal(LABEL_HEADER)}) AS has_label",
            f"size(array_except(names, {literal([*self._required, LABEL_HEADER])})) AS n_extra",
            *(f"coalesce({name}, 0) AS {name}" for name in aggregates),
        )
