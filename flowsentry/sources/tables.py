"""Readers for the input tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowsentry.functions.cells import normalize_whitespace
from flowsentry.functions.measures import all_finite, feature_vector
from flowsentry.operators.cleaning import clean
from flowsentry.operators.detection import Cuts
from flowsentry.operators.frames import collect_bounded
from flowsentry.operators.raw_layout import RawColumn, RawLayout
from flowsentry.operators.score_log import deduplicate_score_log, join_reviewed_flows
from flowsentry.schema import FEATURE_MEASURES, MEASURES, TABLE_SCHEMAS
from flowsentry.session import apply_default_settings
from flowsentry.sources.clean_table import CleanTable
from flowsentry.sources.files import Folder, fingerprint
from flowsentry.sources.workspace import Workspace

log = logging.getLogger(__name__)

# If clean_flows has written to this subdirectory of the data directory, other jobs reuse its output.
CLEANED_FOLDER = "cleaned"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Folder(spark, table_path(data_dir, name)).exists("")


def table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Fingerprint a table's files for change detection."""
    path = table_path(data_dir, name)
    return fingerprint(path, Folder(spark, path).files())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    apply_default_settings(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_clean_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flows table with invalid rows and duplicates removed."""
    return _read_clean(spark, data_dir, MEASURES)


def read_clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flow_id, source_file and label for the clean flows."""
    return _read_clean(spark, data_dir, [])


def read_clean_features(
    spark: SparkSession, data_dir: str, where: str = "true"
) -> DataFrame:
    """Read flow_id, source_file, features and label for the clean flows. ``where`` may filter on label."""
    return _read_clean(spark, data_dir, [f"{feature_vector()} AS features"], where)


def _read_clean(
    spark: SparkSession, data_dir: str, select_exprs: Sequence[str], where: str = "true"
) -> DataFrame:
    flows = read_table(spark, data_dir, "flows")
    workspace = Workspace(spark, f"{data_dir}/{CLEANED_FOLDER}")
    if clean_table := CleanTable.load(workspace):
        if workspace.pinned("flows") == table_fingerprint(spark, data_dir, "flows"):
            return (
                clean_table.flows()
                .filter(where)
                .selectExpr("flow_id", "source_file", *select_exprs, "label")
            )
        log.warning(
            "%s was made from other flows and is not used", workspace.folder.root
        )
    return clean(flows.filter(where), select_exprs)


def read_scorable_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flow_id and features for all flows with finite features, including unlabelled flows and duplicates."""
    flows = read_table(spark, data_dir, "flows").filter(all_finite(FEATURE_MEASURES))
    return flows.selectExpr("flow_id", f"{feature_vector()} AS features")


def read_logged_flows(
    spark: SparkSession, data_dir: str, where: str = "true"
) -> DataFrame:
    """Read the deduplicated score log with each flow's assigned class."""
    return deduplicate_score_log(read_table(spark, data_dir, "score_log"), where)


def read_reviewed_flows(
    spark: SparkSession, data_dir: str, where: str = "true"
) -> DataFrame:
    """Read the logged flows that an analyst has labelled, with their latest true_label."""
    return join_reviewed_flows(
        read_table(spark, data_dir, "score_log"),
        read_table(spark, data_dir, "analyst_reviews"),
        where,
    )


def read_detector_thresholds(spark: SparkSession, data_dir: str) -> Cuts:
    """Read the anomaly threshold for each detector and false positive budget."""
    return Cuts.from_table(read_table(spark, data_dir, "detector_cuts"))


def read_feature_display_names(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return the display name of each feature that has one."""
    if not has_table(spark, data_dir, "model_features"):
        return {}
    named_features = read_table(spark, data_dir, "model_features").filter(
        "plain_name IS NOT NULL"
    )
    return {row.feature: row.plain_name for row in collect_bounded(named_features)}


def read_raw_layout(spark: SparkSession, data_dir: str) -> RawLayout:
    """Read the raw CSV column layout from the raw_layout table, defaulting to the flow meter's layout."""
    if not has_table(spark, data_dir, "raw_layout"):
        return RawLayout.standard()
    layout_df = read_table(spark, data_dir, "raw_layout").selectExpr(
        "*", f"{normalize_whitespace('raw_name')} AS name"
    )
    rows = sorted(collect_bounded(layout_df), key=lambda row: row.column_no)
    return RawLayout(
        tuple(RawColumn(row.raw_name, row.name, row.field_name) for row in rows)
    )
