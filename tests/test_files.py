"""Tests for reading CSV files from disk and for the output files that jobs write."""

import json
import logging

import numpy as np
import pandas as pd
import pytest
from flowsentry.models.trees import build_node_table, read_trees
from flowsentry.operators.cleaning import assert_complete, find_constant_columns
from flowsentry.plans import (
    captures,
    captures_sql,
    exploration,
    monitoring,
    run_reports,
    triage,
    uploads,
)
from flowsentry.schema import CLASSES
from flowsentry.sources.tables import read_detector_thresholds, read_table
from flowsentry.sources.workspace import Workspace
from tests.builders import make_arrow_table, make_flow, write_csv_files
from tests.comparison import assert_same_rows, read_csv, run_sql


def test_column_that_differs_only_in_last_row_is_not_constant(spark):
    df = spark.range(5000).selectExpr("id", "int(id = 4999) AS late", "7 AS flat")
    assert find_constant_columns(df, df.columns) == {"flat": 7}
    assert find_constant_columns(df, ["id"]) == {}


@pytest.mark.parametrize(
    "fault",
    [{"idle_std": np.nan}, {"idle_std": -np.inf}, {"idle_max": None}, {"label": None}],
)
def test_assert_complete_rejects_null_and_non_finite_values(spark, fault):
    with pytest.raises(ValueError, match="1 rows"):
        assert_complete(
            spark.createDataFrame(
                make_arrow_table("flows", [make_flow(1), make_flow(2, **fault)])
            )
        )


def test_csv_files_give_same_results_as_capture_lines_table(
    spark, awkward_dir, tmp_path
):
    lines = run_sql("SELECT * FROM capture_lines", awkward_dir).to_pandas()
    csv_dir = write_csv_files(tmp_path, lines)
    # Use small input splits so that each file is read by multiple tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        audit = captures.capture_file_audit(spark, awkward_dir, csv_dir)
        flows = captures.consolidate_captures(spark, awkward_dir, csv_dir)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(audit, run_sql(captures_sql.CAPTURE_FILE_AUDIT, awkward_dir))
    assert_same_rows(flows, run_sql(captures_sql.CONSOLIDATE_CAPTURES, awkward_dir))


def test_upload_ids_preserve_special_characters_in_file_names(
    spark, small_dir, tmp_path
):
    # The invalid bytes are synthetic test data.
    contents = {"a b+c%20é.csv": b"", "junk #1.CSV": b"\xff\xfe\x00\n\x80,\x81"}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "notes.txt").write_text("not an upload")
    statuses = (
        uploads.validate_uploads(spark, small_dir, str(tmp_path))
        .select("upload_id", "status")
        .collect()
    )
    assert dict(statuses) == dict(zip(contents, ["empty", "unreadable"]))


def test_strict_consolidation_rejects_mismatched_duplicate_column(spark, awkward_dir):
    with pytest.raises(ValueError, match="copies.csv.* 2 rows"):
        captures.consolidate_captures(spark, awkward_dir, strict=True)


def test_scoring_logs_every_upload(spark, awkward_dir, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "flowsentry"):
        scored = uploads.score_uploads(spark, awkward_dir, str(tmp_path)).toPandas()
    log = pd.read_parquet(tmp_path / "upload_log").set_index("upload_id")
    assert (
        log.query("status == 'ok'").n_flows.to_dict()
        == scored.upload_id.value_counts().to_dict()
    )
    assert (
        f"Scored {len(scored)} flows, with {(scored.class_name != 'Normal').sum()} alerts; 9 uploads"
        in caplog.text
    )


def test_run_reports_are_written(spark, awkward_dir, empty_dir, tmp_path):
    run_reports.condense_experiment_results(spark, awkward_dir, str(tmp_path))
    report_dir = tmp_path / "reports/runs"
    assert [
        len(read_csv(report_dir / name)) for name in ("recall", "precision", "ap")
    ] == [33] * 3
    assert read_csv(report_dir / "macro_f1").macro_f1_mean.is_monotonic_decreasing
    assert (
        read_csv(report_dir / "precision_recall_curves")
        .groupby(["run_name", "class_name"])
        .size()
        .max()
        == 400
    )
    matrix = read_csv(report_dir / "confusion/run_name=trees__weights").set_index(
        "true_class"
    )
    assert matrix.index.tolist() == matrix.columns.tolist() == list(CLASSES)
    assert matrix.to_numpy().sum() == 700
    with pytest.raises(ValueError, match="no run"):
        run_reports.condense_experiment_results(spark, empty_dir)


def test_exploration_report_has_a_file_and_findings_per_section(
    spark, awkward_dir, tmp_path
):
    findings = exploration.exploration_report(
        spark, awkward_dir, str(tmp_path)
    ).toPandas()
    assert all(
        len(read_csv(tmp_path / "reports/exploration" / section))
        for section in set(findings.section)
    )
    values = findings.set_index("finding").value
    assert (values["n_rows"], values["largest_group"], values["constant_measures"]) == (
        341,
        121,
        9,
    )


def test_recalibrated_thresholds_can_be_loaded_for_scoring(
    spark, awkward_dir, small_dir, tmp_path
):
    rows = monitoring.recalibrate_detector_cuts(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    thresholds = read_detector_thresholds(spark, f"{tmp_path}/cuts")
    assert thresholds.scores == {
        (row.detector, row.budget_pct): row.new_cut for row in rows
    }
    assert thresholds.forest() != read_detector_thresholds(spark, small_dir).forest()
    scored = triage.score_flows(
        spark, small_dir, cuts_dir=f"{tmp_path}/cuts"
    ).toPandas()
    assert (
        scored.anomalous.any()
        and (scored.anomalous == (scored.forest_score < thresholds.forest())).all()
    )


def test_trees_round_trip_and_corrupt_nodes_are_logged(spark, small_dir, caplog):
    nodes = read_table(spark, small_dir, "model_nodes")
    trees = read_trees(nodes)
    assert repr(read_trees(build_node_table(spark, trees))) == repr(trees)
    assert not caplog.text
    read_trees(
        nodes.selectExpr(
            "* EXCEPT (left_id)", "IF(node_id = 1, NULL, left_id) AS left_id"
        )
    )
    assert "such as node 1;" in caplog.text
