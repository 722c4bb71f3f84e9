"""Tests for jobs that use deployed models: triage, evaluation on labelled files, retraining, and CSV-only input."""

import json

import numpy as np
import pandas as pd
import pytest

from flowsentry.models.bundle import ModelBundle
from flowsentry.operators.alerts import AlertFilter
from flowsentry.plans import anomalies_sql, captures_sql, triage_sql, trials, uploads
from flowsentry.sources.tables import read_detector_thresholds
from tests.builders import compute_expected_clean_flows
from tests.comparison import read_csv, run_sql


def test_triage_exports_scored_flows_and_refilters_without_rescoring(
    spark, data_dir, tmp_path, monkeypatch
):
    scored = uploads.score_uploads(spark, data_dir, str(tmp_path)).toPandas()
    monkeypatch.setattr(ModelBundle, "score", lambda *_: pytest.fail("scored again"))
    alerts = uploads.triage_uploads(spark, data_dir, str(tmp_path)).toPandas()
    assert len(read_csv(tmp_path / "results")) == len(scored)
    for name, group in alerts.groupby("filter_name"):
        assert sorted(read_csv(tmp_path / "alerts" / name)["Row in file"]) == sorted(
            group.row_no
        )
        export_log = read_csv(tmp_path / "export_log/alerts" / name).set_index(
            "upload_id"
        )
        assert export_log.n_alerts.to_dict() == group.upload_id.value_counts().to_dict()
        assert set(export_log.budget_pct) == {2 if name == "odd" else 1}

    anomalies = scored.query("anomalous").sort_values(
        ["upload_id", "forest_score", "row_no"]
    )
    assert (
        read_csv(tmp_path / "reports/triage/anomalous_flows").row_no.tolist()
        == anomalies.row_no.tolist()
    )
    assert read_csv(tmp_path / "reports/triage/classes").n_flows.sum() == len(scored)
    normal_pct = 100 * (scored.class_name == "Normal").groupby(scored.upload_id).mean()
    np.testing.assert_allclose(
        read_csv(tmp_path / "reports/triage/review_load").reduction_pct, normal_pct
    )

    scans = uploads.triage_uploads(
        spark,
        data_dir,
        str(tmp_path),
        filters=[(AlertFilter("scans", ["PortScan"]), 0.5)],
    )
    assert scans.count() == (scored.class_name == "PortScan").sum() > 0
    with pytest.raises(ValueError, match="filter_scans"):
        uploads.triage_uploads(
            spark, data_dir, str(tmp_path), filters=[(AlertFilter("scans"), 0.5)]
        )


def test_demo_rows_are_joined_to_correct_labels_and_scores(
    spark, data_dir, empty_dir, tmp_path
):
    rows = (
        trials.check_demo_labels(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values(["mix_name", "row_no"])
    )
    mix_sizes = (
        run_sql("SELECT * FROM demo_mixes", data_dir)
        .to_pandas()
        .groupby("mix_name")
        .n_wanted.sum()
    )
    assert rows.row_no.tolist() == [
        row_no for n_rows in mix_sizes for row_no in range(1, n_rows + 1)
    ]
    sql = f"SELECT *, label AS true_label FROM ({triage_sql.SCORE_FLOWS}) JOIN flows USING (flow_id)"
    result_columns = ["true_label", "class_name", "verdict", "anomalous"]
    expected = (
        run_sql(sql, data_dir)
        .to_pandas()
        .set_index("flow_id")
        .loc[rows.flow_id, result_columns]
    )
    assert rows[result_columns].to_numpy().tolist() == expected.to_numpy().tolist()
    assert rows.hit.equals(
        (rows.class_name == "Normal") == (rows.true_label == "BENIGN")
    )
    np.testing.assert_allclose(
        rows.hit_rate, rows.groupby("mix_name").hit.transform("mean")
    )
    assert read_csv(tmp_path / "reports/demo_hits").n_hits.sum() == rows.hit.sum()
    assert trials.check_demo_labels(spark, empty_dir).isEmpty()


def test_evaluation_on_new_captures_accounts_for_every_row(
    spark, awkward_dir, tmp_path
):
    per_label = (
        trials.evaluate_on_new_captures(spark, awkward_dir, str(tmp_path))
        .toPandas()
        .set_index("label")
    )
    report_dir = tmp_path / "reports/new_captures"
    outcomes = read_csv(report_dir / "rows_per_outcome").set_index("outcome").n_rows
    assert (
        outcomes.sum()
        == run_sql(captures_sql.CONSOLIDATE_CAPTURES, awkward_dir).num_rows
    )
    assert outcomes["kept"] == per_label.n_flows.sum() and outcomes["duplicate"] > 0
    n_correct = np.trace(read_csv(report_dir / "confusion").set_index("true_class"))
    assert (
        n_correct
        == read_csv(report_dir / "per_class").n_correct.sum()
        == per_label.n_right_class.sum()
    )
    assert (
        read_csv(report_dir / "false_alarms").query("budget_pct == 1").n_flagged.sum()
        == per_label.n_anomalous["BENIGN"]
    )


def test_detector_is_retrained_only_for_drifted_sections(
    spark, data_dir, empty_dir, tmp_path
):
    rows = (
        trials.retrain_detector_on_drift(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("flow_id")
        .sort_index()
    )
    flows = compute_expected_clean_flows(data_dir)[0]
    flows["score"] = (
        run_sql(anomalies_sql.STORED_FOREST_SCORES, data_dir)
        .to_pandas()
        .set_index("flow_id")
        .forest_score
    )
    sections = flows.source_file.str.split(".").str[0]
    flagged = (
        flows.query("label == 'BENIGN'").score
        < read_detector_thresholds(spark, data_dir).forest()
    ).groupby(sections)
    has_drifted = (flagged.size() >= 20) & (flagged.mean() > 0.01)
    assert has_drifted.any() and not has_drifted.all()
    pd.testing.assert_series_equal(
        rows.stored_score, flows.score[sections.map(has_drifted)], check_names=False
    )

    outcomes = read_csv(tmp_path / "reports/drift/before_and_after").set_index(
        "day_section"
    )
    for section, group in rows.groupby("day_section"):
        train = group.query("in_training")
        assert (
            set(train.label) == {"BENIGN"}
            and len(train) == 4 * (group.label == "BENIGN").sum() // 5
        )
        saved_thresholds = read_detector_thresholds(
            spark, f"{tmp_path}/detectors/day_section={section}"
        )
        np.testing.assert_allclose(
            [saved_thresholds.forest(), *group.new_cut], train.new_score.quantile(0.01)
        )
        assert group.anomalous.equals(group.new_score < group.new_cut)
        assert group.new_score.rank().corr(group.stored_score.rank()) > 0.7
        assert (
            outcomes.caught_after[section]
            == group.query("label != 'BENIGN'").anomalous.sum()
        )
    assert trials.retrain_detector_on_drift(spark, empty_dir).collect() == []


def test_section_detector_training_scans_input_once(spark, tmp_path, monkeypatch):
    def fake_fit_detector(train_df):
        assert (
            sorted(row.flow_id for row in train_df.collect()) == [0, 2]
            and train_df.count() == 2
        )
        raise InterruptedError

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    rows_read = spark.sparkContext.accumulator(0)
    columns = (
        "id AS flow_id",
        "array(1F) AS features",
        "true AS in_training",
        "string(id % 2) AS day_section",
    )
    flows = spark.range(4).selectExpr(*columns)
    monkeypatch.setattr(trials, "fit_detector", fake_fit_detector)
    with pytest.raises(InterruptedError):
        trials._load_or_train_section_detector(
            trials.Workspace(spark, str(tmp_path)),
            flows.mapInArrow(count_rows, flows.schema),
            "0",
        )
    assert rows_read.value == 4
