"""Tests for streaming restarts, label corrections and file sources. Final tables are compared with SQL elsewhere."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flowsentry.cli import get_flow_jobs
from flowsentry.plans.common_sql import IS_COMPLETE
from flowsentry.schema import TABLE_SCHEMAS
from flowsentry.session import apply_default_settings
from flowsentry.sources.workspace import Workspace
from flowsentry.streaming import final_tables_sql
from flowsentry.streaming.clean_flows import CleanFlows
from flowsentry.streaming.confusion import TruthConfusion
from flowsentry.streaming.uploads import stream_score_uploads
from tests.builders import make_arrow_table, write_csv_files
from tests.comparison import assert_same_rows, run_sql
from tests.faults import stopping_at


@pytest.mark.parametrize(
    ("name", "stage"),
    [
        ("stream_alert_counts", "windows/000000000001-changes"),
        ("stream_clean_flows", "outcomes/000000000001"),
        ("stream_truth_confusion", "labels/000000000001-changes"),
        ("stream_score_uploads", "validation/000000000001"),
    ],
)
def test_restart_after_mid_batch_failure_gives_same_result(
    spark, awkward_dir, tmp_path, name, stage
):
    job = get_flow_jobs()[name]
    with stopping_at(stage), pytest.raises(StreamingQueryException, match="stopped at"):
        job(spark, awkward_dir, str(tmp_path))
    expected = run_sql(getattr(final_tables_sql, name.upper()), awkward_dir)
    assert_same_rows(job(spark, awkward_dir, str(tmp_path)), expected)


def test_written_but_uncommitted_batch_is_counted_once(spark, awkward_dir, tmp_path):
    job = get_flow_jobs()["stream_false_alarm_windows"]
    with stopping_at("windows/000000000001-changes", finished=True), pytest.raises(
        StreamingQueryException
    ):
        job(spark, awkward_dir, str(tmp_path))
    expected = run_sql(final_tables_sql.STREAM_FALSE_ALARM_WINDOWS, awkward_dir)
    assert_same_rows(job(spark, awkward_dir, str(tmp_path)), expected)


def test_stream_config_does_not_leak_into_session(spark, empty_dir, tmp_path):
    session = spark.newSession()
    apply_default_settings(session)
    original_conf = session.conf.getAll
    get_flow_jobs()["stream_alert_counts"](session, empty_dir, str(tmp_path))
    assert session.conf.getAll == original_conf
    assert "RocksDBStateStoreProvider" in (tmp_path / "progress/offsets/0").read_text()


def test_rejected_flows_are_counted(spark, awkward_dir, tmp_path):
    job = CleanFlows(Workspace(spark, str(tmp_path)))
    job.replay(
        spark.read.parquet(f"{awkward_dir}/flows.parquet"), ["flow_id"], n_increments=2
    )
    invalid_flows = run_sql(
        f"SELECT * FROM flows WHERE NOT ({IS_COMPLETE} AND flow_duration >= 0)",
        awkward_dir,
    )
    rejected_counts = dict(job.rejected().collect())
    assert set(rejected_counts) == {"bad_rate", "bad_duration", "incomplete"}
    assert sum(rejected_counts.values()) == invalid_flows.num_rows


def test_corrections_update_confusion_matrix_and_stale_labels_are_ignored(
    spark, tmp_path
):
    noon = datetime(2025, 3, 3, 12)
    log = make_arrow_table(
        "score_log",
        [(1, 1, "Monday.csv", noon, noon, [1.0] + [0.0] * 10, 0.0, -0.4, None)],
    )
    job = TruthConfusion(
        Workspace(spark, str(tmp_path / "out")), spark.createDataFrame(log)
    )
    (input_dir := tmp_path / "inbox").mkdir()
    source = spark.readStream.schema(TABLE_SCHEMAS["analyst_reviews"]).parquet(
        str(input_dir)
    )
    updates = [
        ("DDoS", 13, "DDoS"),
        ("PortScan", 15, "PortScan"),
        ("BENIGN", 14, "PortScan"),
        ("Bot", 15, "Bot"),
    ]
    for i, (label, hour, expected_label) in enumerate(updates):
        reviews = [(1, row_no, label, noon.replace(hour=hour)) for row_no in (1, 404)]
        pq.write_table(
            make_arrow_table("analyst_reviews", reviews), input_dir / f"{i}.parquet"
        )
        job.catch_up(source)
        assert job.result().collect() == [(expected_label, "BENIGN", 1)]


def test_csv_files_are_scored_exactly_once_on_arrival(spark, awkward_dir, tmp_path):
    lines = run_sql(
        "SELECT upload_id || '.csv', line_no, encode(line_text) FROM upload_lines",
        awkward_dir,
    ).to_pandas()
    in_first_batch = lines.iloc[:, 0] < "5"
    for batch in (lines[in_first_batch], lines[~in_first_batch]):
        write_csv_files(tmp_path / "drop", batch)
        result = stream_score_uploads(
            spark, awkward_dir, str(tmp_path / "out"), csv_dir=str(tmp_path / "drop")
        )
    expected_sql = f"SELECT * REPLACE (upload_id || '.csv' AS upload_id) FROM ({final_tables_sql.STREAM_SCORE_UPLOADS})"
    assert_same_rows(result, run_sql(expected_sql, awkward_dir))
    statuses = (
        Workspace(spark, str(tmp_path / "out/validation"))
        .all_tables()
        .toPandas()
        .status
    )
    assert {
        "ok",
        "empty",
        "unreadable",
        "no_rows",
        "missing_columns",
        "no_valid_rows",
    } == set(statuses)
