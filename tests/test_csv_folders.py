"""Tests for CSV directory ingestion: subdirectories, hidden and empty files, quoting, and changes between runs."""

import csv
from pathlib import Path

import pytest

from flowsentry.operators.raw_layout import RawLayout
from flowsentry.plans import captures, uploads
from flowsentry.sources.csv_folder import read_captures
from flowsentry.sources.tables import read_raw_layout
from flowsentry.sources.workspace import Workspace
from flowsentry.streaming.uploads import stream_score_uploads

REQUIRED_COLUMNS = RawLayout.standard().required_names


def write_rows(path: Path, rows: list[list], quoting: int = csv.QUOTE_NONE) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="") as file:
        csv.writer(file, quoting=quoting).writerows(rows)


def write_upload(path: Path, n_rows: int = 2) -> None:
    write_rows(path, [REQUIRED_COLUMNS, *[[1] * len(REQUIRED_COLUMNS)] * n_rows])


def test_default_layout_matches_flow_meter_header(spark, small_dir, tmp_path):
    default, supplied = (
        read_raw_layout(spark, folder) for folder in (str(tmp_path), small_dir)
    )
    assert [column[1:] for column in default.columns] == [
        column[1:] for column in supplied.columns
    ]


def test_same_named_files_in_different_folders_use_their_own_headers(spark, tmp_path):
    root = tmp_path / "my captures 100%"
    write_rows(
        root / "site=a/Monday.csv", [["Destination Port", "Label"], [80, "BENIGN"]]
    )
    write_rows(
        root / "site=b/x y/Monday.csv", [["Label", "Destination Port"], ["Bot", 443]]
    )
    write_rows(root / "Monday.csv", [["Label"], ["DDoS"]])
    flows = captures.consolidate_captures(spark, str(tmp_path), str(root))
    assert sorted(
        flows.select("source_file", "destination_port", "label").collect()
    ) == [
        ("Monday.csv", None, "DDoS"),
        ("Monday.csv (in site=a)", 80, "BENIGN"),
        ("Monday.csv (in site=b/x y)", 443, "Bot"),
    ]


def test_hidden_files_are_reported_as_skipped(spark, tmp_path, caplog):
    for name in ("a.csv", "_c.csv", ".d.csv", "_partial/e.csv"):
        write_upload(tmp_path / name)
    findings = (
        uploads.upload_findings(spark, str(tmp_path), str(tmp_path))
        .select("upload_id", "finding")
        .collect()
    )
    skipped = [
        (name, "skipped") for name in ("_c.csv", ".d.csv", "e.csv (in _partial)")
    ]
    assert sorted(findings) == sorted([("a.csv", "valid"), *skipped])
    assert "3 files are skipped" in caplog.text


def test_quoted_fields_are_parsed_only_when_enabled(spark, tmp_path):
    rows = [
        ["Label", *REQUIRED_COLUMNS],
        ['say "a, b"', *range(len(REQUIRED_COLUMNS))],
        ["", "1,5", *range(1, len(REQUIRED_COLUMNS))],
    ]
    write_rows(tmp_path / "all.csv", rows, csv.QUOTE_ALL)
    write_rows(tmp_path / "some.csv", rows, csv.QUOTE_MINIMAL)
    folder = str(tmp_path)
    assert {
        row.status for row in uploads.validate_uploads(spark, folder, folder).collect()
    } == {"unreadable"}
    validation = uploads.validate_uploads(spark, folder, folder, quoted=True)
    assert (
        validation.select("status", "rows_valid", "text_cells").collect()
        == [("ok", 1, 1)] * 2
    )
    flows = captures.consolidate_captures(spark, folder, folder, quoted=True).orderBy(
        "flow_id"
    )
    assert (
        flows.select("label", "flow_duration").collect()
        == [('say "a, b"', 1), (None, 1)] * 2
    )


def test_lines_are_numbered_and_parsed_without_shuffle(spark, tmp_path, capsys):
    (tmp_path / "long.csv").write_text(
        "\n" * 3000 + "".join(f"{i}\n" + " \n" * (i % 3) for i in range(5001))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        files = read_captures(spark, str(tmp_path), str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    df = files.rows(["0"]).selectExpr(
        "row_no", "bigint(cells[0]) AS cell", "spark_partition_id() AS task"
    )
    parsed = df.toPandas()
    assert (
        len(parsed) == 5000
        and parsed.row_no.equals(parsed.cell)
        and parsed.task.nunique() > 10
    )
    df.explain()
    assert "partitioning" not in capsys.readouterr().out
    assert b"FileScanRDD" in df.rdd.toDebugString()


def test_rerun_reuses_scores_only_if_input_files_are_unchanged(
    spark, small_dir, tmp_path
):
    def score_and_count() -> int:
        return uploads.score_uploads(
            spark, small_dir, str(tmp_path / "out"), str(tmp_path / "in")
        ).count()

    write_upload(tmp_path / "in/a.csv")
    assert score_and_count() == score_and_count() == 2
    write_upload(tmp_path / "in/b.csv")
    with pytest.raises(ValueError, match=r"\(1 files.*\(2 files"):
        score_and_count()


def test_stream_records_empty_and_hidden_files_once_and_rejects_model_change(
    spark, small_dir, data_dir, tmp_path
):
    def run_stream(model_dir: str = small_dir) -> list[tuple]:
        stream_score_uploads(
            spark, small_dir, str(tmp_path / "out"), str(tmp_path / "in"), model_dir
        )
        validation = Workspace(spark, str(tmp_path / "out/validation")).all_tables()
        return sorted(validation.select("upload_id", "status").collect())

    write_rows(tmp_path / "in/zero.csv", [])
    assert run_stream() == [("zero.csv", "empty")]
    write_upload(tmp_path / "in/b/a.csv")
    write_upload(tmp_path / "in/_c.csv")
    assert run_stream() == [
        ("_c.csv", "skipped"),
        ("a.csv (in b)", "ok"),
        ("zero.csv", "empty"),
    ]
    with pytest.raises(ValueError, match="model_dir"):
        run_stream(data_dir)
