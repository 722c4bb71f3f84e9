"""Tests that interrupted jobs resume with the same results and do not recompute completed stages."""

import logging
import math
from pathlib import Path

import pandas as pd
import pytest

from flowsentry.functions.measures import DIGEST_COLUMNS
from flowsentry.operators.frames import create_local_df
from flowsentry.plans import captures, captures_sql
from flowsentry.sources.files import Folder
from flowsentry.sources.tables import read_table
from flowsentry.sources.upsert_table import UpsertTable
from flowsentry.sources.workspace import Workspace
from tests.builders import write_tables
from tests.comparison import assert_same_rows, macro_f1, read_csv, run_sql
from tests.faults import InjectedFailure, stopping_at


def modification_times(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_incomplete_stage_is_recomputed_without_modifying_partial_output(
    spark, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    with stopping_at("numbers"), pytest.raises(InjectedFailure):
        workspace.table("numbers", lambda: spark.range(3))
    partial_output_mtimes = modification_times(tmp_path)
    assert partial_output_mtimes and workspace.finished("numbers") is None
    assert workspace.table("numbers", lambda: spark.range(5)).count() == 5
    assert workspace.table("numbers", lambda: pytest.fail("built again")).count() == 5
    assert workspace.all_tables().count() == 5
    assert partial_output_mtimes.items() <= modification_times(tmp_path).items()


def test_reopening_workspace_with_different_arguments_raises(spark, tmp_path):
    Workspace.open(spark, "first", str(tmp_path), data_dir="a", budget_pct=1.0)
    Workspace.open(spark, "second", str(tmp_path), data_dir="a/")
    with pytest.raises(ValueError, match="budget_pct 1.0, not 2.0"):
        Workspace.open(spark, "first", str(tmp_path), data_dir="a", budget_pct=2.0)


def test_move_does_not_overwrite_existing_file(spark, tmp_path):
    source = Folder(spark, str(tmp_path / "a"))
    target = Folder(spark, str(tmp_path / "b"))
    source.write_bytes("file", b"new")
    target.write_bytes("file", b"old")
    with pytest.raises(OSError, match="Could not move"):
        source.move("file", target)
    assert target.read_bytes("file") == b"old"


def test_upserts_are_idempotent_and_preserved_in_snapshots(spark, tmp_path):
    table = UpsertTable(Workspace(spark, str(tmp_path)), ["key"], max_runs=2)
    expected = {}
    for version, changes in enumerate(
        [{1: "a", 2: "a"}, {2: "b", 3: "b"}, {}, {1: "d"}, {1: "e", 4: "e"}]
    ):
        changes_df = create_local_df(spark, changes.items(), "key int, value string")
        table.upsert(version, lambda changes_df=changes_df: changes_df)
        table.upsert(version, lambda: pytest.fail("applied twice"))
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert table.lookup(create_local_df(spark, [(2,), (9,)], "key int")).collect() == [
        (2, "b")
    ]
    assert all("000000000004-snapshot" in path for path in table.read().inputFiles())


def test_small_batches_do_not_rewrite_or_shuffle_large_table(
    spark, tmp_path, many_partitions, capsys
):
    table = UpsertTable(Workspace(spark, str(tmp_path)), ["id"], max_runs=3)
    table.upsert(0, lambda: spark.range(200_000).selectExpr("id", "0 AS value"))
    for version in range(1, 7):
        changes_df = spark.range(version, version + 2).selectExpr(
            "id", f"{version} AS value"
        )
        table.upsert(version, lambda changes_df=changes_df: changes_df)
    assert [path.name for path in tmp_path.glob("*-snapshot")] == [
        "000000000000-snapshot"
    ]
    assert len({Path(path).parent for path in table.read().inputFiles()}) <= 3
    assert sorted(table.read().where("value > 0").collect()) == [
        *((i, i) for i in range(1, 7)),
        (7, 6),
    ]

    matched_df = table.lookup(spark.range(7, 9))
    matched_df.explain("formatted")
    plan = capsys.readouterr().out
    assert sorted(matched_df.collect()) == [(7, 6), (8, 0)]
    assert (
        "LessThanOrEqual(id,8)" in plan
        and "BroadcastHashJoin" in plan
        and "SortMergeJoin" not in plan
    )


def test_merge_is_order_independent_idempotent_and_resumable(
    spark, awkward_dir, small_dir, tmp_path
):
    rows = {
        name: run_sql(f"SELECT * FROM {name}", awkward_dir).to_pylist()
        for name in ("flows", "capture_lines")
    }
    subset_lines = [
        line for line in rows["capture_lines"] if line["source_file"] >= "Z"
    ]
    subset_dir = write_tables(
        tmp_path / "late", small_dir, flows=rows["flows"], capture_lines=subset_lines
    )
    out_dir = str(tmp_path / "out")
    initial_count = (
        captures.merge_new_captures(spark, subset_dir, out_dir)
        .toPandas()
        .n_records.sum()
    )
    with stopping_at("2-changes"), pytest.raises(InjectedFailure):
        captures.merge_new_captures(spark, awkward_dir, out_dir)
    assert (
        UpsertTable(Workspace(spark, f"{out_dir}/records"), DIGEST_COLUMNS)
        .read()
        .count()
        == initial_count
    )
    merged = captures.merge_new_captures(spark, awkward_dir, out_dir)
    assert_same_rows(merged, run_sql(captures_sql.MERGE_NEW_CAPTURES, awkward_dir))
