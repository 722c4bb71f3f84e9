"""Tests for the physical plan properties that determine how jobs scale on large and skewed tables."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from flowsentry.operators import csv_files
from flowsentry.operators.frames import materialise
from flowsentry.plans import exploration, monitoring, run_reports
from flowsentry.session import ensure_checkpoint_dir, apply_default_settings


@pytest.fixture
def plan_of(capsys, many_partitions):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_column_counts(plan: str) -> list[int]:
    return [
        int(n_columns)
        for n_columns in re.findall(r"\) Exchange\nInput \[(\d+)\]", plan)
    ]


def test_class_distribution_reads_only_label_column(spark, small_dir, plan_of):
    plan = plan_of(exploration.class_distribution(spark, small_dir))
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<label:string>"]


def test_run_filter_is_pushed_down(spark, small_dir, plan_of):
    assert "PushedFilters: [In(run_name" in plan_of(
        run_reports.port_ablation_deltas(spark, small_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        exploration.duplicate_impact,
        exploration.leakage_check,
        exploration.label_conflicts,
    ],
)
def test_duplicate_analyses_do_not_shuffle_measure_columns(
    spark, small_dir, plan_of, job
):
    assert max(get_shuffle_column_counts(plan_of(job(spark, small_dir)))) <= 6


def test_label_join_reuses_deduplication_partitioning(spark, small_dir, plan_of):
    plan = plan_of(monitoring.binary_verdict_metrics(spark, small_dir))
    assert plan.count("hashpartitioning(batch_id") == 2
    assert "class_probs" not in plan


def test_single_large_file_is_parsed_in_parallel(spark, many_partitions, monkeypatch):
    monkeypatch.setattr(csv_files, "PAGE_LINES", 50)
    lines = spark.range(4001).selectExpr(
        "'only' AS file", "id AS line_no", "binary(string(id)) AS raw_line"
    )
    df = csv_files.CsvFiles.of_lines(lines, "file").rows(["0"])
    parsed = df.selectExpr(
        "row_no", "bigint(cells[0]) AS cell", "spark_partition_id() AS task"
    ).toPandas()
    assert len(parsed) == 4000 and parsed.row_no.equals(parsed.cell)
    assert parsed.task.value_counts(normalize=True).max() < 0.3


def test_materialise_uses_reliable_checkpoints(spark):
    assert b"ReliableCheckpointRDD" in materialise(spark.range(10)).rdd.toDebugString()
    assert (
        ensure_checkpoint_dir(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_default_settings_do_not_override_user_config(spark):
    apply_default_settings(spark, {"spark.sql.shuffle.partitions": "999"})
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
