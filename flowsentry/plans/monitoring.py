"""Jobs that evaluate the deployed models against analyst labels and recalibrate detector thresholds."""

from pyspark.sql import DataFrame, SparkSession

from flowsentry.functions.labels import ON_BASELINE_DAY, is_attack, is_normal
from flowsentry.models.scaling import compute_feature_drift
from flowsentry.operators import curves, detection, metrics, monitoring
from flowsentry.operators.frames import materialise
from flowsentry.operators.score_log import get_latest_labels
from flowsentry.sources.tables import (
    read_clean_features,
    read_detector_thresholds,
    read_logged_flows,
    read_reviewed_flows,
    read_table,
    table_path,
)
from flowsentry.sources.workspace import Report, Workspace


def export_model_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and export per-class metrics for the deployed multiclass model."""
    workspace = Workspace.open(
        spark, "export_model_scorecard", out_dir, data_dir=data_dir
    )
    scorecard = materialise(monitoring.scorecard(read_reviewed_flows(spark, data_dir)))
    workspace.section("reports").write_reports(
        {"scorecard": Report(scorecard, ["support DESC", "class_name"])}
    )
    return scorecard


def binary_verdict_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the binary model, including on the two attack types too rare to have their own class."""
    return metrics.compute_binary_metrics(
        read_reviewed_flows(spark, data_dir), "true_label"
    )


def approx_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the binary model's daily average precision to within 0.01."""
    labelled_scores = read_reviewed_flows(
        spark, data_dir, "flow_time IS NOT NULL"
    ).selectExpr(
        "date(flow_time) AS flow_date",
        "attack_prob AS score",
        f"{is_attack('true_label')} AS positive",
    )
    estimates = curves.estimate_average_precision(labelled_scores, ["flow_date"])
    return estimates.selectExpr(
        "flow_date",
        "n_rows AS n_flows",
        "support AS n_attack",
        "estimate AS ap_estimate",
    )


def truth_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attack-versus-normal accuracy and label coverage for each batch."""
    labels = get_latest_labels(read_table(spark, data_dir, "analyst_reviews"))
    return monitoring.compute_binary_accuracy(
        read_logged_flows(spark, data_dir), labels, "batch_id"
    )


def release_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the deployed models against the release gates for false-alarm rate, macro-F1 and rare-attack recall."""
    return monitoring.evaluate_release_gates(
        read_reviewed_flows(spark, data_dir),
        read_detector_thresholds(spark, data_dir).forest(),
    )


def detector_recall_by_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall per detector, attack type and false-alarm budget."""
    reviewed_flows = read_reviewed_flows(spark, data_dir)
    return detection.compute_recall_by_attack(
        reviewed_flows, read_detector_thresholds(spark, data_dir), "true_label"
    ).drop("cut_score")


def detector_false_alarms_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the false-alarm rate per detector, capture file and budget."""
    return detection.false_alarms(
        read_reviewed_flows(spark, data_dir),
        read_detector_thresholds(spark, data_dir),
        "true_label",
    )


def detector_budget_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each detector's recall and false-alarm rate by budget to support budget selection."""
    return detection.pivot_by_budget(
        read_reviewed_flows(spark, data_dir),
        read_detector_thresholds(spark, data_dir),
        "true_label",
    )


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the isolation forest's false-alarm rate with its budget per day section and flag the worst section."""
    sections = read_table(spark, data_dir, "day_sections")
    return monitoring.compute_drift_by_section(
        read_reviewed_flows(spark, data_dir),
        read_detector_thresholds(spark, data_dir),
        sections,
    )


def feature_drift_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift in normal traffic per day section, relative to the Monday baseline."""
    return compute_feature_drift(read_clean_features(spark, data_dir, is_normal()))


def anomaly_score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of anomaly scores per true label to show which attacks are separable."""
    return monitoring.estimate_score_density(read_reviewed_flows(spark, data_dir))


def recalibrate_detector_cuts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recalibrate all detector thresholds on confirmed normal Monday traffic and save them.

    Pass ``<out_dir>/cuts`` as ``cuts_dir`` to use the new thresholds in scoring jobs.
    """
    workspace = Workspace.open(
        spark, "recalibrate_detector_cuts", out_dir, data_dir=data_dir
    )
    old_thresholds = read_detector_thresholds(spark, data_dir)
    detectors, budgets = (sorted(set(values)) for values in zip(*old_thresholds.scores))
    baseline_flows = read_reviewed_flows(spark, data_dir, ON_BASELINE_DAY).filter(
        is_normal("true_label")
    )
    new_thresholds = detection.calibrate_thresholds(
        materialise(detection.unpivot_detector_scores(baseline_flows, detectors)),
        detectors,
        budgets,
    )
    join_keys = ["detector", "budget_pct"]
    comparison_df = (
        old_thresholds.to_table(spark)
        .withColumnRenamed("cut_score", "old_cut")
        .join(new_thresholds, join_keys)
    )
    comparison_df = materialise(
        comparison_df.selectExpr(
            *join_keys, "n_scores AS n_reference", "old_cut", "cut_score AS new_cut"
        )
    )
    # Fall back to the old threshold when a detector has no scores.
    effective_thresholds = comparison_df.selectExpr(
        *join_keys, "coalesce(new_cut, old_cut) AS cut_score"
    )
    workspace.stage(
        "cuts",
        lambda path: effective_thresholds.coalesce(1).write.parquet(
            table_path(path, "detector_cuts")
        ),
    )
    return comparison_df


def daily_recalibration_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether calibrating on the previous day's normal traffic keeps false alarms closer to the budget."""
    return monitoring.backtest_daily_threshold(
        read_reviewed_flows(spark, data_dir),
        read_detector_thresholds(spark, data_dir).forest(),
    )


def approx_detector_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a threshold per day section from flows classified as normal, without ground-truth labels."""
    return monitoring.estimate_section_thresholds(
        read_logged_flows(spark, data_dir, is_normal("assigned_class"))
    )
