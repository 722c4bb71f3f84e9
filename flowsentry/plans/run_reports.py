"""Reporting jobs over stored out-of-fold probabilities, which have one row per sample and run."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowsentry.functions.sql import is_in, literal
from flowsentry.operators import curves, metrics
from flowsentry.operators.frames import materialise, create_local_df, aggregate_by
from flowsentry.schema import CLASSES, MINORITY_CLASSES
from flowsentry.session import run_concurrently
from flowsentry.sources.tables import read_table
from flowsentry.sources.workspace import Report, Workspace

RUN_KEY = ["run_name"]
FOLD_KEY = ["run_name", "fold_no"]
PORT_ABLATION_RUNS = {"with": "trees__weights", "without": "trees__weights__no_port"}

_CLASS_METRICS = ("recall", "precision", "ap")


def macro_f1_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cross-validation runs by mean macro-F1 and report its standard deviation across folds."""
    return metrics.rank_runs(
        metrics.argmax_confusion(_read_fold_predictions(spark, data_dir), FOLD_KEY)
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and F1 per class for each run, with macro and weighted averages."""
    return metrics.classification_report(
        metrics.argmax_confusion(_read_fold_predictions(spark, data_dir), RUN_KEY),
        RUN_KEY,
    )


def recall_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's mean recall across folds, pivoted to one column per class."""
    fold_metrics = metrics.compute_class_metrics(
        metrics.argmax_confusion(_read_fold_predictions(spark, data_dir), FOLD_KEY),
        FOLD_KEY,
        CLASSES,
    )
    mean_recall = aggregate_by(
        fold_metrics, [*RUN_KEY, "class_name"], recall="avg(recall)"
    )
    class_cols = (re.sub(r"\W", "_", name.lower()) for name in CLASSES)
    return metrics.pivot_classes(mean_recall, RUN_KEY, "class_name", "recall").toDF(
        *RUN_KEY, *class_cols
    )


def confusion_matrices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each run's dense confusion matrix, with raw and row-normalized counts, and write each as a CSV."""
    workspace = Workspace.open(spark, "confusion_matrices", out_dir, data_dir=data_dir)
    matrices = materialise(
        metrics.build_dense_confusion_matrix(
            metrics.argmax_confusion(_read_fold_predictions(spark, data_dir), RUN_KEY),
            RUN_KEY,
        )
    )
    workspace.section("reports/runs").write_reports(
        {"confusion": build_confusion_matrix_report(matrices, RUN_KEY)}
    )
    return matrices


def average_precision_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact one-vs-rest average precision for each run and class."""
    return curves.average_precision(
        curves.one_against_rest(_read_fold_predictions(spark, data_dir), RUN_KEY),
        [*RUN_KEY, "class_name"],
    )


def precision_recall_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's precision-recall curves for the five minority classes, downsampled to 400 points."""
    return _compute_minority_pr_curves(_read_fold_predictions(spark, data_dir), CLASSES)


def false_alarm_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's false-alarm rate and the three attack classes most often predicted for normal traffic."""
    return metrics.find_false_alarm_sources(
        metrics.argmax_confusion(_read_fold_predictions(spark, data_dir), RUN_KEY),
        RUN_KEY,
    )


def bot_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bot precision and recall at each candidate threshold, for tuning without the test set."""
    return metrics.sweep_class_thresholds(
        _read_fold_predictions(spark, data_dir), RUN_KEY
    )


def decision_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the argmax decision rule with the guarded Bot rule by macro-F1."""
    return metrics.compare_rules(
        metrics.rule_confusion(_read_fold_predictions(spark, data_dir), RUN_KEY),
        RUN_KEY,
    )


def port_ablation_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-class recall and precision with and without the destination port feature."""
    predictions = _read_fold_predictions(spark, data_dir).filter(
        is_in("run_name", PORT_ABLATION_RUNS.values())
    )
    fold_metrics = metrics.compute_class_metrics(
        metrics.argmax_confusion(predictions, FOLD_KEY), FOLD_KEY, CLASSES
    )
    agg_exprs = {}
    for metric in ("recall", "precision"):
        for variant, run_name in PORT_ABLATION_RUNS.items():
            agg_exprs[f"{metric}_{variant}"] = (
                f"avg({metric}) FILTER (WHERE run_name = {literal(run_name)})"
            )
        agg_exprs[f"{metric}_delta"] = (
            f"{agg_exprs[f'{metric}_without']} - {agg_exprs[f'{metric}_with']}"
        )
    classes_df = create_local_df(
        spark, [(name,) for name in CLASSES], "class_name string"
    )
    return aggregate_by(
        fold_metrics.unionByName(classes_df, allowMissingColumns=True),
        ["class_name"],
        **agg_exprs,
    )


def condense_experiment_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write summary reports for all runs, with the mean and standard deviation of per-class metrics across folds."""
    workspace = Workspace.open(
        spark, "condense_experiment_results", out_dir, data_dir=data_dir
    )
    return write_run_reports(
        workspace, _read_fold_predictions(spark, data_dir), CLASSES
    )


def write_run_reports(
    workspace: Workspace, predictions: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Write the report tables for out-of-fold predictions and return the metrics per run and class."""
    confusion_counts = materialise(
        metrics.argmax_confusion(predictions, FOLD_KEY, classes)
    )
    if confusion_counts.isEmpty():
        raise ValueError("There is no run to condense; run the experiments first.")
    group_cols = [*RUN_KEY, "class_name"]
    fold_metrics, minority_curves = run_concurrently(
        workspace.spark,
        [
            lambda: compute_fold_metrics(predictions, confusion_counts, classes),
            lambda: _compute_minority_pr_curves(predictions, classes),
        ],
    )
    summary = materialise(
        metrics.summarize_folds(fold_metrics, group_cols, _CLASS_METRICS)
    )
    pooled_counts = aggregate_by(
        confusion_counts,
        [*RUN_KEY, "true_class", "predicted_class"],
        n_rows="sum(n_rows)",
    )
    workspace.section("reports/runs").write_reports(
        {
            **{
                metric: Report(
                    summary.selectExpr(*group_cols, f"{metric}_mean", f"{metric}_sd"),
                    group_cols,
                )
                for metric in _CLASS_METRICS
            },
            "macro_f1": Report(metrics.rank_runs(confusion_counts), ["rank_no"]),
            "confusion": build_confusion_matrix_report(
                metrics.build_dense_confusion_matrix(pooled_counts, RUN_KEY, classes),
                RUN_KEY,
                classes,
            ),
            "precision_recall_curves": Report(
                minority_curves, [*group_cols, "point_no"]
            ),
        }
    )
    return summary


def compute_fold_metrics(
    predictions: DataFrame, confusion_counts: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Compute recall, precision and average precision (ap) per run, fold and class, given per-fold confusion counts."""
    group_cols = [*FOLD_KEY, "class_name"]
    ap_scores = curves.average_precision(
        curves.one_against_rest(predictions, FOLD_KEY, classes), group_cols
    )
    return metrics.compute_class_metrics(confusion_counts, FOLD_KEY, classes).join(
        ap_scores.selectExpr(*group_cols, "average_precision AS ap"), group_cols
    )


def build_confusion_matrix_report(
    matrices: DataFrame,
    group_cols: Sequence[str],
    classes: Sequence[str] = CLASSES,
    value_col: str = "n_rows",
) -> Report:
    """Build a report with one file per dense confusion matrix and one column per predicted class."""
    pivoted_df = metrics.pivot_classes(
        matrices, [*group_cols, "true_class"], "predicted_class", value_col, classes
    )
    return Report(pivoted_df, ["true_class"], group_cols)


def _compute_minority_pr_curves(
    predictions: DataFrame, classes: Sequence[str]
) -> DataFrame:
    minority_classes = [name for name in MINORITY_CLASSES if name in classes]
    one_vs_rest_df = curves.one_against_rest(
        predictions, RUN_KEY, classes, minority_classes
    )
    return curves.precision_recall_curves(one_vs_rest_df, [*RUN_KEY, "class_name"])


def _read_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fold_predictions")
