"""Jobs that turn model output into results, alerts and review queues for analysts.

``budget_pct`` selects the stored isolation forest threshold below which a flow is flagged as anomalous.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowsentry.models.bundle import ModelBundle
from flowsentry.operators import alerts
from flowsentry.operators.alerts import AlertFilter
from flowsentry.operators.detection import count_flagged
from flowsentry.operators.frames import extend, materialise, aggregate_by
from flowsentry.operators.score_log import LOGGED_FLOW_KEY
from flowsentry.schema import CLASSES, DEFAULT_BUDGET, WEB_CLASS
from flowsentry.session import run_concurrently
from flowsentry.sources.exports import export_results
from flowsentry.sources.tables import (
    read_detector_thresholds,
    read_logged_flows,
    read_scorable_flows,
    read_table,
)
from flowsentry.sources.workspace import Workspace

DOS_CLASSES = tuple(name for name in CLASSES if name.startswith(("DDoS", "DoS")))
STANDARD_FILTERS = (
    AlertFilter("all"),
    AlertFilter("odd_floods", DOS_CLASSES, min_confidence=0.9, anomalous=True),
    AlertFilter(
        "quiet", ("Bot", "PortScan", WEB_CLASS), min_confidence=0.5, anomalous=False
    ),
)


def score_flows(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cuts_dir: str | None = None,
    budget_pct: float = DEFAULT_BUDGET,
) -> DataFrame:
    """Predict an attack type, verdict and anomaly score for every archived flow with finite features."""
    bundle = ModelBundle.load(spark, model_dir or data_dir, cuts_dir)
    scored_df = bundle.score(read_scorable_flows(spark, data_dir))
    return alerts.build_result_table(
        scored_df, ["flow_id"], bundle.cuts.forest(budget_pct)
    )


def export_full_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget_pct: float = DEFAULT_BUDGET,
) -> DataFrame:
    """Export the result table for analysts, one row per flow, and return the rows read back from the export."""
    workspace = Workspace.open(
        spark, "export_full_results", out_dir, data_dir=data_dir, budget_pct=budget_pct
    )
    return export_results(
        workspace,
        "results",
        _read_scoring_results(spark, data_dir, budget_pct),
        budget_pct,
    )


def export_filtered_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget_pct: float = DEFAULT_BUDGET,
    filters: Sequence[AlertFilter] = STANDARD_FILTERS,
) -> DataFrame:
    """Filter alerts by type, minimum confidence and anomaly flag, and export each filter's alerts."""
    alerts_folder = Workspace.open(
        spark,
        "export_filtered_alerts",
        out_dir,
        data_dir=data_dir,
        budget_pct=budget_pct,
        filters=filters,
    ).section("alerts")
    threshold = read_detector_thresholds(spark, data_dir).forest(budget_pct)
    alerts_df = materialise(
        alerts.get_logged_alerts(read_table(spark, data_dir, "score_log"), threshold)
    )
    run_concurrently(
        spark,
        [
            partial(
                export_results,
                alerts_folder,
                alert_filter.name,
                alerts_df.filter(alert_filter.condition()),
                budget_pct,
            )
            for alert_filter in filters
        ],
    )
    return alerts.filter_alerts(alerts_df, filters)


def review_load(
    spark: SparkSession, data_dir: str, budget_pct: float = DEFAULT_BUDGET
) -> DataFrame:
    """Report how much the classifier reduces the manual review load for each batch."""
    return alerts.review_load(
        _read_scoring_results(spark, data_dir, budget_pct), ["batch_id"]
    )


def assigned_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flow count and mean confidence per batch and assigned class, ranked by descending count."""
    return alerts.summarize_classes(read_logged_flows(spark, data_dir), ["batch_id"])


def alerts_by_type(
    spark: SparkSession, data_dir: str, budget_pct: float = DEFAULT_BUDGET
) -> DataFrame:
    """Count all logged alerts by attack type, and how many the binary classifier and anomaly detector each flag."""
    threshold = read_detector_thresholds(spark, data_dir).forest(budget_pct)
    return aggregate_by(
        alerts.get_logged_alerts(read_table(spark, data_dir, "score_log"), threshold),
        ["class_name"],
        n_alerts="count(*)",
        mean_confidence="avg(confidence)",
        n_called_attack="count_if(verdict = 'Attack')",
        n_anomalous="count_if(anomalous)",
    )


def anomalous_flow_queue(
    spark: SparkSession, data_dir: str, budget_pct: float = DEFAULT_BUDGET
) -> DataFrame:
    """List each batch's anomalous flows for review, most anomalous first, regardless of assigned class."""
    threshold = read_detector_thresholds(spark, data_dir).forest(budget_pct)
    return alerts.build_anomaly_queue(
        read_table(spark, data_dir, "score_log"), threshold
    )


def model_disagreements(
    spark: SparkSession, data_dir: str, budget_pct: float = DEFAULT_BUDGET
) -> DataFrame:
    """Find flows that raise no alert but are flagged by another model or have a suppressed Bot prediction."""
    threshold = read_detector_thresholds(spark, data_dir).forest(budget_pct)
    return alerts.find_model_disagreements(
        read_table(spark, data_dir, "score_log"), threshold
    )


def anomaly_budget_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged flows per batch, detector and false-alarm budget."""
    counts = count_flagged(
        read_logged_flows(spark, data_dir),
        read_detector_thresholds(spark, data_dir),
        ["batch_id"],
    )
    return extend(
        counts.drop("cut_score"), flagged_pct="try_divide(100 * n_flagged, n_scored)"
    )


def _read_scoring_results(
    spark: SparkSession, data_dir: str, budget_pct: float
) -> DataFrame:
    threshold = read_detector_thresholds(spark, data_dir).forest(budget_pct)
    return alerts.build_result_table(
        read_logged_flows(spark, data_dir), LOGGED_FLOW_KEY, threshold
    )
