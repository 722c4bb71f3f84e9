"""Analyst-facing outputs: the result table, filtered alerts and review queues."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from flowsentry.functions.decisions import (
    IS_PREDICTED_ATTACK,
    BINARY_PREDICTION,
    is_below_threshold,
)
from flowsentry.functions.labels import to_display_label, is_attack, is_normal
from flowsentry.functions.sql import array, is_in, literal, over
from flowsentry.operators.frames import extend, aggregate_by
from flowsentry.operators.ranking import with_running_totals
from flowsentry.operators.score_log import LOGGED_FLOW_KEY, deduplicate_score_log

IS_ALERT = "(class_name <> 'Normal')"


@dataclass(frozen=True)
class AlertFilter:
    """Criteria for selecting alerts. Setting ``classes`` or ``anomalous`` to None disables that criterion."""

    name: str
    classes: Sequence[str] | None = None
    min_confidence: float = 0.0
    anomalous: bool | None = None

    def condition(self) -> str:
        """Return the filter as a SQL predicate on the result table."""
        predicates = [IS_ALERT, f"confidence >= {literal(self.min_confidence)}"]
        if self.classes is not None:
            predicates.append(is_in("class_name", self.classes))
        if self.anomalous is not None:
            predicates.append("anomalous" if self.anomalous else "NOT anomalous")
        return " AND ".join(predicates)


def build_result_table(
    predictions: DataFrame, id_columns: Sequence[str], threshold: float | None
) -> DataFrame:
    """Return one row per flow with the outputs of all three models. The input must have an assigned_class."""
    return predictions.selectExpr(
        *id_columns,
        f"{to_display_label('assigned_class')} AS class_name",
        "confidence",
        f"{BINARY_PREDICTION} AS verdict",
        "attack_prob",
        "forest_score",
        f"{is_below_threshold(threshold)} AS anomalous",
    )


def apply_anomaly_threshold(results: DataFrame, threshold: float | None) -> DataFrame:
    """Recompute the result table's ``anomalous`` flag using the given threshold."""
    return extend(results.drop("anomalous"), anomalous=is_below_threshold(threshold))


def filter_alerts(results: DataFrame, filters: Sequence[AlertFilter]) -> DataFrame:
    """Return each result row once per filter it matches, tagged with filter_name."""
    filter_names = array(
        f"IF({spec.condition()}, {literal(spec.name)}, NULL)" for spec in filters
    )
    return results.selectExpr(f"explode({filter_names}) AS filter_name", "*").filter(
        "filter_name IS NOT NULL"
    )


def get_logged_alerts(score_log: DataFrame, threshold: float | None) -> DataFrame:
    """Build the result table for logged flows classified as attacks."""
    return build_result_table(
        deduplicate_score_log(score_log, is_attack("assigned_class")),
        LOGGED_FLOW_KEY,
        threshold,
    )


def review_load(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count flows, alerts and anomalies per group, with the percentage of flows that need no review."""
    return aggregate_by(
        results,
        keys,
        n_flows="count(*)",
        n_alerts=f"count_if({IS_ALERT})",
        reduction_pct=f"coalesce(try_divide(100 * count_if(NOT {IS_ALERT}), count(*)), 0D)",
        n_anomalous="count_if(anomalous)",
    )


def summarize_classes(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the flow count and mean confidence per assigned class, ranked by descending count."""
    counts = aggregate_by(
        predictions,
        [*keys, "assigned_class"],
        n_flows="count(*)",
        mean_confidence="avg(confidence)",
    )
    summary = counts.selectExpr(
        *keys,
        f"{to_display_label('assigned_class')} AS class_name",
        f"{is_attack('assigned_class')} AS is_alert",
        "n_flows",
        "mean_confidence",
    )
    return extend(
        summary, rank_no=f"row_number() {over(keys, ['n_flows DESC', 'class_name'])}"
    )


def build_anomaly_queue(score_log: DataFrame, threshold: float | None) -> DataFrame:
    """Return each batch's anomalous flows, ranked in queue_no with the most anomalous first."""
    anomalies = build_result_table(
        deduplicate_score_log(score_log, is_below_threshold(threshold)),
        LOGGED_FLOW_KEY,
        threshold,
    )
    output_columns = ["class_name", "confidence", "forest_score"]
    ranked = with_running_totals(
        anomalies.selectExpr(*LOGGED_FLOW_KEY, *output_columns),
        ["batch_id"],
        ["forest_score", "row_no"],
        queue_no="1L",
    )
    return ranked.selectExpr(*LOGGED_FLOW_KEY, "queue_no", *output_columns)


def find_model_disagreements(
    score_log: DataFrame, threshold: float | None
) -> DataFrame:
    """Return flows classified as normal despite a binary attack prediction, an anomaly flag or an overruled class."""
    reasons = {
        "by_binary": IS_PREDICTED_ATTACK,
        "by_detector": is_below_threshold(threshold),
        "bot_suppressed": "overruled",
    }
    flagged = deduplicate_score_log(
        score_log,
        f"{is_normal('assigned_class')} AND ({' OR '.join(reasons.values())})",
    )
    return extend(flagged, **reasons).selectExpr(
        *LOGGED_FLOW_KEY, *reasons, "confidence", "attack_prob", "forest_score"
    )
