"""Incrementally update the deployed model's confusion matrix as labels and corrections arrive."""

from pyspark.sql import DataFrame, SparkSession

from flowsentry.functions.sql import array, struct
from flowsentry.operators.frames import (
    extend,
    filter_by_keys,
    materialise,
    aggregate_by,
)
from flowsentry.operators.score_log import (
    LOGGED_FLOW_KEY,
    get_latest_labels,
    deduplicate_score_log,
)
from flowsentry.sources.tables import read_table
from flowsentry.sources.upsert_table import UpsertTable
from flowsentry.sources.workspace import Workspace
from flowsentry.streaming.job import StreamJob

_CONFUSION_CELL_KEY = ["true_label", "assigned_class"]


class TruthConfusion(StreamJob):
    """Maintains each logged flow's label and the confusion matrix counts from an analyst_reviews stream."""

    def __init__(self, workspace: Workspace, score_log: DataFrame):
        super().__init__(workspace)
        predictions = deduplicate_score_log(score_log).select(
            *LOGGED_FLOW_KEY, "assigned_class"
        )
        self._assigned = workspace.table(
            "assigned_classes", lambda: predictions.orderBy(*LOGGED_FLOW_KEY)
        )
        self.labels = UpsertTable(workspace.section("labels"), LOGGED_FLOW_KEY)
        self._cells = UpsertTable(workspace.section("cells"), _CONFUSION_CELL_KEY)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        label_updates = materialise(self._relabelled(batch))
        # Upsert the counts first: their deltas can only be computed while the old labels are still stored.
        self._cells.upsert(batch_id, lambda: self._changed_cells(label_updates))
        self.labels.upsert(batch_id, lambda: label_updates.drop("old_label"))

    def result(self) -> DataFrame:
        return self._cells.read().filter("n_flows > 0")

    def _relabelled(self, reviews: DataFrame) -> DataFrame:
        """Return the logged flows whose incoming review is new or supersedes the stored one, with their old_label."""
        incoming_labels = materialise(get_latest_labels(reviews))
        matched = filter_by_keys(self._assigned, incoming_labels, LOGGED_FLOW_KEY).join(
            incoming_labels, LOGGED_FLOW_KEY
        )
        if (stored_labels := self.labels.lookup(incoming_labels)) is None:
            return extend(matched, old_label="string(NULL)")
        stored_labels = stored_labels.selectExpr(
            *LOGGED_FLOW_KEY, "true_label AS old_label", "labelled_at AS old_time"
        )
        should_update = "old_time IS NULL OR labelled_at > old_time OR labelled_at = old_time AND true_label < old_label"
        return (
            matched.join(stored_labels, LOGGED_FLOW_KEY, "left")
            .filter(should_update)
            .drop("old_time")
        )

    def _changed_cells(self, label_updates: DataFrame) -> DataFrame:
        deltas_expr = array(
            [
                struct(true_label="true_label", n_flows="1L"),
                struct(true_label="old_label", n_flows="-1L"),
            ]
        )
        deltas = label_updates.selectExpr(
            "assigned_class", f"inline({deltas_expr})"
        ).filter("true_label IS NOT NULL")
        counts = (
            deltas
            if self._cells.latest_version() is None
            else deltas.unionByName(self._cells.read())
        )
        return aggregate_by(counts, _CONFUSION_CELL_KEY, n_flows="sum(n_flows)")


def stream_truth_confusion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the deployed model's confusion matrix from a stream of possibly out-of-order analyst labels."""
    workspace = Workspace.open(spark, "stream_truth_confusion", out_dir)
    reviews = read_table(spark, data_dir, "analyst_reviews")
    return TruthConfusion(workspace, read_table(spark, data_dir, "score_log")).replay(
        reviews, reviews.columns
    )
