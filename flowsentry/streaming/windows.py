"""Event-time window aggregations over the stream of model output.

Each row is counted exactly once in its event-time window, even if it is late or redelivered. There
is therefore no watermark: Spark's state store keeps the key of every counted flow, partitioned
evenly by that key, and each micro-batch upserts only the windows that it changed.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flowsentry.functions.decisions import is_below_threshold
from flowsentry.functions.labels import is_attack, is_normal
from flowsentry.functions.sql import literal
from flowsentry.operators.detection import Cuts
from flowsentry.operators.frames import (
    extend,
    filter_by_keys,
    materialise,
    aggregate_by,
)
from flowsentry.operators.score_log import (
    LOGGED_FLOW_KEY,
    assign_classes,
    get_latest_labels,
)
from flowsentry.schema import DEFAULT_BUDGET
from flowsentry.sources.tables import read_detector_thresholds, read_table
from flowsentry.sources.upsert_table import UpsertTable
from flowsentry.sources.workspace import Workspace
from flowsentry.streaming.job import StreamJob


class _WindowJob(StreamJob):
    output_mode = "update"

    def __init__(self, workspace: Workspace, keys: Sequence[str]):
        super().__init__(workspace)
        self.keys = keys
        self._windows = UpsertTable(workspace.section("windows"), keys)

    def changed_windows(self, batch: DataFrame) -> DataFrame:
        """Return updated rows for the windows affected by a micro-batch of the prepared stream."""
        return batch

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        if not self._windows.upsert(batch_id, lambda: self.changed_windows(batch)):
            # An already committed batch must still be evaluated, or Spark's state store would not advance.
            batch.count()

    def result(self) -> DataFrame:
        return self._windows.read()


def _assign_windows(score_log: DataFrame, duration: str, *columns: str) -> DataFrame:
    """Select the flow key, window_start and ``columns`` of rows with a flow_time, deduplicated per Arrow batch.

    Streaming deduplication runs only after the shuffle, where a heavily duplicated flow would cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                ~batch.select(LOGGED_FLOW_KEY).to_pandas().duplicated().to_numpy()
            )

    start_expr = f"window(flow_time, {literal(duration)}).start AS window_start"
    windowed = score_log.where("flow_time IS NOT NULL").selectExpr(
        *LOGGED_FLOW_KEY, start_expr, *columns
    )
    return windowed.mapInArrow(deduplicate_batches, windowed.schema)


class AlertCounts(_WindowJob):
    """Counts alerts per attack type and 15-minute window from a stream of score_log rows."""

    def __init__(self, workspace: Workspace):
        super().__init__(workspace, ["window_start", "class_name"])

    def prepare(self, source: DataFrame) -> DataFrame:
        alerts = _assign_windows(
            assign_classes(source).where(is_attack("assigned_class")),
            "15 minutes",
            "assigned_class AS class_name",
            "confidence",
            "forest_score",
            "logged_at > flow_time + INTERVAL 1 HOUR AS is_late",
        )
        return aggregate_by(
            alerts.dropDuplicates(LOGGED_FLOW_KEY),
            self.keys,
            n_alerts="count(*)",
            mean_confidence="avg(confidence)",
            lowest_forest_score="min(forest_score)",
            n_late="count_if(is_late)",
        )


class FalseAlarmWindows(_WindowJob):
    """Computes the forest's hourly false-alarm rate from a stream of score_log rows and static reviews.

    A stream-static join would shuffle all reviews for every micro-batch. Instead, each batch looks up
    the reviews of its new flows and adds the resulting counts to those of the stored windows.
    """

    output_mode = "append"

    def __init__(
        self,
        workspace: Workspace,
        reviews: DataFrame,
        thresholds: Cuts,
        budget_pct: float = DEFAULT_BUDGET,
    ):
        super().__init__(workspace, ["window_start"])
        self._budget_pct = budget_pct
        self._cut = thresholds.forest(budget_pct)
        benign = (
            get_latest_labels(reviews)
            .where(is_normal("true_label"))
            .select(*LOGGED_FLOW_KEY)
        )
        self._normal = workspace.table(
            "normal_flows", lambda: benign.orderBy(*LOGGED_FLOW_KEY)
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return _assign_windows(source, "1 hour", "forest_score").dropDuplicates(
            LOGGED_FLOW_KEY
        )

    def changed_windows(self, batch: DataFrame) -> DataFrame:
        new_flows = materialise(batch)
        benign = filter_by_keys(self._normal, new_flows, LOGGED_FLOW_KEY).join(
            new_flows, LOGGED_FLOW_KEY
        )
        counts = aggregate_by(
            benign,
            self.keys,
            n_normal="count(*)",
            n_flagged=f"count_if({is_below_threshold(self._cut)})",
        )
        counts = materialise(counts)
        if (stored := self._windows.lookup(counts)) is not None:
            combined = counts.union(stored.select(*counts.columns))
            counts = aggregate_by(
                combined,
                self.keys,
                n_normal="sum(n_normal)",
                n_flagged="sum(n_flagged)",
            )
        over_budget = f"100 * n_flagged > {literal(self._budget_pct)} * n_normal"
        return extend(
            counts, false_alarm_rate="n_flagged / n_normal", over_budget=over_budget
        )


def stream_alert_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the score log, maintaining alert counts per attack type and 15-minute window."""
    job = AlertCounts(Workspace.open(spark, "stream_alert_counts", out_dir))
    return job.replay(_read_score_log_deliveries(spark, data_dir), ["delivery_no"])


def stream_false_alarm_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the score log, tracking the detector's hourly false-alarm rate against its budget."""
    workspace = Workspace.open(spark, "stream_false_alarm_windows", out_dir)
    job = FalseAlarmWindows(
        workspace,
        read_table(spark, data_dir, "analyst_reviews"),
        read_detector_thresholds(spark, data_dir),
    )
    return job.replay(_read_score_log_deliveries(spark, data_dir), ["delivery_no"])


def _read_score_log_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the score log with a per-row delivery number, so that duplicates of a flow are replayed independently."""
    return extend(
        read_table(spark, data_dir, "score_log"), delivery_no="_metadata.row_index"
    )
