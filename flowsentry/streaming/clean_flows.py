"""Maintain a deduplicated table of clean flows from a stream of labelled flows."""

from pyspark.sql import DataFrame, SparkSession

from flowsentry.functions.measures import DIGEST_COLUMNS
from flowsentry.operators.cleaning import OUTCOME_EXPR
from flowsentry.operators.frames import aggregate_by
from flowsentry.operators.merging import merge_duplicate_counts
from flowsentry.sources.tables import read_table
from flowsentry.sources.upsert_table import UpsertTable
from flowsentry.sources.workspace import Workspace
from flowsentry.streaming.job import StreamJob


class CleanFlows(StreamJob):
    """Upserts each micro-batch of flows into the table of clean records.

    The table itself holds the deduplication state. Each batch reads only the table's digest, origin
    and count columns, and writes only the records present in that batch.
    """

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.records = UpsertTable(workspace.section("records"), DIGEST_COLUMNS)
        self._outcomes = workspace.section("outcomes")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.records.upsert(
            batch_id, lambda: merge_duplicate_counts(batch, self.records.lookup)
        )
        outcome_counts = aggregate_by(
            batch.selectExpr(f"{OUTCOME_EXPR} AS outcome"),
            ["outcome"],
            n_rows="count(*)",
        )
        self._outcomes.stage(f"{batch_id:012d}", outcome_counts.write.parquet)

    def result(self) -> DataFrame:
        return self.records.read().select("flow_id", "source_file", "label", "n_copies")

    def rejected(self) -> DataFrame:
        """Return the cumulative count of rejected rows per validation rule."""
        return aggregate_by(
            self._outcomes.all_tables().filter("outcome <> 'kept'"),
            ["outcome"],
            n_rows="sum(n_rows)",
        )


def stream_clean_flows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream flows into a clean table with one row per distinct flow and its occurrence count."""
    job = CleanFlows(Workspace.open(spark, "stream_clean_flows", out_dir))
    return job.replay(read_table(spark, data_dir, "flows"), ["flow_id"])
