"""Base class for streaming jobs: run against a source, or replay a stored table as a stream."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowsentry.operators.frames import extend
from flowsentry.operators.sampling import random_key
from flowsentry.session import CLEAN_CHECKPOINTS_KEY, ship_package, tuned
from flowsentry.sources.files import Folder
from flowsentry.sources.workspace import Workspace

log = logging.getLogger(__name__)

REPLAY_INCREMENTS = 3

# Use RocksDB: the deduplication state covers every counted flow and does not fit on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On local disk, Spark's default checkpoint file manager spawns several processes per rename.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables in one workspace.

    Writes are idempotent and keyed by batch id, so a job that is interrupted at any point and
    restarted on the same workspace writes each row exactly once.
    """

    output_mode = "append"

    def __init__(self, workspace: Workspace):
        self.workspace = workspace

    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan."""
        return source

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last processed micro-batch."""

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or with availableNow if none is given."""
        spark = self.workspace.spark
        settings = _STATE_SETTINGS
        if self.workspace.folder.is_on_local_disk:
            # Stateful partitions are never coalesced, and the default of 200 is too many for one machine.
            cores = str(spark.sparkContext.defaultParallelism)
            settings = (
                settings
                | _LOCAL_DISK_SETTINGS
                | {"spark.sql.shuffle.partitions": cores}
            )
        if interval and spark.conf.get(CLEAN_CHECKPOINTS_KEY, "false") != "true":
            log.warning(
                "Start the session with %s=true, or every batch leaves files behind",
                CLEAN_CHECKPOINTS_KEY,
            )
        ship_package(spark)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(source)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.absorb)
            .option("checkpointLocation", self.workspace.folder.path("progress"))
            .trigger(**trigger)
        )
        with tuned(spark, settings):
            return writer.start()

    def catch_up(self, source: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(source).awaitTermination()

    def replay(
        self,
        df: DataFrame,
        group_keys: Sequence[str],
        n_increments: int = REPLAY_INCREMENTS,
    ) -> DataFrame:
        """Backfill from a stored table, delivered to a drop folder in random increments; return the result.

        Rows with the same values in ``group_keys`` arrive in the same increment.
        """
        spark = self.workspace.spark

        def write_increments(path: str) -> None:
            if df.isEmpty():
                df.write.parquet(f"{path}/increment=0")
            else:
                increment = f"pmod({random_key(group_keys, 'arrival')}, {n_increments})"
                extend(df, increment=increment).write.partitionBy("increment").parquet(
                    path
                )

        staging = Folder(spark, self.workspace.stage("undelivered", write_increments))
        inbox = self.workspace.section("inbox").folder
        inbox.create()
        source = (
            spark.readStream.schema(df.schema)
            .option("recursiveFileLookup", True)
            .parquet(inbox.root)
        )
        if inbox.names():
            self.catch_up(source)
        for name in staging.names():
            if name.startswith("increment="):
                staging.move(name, inbox)
                self.catch_up(source)
        return self.result()
