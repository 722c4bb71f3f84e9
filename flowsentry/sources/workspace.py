"""A job's output directory, organised into write-once stages that are reused on restart."""

import itertools
import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowsentry.operators.frames import parse_sort_keys
from flowsentry.session import run_concurrently, ensure_checkpoint_dir
from flowsentry.sources.files import Folder

log = logging.getLogger(__name__)

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_COMPLETION_MARKER = "_FINISHED"
_RETRY_SUFFIX = ".retry-"
_DOCUMENT_FILENAME = "content.json"


@dataclass(frozen=True)
class Report:
    """A human-readable report, written as one sorted CSV file or one per ``split_by`` partition.

    Set ``may_grow`` if its size scales with the input, to range-partition it into sorted part files.
    """

    table: DataFrame
    order: Sequence[str] = ()
    split_by: Sequence[str] = ()
    may_grow: bool = False


class Workspace:
    """Named output stages under one directory.

    A stage is complete once its marker file exists. Nothing is overwritten, renamed or deleted:
    an interrupted stage is retried next to its partial output, as ``name.retry-1``. This keeps
    restarts safe on object stores too. Only one job may write to a workspace at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    @classmethod
    def open(
        cls, spark: SparkSession, job: str, out_dir: str | None, **arguments: object
    ) -> "Workspace":
        """Open the workspace at ``out_dir``, or a new one for ``job`` under the shared checkpoint directory.

        ``arguments`` are the job arguments that the stages depend on. A workspace created with
        different values raises ValueError, so that its stale output is not reused.
        """
        workspace = cls(
            spark,
            out_dir
            or f"{ensure_checkpoint_dir(spark)}/flowsentry/{job}-{uuid.uuid4().hex[:12]}",
        )
        log.info("%s writes to %s", job, workspace.folder.root)
        if out_dir:
            for name, value in arguments.items():
                workspace.pin(name, value)
        return workspace

    def pin(self, name: str, value: object) -> None:
        """Record an argument that stages depend on. Raise ValueError if a different value is already recorded."""
        value = str(value).rstrip("/")
        pinned_value = self.section("arguments").document(name, lambda: {name: value})[
            name
        ]
        if pinned_value != value:
            raise ValueError(
                f"{self.folder.root} was made with {name} {pinned_value}, not {value}; use a new folder."
            )

    def pinned(self, name: str) -> str | None:
        """Return the recorded value of an argument, or None."""
        arguments = self.section("arguments")
        return (
            arguments.document(name, dict)[name] if arguments.finished(name) else None
        )

    def section(self, name: str) -> "Workspace":
        """Return a nested workspace in a subdirectory."""
        return Workspace(self.spark, self.folder.path(name))

    def finished(self, name: str) -> str | None:
        """Return the stage's path if it is complete, otherwise None."""
        attempt, is_complete = self._current_attempt(name)
        return self.folder.path(attempt) if is_complete else None

    def started(self) -> list[str]:
        """Return the sorted names of all stages, including incomplete ones."""
        return sorted(
            {entry.partition(_RETRY_SUFFIX)[0] for entry in self.folder.names()}
        )

    def stage(self, name: str, write: Callable[[str], None]) -> str:
        """Call ``write`` with a new path unless the stage is complete, and return the stage's path."""
        attempt, is_complete = self._current_attempt(name)
        path = self.folder.path(attempt)
        if is_complete:
            log.info("Reusing %s", path)
        else:
            write(path)
            self.folder.write_bytes(f"{attempt}/{_COMPLETION_MARKER}", b"")
        return path

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read a Parquet table, building and writing it first if needed."""
        return self.spark.read.parquet(
            self.stage(name, lambda path: build().write.parquet(path))
        )

    def all_tables(self) -> DataFrame:
        """Read all completed stages as one DataFrame. The stages must share a schema."""
        paths = [path for name in self.started() if (path := self.finished(name))]
        if not paths:
            raise FileNotFoundError(f"Nothing has been written to {self.folder.root}.")
        return self.spark.read.parquet(*paths)

    def document(self, name: str, build: Callable[[], dict]) -> dict:
        """Read a JSON document, building and writing it first if needed."""
        path = self.stage(
            name,
            lambda path: write_json(
                Folder(self.spark, path), _DOCUMENT_FILENAME, build()
            ),
        )
        return json.loads(Folder(self.spark, path).read_bytes(_DOCUMENT_FILENAME))

    def export(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write a DataFrame of any size as UTF-8 CSV part files with headers, and return their directory."""
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        return self.stage(name, writer.options(**CSV_OPTIONS).csv)

    def write_reports(self, reports: Mapping[str, Report]) -> None:
        """Write reports concurrently, each under its own name."""
        run_concurrently(
            self.spark, [partial(self._write_report, *item) for item in reports.items()]
        )

    def _write_report(self, name: str, report: Report) -> None:
        sort_keys = parse_sort_keys([*report.split_by, *report.order])
        if report.may_grow:
            df = report.table.repartitionByRange(*sort_keys)
        else:
            df = report.table.repartition(*report.split_by or [1])
        self.export(
            name,
            df.sortWithinPartitions(*sort_keys) if sort_keys else df,
            report.split_by,
        )

    def _current_attempt(self, name: str) -> tuple[str, bool]:
        """Return (attempt name, is_complete) for the stage's completed attempt, or else its first unused one."""
        for retry in itertools.count():
            attempt = f"{name}{_RETRY_SUFFIX}{retry}" if retry else name
            if self.folder.exists(f"{attempt}/{_COMPLETION_MARKER}"):
                return attempt, True
            if not self.folder.exists(attempt):
                return attempt, False


def write_json(folder: Folder, name: str, content: dict) -> None:
    folder.write_bytes(name, json.dumps(content, indent=2).encode())
