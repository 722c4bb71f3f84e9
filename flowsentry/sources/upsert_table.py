"""A keyed, merge-on-read Parquet table that supports upserts without full rewrites."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from flowsentry.operators.frames import filter_by_keys, union_all
from flowsentry.operators.ranking import top_n_per_group
from flowsentry.sources.files import Folder
from flowsentry.sources.workspace import Workspace

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_MERGED_PREFIX = "after-"


class _ChangeSegment(NamedTuple):
    """The stored rows that changed since the previous segment, up to and including ``version``."""

    version: int
    path: str


class UpsertTable:
    """A base snapshot followed by change segments. Reads return the latest row for each key.

    Each segment is a workspace stage, so writes are atomic, and writing the same version again is a
    no-op. This gives streams exactly-once semantics when the version is the batch id.

    At ``max_runs`` segments, compaction merges the newest ones, starting from the oldest segment that
    is no larger than all later ones combined. A row is therefore rewritten a logarithmic number of
    times, and the snapshot only once the changes reach its size. Superseded segments are never read again.
    """

    def __init__(self, workspace: Workspace, keys: Sequence[str], max_runs: int = 16):
        self._workspace = workspace
        self._keys = list(keys)
        self._max_runs = max_runs

    def latest_version(self) -> int | None:
        segments = self._live_runs()
        return segments[-1].version if segments else None

    def upsert(self, version: int, get_changes: Callable[[], DataFrame]) -> bool:
        """Insert or replace rows, one per key. Return False without writing if already at or past ``version``."""
        segments = self._live_runs()
        if segments and segments[-1].version >= version:
            return False
        df = get_changes()
        kind = _CHANGES if segments else _SNAPSHOT
        if len(segments) >= self._max_runs:
            compaction_start = self._n_kept(segments)
            incoming_df = df.selectExpr("*", f"{version}L AS _version")
            df = self._latest(
                self._numbered(segments[compaction_start:]).unionByName(incoming_df)
            )
            kind = (
                f"{_MERGED_PREFIX}{segments[compaction_start - 1].version}"
                if compaction_start
                else _SNAPSHOT
            )
        # Sort by key so that lookups can skip Parquet pages using min/max statistics.
        self._workspace.stage(
            f"{version:012d}-{kind}", df.sortWithinPartitions(*self._keys).write.parquet
        )
        return True

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        segments = self._live_runs()
        if not segments:
            raise FileNotFoundError(
                f"Nothing has been written to {self._workspace.folder.root}."
            )
        snapshot_df = self._workspace.spark.read.parquet(segments[0].path)
        if len(segments) == 1:
            return snapshot_df
        changes_df = self._numbered(segments[1:])
        unchanged_df = snapshot_df.join(
            changes_df.select(*self._keys), self._keys, "left_anti"
        )
        return self._latest(changes_df).unionByName(unchanged_df)

    def lookup(self, keys_df: DataFrame) -> DataFrame | None:
        """Return the latest rows matching the materialised ``keys_df``, or None before the first upsert."""
        segments = self._live_runs()
        return (
            self._latest(filter_by_keys(self._numbered(segments), keys_df, self._keys))
            if segments
            else None
        )

    def _n_kept(self, segments: Sequence[_ChangeSegment]) -> int:
        """Return how many of the oldest segments to exclude from compaction. The newest two are always merged."""
        sizes = [
            Folder(self._workspace.spark, segment.path).size() for segment in segments
        ]
        return next(
            (i for i in range(len(segments) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
            max(len(segments) - 2, 0),
        )

    def _live_runs(self) -> list[_ChangeSegment]:
        """Return the completed segments not superseded by a compaction, oldest first."""
        segments, compacted_after = [], None
        for name in reversed(self._workspace.started()):
            version, _, kind = name.partition("-")
            if compacted_after is not None and int(version) > compacted_after:
                continue
            if path := self._workspace.finished(name):
                segments.append(_ChangeSegment(int(version), path))
                if kind == _SNAPSHOT:
                    break
                if kind != _CHANGES:
                    compacted_after = int(kind.removeprefix(_MERGED_PREFIX))
        return segments[::-1]

    def _numbered(self, segments: Sequence[_ChangeSegment]) -> DataFrame:
        reader = self._workspace.spark.read
        reader = reader.schema(reader.parquet(segments[-1].path).schema)
        return union_all(
            reader.parquet(path).selectExpr("*", f"{version}L AS _version")
            for version, path in segments
        )

    def _latest(self, versioned_df: DataFrame) -> DataFrame:
        return top_n_per_group(
            versioned_df, self._keys, ["_version DESC"], 1, "_age"
        ).drop("_version", "_age")
