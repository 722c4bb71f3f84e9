"""Small-file operations on any Hadoop-compatible file system."""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession


class StoredFile(NamedTuple):
    """A file's relative path, size in bytes and modification time."""

    name: str
    size: int
    modified: int

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers treat this path as hidden and skip it."""
        return any(
            part.startswith(".") or part.startswith("_") and "=" not in part
            for part in self.name.split("/")
        )


def fingerprint(root: str, files: Sequence[StoredFile]) -> str:
    """Return a short fingerprint that changes when a file is added, removed or modified."""
    return f"{root.rstrip('/')} ({len(files)} files, {hashlib.sha256(repr(files).encode()).hexdigest()[:12]})"


class Folder:
    """A directory on local disk, HDFS or an object store. Names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def is_on_local_disk(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    @property
    def depth(self) -> int:
        """The number of components in the directory's absolute path."""
        return self._system.makeQualified(self._locate("")).depth()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._system.exists(self._locate(name))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the directory doesn't exist."""
        if not self.exists(""):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._locate(""))
        )

    def files(self) -> list[StoredFile]:
        """List all files recursively, sorted by relative path."""
        files = []
        depth = self.depth
        statuses = self._system.listFiles(self._locate(""), True)
        while statuses.hasNext():
            status = statuses.next()
            name = "/".join(status.getPath().toUri().getPath().split("/")[depth + 1 :])
            files.append(
                StoredFile(name, status.getLen(), status.getModificationTime())
            )
        return sorted(files)

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory."""
        return self._system.getContentSummary(self._locate("")).getLength()

    def create(self) -> None:
        self._system.mkdirs(self._locate(""))

    def move(self, name: str, target: "Folder") -> None:
        """Move an entry to another directory on the same file system, keeping its name."""
        if target.exists(name) or not self._system.rename(
            self._locate(name), target._locate(name)
        ):
            raise OSError(f"Could not move {self.path(name)} to {target.path(name)}.")

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._locate(name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def read_bytes(self, name: str) -> bytes:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def _locate(self, name: str):
        return self._path_class(self.path(name))
