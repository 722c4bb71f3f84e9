"""Fault injection for failing a job at a chosen stage."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from flowsentry.sources.files import Folder


class InjectedFailure(Exception):
    pass


@contextmanager
def stopping_at(stage: str, finished: bool = False) -> Iterator[None]:
    """Fail the stage whose path ends in ``stage`` just before its commit marker, or just after if ``finished``."""
    write_bytes = Folder.write_bytes

    def write_or_fail(folder: Folder, name: str, content: bytes) -> None:
        is_commit_marker = folder.path(name).endswith(f"{stage}/_FINISHED")
        if finished or not is_commit_marker:
            write_bytes(folder, name, content)
        if is_commit_marker:
            raise InjectedFailure(f"stopped at {stage}")

    with mock.patch.object(Folder, "write_bytes", write_or_fail):
        yield
