"""Spark session configuration, checkpoint directory setup and concurrent job submission."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from flowsentry.sources.files import Folder

CLEAN_CHECKPOINTS_KEY = "spark.cleaner.referenceTracking.cleanCheckpoints"

# The JVM does not JIT-compile methods over 8,000 bytes, which whole-stage codegen exceeds for 80 columns.
_WIDE_TABLE_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
_MAX_CONCURRENT_JOBS = 8

_setup_lock = threading.RLock()
_shipped_app_ids: set[str] = set()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("flowsentry").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            CLEAN_CHECKPOINTS_KEY: "true",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_settings(spark)
    return spark


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str] = _WIDE_TABLE_SETTINGS
) -> None:
    """Apply runtime settings without overriding values already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply default settings. A stream started inside the block keeps its own copy of them."""
    with _setup_lock:
        added_keys = [key for key in settings if spark.conf.get(key, None) is None]
        apply_default_settings(spark, settings)
        try:
            yield
        finally:
            for key in added_keys:
                spark.conf.unset(key)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor reaches, as named by ``spark.checkpoint.dir``.

    It also becomes the checkpoint folder. Only a local session may leave it unset.
    """
    sc = spark.sparkContext
    with _setup_lock:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
        if checkpoint_dir is None:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="flowsentry-")
        if current_dir is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _setup_lock:
        # If the package is not a directory, it was loaded from an archive that Spark already distributes.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, f"{ensure_checkpoint_dir(spark)}/flowsentry/code")
        archive_name = f"flowsentry-{uuid.uuid4().hex}.zip"
        folder.write_bytes(archive_name, buffer.getvalue())
        sc.addPyFile(folder.path(archive_name))
        _shipped_app_ids.add(sc.applicationId)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
