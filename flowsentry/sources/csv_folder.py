"""Recursive readers for directories of raw CSV files.

Files are read as splittable text so that large files are processed in parallel. Lines are kept as bytes
to avoid data loss before the encoding is detected, and are neither persisted nor shuffled.

A file's key is its name followed by its subdirectory, if any: ``Monday.csv (in site=a)``.
This avoids name collisions while still allowing the capture day to be parsed from the key.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from flowsentry.functions.sql import literal
from flowsentry.operators.csv_files import CsvFiles
from flowsentry.operators.frames import create_local_df, with_fixed_partitions
from flowsentry.session import apply_default_settings
from flowsentry.sources.files import Folder, StoredFile, fingerprint
from flowsentry.sources.tables import read_table, table_fingerprint

log = logging.getLogger(__name__)

_SUFFIXES = (".csv", ".CSV")
_READ_OPTIONS = {
    "lineSep": "\n",
    "pathGlobFilter": f"*{{{','.join(_SUFFIXES)}}}",
    "recursiveFileLookup": True,
}
_SCAN_SCHEMA = "path string, split_start bigint, raw_line binary, is_skipped boolean"


@dataclass(frozen=True)
class CsvFolder:
    """The CSV files under ``root``. If ``quoted``, headers and values may be enclosed in double quotes."""

    spark: SparkSession
    root: str
    quoted: bool = False

    @cached_property
    def listing(self) -> list[StoredFile]:
        return [
            file
            for file in Folder(self.spark, self.root).files()
            if file.name.endswith(_SUFFIXES)
        ]

    def unscanned(self) -> list[StoredFile]:
        """Return the empty and hidden files, for which a Spark scan produces no rows."""
        return [file for file in self.listing if file.is_hidden or not file.size]

    def scan(self) -> DataFrame:
        """Return the lines of all files in read order, with placeholder rows for empty and hidden files."""
        apply_default_settings(self.spark)
        lines = with_fixed_partitions(
            self._located(self.spark.read.options(**_READ_OPTIONS).text(self.root))
        )
        return (
            lines.union(self.placeholders(files))
            if (files := self.unscanned())
            else lines
        )

    def watch(self) -> DataFrame:
        """Stream the lines of complete files as they are moved in, excluding empty and hidden files."""
        return self._located(
            self.spark.readStream.options(**_READ_OPTIONS).text(self.root)
        )

    def placeholders(self, files: Iterable[StoredFile]) -> DataFrame:
        """Create one row with a null line per file, so that the file is reported as empty or skipped."""
        rows = [(file.name, 0, None, file.is_hidden) for file in files]
        if skipped := [name for name, *_, is_hidden in rows if is_hidden]:
            log.warning(
                "%d files are skipped because of a leading _ or ., such as %s",
                len(skipped),
                skipped[0],
            )
        return create_local_df(self.spark, rows, _SCAN_SCHEMA)

    def as_captures(self, lines: DataFrame) -> CsvFiles:
        keyed_lines = lines.selectExpr(f"{file_key('path')} AS source_file", "*")
        return CsvFiles.of_splits(keyed_lines, "source_file", self.quoted)

    def as_uploads(self, lines: DataFrame) -> CsvFiles:
        """Parse lines as UTF-8 uploads, replacing invalid byte sequences."""
        utf8_expr = "binary(make_valid_utf8(string(raw_line))) AS raw_line"
        keyed_lines = lines.selectExpr(
            f"{file_key('path')} AS upload_id", "* EXCEPT (raw_line)", utf8_expr
        )
        return CsvFiles.of_splits(keyed_lines, "upload_id", self.quoted)

    def _located(self, text_df: DataFrame) -> DataFrame:
        root_pattern = literal(
            rf"\A[^/]*(?://[^/]*)?/(?:[^/]*/){{{Folder(self.spark, self.root).depth}}}"
        )
        return text_df.selectExpr(
            f"url_decode(replace(regexp_replace(_metadata.file_path, {root_pattern}, ''), '+', '%2B')) AS path",
            "_metadata.file_block_start AS split_start",
            "binary(value) AS raw_line",
            "false AS is_skipped",
        )


def file_key(path: str) -> str:
    """Build a SQL expression that derives a file's key from its relative path."""
    return f"IF(contains({path}, '/'), regexp_replace({path}, '(?s)(.*)/(.*)', '$2 (in $1)'), {path})"


def read_captures(
    spark: SparkSession, data_dir: str, csv_dir: str | None, quoted: bool = False
) -> CsvFiles:
    """Read capture files from ``csv_dir`` if given, otherwise from the capture_lines table."""
    if csv_dir:
        folder = CsvFolder(spark, csv_dir, quoted)
        return folder.as_captures(folder.scan())
    return CsvFiles.of_lines(
        read_table(spark, data_dir, "capture_lines"), "source_file", quoted
    )


def read_uploads(
    spark: SparkSession, data_dir: str, csv_dir: str | None, quoted: bool = False
) -> CsvFiles:
    """Read uploads from ``csv_dir`` if given, otherwise from the upload_lines table."""
    if csv_dir:
        folder = CsvFolder(spark, csv_dir, quoted)
        return folder.as_uploads(folder.scan())
    return parse_upload_lines(read_table(spark, data_dir, "upload_lines"), quoted)


def parse_upload_lines(upload_lines: DataFrame, quoted: bool = False) -> CsvFiles:
    raw_lines = upload_lines.selectExpr(
        "upload_id", "line_no", "binary(line_text) AS raw_line"
    )
    return CsvFiles.of_lines(raw_lines, "upload_id", quoted)


def input_fingerprint(
    spark: SparkSession, data_dir: str, table: str, csv_dir: str | None, quoted: bool
) -> str:
    """Fingerprint a job's input files for change detection, using ``csv_dir`` if given, otherwise the table."""
    digest = (
        fingerprint(csv_dir, CsvFolder(spark, csv_dir).listing)
        if csv_dir
        else table_fingerprint(spark, data_dir, table)
    )
    return f"{digest}, quoted" if quoted else digest
