"""Ingestion jobs for new capture files.

Set ``csv_dir`` to read a CSV directory instead of capture_lines, and ``quoted`` if cells may be quoted.
"""

from pyspark.sql import DataFrame, SparkSession

from flowsentry.functions.measures import DIGEST_COLUMNS
from flowsentry.operators import captures, merging
from flowsentry.operators.frames import extend, aggregate_by
from flowsentry.sources.csv_folder import read_captures
from flowsentry.sources.tables import read_raw_layout, read_table
from flowsentry.sources.upsert_table import UpsertTable
from flowsentry.sources.workspace import Workspace


def capture_file_audit(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None, quoted: bool = False
) -> DataFrame:
    """Check each capture file before loading: encoding, header, ragged rows and the duplicate column."""
    return captures.audit(read_captures(spark, data_dir, csv_dir, quoted))


def label_spellings(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None, quoted: bool = False
) -> DataFrame:
    """List every raw label spelling in the capture files with its normalised label."""
    return captures.label_spellings(read_captures(spark, data_dir, csv_dir, quoted))


def consolidate_captures(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    strict: bool = False,
    quoted: bool = False,
) -> DataFrame:
    """Parse all capture files into a single flows table without dropping any rows.

    Uses the first occurrence of a duplicate column. With ``strict``, a mismatched duplicate raises an error.
    """
    files = read_captures(spark, data_dir, csv_dir, quoted)
    if strict:
        captures.assert_true_copies(files)
    return captures.consolidate(files, read_raw_layout(spark, data_dir))


def merge_new_captures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
    quoted: bool = False,
) -> DataFrame:
    """Upsert new capture files into the clean records table, and count its records by source file and label.

    The first run initialises the table from flows. Each merge then writes only records that are new
    or now appear in a file whose name sorts earlier, so merging a file is idempotent.
    """
    table = UpsertTable(
        Workspace.open(spark, "merge_new_captures", out_dir).section("records"),
        DIGEST_COLUMNS,
    )
    flows = read_table(spark, data_dir, "flows")
    table.upsert(
        0,
        lambda: extend(
            merging.deduplicate_valid_flows(flows), loaded_file="source_file"
        ),
    )
    incoming_df = captures.typed_rows(
        read_captures(spark, data_dir, csv_dir, quoted),
        read_raw_layout(spark, data_dir),
    )
    incoming_df = incoming_df.withColumnRenamed("row_no", "flow_id")
    table.upsert(
        table.latest_version() + 1,
        lambda: merging.get_upsert_records(incoming_df, table.lookup),
    )
    return aggregate_by(
        table.read(),
        ["source_file", "label"],
        n_records="count(*)",
        n_inserted="count_if(loaded_file IS NULL)",
        n_moved="count_if(loaded_file <> source_file)",
    )
