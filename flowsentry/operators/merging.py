"""Compute the rows to upsert into a stored clean table when new flows arrive.

``lookup`` returns the stored rows matching a DataFrame's digests, or None if nothing is stored.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from flowsentry.functions.measures import DIGEST_COLUMNS, IS_USABLE
from flowsentry.operators.cleaning import deduplicate_flows
from flowsentry.operators.frames import broadcast_if_small, extend, materialise
from flowsentry.schema import MEASURES, RECORD_COLUMNS

type Lookup = Callable[[DataFrame], DataFrame | None]


def deduplicate_valid_flows(flows: DataFrame) -> DataFrame:
    """Return each distinct valid flow with its digest and minimum source_file."""
    return deduplicate_flows(flows.filter(IS_USABLE), MEASURES).drop("flow_id")


def get_upsert_records(flows: DataFrame, lookup: Lookup) -> DataFrame:
    """Return deduplicated valid flows that are new or whose source_file sorts before the stored one.

    Existing records keep their loaded_file.
    """
    incoming = materialise(deduplicate_valid_flows(flows))
    existing = lookup(incoming).selectExpr(
        *DIGEST_COLUMNS, "source_file AS _current_file", "loaded_file"
    )
    return (
        _join_existing_records(incoming, existing)
        .filter("_current_file IS NULL OR source_file < _current_file")
        .drop("_current_file")
    )


def merge_duplicate_counts(flows: DataFrame, lookup: Lookup) -> DataFrame:
    """Merge distinct valid flows with stored matches, summing n_copies and keeping the smallest (source_file, flow_id)."""
    incoming = materialise(
        deduplicate_flows(flows.filter(IS_USABLE), MEASURES, n_copies="count(*)")
    )
    if (existing := lookup(incoming)) is None:
        return incoming
    origin = "struct(source_file, flow_id)"
    existing = existing.selectExpr(
        *DIGEST_COLUMNS, f"{origin} AS _origin", "n_copies AS _copies"
    )
    return extend(
        _join_existing_records(incoming, existing), _first=f"least({origin}, _origin)"
    ).selectExpr(
        *DIGEST_COLUMNS,
        "_first.flow_id",
        "_first.source_file",
        *RECORD_COLUMNS,
        "n_copies + coalesce(_copies, 0) AS n_copies",
    )


def _join_existing_records(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Left-join incoming flows to existing records on the digest.

    Few incoming flows are already stored, so a broadcast usually avoids a second shuffle of the wide rows.
    """
    return incoming.join(
        broadcast_if_small(materialise(existing)), DIGEST_COLUMNS, "left"
    )
