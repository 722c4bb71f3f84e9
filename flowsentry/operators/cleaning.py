"""Validate and deduplicate consolidated flows, and convert them to and from the storage schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from flowsentry.functions.measures import (
    DIGEST_COLUMNS,
    IS_COMPLETE,
    IS_USABLE,
    all_finite,
    digest,
    feature_vector,
    build_recode_exprs,
)
from flowsentry.functions.sql import literal, struct
from flowsentry.operators.frames import extend, aggregate_by
from flowsentry.schema import (
    INDICATORS,
    MEASURE_TYPES,
    MEASURES,
    NOT_APPLICABLE,
    RATE_MEASURES,
    RECORD_COLUMNS,
)

_PRECHECK_ROWS = 200

# The first validation rule that fails determines the flow's outcome.
OUTCOME_EXPR = f"""
    CASE WHEN {all_finite(RATE_MEASURES)} IS NOT TRUE THEN 'bad_rate'
         WHEN (flow_duration >= 0) IS NOT TRUE THEN 'bad_duration'
         WHEN {IS_COMPLETE} IS NOT TRUE THEN 'incomplete'
         ELSE 'kept' END"""


def deduplicate_flows(
    flows: DataFrame, select_exprs: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Deduplicate flows on measures and label, keeping the row with the smallest (source_file, flow_id).

    Columns: the digest, flow_id, source_file, ``select_exprs``, label, and the named aggregates.
    Duplicates are combined before the shuffle, so a flow repeated billions of times does not cause skew.
    """
    keyed = flows.selectExpr(
        *(f"{sql} AS {name}" for name, sql in digest().items()),
        "struct(source_file, flow_id) AS _origin",
        f"struct({', '.join(['flow_id', 'source_file', *select_exprs, 'label'])}) AS _flow",
    )
    groups = aggregate_by(
        keyed, DIGEST_COLUMNS, _first="min_by(_flow, _origin)", **aggregates
    )
    return groups.selectExpr(*DIGEST_COLUMNS, "_first.*", *aggregates)


def clean(flows: DataFrame, select_exprs: Sequence[str] = MEASURES) -> DataFrame:
    """Return deduplicated flows that have a label, finite measures and a non-negative duration.

    Only ``select_exprs`` are shuffled and returned alongside flow_id, source_file and label.
    """
    return deduplicate_flows(flows.filter(IS_USABLE), select_exprs).drop(
        *DIGEST_COLUMNS
    )


def deduplicate_and_validate(flows: DataFrame) -> DataFrame:
    """Deduplicate all flows, including invalid ones, and add the validation ``outcome``."""
    return extend(
        deduplicate_flows(flows, MEASURES).drop(*DIGEST_COLUMNS), outcome=OUTCOME_EXPR
    )


def deduplicate_and_featurize(flows: DataFrame) -> DataFrame:
    """Like ``deduplicate_and_validate``, but replace the measures with ``features`` and add n_copies."""
    return deduplicate_flows(
        flows,
        [f"{feature_vector()} AS features", f"{OUTCOME_EXPR} AS outcome"],
        n_copies="count(*)",
    )


def count_outcomes(validated: DataFrame) -> DataFrame:
    """Count rows per outcome, including 'duplicate', from the output of ``deduplicate_and_featurize``."""
    outcomes = validated.selectExpr(
        "stack(2, outcome, 1L, 'duplicate', n_copies - 1) AS (outcome, n)"
    )
    return aggregate_by(outcomes, ["outcome"], n_rows="sum(n)")


def build_row_audit(flows: DataFrame, validated: DataFrame) -> DataFrame:
    """Return the outcome of every input row, with recoded window measures for retained rows.

    ``validated`` is the output of ``deduplicate_and_validate``.
    """
    exprs = build_recode_exprs({name: name for name in INDICATORS})
    columns = [column for pair in INDICATORS.items() for column in pair]
    outcomes = validated.selectExpr(
        "flow_id",
        "outcome",
        *(f"IF(outcome = 'kept', {exprs[name]}, NULL) AS {name}" for name in columns),
    )
    return (
        flows.select("flow_id", "source_file", "label")
        .join(outcomes, "flow_id", "left")
        .selectExpr(
            "flow_id",
            "source_file",
            "label",
            "coalesce(outcome, 'duplicate') AS outcome",
            *columns,
        )
    )


def with_features(flows: DataFrame) -> DataFrame:
    """Replace the measure columns with ``features``, the ordered feature vector."""
    return flows.selectExpr(
        f"* EXCEPT ({', '.join(MEASURES)})", f"{feature_vector()} AS features"
    )


def recode_window_measures(flows: DataFrame) -> DataFrame:
    """Replace the not-applicable sentinel in each window measure with 0 and add an indicator column."""
    exprs = build_recode_exprs({name: name for name in INDICATORS})
    return flows.selectExpr(
        f"* EXCEPT ({', '.join(INDICATORS)})",
        *(f"{sql} AS {name}" for name, sql in exprs.items()),
    )


def find_constant_columns(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Map each of ``columns`` with at most one distinct value to that value. Values must be finite."""
    # Most columns vary within the first few rows; only the remaining candidates need a full scan.
    sample_rows = df.take(_PRECHECK_ROWS)
    candidates = [
        name for name in columns if len({row[name] for row in sample_rows}) <= 1
    ]
    if not candidates:
        return {}
    min_values, max_values = aggregate_by(
        df,
        [],
        lowest=struct(**{name: f"min({name})" for name in candidates}),
        highest=struct(**{name: f"max({name})" for name in candidates}),
    ).first()
    return {
        name: min_values[name]
        for name in candidates
        if min_values[name] == max_values[name]
    }


def restore_measures(
    stored: DataFrame, constants: Mapping[str, float | None]
) -> DataFrame:
    """Restore all measures by reversing ``recode_window_measures`` and adding back the dropped ``constants``."""
    exprs = {
        name: (
            f"CAST({literal(constants[name])} AS {MEASURE_TYPES.get(name, 'int')})"
            if name in constants
            else name
        )
        for name in (*MEASURES, *INDICATORS.values())
    }
    for name, indicator in INDICATORS.items():
        exprs[name] = f"IF({exprs[indicator]} = 1, {NOT_APPLICABLE}, {exprs[name]})"
    return stored.selectExpr(
        "flow_id",
        "source_file",
        *(f"{exprs[name]} AS {name}" for name in MEASURES),
        "label",
    )


def assert_complete(df: DataFrame) -> None:
    """Raise ValueError if any label or measure column in the DataFrame has a missing or infinite value."""
    present_columns = set(df.columns)
    is_complete = all_finite(name for name in RECORD_COLUMNS if name in present_columns)
    if n_invalid := df.filter(f"{is_complete} IS NOT TRUE").count():
        raise ValueError(f"{n_invalid:,} rows still hold a missing or infinite value.")
