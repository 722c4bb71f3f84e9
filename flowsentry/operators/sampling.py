"""Random ordering, exact-size sampling, train/test splits and fold assignment.

Randomness comes from hashing a row's ID columns with the seed, so results don't depend on how the
input is ordered or partitioned, and task retries are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flowsentry.functions.labels import to_multiclass_label, is_attack
from flowsentry.functions.sql import literal, over
from flowsentry.operators.frames import (
    broadcast_if_small,
    extend,
    materialise,
    aggregate_by,
)
from flowsentry.operators.ranking import with_global_row_number
from flowsentry.schema import N_FOLDS, SEED

FLOW_ID = ("flow_id",)
TEST_ONE_IN = 5
HOLDOUT_ONE_IN = 10


def random_key(id_cols: Sequence[str], salt: str) -> str:
    """Return SQL for a uniform 64-bit hash of ``id_cols``. Different salts give independent values."""
    return f"xxhash64({SEED}, {literal(salt)}, {', '.join(id_cols)})"


def shuffle(
    df: DataFrame, output_col: str, id_cols: Sequence[str] = FLOW_ID
) -> DataFrame:
    """Add each row's 1-based position in a random permutation of the DataFrame."""
    return with_global_row_number(
        extend(df, _key=random_key(id_cols, "shuffle")), ["_key", *id_cols], output_col
    ).drop("_key")


def draw(
    df: DataFrame,
    size: int,
    salt: str,
    id_cols: Sequence[str] = FLOW_ID,
    population: int | None = None,
) -> DataFrame:
    """Sample exactly ``size`` rows (or all, if there are fewer) without replacement, numbered in draw_no.

    If the row count is already known, pass it as ``population`` to avoid a scan.
    """
    population = df.count() if population is None else population
    keyed_df = extend(df, _key=random_key(id_cols, salt))
    if population > size:
        keyed_df = materialise(
            keyed_df.filter(_is_sample_candidate(f"{size}", f"{population}"))
        )
    return (
        with_global_row_number(keyed_df, ["_key", *id_cols], "draw_no")
        .filter(f"draw_no <= {size}")
        .drop("_key")
    )


def draw_per_group(
    df: DataFrame,
    keys: Sequence[str],
    size: int | str,
    salt: str,
    id_cols: Sequence[str] = FLOW_ID,
) -> DataFrame:
    """Sample each group as in ``draw``. ``size`` is a number, or a column that is constant within a group."""
    group_sizes_df = broadcast_if_small(
        materialise(aggregate_by(df, keys, _population="count(*)"))
    )
    keyed_df = extend(
        df.join(group_sizes_df, list(keys)), _key=random_key([*keys, *id_cols], salt)
    )
    candidates_df = keyed_df.filter(_is_sample_candidate(f"{size}", "_population"))
    numbered_df = extend(
        candidates_df,
        draw_no=f"CAST(row_number() {over(keys, ['_key', *id_cols])} AS BIGINT)",
    )
    return numbered_df.filter(f"draw_no <= {size}").drop("_key", "_population")


def _is_sample_candidate(size: str, population: str) -> str:
    """Return a predicate for the ``size`` smallest keys plus a margin, so that only those rows are shuffled.

    With a margin of ten standard deviations, the probability of too few candidates is below 1e-20.
    """
    return f"_key / {literal(2.0**64)} + 0.5D <= ({size} + 10 * sqrt({size}) + 100) / {population}"


def draw_with_replacement(
    df: DataFrame, size: int, id_cols: Sequence[str] = FLOW_ID
) -> DataFrame:
    """Sample ``size`` rows uniformly with replacement, numbered in row_no.

    Samples row indices first, then maps the distinct indices to rows sampled without replacement.
    This gives the same distribution as an index lookup, without numbering the whole DataFrame.
    """
    population = df.count()
    index_expr = f"pmod({random_key(['id'], 'pick')}, {max(population, 1)})"
    indices_df = df.sparkSession.range(1, size + 1).selectExpr(
        "id AS row_no", f"{index_expr} AS _pick"
    )
    distinct_indices_df = with_global_row_number(
        aggregate_by(indices_df, ["_pick"]), ["_pick"], "draw_no"
    )
    sample_df = draw(df, size, "replacement", id_cols, population)
    return (
        indices_df.join(distinct_indices_df, "_pick")
        .join(sample_df, "draw_no")
        .drop("_pick", "draw_no")
    )


def replicate_rows(df: DataFrame, order_by: Sequence[str], size: int) -> DataFrame:
    """Repeat the ordered rows until there are ``size``, numbered in row_no and copy_no."""
    n_rows = max(df.count(), 1)
    numbered_df = with_global_row_number(df, order_by, "_position").filter(
        f"_position <= {size}"
    )
    replicated_df = extend(
        numbered_df, row_no=f"explode(sequence(_position, {size}L, {n_rows}L))"
    )
    return extend(replicated_df, copy_no=f"(row_no - 1) DIV {n_rows} + 1").drop(
        "_position"
    )


def assign_folds(flows: DataFrame) -> DataFrame:
    """Add a stratified fold_no. Fold sizes differ by at most one within each label, class and traffic type."""
    return extend(
        _add_stratified_index(flows), fold_no=_fold_number_expr("_seat")
    ).drop("_seat")


def split_flows(flows: DataFrame) -> DataFrame:
    """Add a subset column with an 80/20 'train'/'test' split, stratified by label.

    Training flows also get a fold_no, and 10% are marked ``held_aside`` as an early-stopping holdout.
    Both use the same stratification as the split.
    """
    split_df = extend(
        _add_stratified_index(flows),
        subset=f"IF(_seat % {TEST_ONE_IN} = 0, 'test', 'train')",
    )
    split_df = extend(
        split_df,
        _turn=f"IF(subset = 'train', _seat - _seat DIV {TEST_ONE_IN} - 1, NULL)",
    )
    # Shift the holdout position by one in each block of ten rows to spread it across all folds.
    is_holdout = f"(_turn + _turn DIV {HOLDOUT_ONE_IN} + 1) % {HOLDOUT_ONE_IN} = 0"
    return extend(
        split_df, fold_no=_fold_number_expr("_turn"), held_aside=is_holdout
    ).drop("_seat", "_turn")


def _add_stratified_index(flows: DataFrame) -> DataFrame:
    """Add a 0-based index, _seat, ordered by traffic type, class and label, then randomly within a label.

    Selecting every n-th index then yields 1/n of each stratum, rounded up or down.
    """
    stratum = f"concat_ws('/', string(CAST({is_attack()} AS INT)), coalesce({to_multiclass_label()}, ''), label)"
    keyed_df = extend(flows, _stratum=stratum, _key=random_key(FLOW_ID, "split"))
    numbered_df = with_global_row_number(
        keyed_df, ["_stratum", "_key", *FLOW_ID], "_position"
    )
    return extend(numbered_df, _seat="_position - 1").drop(
        "_stratum", "_key", "_position"
    )


def _fold_number_expr(index_col: str) -> str:
    return f"CAST({index_col} % {N_FOLDS} + 1 AS INT)"
