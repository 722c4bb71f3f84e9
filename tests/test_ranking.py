"""Tests for distributed row numbers, running totals and quantiles against pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest

from flowsentry.functions.sql import literal, value_bucket
from flowsentry.operators.frames import (
    broadcast_if_small,
    collect_bounded,
    aggregate_by,
)
from flowsentry.operators.quantiles import exact_quantiles
from flowsentry.operators.ranking import with_global_row_number, with_running_totals


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Return skewed data with some null keys and a hot key covering about two thirds of the rows."""
    rng = np.random.default_rng(0)
    keys = rng.choice(["hot"] * 8 + ["a", "b", "z", None], 3000)
    return pd.DataFrame(
        {"key": keys, "id": rng.permutation(3000), "amount": rng.integers(-5, 9, 3000)}
    )


def test_rows_are_numbered_across_partitions(spark, skewed):
    numbered = with_global_row_number(
        spark.createDataFrame(skewed).repartition(7), ["amount DESC", "id"], "no"
    ).toPandas()
    assert numbered.sort_values(
        ["amount", "id"], ascending=[False, True]
    ).no.tolist() == list(range(1, 3001))


def test_running_totals_continue_across_partitions(spark, skewed, many_partitions):
    result = with_running_totals(
        spark.createDataFrame(skewed), ["key"], ["id DESC"], total="amount", no="1L"
    ).toPandas()
    result = result.sort_values("id", ascending=False)
    groups = result.groupby("key", dropna=False)
    assert len(result) == len(skewed)
    assert result.total.tolist() == groups.amount.cumsum().tolist()
    assert result.no.tolist() == (groups.cumcount() + 1).tolist()


def test_hot_key_is_spread_across_partitions(spark, skewed, many_partitions):
    totals = with_running_totals(
        spark.createDataFrame(skewed), ["key"], ["id"], no="1L"
    )
    numbered = with_global_row_number(
        spark.createDataFrame(skewed), ["key", "id"], "no"
    )
    for df in (totals, numbered):
        hot_key_rows = (
            df.selectExpr("key", "no", "spark_partition_id() AS task")
            .toPandas()
            .query("key == 'hot'")
        )
        assert hot_key_rows.task.value_counts(normalize=True).max() < 0.6
        assert (
            np.ptp(hot_key_rows.no) + 1
            == hot_key_rows.no.nunique()
            == len(hot_key_rows)
        )


def test_exact_quantiles_match_numpy(spark, many_partitions):
    rng = np.random.default_rng(1)
    groups = {
        "wide": rng.standard_cauchy(2001) ** 5,
        "one band": 1000 + rng.random(1500) * 1e-6,
        "tied": np.r_[np.zeros(700), -np.zeros(5), rng.random(300)],
        "extreme": np.array([-1e300, -5e-324, 5e-324, 1e39, 1e300]),
        "single": np.array([4.0]),
    }
    values = pd.concat(
        pd.DataFrame({"key": key, "value": group_values})
        for key, group_values in groups.items()
    )
    levels = [0.0, 0.005, 0.5, 0.9, 1.0]
    rows = exact_quantiles(spark.createDataFrame(values), ["key"], levels).collect()
    assert len(rows) == len(groups)
    for row in rows:
        assert row.n_values == len(groups[row.key])
        np.testing.assert_allclose(
            row.quantiles, np.quantile(groups[row.key], levels), rtol=1e-13
        )


def test_value_buckets_are_non_decreasing(spark):
    magnitudes = np.r_[0, np.logspace(-320, 308, 4000)]
    values = pd.DataFrame({"value": np.r_[-magnitudes, magnitudes]})
    buckets = (
        spark.createDataFrame(values)
        .selectExpr("value", f"{value_bucket('value')} AS band")
        .toPandas()
    )
    assert buckets.sort_values("value").band.is_monotonic_increasing


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "{braces}",
        0.1,
        5e-324,
        -np.inf,
        2**40,
        [1.5, 2.0],
        None,
    ]
    row = aggregate_by(
        spark.range(1),
        [],
        **{f"value_{i}": literal(value) for i, value in enumerate(values)},
    ).first()
    assert list(row) == values


def test_collect_and_broadcast_respect_row_limits(spark):
    with pytest.raises(ValueError, match="at most 9 rows"):
        collect_bounded(spark.range(10), 9)
    df = spark.range(10)
    assert broadcast_if_small(df, 9) is df
    assert broadcast_if_small(df, 10) is not df
