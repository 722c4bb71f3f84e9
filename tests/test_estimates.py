"""Tests that approximate jobs stay within their error bounds and correlations are numerically stable."""

import numpy as np
import pandas as pd
import pytest
from flowsentry.operators.quantiles import approximate_quantiles
from flowsentry.plans import exploration, exploration_sql, monitoring
from flowsentry.plans.common_sql import LOGGED_FLOWS_CTE, REVIEWED_FLOWS_CTE
from tests.comparison import run_sql

parametrize_data_dirs = pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])


def assert_rank_within(
    values: np.ndarray, estimate: float, level: float, rank_error: float
) -> None:
    assert estimate in values
    assert (values < estimate).sum() <= (level + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (level - rank_error) * len(values) - 1


def brute_force_average_precision(scores: np.ndarray, is_positive: np.ndarray) -> float:
    return np.mean(
        [is_positive[scores >= score].mean() for score in scores[is_positive]]
    )


@parametrize_data_dirs
def test_approx_measure_quantiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    flows = run_sql("SELECT * FROM flows", data_dir).to_pandas()
    rows = exploration.approx_measure_quantiles(spark, data_dir).collect()
    assert len(rows) == 77 * 5
    for row in rows:
        values = flows[row.measure].to_numpy(np.float64)
        values = values[np.isfinite(values)]
        assert row.n_finite == len(values)
        assert_rank_within(values, row.estimate, row.quantile_level, 0.001)


def test_approx_quantiles_are_within_rank_error_when_input_exceeds_sketch_size(spark):
    n_values = 2_000_003
    levels = [0.005, 0.5, 0.99]
    rank_error = 0.001
    # Use a permutation of range(n_values) so that each value equals its rank.
    values = spark.range(n_values).selectExpr(
        f"double(id * 1234567 % {n_values}) AS value"
    )
    estimates = approximate_quantiles(values, [], levels, rank_error).first().quantiles
    errors = np.abs(np.array(estimates) / n_values - levels)
    assert 2 / n_values < errors.max() <= rank_error


@parametrize_data_dirs
def test_approx_duplicate_share_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = (
        run_sql(exploration_sql.DUPLICATE_IMPACT, data_dir)
        .to_pandas()
        .set_index("label")
    )
    exact.loc["ALL LABELS"] = exact.sum()
    rows = exploration.approx_duplicate_share(spark, data_dir).collect()
    assert len(rows) == len(exact)
    for row in rows:
        assert row.n_flows == exact.n_flows[row.label]
        assert row.distinct_estimate == pytest.approx(
            exact.n_distinct[row.label], rel=0.05, abs=2
        )


@parametrize_data_dirs
def test_approx_section_thresholds_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    benign = run_sql(
        f"WITH {LOGGED_FLOWS_CTE} SELECT * FROM logged WHERE assigned_class = 'BENIGN'",
        data_dir,
    ).to_pandas()
    scores_by_section = benign.groupby(
        benign.source_file.str.split(".").str[0]
    ).forest_score
    rows = monitoring.approx_detector_cuts(spark, data_dir).collect()
    assert len(rows) == 3 * len(scores_by_section)
    for row in rows:
        scores = scores_by_section.get_group(row.day_section).to_numpy()
        assert row.n_flows == len(scores)
        assert_rank_within(scores, row.cut_estimate, row.budget_pct / 100, 0.0005)


@parametrize_data_dirs
def test_approx_daily_average_precision_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    flows = run_sql(
        f"WITH {REVIEWED_FLOWS_CTE} SELECT *, true_label <> 'BENIGN' AS attack FROM reviewed",
        data_dir,
    ).to_pandas()
    flows_by_date = flows.groupby(flows.flow_time.dt.date)
    rows = monitoring.approx_average_precision(spark, data_dir).collect()
    assert len(rows) == flows_by_date.attack.any().sum()
    for row in rows:
        daily_flows = flows_by_date.get_group(row.flow_date)
        assert (row.n_flows, row.n_attack) == (
            len(daily_flows),
            daily_flows.attack.sum(),
        )
        exact = brute_force_average_precision(
            daily_flows.attack_prob.to_numpy(), daily_flows.attack.to_numpy()
        )
        assert row.ap_estimate == pytest.approx(exact, abs=0.01)
