"""Tests that every job with a SQL equivalent matches DuckDB on the supplied, edge-case and empty datasets."""

import importlib
import pkgutil
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from flowsentry import plans, streaming
from flowsentry.cli import get_flow_jobs
from tests.comparison import assert_same_rows, run_sql

JOBS = get_flow_jobs()
STATEMENTS = {
    name.lower(): sql
    for package in (plans, streaming)
    for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    if module.name.endswith("_sql")
    for name, sql in vars(importlib.import_module(module.name)).items()
    if name.lower() in JOBS
}
# condense_experiment_results raises when there are no runs; that case is tested separately.
CASES = [
    (name, folder)
    for folder in ("data_dir", "awkward_dir", "empty_dir")
    for name in STATEMENTS
    if (name, folder) != ("condense_experiment_results", "empty_dir")
]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future for each selected case. These small jobs spend most of their time waiting, so run concurrently."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_job_matches_sql"
    ]

    def run_job(name: str, data_dir: str) -> pa.Table:
        return JOBS[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_job_matches_sql(request, results, name, folder):
    expected = run_sql(STATEMENTS[name], request.getfixturevalue(folder))
    assert expected.num_rows or folder == "empty_dir"
    assert_same_rows(results[name, folder].result(), expected)


@pytest.mark.parametrize(("a", "b"), [(2, None), (2, 1.00001), (1, 1.0)])
def test_assert_same_rows_detects_differences(a, b):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"a": [2, 1], "b": [1.0, 0.5]}),
            pa.table({"a": [1, a], "b": [0.5, b]}),
        )
