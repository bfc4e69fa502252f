"""Tests that each job with a reference SQL query returns the same result as that query."""

from itertools import groupby

import pytest

from oddslens.jobs import discover_jobs
from oddslens.plans import response_steps, wallet_steps
from oddslens.sources.tables import SCHEMAS
from tests.building import deliver
from tests.comparing import assert_tables_equal, check_jobs_in_parallel, run_sql, sql_of

JOBS_BY_MODULE = {
    module: list(jobs)
    for module, jobs in groupby(
        discover_jobs().values(), lambda job: job.__module__.split(".")[-1]
    )
}
MODULES_WITH_SQL = [
    module for module, jobs in JOBS_BY_MODULE.items() if any(map(sql_of, jobs))
]
END_TO_END_MODULES = [
    module for module in JOBS_BY_MODULE if not module.endswith("_steps")
]
# Even on empty input, these jobs make one leaderboard request and list ten features, respectively.
EMPTY_INPUT_ROW_COUNTS = {"fetch_study_inputs": 1, "feature_pnl_correlation": 10}


@pytest.mark.parametrize("module", MODULES_WITH_SQL)
def test_jobs_match_sql_on_sample_tables(spark, small, module):
    def check(job):
        assert_tables_equal(job(spark, small), run_sql(sql_of(job), small))

    check_jobs_in_parallel(filter(sql_of, JOBS_BY_MODULE[module]), check)


@pytest.mark.usefixtures("tiny_slices", "tiny_groups")
@pytest.mark.parametrize(
    "module", [module for module in MODULES_WITH_SQL if module in END_TO_END_MODULES]
)
def test_jobs_match_sql_on_edge_cases_with_all_keys_treated_as_skewed(
    spark, awkward, module
):
    def check(job):
        expected = run_sql(sql_of(job), awkward)
        assert expected.num_rows > 0
        assert_tables_equal(job(spark, awkward), expected)

    check_jobs_in_parallel(filter(sql_of, JOBS_BY_MODULE[module]), check)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return deliver(tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS})


@pytest.mark.parametrize("module", END_TO_END_MODULES)
def test_jobs_handle_empty_tables(spark, empty, module):
    def check(job):
        assert len(job(spark, empty).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
            job.__name__, 0
        )

    check_jobs_in_parallel(JOBS_BY_MODULE[module], check)


@pytest.mark.parametrize(
    "job", [response_steps.sort_series, wallet_steps.sort_by_wallet]
)
def test_sorted_jobs_match_sql_row_order(spark, tiny, job):
    actual = job(spark, tiny).toArrow()
    expected = run_sql(sql_of(job), tiny)
    assert actual.select([0, 1]).to_pylist() == expected.select([0, 1]).to_pylist()
