"""Tests comparing each job with its reference SQL on generated and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import generate_edge_case_tables
from tests.compare import assert_tables_equal, run_sql
from tests.rows import write_landing
from tickerloom.plans.catalog import (
    discover_jobs,
    build_standalone_sql,
    load_sql_statements,
)

JOBS_WITH_SQL = sorted(discover_jobs().keys() & load_sql_statements().keys())


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, tmp_path_factory):
    """Run the selected comparisons concurrently, since small jobs leave most cores idle."""
    edge_case_landing = write_landing(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )
    landing_dirs = {"generated": sample, "awkward": edge_case_landing}

    def assert_job_matches_sql(landing, name):
        expected = run_sql(landing_dirs[landing], build_standalone_sql(name))
        assert expected.num_rows > 0
        assert_tables_equal(
            discover_jobs()[name](spark, landing_dirs[landing]), expected
        )

    selected_cases = [
        item.callspec for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            case.id: pool.submit(assert_job_matches_sql, **case.params)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("landing", ["generated", "awkward"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, landing):
    comparisons[f"{name}-{landing}"].result()
