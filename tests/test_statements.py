"""Check that every job with a reference SQL query matches that query's result in DuckDB."""

import pytest

from tests.support.rows import assert_matches_sql, run_checks_concurrently
from tests.support.shops import generate_edge_case_tables, write_shop
from tillhouse.jobs import discover_jobs, get_reference_sql

JOBS = {name: job for name, job in discover_jobs().items() if get_reference_sql(job)}


@pytest.fixture(scope="module")
def comparisons(request, spark, strained_spark, sample_shop, tmp_path_factory):
    shops = {
        "sample": (spark, sample_shop),
        "odd": (
            strained_spark,
            write_shop(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()),
        ),
        "empty": (spark, write_shop(tmp_path_factory.mktemp("empty"))),
    }

    def check_job(name, shop):
        session, source_dir = shops[shop]
        assert_matches_sql(
            JOBS[name](session, source_dir), get_reference_sql(JOBS[name]), source_dir
        )

    yield from run_checks_concurrently(request, check_job)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("shop", ["sample", "odd", "empty"])
def test_job_matches_reference_sql(request, comparisons, name, shop):
    comparisons[request.node.name].result()
