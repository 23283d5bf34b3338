"""Test that jobs match their reference SQL, where available, and all handle empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import write_snapshot
from tests.comparison import PARTIAL_SQL_REFERENCES, assert_matches_reference_sql
from windvane.plans.catalogue import JOBS
from windvane.plans.statements import has_statement

JOBS_WITH_REFERENCE_SQL = [
    name for name in JOBS if has_statement(name) or name in PARTIAL_SQL_REFERENCES
]


@pytest.fixture(scope="module")
def folders(small, awkward, tmp_path_factory):
    empty = write_snapshot(tmp_path_factory.mktemp("empty"))
    return {"small": small, "awkward": awkward, "empty": empty}


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Yield futures for the selected cases, run concurrently as planning dominates small jobs."""

    def run_job(snapshot: str, name: str):
        return JOBS[name](spark, str(folders[snapshot])).toArrow()

    items = request.session.items
    cases = [item.callspec.params for item in items if item.module is request.module]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["snapshot"], case["name"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("snapshot", ["awkward", "small"])
def test_job_matches_reference_sql(results, folders, snapshot, name):
    result = results[snapshot, name].result()
    assert_matches_reference_sql(name, result, folders[snapshot])
    assert result.num_rows > 0


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("snapshot", ["empty"])
def test_job_returns_no_rows_for_empty_tables(results, snapshot, name):
    assert results[snapshot, name].result().num_rows == 0
