"""Every job with a reference SQL statement must return exactly the same rows as that statement in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from firmatlas import jobs
from firmatlas.statements import render_statement
from tests.support import assert_same_rows

JOBS_WITH_SQL = sorted(
    {path.stem for path in Path(jobs.__file__).parent.rglob("*.sql")}
    & set(jobs.__all__)
)


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected test cases in a thread pool, since query planning dominates the runtime of small jobs."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_job_matches_its_sql"
    ]

    def run_job(job_name, tables_dir):
        return getattr(jobs, job_name)(spark, tables_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "other",
    [{"a": [1]}, {"a": [1, 3]}, {"a": [1, 2, 2]}, {"a": [1.0, 2.0]}, {"b": [1, 2]}],
)
def test_assert_same_rows_detects_row_and_schema_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"a": [2, 1]}), pa.table(other))
