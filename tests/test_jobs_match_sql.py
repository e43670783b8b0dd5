"""Parity tests comparing each deterministic job with its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support import (
    assert_same_rows,
    append_to_table,
    run_sql,
    sample_dir,
    get_jobs_with_sql,
)
from tillhouse.sources.schemas import SCHEMAS

parametrize_jobs = pytest.mark.parametrize(
    "job, statement",
    [
        pytest.param(job, statement, id=job.__name__)
        for job, statement in get_jobs_with_sql()
    ],
)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        append_to_table(data_dir, name, [])
    return str(data_dir)


def run_selected_jobs(spark, request, data_dir):
    """Run the jobs for the selected tests that use the requesting fixture.

    Jobs run concurrently because a single job leaves most cores idle on small tables.
    """
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job=job: job(spark, data_dir).toArrow())
            for job in jobs
        }


@pytest.fixture(scope="module")
def on_samples(spark, request):
    return run_selected_jobs(spark, request, sample_dir("sf0.01"))


@pytest.fixture(scope="module")
def on_nothing(spark, request, empty_dir):
    return run_selected_jobs(spark, request, empty_dir)


@parametrize_jobs
def test_job_matches_sql_on_sample_tables(on_samples, job, statement):
    expected = run_sql(statement, sample_dir("sf0.01"))
    assert expected.num_rows
    assert_same_rows(on_samples[job].result(), expected)


@parametrize_jobs
def test_job_matches_sql_on_empty_tables(on_nothing, empty_dir, job, statement):
    assert_same_rows(on_nothing[job].result(), run_sql(statement, empty_dir))


@pytest.mark.parametrize(
    "other",
    [
        {"k": ["a", "c"], "x": [1.0, 2.0]},
        {"k": ["a", "b"], "x": [2.0, 1.0]},
        {"k": ["a", "b"], "x": [1.0, None]},
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"k": ["a", "b"], "x": [1.0, 2.0]}), pa.table(other))
