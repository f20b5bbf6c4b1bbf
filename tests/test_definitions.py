"""Check that each job with a SQL definition returns the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from grantmill.catalog import QUERIES
from grantmill.definitions import get_sql_definition, has_sql_definition
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(spark, request):
    """Compare the selected jobs with their SQL definitions on one feed directory. Jobs run
    concurrently because each is too small to use all cores."""
    feed_dir = request.getfixturevalue(request.param)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if hasattr(item, "callspec")
        and item.callspec.params.get("comparisons") == request.param
    ]

    def check_job(name):
        assert_matches_sql(
            QUERIES[name](spark, feed_dir), feed_dir, get_sql_definition(name)
        )

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(check_job, name) for name in selected_jobs}


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_definition(name)])
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not has_sql_definition(name)]
)
def test_job_without_sql_definition_returns_no_rows_for_empty_feeds(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).isEmpty()
