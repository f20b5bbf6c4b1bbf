"""Check that sketch-based estimates stay within their documented error bounds."""

import pytest

from grantmill.analytics import estimates, queries
from grantmill.tables import Tables
from tests.compare import query_duckdb, rows_of


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def feed_dir(request):
    return request.getfixturevalue(request.param)


def test_active_inventors(spark, feed_dir):
    sql = """
        SELECT country, period, count(DISTINCT inventor_id)
        FROM (SELECT *, unnest(range(year, year + 5)) AS period
              FROM ${team_members} JOIN ${clean_patents} USING (patent_id))
        JOIN ${clean_inventors} USING (inventor_id)
        WHERE country IS NOT NULL AND period BETWEEN 1980 AND 2025
        GROUP BY ALL"""
    exact = {
        (country, year): n
        for country, year, n in query_duckdb(feed_dir, sql).fetchall()
    }
    rows = rows_of(queries.approx_active_inventors(spark, feed_dir))
    assert {(country, year): n for country, year, n in rows} == pytest.approx(
        exact, rel=0.03
    )


def test_grant_lag_quantiles(spark, feed_dir):
    sql = """
        SELECT cpc_subclass, list(grant_date - filing_date)
        FROM ${patent_subclasses} JOIN ${clean_patents} USING (patent_id)
        WHERE grant_date >= filing_date
        GROUP BY ALL"""
    exact = dict(query_duckdb(feed_dir, sql).fetchall())
    rows = rows_of(queries.approx_grant_lag_quantiles(spark, feed_dir))
    assert [row[:2] for row in rows] == sorted(
        (code, len(lags)) for code, lags in exact.items()
    )
    for subclass, patent_count, *estimated_lags in rows:
        lags = exact[subclass]
        assert estimated_lags == sorted(estimated_lags) and set(estimated_lags) <= set(
            lags
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimated_lags, strict=True):
            assert (
                sum(lag < estimate for lag in lags) / patent_count <= quantile + 0.005
            )
            assert (
                sum(lag <= estimate for lag in lags) / patent_count >= quantile - 0.005
            )


def assert_frequency_estimates(estimated, exact):
    total_rows = sum(exact.values())
    assert {
        group for group, n in exact.items() if n >= 0.001 * total_rows
    } <= estimated.keys()
    for group, estimate in estimated.items():
        assert exact[group] >= 0.0005 * total_rows
        assert abs(estimate - exact[group]) <= 0.00025 * total_rows


def test_frequent_groups(spark, feed_dir):
    sql = "SELECT cpc_group, count(*) FROM ${clean_cpc} WHERE cpc_group IS NOT NULL GROUP BY ALL"
    estimated = dict(rows_of(queries.approx_frequent_groups(spark, feed_dir)))
    assert_frequency_estimates(estimated, dict(query_duckdb(feed_dir, sql).fetchall()))


def test_frequent_groups_when_cardinality_exceeds_sketch_capacity(spark):
    codes_df = spark.range(0, 400_000, numPartitions=20).selectExpr(
        """CASE WHEN id < 200000 THEN concat('just enough ', id % 500)
                WHEN id < 219900 THEN concat('just too few ', id % 100)
                ELSE string(id) END AS cpc_group"""
    )
    estimated = dict(rows_of(estimates.frequent_groups(Tables(lambda name: codes_df))))
    assert len(estimated) == 500
    assert_frequency_estimates(
        estimated, dict(codes_df.groupBy("cpc_group").count().collect())
    )
