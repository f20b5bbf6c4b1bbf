"""Tests for Spark session defaults and concurrent job execution."""

from threading import Barrier

import pytest

from grantmill.session import run_concurrently, start_session


def test_defaults_apply_without_overriding_explicit_config(spark, configure):
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    assert start_session().conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"


def test_jobs_run_concurrently_and_return_results_in_input_order(spark):
    barrier = Barrier(3, timeout=30)

    def job(name):
        barrier.wait()
        return name.upper()

    assert list(run_concurrently(spark, job, "cab").items()) == [
        ("c", "C"),
        ("a", "A"),
        ("b", "B"),
    ]


def test_error_is_raised_after_all_jobs_finish(spark):
    results = []

    def job(name):
        if name == "bad":
            raise OSError("disk full")
        results.append(spark.range(10).count())

    with pytest.raises(OSError, match="disk full"):
        run_concurrently(spark, job, ["bad", "good"])
    assert results == [10]
