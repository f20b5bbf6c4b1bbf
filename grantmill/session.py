"""Create the Spark session and run independent jobs on it concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A refresh compiles a few hundred stages, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Only one application uses the session, so generated classes need no separate class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only when neither the cluster nor the caller has set a value.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins on inventors, assignees and patents rely on AQE to split partitions skewed by hot keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every build-side partition fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    spark_conf = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("grantmill").config(map=spark_conf)
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(
    spark: SparkSession, job: Callable[[str], T], names: Iterable[str]
) -> dict[str, T]:
    """Run ``job`` concurrently for each name, so straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish, then raises the first failure, if any, in the order of ``names``.
    """
    names = list(names)
    with on_demand(spark, job, names) as get_result:
        return {name: get_result(name) for name in names}


@contextmanager
def on_demand(
    spark: SparkSession, job: Callable[[str], T], names: Iterable[str]
) -> Iterator[Callable[[str], T]]:
    """Submit ``job`` for each name and yield a function that blocks on a single job's result."""
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }
        yield lambda name: futures[name].result()
