"""A small, self-contained store of result and summary tables for dashboards and reports.

Each publish writes a numbered version that becomes visible only once committed. Readers therefore
get a consistent snapshot of all tables, even if a later write is in progress or was interrupted.
"""

from pyspark.sql import SparkSession

from grantmill.errors import MissingInputError
from grantmill.reports.results import ANALYSES, ResultLoader
from grantmill.session import run_concurrently
from grantmill.sources.files import (
    list_committed_versions,
    next_version_path,
    write_text,
)
from grantmill.sources.warehouse import Warehouse


def publish_results(
    spark: SparkSession, load_result: ResultLoader, store_path: str
) -> Warehouse:
    """Copy all result tables and the summary to a new version in ``store_path``, and return it."""
    snapshot = Warehouse(spark, next_version_path(spark, _versions_path(store_path)))
    run_concurrently(
        spark, lambda name: snapshot.save(name, load_result(name)), ANALYSES
    )
    write_text(spark, snapshot.path("_SUCCESS"), "")
    return snapshot


def is_published(spark: SparkSession, store_path: str) -> bool:
    """Return whether ``store_path`` contains a committed version."""
    return bool(list_committed_versions(spark, _versions_path(store_path)))


def open_latest_version(spark: SparkSession, store_path: str) -> Warehouse:
    """Open the latest committed version as a warehouse containing only results."""
    if not (
        version_paths := list_committed_versions(spark, _versions_path(store_path))
    ):
        raise MissingInputError(f"nothing has been published to {store_path}")
    return Warehouse(spark, version_paths[-1])


def _versions_path(store_path: str) -> str:
    return f"{store_path.rstrip('/')}/editions"
