"""Manage the tables, exports and reports that jobs store under one output directory."""

import json
import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

from grantmill.errors import MissingInputError
from grantmill.operators.ranking import to_sort_columns
from grantmill.schemas import (
    CLEAN_TABLE_SCHEMAS,
    LINK_SORT_ORDER,
    RESULT_SORT_ORDER,
    RESULT_TABLE_SCHEMAS,
    SUMMARY_TABLE,
    SUMMARY_SCHEMA,
)
from grantmill.sources.delimited import write_delimited
from grantmill.sources.feeds import create_empty_df
from grantmill.sources.files import (
    list_committed_versions,
    next_version_path,
    write_text,
)
from grantmill.sources.scratch import new_scratch_path, write_and_read
from grantmill.tables import Tables

log = logging.getLogger(__name__)

SCHEMAS = {**CLEAN_TABLE_SCHEMAS, **RESULT_TABLE_SCHEMAS}
_STORED_SCHEMAS = {**SCHEMAS, SUMMARY_TABLE: SUMMARY_SCHEMA}


class Warehouse:
    """Named Parquet tables under ``root``, along with their input and output files.

    ::

        landed/<feed>.parquet   ingested feeds, with typed columns and line numbers
        clean/<table>           clean datasets, as CSV compressed with ``clean_compression``
        tables/<table>/v<n>     clean tables, results and totals; the latest commit is current
        exports/<result>        results as CSV, in display order
        quarantine/<feed>       rejected records
        reports/                JSON and text reports, and job metrics

    If ``root`` is omitted, a new directory under ``spark.checkpoint.dir`` is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        clean_compression: str | None = "gzip",
    ):
        self.spark = spark
        self.clean_compression = clean_compression
        self.root = root or new_scratch_path(spark, "warehouse")

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([self.root.rstrip("/"), *parts])

    def has(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self.location(name) is not None

    def location(self, name: str) -> str | None:
        """Return the path of the table's latest committed version, or ``None``."""
        return next(
            reversed(list_committed_versions(self.spark, self.path("tables", name))),
            None,
        )

    def superseded(self) -> list[str]:
        """List the paths of superseded versions, which can be expired once their readers finish."""
        paths_per_table = (
            list_committed_versions(self.spark, self.path("tables", name))
            for name in _STORED_SCHEMAS
        )
        return [
            path for version_paths in paths_per_table for path in version_paths[:-1]
        ]

    def require(self, names: Iterable[str]) -> None:
        """Raise ``MissingInputError`` if any of the given tables are missing, listing them all."""
        missing = [name for name in names if not self.has(name)]
        if missing:
            raise MissingInputError(f"missing from {self.root}: {', '.join(missing)}")

    def save(self, name: str, df: DataFrame, mode: str = "overwrite") -> DataFrame:
        """Write a table and return the stored copy. ``mode`` is a Spark save mode.

        Overwriting creates a new version, so the previous one stays readable during the write.
        """
        df = df.to(_STORED_SCHEMAS[name])
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        if mode != "overwrite" and (current_path := self.location(name)):
            return write_and_read(df, current_path, mode, compression=codec)
        version_path = next_version_path(self.spark, self.path("tables", name))
        return write_and_read(df, version_path, compression=codec)

    def table(self, name: str) -> DataFrame:
        """Read a stored table. Raise ``MissingInputError`` if it does not exist."""
        if (table_path := self.location(name)) is None:
            raise MissingInputError(f"missing from {self.root}: {name}")
        return self.spark.read.schema(_STORED_SCHEMAS[name]).parquet(table_path)

    def result(self, name: str) -> DataFrame:
        """Read a result, or return an empty DataFrame if not yet built. Other errors propagate."""
        return (
            self.table(name)
            if self.has(name)
            else create_empty_df(self.spark, _STORED_SCHEMAS[name])
        )

    def tables(self) -> Tables:
        """Return the stored clean tables as the ``Tables`` input that every analysis takes."""
        return Tables(self.table)

    def save_clean_csv(self, name: str, df: DataFrame) -> int:
        """Write a clean dataset as CSV, overwriting previous output, and return the row count."""
        df = df.to(CLEAN_TABLE_SCHEMAS[name])
        output_dir = self.path("clean", name)
        if name in LINK_SORT_ORDER:
            df = df.sortWithinPartitions(*LINK_SORT_ORDER[name])
        return write_delimited(
            df, output_dir, replace=True, compression=self.clean_compression
        )

    def export(self, name: str) -> int:
        """Export a stored result as a single CSV file in display order and return the row count.

        Results fit in one file: each is a top-N list or has one row per year, country or area.
        """
        sorted_df = (
            self.table(name)
            .coalesce(1)
            .sortWithinPartitions(*to_sort_columns(RESULT_SORT_ORDER[name]))
        )
        return write_delimited(sorted_df, self.path("exports", name), replace=True)

    def quarantine(self, feed: str, df: DataFrame) -> DataFrame:
        """Write a feed's rejected records to quarantine, overwriting the previous ones."""
        return write_and_read(df, self.path("quarantine", feed), "overwrite")

    def report_figures(self, name: str, metrics: Iterable[Row]) -> None:
        """Log a small set of job metrics and save them as a JSON report."""
        records = [row.asDict() for row in sorted(metrics)]
        log.info("%s: %s", name, records)
        write_text(
            self.spark,
            self.path("reports", f"{name}.json"),
            json.dumps(records, indent=2),
        )

    def register_views(self) -> None:
        """Register each stored table as a temporary view in this session."""
        for name in _STORED_SCHEMAS:
            if self.has(name):
                self.table(name).createOrReplaceTempView(name)

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query against the stored tables."""
        self.register_views()
        return self.spark.sql(query)

    def publish(self, database: str) -> None:
        """Register the stored tables as external catalog tables, for other tools to query."""
        self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
        catalog = self.spark.catalog
        for name in filter(self.has, _STORED_SCHEMAS):
            qualified_name = f"{database}.{name}"
            table_path = self.location(name)
            if catalog.tableExists(qualified_name):
                self.spark.sql(
                    "ALTER TABLE IDENTIFIER(?) SET LOCATION ?",
                    [qualified_name, table_path],
                )
            else:
                catalog.createTable(
                    qualified_name, table_path, "parquet", _STORED_SCHEMAS[name]
                )
            catalog.refreshTable(qualified_name)
