"""Entry points for multi-step jobs that run on a directory of Parquet feeds.

Each job writes its tables under ``out_dir``, which defaults to a new shared scratch directory.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.cleaning.views import clean_tables
from grantmill.operators.totals import union_all
from grantmill.plans.deliveries import MergedPatents, PatentsByYear
from grantmill.session import run_concurrently
from grantmill.sources.feeds import read_feed
from grantmill.sources.scratch import new_scratch_path
from grantmill.sources.warehouse import Warehouse


def _store_clean_tables(
    warehouse: Warehouse, feed_dir: str, table_names: Iterable[str]
) -> None:
    """Clean Parquet feeds and save them as warehouse tables, skipping the intermediate CSV step."""
    tables = clean_tables(warehouse.spark, feed_dir)
    run_concurrently(
        warehouse.spark,
        lambda name: warehouse.save(name, tables.open_table(name)),
        table_names,
    )


def merge_patent_updates(
    spark: SparkSession, feed_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the patents, merge ``patent_updates``, and return each patent with its change type."""
    patent_table = MergedPatents(spark, out_dir or new_scratch_path(spark, "merged"))
    patent_table.create(read_feed(spark, feed_dir, "patent_feed"))
    return patent_table.merge(read_feed(spark, feed_dir, "patent_updates"))


def refresh_changed_years(
    spark: SparkSession, feed_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the patents by year, merge ``patent_updates``, and report the rewritten partitions."""
    patent_table = PatentsByYear(spark, out_dir or new_scratch_path(spark, "by-year"))
    patent_table.create(read_feed(spark, feed_dir, "patent_feed"))
    return patent_table.merge(read_feed(spark, feed_dir, "patent_updates"))
