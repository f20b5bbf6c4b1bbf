"""Load clean tables from the warehouse if available, falling back to views over the feeds."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from grantmill.cleaning import rules
from grantmill.sources.feeds import FeedLoader, open_feeds
from grantmill.sources.files import exists
from grantmill.sources.warehouse import Warehouse
from grantmill.tables import Tables


class FeedTables(Tables):
    """Clean tables computed lazily from the feeds, skipping steps a query does not need."""

    def __init__(self, feeds: FeedLoader):
        super().__init__(partial(rules.clean_table, feeds))
        self._feeds = feeds

    @cached_property
    def grants(self) -> DataFrame:
        """Deduplicated grants, skipping the joins to abstracts and applications."""
        deduplicated = rules.deduplicate_grants(self._feeds("patent_feed"))
        return deduplicated.withColumn("year", year("grant_date"))

    @cached_property
    def inventor_mentions(self) -> DataFrame:
        """Patent-inventor links without deduplication, which avoids a shuffle."""
        return rules.inventor_mentions(self._feeds("inventor_feed"))

    @cached_property
    def owner_mentions(self) -> DataFrame:
        """Patent-owner links without deduplication, which avoids a shuffle."""
        return rules.owner_mentions(self._feeds("assignee_feed"))


def clean_tables(spark: SparkSession, feed_dir: str) -> Tables:
    """Return the clean tables as views over a directory of Parquet feeds."""
    return FeedTables(open_feeds(spark, feed_dir, rules.REQUIRED_COLUMNS))


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Load the clean tables from ``data_dir``, a warehouse or a directory of Parquet feeds."""
    warehouse = Warehouse(spark, data_dir)
    if exists(spark, warehouse.path("tables")):
        return warehouse.tables()
    return clean_tables(spark, data_dir)
