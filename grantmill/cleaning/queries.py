"""Cleaning jobs and data quality checks for a directory of Parquet feeds.

Jobs that write output use the warehouse at ``out_dir``, which defaults to a new shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from grantmill.cleaning import quality
from grantmill.cleaning.views import clean_tables
from grantmill.operators.totals import union_all
from grantmill.session import run_concurrently
from grantmill.sources.feeds import open_feeds, read_raw_feed
from grantmill.sources.warehouse import Warehouse


def _build_and_save_table(
    spark: SparkSession, feed_dir: str, out_dir: str | None, table: str
) -> DataFrame:
    return Warehouse(spark, out_dir).save(
        table, clean_tables(spark, feed_dir).open_table(table)
    )


def clean_patents(
    spark: SparkSession, feed_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save ``patents``: one typed row per non-withdrawn patent."""
    return _build_and_save_table(spark, feed_dir, out_dir, "patents")


def clean_inventors(
    spark: SparkSession, feed_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save ``inventors``: one row per inventor, with name and location."""
    return _build_and_save_table(spark, feed_dir, out_dir, "inventors")


def inventor_links(
    spark: SparkSession, feed_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save ``patent_inventors``: patent-inventor links with sequence numbers."""
    return _build_and_save_table(spark, feed_dir, out_dir, "patent_inventors")


def clean_companies(
    spark: SparkSession, feed_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save ``companies``: one row per patent owner, with name, type and country."""
    return _build_and_save_table(spark, feed_dir, out_dir, "companies")


def company_links(
    spark: SparkSession, feed_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save ``patent_companies``: patent-owner links with sequence numbers."""
    return _build_and_save_table(spark, feed_dir, out_dir, "patent_companies")


def clean_cpc(
    spark: SparkSession, feed_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save ``cpc_classifications``: CPC codes labelled with their technology area."""
    return _build_and_save_table(spark, feed_dir, out_dir, "cpc_classifications")


def primary_cpc(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return one primary CPC classification per patent."""
    return clean_tables(spark, feed_dir).primary_cpc


def feed_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute the null count, distinct count and maximum length for every feed column."""
    return quality.profile(open_feeds(spark, feed_dir))


def rejected_rows(
    spark: SparkSession, feed_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected records and raise ``RuntimeError`` if row counts do not reconcile."""
    feeds = open_feeds(spark, feed_dir)
    warehouse = Warehouse(spark, out_dir)

    def quarantine(name: str) -> DataFrame:
        raw_feed = read_raw_feed(spark, feed_dir, name)
        return warehouse.quarantine(name, quality.get_rejected_records(name, raw_feed))

    rejected = run_concurrently(spark, quarantine, quality.CLEAN_TABLE_BY_FEED)
    reconciliation = union_all(
        quality.reconcile(feeds, name, rejected[name]) for name in rejected
    ).collect()
    warehouse.report_figures("reconciliation", reconciliation)
    if unreconciled_feeds := [row.feed for row in reconciliation if not row.balanced]:
        raise RuntimeError(
            f"records are unaccounted for in {', '.join(unreconciled_feeds)}"
        )
    return union_all(
        df.select(lit(name).alias("feed"), "line_no", "reason")
        for name, df in rejected.items()
    )


def feed_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count records read, kept and rejected for each main feed, without writing output."""
    feeds = open_feeds(spark, feed_dir)
    return union_all(
        quality.reconcile(feeds, name, quality.get_rejected_records(name, feeds(name)))
        for name in quality.CLEAN_TABLE_BY_FEED
    )


def key_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count orphaned links, duplicate pairs, and patents with no lead or multiple leads."""
    return quality.audit_keys(open_feeds(spark, feed_dir))


def inventor_conflicts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find inventors with conflicting names or countries, which keep-first deduplication masks."""
    feeds = open_feeds(spark, feed_dir)
    return quality.conflicting_inventors(feeds("inventor_feed"), feeds("location_feed"))


def unparseable_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Profile the formats of grant and filing dates that cleaning silently sets to null."""
    return quality.profile_unparseable_dates(open_feeds(spark, feed_dir))
