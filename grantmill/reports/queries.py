"""Reports and exports that run on a warehouse or a directory of Parquet feeds.

Each saves the results it needs to the warehouse at ``out_dir`` (by default, a new shared scratch
directory) and then builds its output from the stored results.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from grantmill.analytics import countries, patents
from grantmill.cleaning.views import open_tables
from grantmill.reports import results
from grantmill.reports.dashboard import Dashboard
from grantmill.schemas import SUMMARY_TABLE
from grantmill.sources.scratch import Scratch, materialize
from grantmill.sources.warehouse import Warehouse


def _run_analyses(
    spark: SparkSession, data_dir: str, out_dir: str | None, names: Iterable[str]
) -> Warehouse:
    """Run the named analyses and save their results, cleaning shared inputs only once."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    with Scratch(spark) as scratch:
        tables.share(
            scratch,
            grants=["patent_id", "year"],
            inventors=["inventor_id", "name", "country"],
            companies=["company_id", "name", "country"],
        )
        results.store_results(warehouse, tables, names)
    return warehouse


def dashboard_overview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the unfiltered panels: totals, US vs. China with its crossover, and country leaders."""
    required_tables = [SUMMARY_TABLE, "country_race", "country_leaders"]
    return Dashboard(
        _run_analyses(spark, data_dir, out_dir, required_tables)
    ).overview()


def recent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rows of the yearly series and the US vs. China series."""
    tables = open_tables(spark, data_dir)
    return results.combine_recent_periods(
        patents.yearly_trends(tables), countries.country_race(tables)
    )


def patent_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export one JSON record per patent, keeping nulls and empty arrays, and read them back."""
    documents_df = patents.documents(open_tables(spark, data_dir))
    path = Warehouse(spark, out_dir).path("exports", "patent_documents")
    documents_df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return spark.read.json(path, documents_df.schema, mode="FAILFAST")
