"""Build and query the result tables used by reports and dashboards."""

from collections.abc import Callable, Iterable
from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from grantmill.analytics import companies, countries, inventors, patents, technology
from grantmill.operators.ranking import top_k_with_position
from grantmill.operators.totals import union_all
from grantmill.schemas import RESULT_SORT_ORDER, SUMMARY_TABLE
from grantmill.session import run_concurrently
from grantmill.sources.scratch import Scratch
from grantmill.sources.warehouse import Warehouse
from grantmill.tables import REPORTING_YEARS, Tables

# Loads a result table by name, e.g. ``Warehouse.table`` or ``Warehouse.result``.
ResultLoader = Callable[[str], DataFrame]

PATENT_ANALYSES = {
    "top_inventors": inventors.top_inventors,
    "top_companies": companies.top_companies,
    "top_countries": countries.top_countries,
    "yearly_trends": patents.yearly_trends,
    "patent_leads_preview": patents.patent_leads_preview,
    "country_leaders": inventors.country_leaders,
    "inventor_ranking": inventors.inventor_ranking,
    "innovation_velocity": companies.innovation_velocity,
    "country_race": countries.country_race,
}
TECHNOLOGY_ANALYSES = {
    "technology_share": technology.technology_share,
    "country_specialisation": technology.country_specialisation,
    "technology_trends": technology.technology_trends,
}
ANALYSES = {
    **PATENT_ANALYSES,
    **TECHNOLOGY_ANALYSES,
    SUMMARY_TABLE: patents.dataset_summary,
}

# Upper bound on the row count of ``yearly_trends``.
NUM_REPORTING_YEARS = REPORTING_YEARS[1] - REPORTING_YEARS[0] + 1


def store_results(warehouse: Warehouse, tables: Tables, names: Iterable[str]) -> None:
    """Run the named analyses concurrently and overwrite their result tables."""
    run_concurrently(
        warehouse.spark,
        lambda name: warehouse.save(name, ANALYSES[name](tables)),
        names,
    )


def store_all_results(warehouse: Warehouse, tables: Tables) -> None:
    """Save all result tables and the summary, computing shared inputs only once."""
    # Use a copy so the caller's tables never reference data deleted with the scratch directory.
    shared_tables = copy(tables)
    with Scratch(warehouse.spark) as scratch:
        shared_tables.share(
            scratch,
            grants=["patent_id", "title", "year"],
            inventors=["inventor_id", "name", "country"],
            companies=["company_id", "name", "country"],
            patent_inventors=["*"],
            patent_companies=["*"],
            primary_cpc=["patent_id", "technology_area"],
        )
        shared_tables.share(scratch, inventor_counts=["*"], linked_countries=["*"])
        store_results(warehouse, shared_tables, ANALYSES)


def get_top_rows(load_result: ResultLoader, table_name: str, n: int) -> DataFrame:
    """Return a result's top ``n`` rows with their ``position``, regardless of storage order."""
    return top_k_with_position(
        load_result(table_name), RESULT_SORT_ORDER[table_name], n
    )


def get_latest_years(yearly_trends_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the latest ``n`` years, newest first, with their ``position``."""
    return top_k_with_position(yearly_trends_df, ["-year"], n)


def get_latest_country_race(country_race_df: DataFrame, n: int = 4) -> DataFrame:
    """Return the latest ``n`` US vs. China rows, newest first, with their ``position``."""
    return top_k_with_position(country_race_df, ["-year", "country"], n)


def combine_recent_periods(
    yearly_trends_df: DataFrame, country_race_df: DataFrame
) -> DataFrame:
    """Union the latest rows of the yearly series and the US vs. China series."""
    series = {
        "yearly": get_latest_years(yearly_trends_df),
        "race": get_latest_country_race(country_race_df),
    }
    combined_df = union_all(
        df.withColumn("series", lit(name)) for name, df in series.items()
    )
    return combined_df.select("series", "position", "year", "country", "patent_count")
