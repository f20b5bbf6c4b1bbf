"""Country analytics: patent counts, comparisons, growth, collaboration, ownership and cities.

A patent is attributed to every country where at least one of its inventors is based.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lag,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from grantmill.functions.numbers import round_places
from grantmill.operators.cooccurrence import count_cooccurrences
from grantmill.operators.joins import skew_join
from grantmill.operators.periods import fill_gaps
from grantmill.operators.ranking import top_k, top_k_per_group
from grantmill.operators.totals import sum_or_zero, top_with_others, union_all
from grantmill.schemas import RESULT_SORT_ORDER
from grantmill.tables import REPORTING_YEARS, Tables

TOP_COUNTRIES_LIMIT = 30

# Default (leader, challenger) pair and the first year of the comparison.
COMPARISON_COUNTRIES = ("US", "CN")
COMPARISON_START_YEAR = 1990


def top_countries(tables: Tables, n: int = TOP_COUNTRIES_LIMIT) -> DataFrame:
    """Return the ``n`` countries whose inventors appear on the most patents."""
    patent_count = count("patent_id").alias("patent_count")
    counts = tables.linked_countries.groupBy("country").agg(patent_count)
    return top_k(counts, RESULT_SORT_ORDER["top_countries"], n)


def country_share(country_counts: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` rows of ``top_countries``, each with its share of the input's total."""
    share = try_divide("patent_count", F.sum("patent_count").over(Window.partitionBy()))
    shares = country_counts.withColumn(
        "share", round_places(coalesce(share, lit(0)), 4)
    )
    top_shares = top_k(shares, RESULT_SORT_ORDER["top_countries"], n)
    return top_shares.withColumnRenamed("patent_count", "patents")


def country_pie(
    country_counts: DataFrame, k: int = 10, among: int = TOP_COUNTRIES_LIMIT
) -> DataFrame:
    """Build pie chart data from the top ``among`` rows of ``top_countries``.

    The top ``k`` countries each get their own slice and the rest are combined.
    """
    return top_with_others(country_counts, "country", "patent_count", k, among)


def country_race(
    tables: Tables,
    countries: Sequence[str] = COMPARISON_COUNTRIES,
    start: int = COMPARISON_START_YEAR,
) -> DataFrame:
    """Count patents per year and country since ``start``. Years with no patents are omitted."""
    return (
        _patent_countries_with_year(tables, start)
        .filter(col("country").isin(*countries))
        .groupBy("year", "country")
        .agg(count("*").alias("patent_count"))
        .orderBy("year", "country")
    )


def _patent_countries_with_year(tables: Tables, *year_bounds: int) -> DataFrame:
    return tables.patent_countries.join(tables.grant_years(*year_bounds), "patent_id")


def _count_column_name(country: str) -> str:
    return f"{country.lower()}_patents"


def _pivot_country_counts(
    counts: DataFrame, keys: Sequence[str], countries: Sequence[str]
) -> DataFrame:
    """Pivot patent counts to one row per key and one column per country, e.g. ``us_patents``."""

    def sum_patents(country: str) -> Column:
        country_count = when(col("country") == country, col("patent_count"))
        return sum_or_zero(country_count).alias(_count_column_name(country))

    return counts.groupBy(*keys).agg(*map(sum_patents, countries))


def _has_caught_up(countries: tuple[str, str]) -> Column:
    """Check that the leader has patents and the challenger has at least as many."""
    leader, challenger = (col(_count_column_name(country)) for country in countries)
    return (leader > 0) & (challenger >= leader)


def crossover_year(
    yearly_counts: DataFrame, countries: tuple[str, str] = COMPARISON_COUNTRIES
) -> DataFrame:
    """Return the first year in ``country_race`` when the challenger caught up with the leader.

    ``countries`` is a (leader, challenger) pair. The result is empty if there is no such year.
    """
    caught_up = _pivot_country_counts(yearly_counts, ["year"], countries).filter(
        _has_caught_up(countries)
    )
    return top_k(caught_up, ["year"], 1)


def area_crossover_years(
    tables: Tables,
    countries: tuple[str, str] = COMPARISON_COUNTRIES,
    start: int = COMPARISON_START_YEAR,
) -> DataFrame:
    """Return both countries' totals and the first crossover year for each technology area.

    ``countries`` is a (leader, challenger) pair.
    """
    patents = (
        _patent_countries_with_year(tables, start)
        .filter(col("country").isin(*countries))
        .join(tables.primary_cpc, "patent_id")
        .withColumn("patent_count", lit(1))
    )
    return (
        _pivot_country_counts(patents, ["technology_area", "year"], countries)
        .groupBy("technology_area")
        .agg(
            *(
                F.sum(_count_column_name(country)).alias(_count_column_name(country))
                for country in countries
            ),
            F.min(when(_has_caught_up(countries), col("year"))).alias("crossover_year"),
        )
    )


def latest_by_country(
    yearly_counts: DataFrame, countries: Sequence[str] = COMPARISON_COUNTRIES
) -> DataFrame:
    """Return each country's count for its latest year in ``country_race``, or 0 if it is absent.

    Empty input produces an empty result.
    """
    year_count = when(col("country") == col("wanted"), struct("year", "patent_count"))
    return (
        yearly_counts.withColumn("wanted", explode(lit(list(countries))))
        .groupBy("wanted")
        .agg(F.max(year_count).alias("latest"))
        .select(
            col("wanted").alias("country"),
            "latest.year",
            coalesce("latest.patent_count", lit(0)).alias("patent_count"),
        )
    )


def growth(tables: Tables, years: tuple[int, int] = REPORTING_YEARS) -> DataFrame:
    """Return gap-filled yearly counts per country with growth, five-year mean and running total."""
    patents = _patent_countries_with_year(tables, *years)
    counts = patents.groupBy("country", "year").agg(count("*").alias("patent_count"))
    series = fill_gaps(
        counts, "country", "year", "patent_count", sequence(*map(lit, years))
    )
    window = Window.partitionBy("country").orderBy("year")
    previous_count = lag("patent_count").over(window)
    return series.select(
        "*",
        try_divide(col("patent_count") - previous_count, previous_count).alias(
            "growth"
        ),
        avg("patent_count").over(window.rowsBetween(-4, 0)).alias("mean_5y"),
        F.sum("patent_count").over(window).alias("running_total"),
    )


def fractional_counts(
    tables: Tables, years: tuple[int, int] = REPORTING_YEARS
) -> DataFrame:
    """Allocate each patent to countries by their share of its inventors, so totals are additive."""
    share = col("inventors") / F.sum("inventors").over(Window.partitionBy("patent_id"))
    return (
        skew_join(tables.team_members, tables.inventor_countries, "inventor_id")
        .groupBy("patent_id", "country")
        .agg(count("*").alias("inventors"))
        .join(tables.grant_years(*years), "patent_id")
        .withColumn("portion", share)
        .groupBy("year", "country")
        .agg(
            F.sum("portion").alias("fractional_patents"),
            count("*").alias("whole_patents"),
        )
    )


def collaboration(tables: Tables) -> DataFrame:
    """Count co-invented patents per country pair, with their share of each country's total."""
    return count_cooccurrences(tables.patent_countries, "patent_id", "country").select(
        col("item_a").alias("country_a"),
        col("item_b").alias("country_b"),
        col("shared").alias("joint_patents"),
        (col("shared") / col("groups_a")).alias("share_of_a"),
        (col("shared") / col("groups_b")).alias("share_of_b"),
    )


def ownership(tables: Tables) -> DataFrame:
    """Count patents by inventor and owner country, with shares of the inventor country's total."""
    company_countries = tables.companies.select("company_id", "country").filter(
        "country IS NOT NULL"
    )
    owner_countries = skew_join(tables.owner_mentions, company_countries, "company_id")
    owner_countries = owner_countries.selectExpr(
        "patent_id", "country AS owner_country"
    ).distinct()
    inventor_countries = tables.patent_countries.withColumnRenamed(
        "country", "inventor_country"
    )
    share = (col("patent_count") / col("count")).alias("share")
    return (
        inventor_countries.join(owner_countries, "patent_id")
        .groupBy("inventor_country", "owner_country")
        .agg(count("*").alias("patent_count"))
        .join(
            inventor_countries.groupBy("inventor_country").count(), "inventor_country"
        )
        .select("inventor_country", "owner_country", "patent_count", share)
    )


def top_cities(tables: Tables, n: int = 10) -> DataFrame:
    """Return the top ``n`` cities per country by patent count, based on inventor location."""
    location_cols = ["country", "state", "city"]
    located_inventors = tables.inventors.filter(
        isnotnull("country") & isnotnull("city")
    )
    mentions = skew_join(tables.inventor_mentions, located_inventors, "inventor_id")
    patents = mentions.select(*location_cols, "patent_id").distinct()
    city_counts = (
        union_all([located_inventors.select(*location_cols, "inventor_id"), patents])
        .groupBy(*location_cols)
        .agg(
            count("inventor_id").alias("inventor_count"),
            count("patent_id").alias("patent_count"),
        )
    )
    ranked = top_k_per_group(
        city_counts, "country", ["-patent_count", "city", "state"], n
    )
    return ranked.select(
        "country", "position", "state", "city", "inventor_count", "patent_count"
    )
