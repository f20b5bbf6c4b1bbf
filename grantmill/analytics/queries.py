"""Analytics queries with default parameters, for a warehouse or a directory of Parquet feeds."""

from pyspark.sql import DataFrame, SparkSession

from grantmill.analytics import (
    companies,
    countries,
    estimates,
    inventors,
    patents,
    technology,
)
from grantmill.analytics.adhoc import get_question_sql, run_sql
from grantmill.cleaning.views import open_tables


def top_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inventors by patent count."""
    return inventors.top_inventors(open_tables(spark, data_dir))


def country_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top inventor in each of the 20 most productive countries."""
    return inventors.country_leaders(open_tables(spark, data_dir))


def inventor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 inventors, ranked overall and within their country."""
    return inventors.inventor_ranking(open_tables(spark, data_dir))


def full_inventor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all inventors, overall and within their country."""
    return inventors.full_ranking(open_tables(spark, data_dir))


def inventor_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventor's career span, active years, longest streak and patents as lead."""
    return inventors.career_stats(open_tables(spark, data_dir))


def inventor_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inventors who moved from one company to another."""
    return inventors.company_transitions(open_tables(spark, data_dir))


def team_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise team size, solo work, women's participation and cross-border teams by year."""
    return inventors.team_trends(open_tables(spark, data_dir))


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 companies by number of patents owned."""
    return companies.top_companies(open_tables(spark, data_dir))


def innovation_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 companies with the highest patent growth since 2015."""
    return companies.innovation_velocity(open_tables(spark, data_dir))


def yearly_company_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 companies per year."""
    return companies.top_companies_by_year(open_tables(spark, data_dir))


def subclass_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 companies per CPC subclass."""
    return companies.top_companies_by_subclass(open_tables(spark, data_dir))


def subclass_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the concentration of patent ownership in each CPC subclass."""
    return companies.subclass_concentration(open_tables(spark, data_dir))


def company_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each company's portfolio: size, years, claims, inventors and main area."""
    return companies.portfolios(open_tables(spark, data_dir))


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company IDs whose names differ only in case, spacing or punctuation."""
    return companies.name_variants(open_tables(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 inventor countries by patent count."""
    return countries.top_countries(open_tables(spark, data_dir))


def country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries' shares of the top 30 countries' patents."""
    return countries.country_share(top_countries(spark, data_dir))


def country_share_with_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pie chart data for the top 10 countries, with the next 20 grouped into one slice."""
    return countries.country_pie(top_countries(spark, data_dir))


def country_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly patent counts for inventors in the US and China since 1990."""
    return countries.country_race(open_tables(spark, data_dir))


def crossover_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first year in which China's patent count reached that of the US."""
    return countries.crossover_year(country_race(spark, data_dir))


def area_crossover_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first year China's patent count reached that of the US, per technology area."""
    return countries.area_crossover_years(open_tables(spark, data_dir))


def latest_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest yearly patent count for the US and for China."""
    return countries.latest_by_country(country_race(spark, data_dir))


def country_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly counts per country with growth, five-year moving average and running total."""
    return countries.growth(open_tables(spark, data_dir))


def fractional_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patents per year and country, weighting each by the country's share of inventors."""
    return countries.fractional_counts(open_tables(spark, data_dir))


def country_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-invented patents for each pair of countries."""
    return countries.collaboration(open_tables(spark, data_dir))


def cross_border_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each inventor country's patents by owner country."""
    return countries.ownership(open_tables(spark, data_dir))


def city_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 cities per country."""
    return countries.top_cities(open_tables(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset's overall totals and year range."""
    return patents.dataset_summary(open_tables(spark, data_dir))


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patents granted per year."""
    return patents.yearly_trends(open_tables(spark, data_dir))


def patent_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patent with its lead inventor and lead company."""
    return patents.patent_leads(open_tables(spark, data_dir))


def patent_leads_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 rows of patents with their lead inventor and lead company."""
    return patents.patent_leads_preview(open_tables(spark, data_dir))


def grant_lag_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise days from filing to grant by year and technology area."""
    return patents.grant_lag_by_area(open_tables(spark, data_dir))


def emerging_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that have become more frequent in titles and abstracts since 2015."""
    return patents.emerging_terms(open_tables(spark, data_dir))


def technology_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patents per technology area."""
    return technology.technology_share(open_tables(spark, data_dir))


def technology_share_with_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pie chart data for the top 8 areas, with the rest grouped into one slice."""
    return technology.technology_pie(technology_share(spark, data_dir))


def technology_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patents per grant year and technology area."""
    return technology.technology_trends(open_tables(spark, data_dir))


def technology_trend_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly patent counts for the top 6 technology areas in wide format."""
    return technology.trend_matrix(technology_trends(spark, data_dir))


def technology_decade_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the decade-over-decade change in each technology area's share of patents."""
    return technology.decade_shift(technology_trends(spark, data_dir))


def country_specialisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patents per technology area for lead inventors in eight major countries."""
    return technology.country_specialisation(open_tables(spark, data_dir))


def specialisation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heatmap data for eight major countries by technology area."""
    return technology.specialisation_matrix(country_specialisation(spark, data_dir))


def specialisation_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's share of a country's patents relative to its global share."""
    return technology.specialisation_index(open_tables(spark, data_dir))


def subclass_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each CPC subclass's patent growth since 2015."""
    return technology.subclass_velocity(open_tables(spark, data_dir))


def cpc_hierarchy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patents at every level of the CPC hierarchy."""
    return technology.hierarchy_counts(open_tables(spark, data_dir))


def subclass_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of CPC subclasses that are assigned to the same patents."""
    return technology.subclass_cooccurrence(open_tables(spark, data_dir))


def approx_active_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active inventors per country over rolling five-year windows."""
    return estimates.active_inventors(open_tables(spark, data_dir))


def approx_grant_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the filing-to-grant lag for each CPC subclass."""
    return estimates.grant_lag_quantiles(open_tables(spark, data_dir))


def approx_frequent_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent CPC groups with approximate counts."""
    return estimates.frequent_groups(open_tables(spark, data_dir))


def sql_top_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL query for top inventors, including those without a name or country."""
    return run_sql(
        spark, open_tables(spark, data_dir), get_question_sql("top_inventors")
    )


def sql_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL query for top companies, including those without a country."""
    return run_sql(
        spark, open_tables(spark, data_dir), get_question_sql("top_companies")
    )


def sql_country_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL query for each country's top inventors, including ties."""
    return run_sql(
        spark, open_tables(spark, data_dir), get_question_sql("country_leaders")
    )


def sql_inventor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL query that ranks the top 50 inventors, including those without a name."""
    return run_sql(
        spark, open_tables(spark, data_dir), get_question_sql("inventor_ranking")
    )


def filing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly filings, grants and pending applications per technology area."""
    return patents.filing_backlog(open_tables(spark, data_dir))


def patent_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each patent's CPC group pairs that appear in no earlier patent."""
    return technology.novelty(open_tables(spark, data_dir))
