"""Company analytics: leaderboards, patenting growth, portfolios and name variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    try_divide,
)

from grantmill.functions.numbers import round_places
from grantmill.functions.text import name_key
from grantmill.operators.crowds import count_distinct_partners
from grantmill.operators.joins import skew_join
from grantmill.operators.periods import (
    BASELINE_YEARS,
    RECENT_FROM,
    compute_growth_ratio,
)
from grantmill.operators.ranking import most_frequent, top_k, top_k_per_group
from grantmill.schemas import RESULT_SORT_ORDER
from grantmill.tables import REPORTING_YEARS, Tables


def top_companies(tables: Tables, n: int = 20, keep_unknown: bool = False) -> DataFrame:
    """Return the top ``n`` company ids by patent count, excluding those with a null name.

    Companies with a null country are included only if ``keep_unknown`` is set.
    """
    counts = tables.company_counts.filter("name IS NOT NULL")
    if not keep_unknown:
        counts = counts.filter("country IS NOT NULL")
    return top_k(counts, RESULT_SORT_ORDER["top_companies"], n)


def innovation_velocity(
    tables: Tables,
    n: int = 20,
    min_recent: int = 50,
    recent_from: int = RECENT_FROM,
    baseline: tuple[int, int] = BASELINE_YEARS,
) -> DataFrame:
    """Return the top ``n`` companies by patent growth ratio, combining ids that share a name."""
    grant_years = tables.grant_years(min(recent_from, baseline[0]))
    yearly_counts = (
        skew_join(tables.patent_companies, grant_years, "patent_id")
        .groupBy("company_id", "year")
        .agg(count("*").alias("links"))
    )
    named_counts = yearly_counts.join(
        tables.companies.filter(isnotnull("name")), "company_id"
    )
    ratios = (
        compute_growth_ratio(
            named_counts, "name", recent_from, baseline, weight="links"
        )
        .filter(col("recent_patents") >= min_recent)
        .withColumn("velocity_ratio", round_places(col("velocity_ratio"), 2))
    )
    return top_k(ratios, RESULT_SORT_ORDER["innovation_velocity"], n)


def _top_assignees(
    tables: Tables, patents: DataFrame, group_col: str, n: int
) -> DataFrame:
    """Return the top ``n`` assignees per group of (patent_id, group_col) rows, with group totals."""
    holdings = skew_join(tables.holdings, patents, "patent_id")
    counts = holdings.groupBy(group_col, "company_id").agg(
        count("*").alias("patent_count")
    )
    totals = patents.groupBy(group_col).agg(count("*").alias("all_patents"))
    return top_k_per_group(counts, group_col, ["-patent_count", "company_id"], n).join(
        totals, group_col
    )


def top_companies_by_year(
    tables: Tables, n: int = 10, years: tuple[int, int] = REPORTING_YEARS
) -> DataFrame:
    """Return the top ``n`` companies per year, with their percentage of that year's patents."""
    percent = (col("patent_count") * 100 / col("all_patents")).alias("pct_of_year")
    return (
        _top_assignees(tables, tables.grant_years(*years), "year", n)
        .join(tables.companies, "company_id")
        .select("year", "position", "company_id", "name", "patent_count", percent)
    )


def top_companies_by_subclass(tables: Tables, n: int = 10) -> DataFrame:
    """Return the top ``n`` companies per CPC subclass, with their share of its patents."""
    share = (col("patent_count") / col("all_patents")).alias("share")
    leaders = _top_assignees(tables, tables.patent_subclasses, "cpc_subclass", n)
    return leaders.select(
        "cpc_subclass", "position", "company_id", "patent_count", share
    )


def subclass_concentration(tables: Tables) -> DataFrame:
    """Compute ownership concentration per CPC subclass. Co-owned patents count fully per owner.

    ``herfindahl`` is the sum of squared shares: 1 for a single owner, 1/n for n equal owners.
    """
    total_holdings = F.sum("count")
    return (
        skew_join(tables.holdings, tables.patent_subclasses, "patent_id")
        .groupBy("cpc_subclass", "company_id")
        .count()
        .groupBy("cpc_subclass")
        .agg(
            count("*").alias("company_count"),
            total_holdings.alias("holdings"),
            (F.max("count") / total_holdings).alias("leader_share"),
            (F.sum(F.pow("count", 2)) / total_holdings**2).alias("herfindahl"),
        )
    )


def portfolios(tables: Tables) -> DataFrame:
    """Summarize each company's grants: count, year range, mean claims, inventors and main area."""
    areas = tables.primary_cpc.select("patent_id", "technology_area")
    patents = tables.grants.select("patent_id", "year", "num_claims")
    holdings = skew_join(
        tables.holdings, patents.join(areas, "patent_id", "left"), "patent_id"
    )
    summaries = (
        holdings.groupBy("company_id", "technology_area")
        .agg(
            count("*").alias("patents"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.sum("num_claims").alias("claims"),
            count("num_claims").alias("patents_with_claims"),
        )
        .groupBy("company_id")
        .agg(
            F.sum("patents").alias("patent_count"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
            try_divide(F.sum("claims"), F.sum("patents_with_claims")).alias(
                "mean_claims"
            ),
            most_frequent("technology_area", "patents").alias("main_area"),
        )
    )
    granted_holdings = skew_join(
        tables.holdings, tables.grants, "patent_id", "left_semi"
    )
    inventor_links = tables.inventor_mentions.select(
        "patent_id", "inventor_id"
    ).dropna()
    inventor_counts = count_distinct_partners(granted_holdings, inventor_links).toDF(
        "company_id", "inventors"
    )
    return summaries.join(inventor_counts, "company_id", "left").select(
        "company_id",
        "patent_count",
        "first_year",
        "last_year",
        "mean_claims",
        coalesce("inventors", lit(0)).alias("inventor_count"),
        "main_area",
    )


def name_variants(tables: Tables) -> DataFrame:
    """Find groups of company ids whose names differ only in case, spacing or punctuation."""
    normalized = tables.companies.withColumn("name_key", name_key("name")).filter(
        "name_key IS NOT NULL"
    )
    variant_groups = (
        normalized.groupBy("name_key")
        .agg(
            count("*").alias("company_count"),
            count_distinct("name").alias("spelling_count"),
            F.min("company_id").alias("lowest_company_id"),
        )
        .filter(col("company_count") > 1)
    )
    patent_counts = (
        skew_join(tables.owner_mentions, normalized, "company_id")
        .groupBy("name_key")
        .agg(count_distinct("patent_id").alias("patent_count"))
    )
    return variant_groups.join(patent_counts, "name_key")
