"""Inventor analytics: leaderboards, rankings, careers, company transitions and teams."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    negative,
    rank,
    size,
    struct,
    try_divide,
)

from grantmill.functions.numbers import round_places
from grantmill.operators.joins import skew_join
from grantmill.operators.ranking import top_k, with_count_ranks
from grantmill.operators.sequences import longest_run, find_transitions
from grantmill.operators.totals import total_as_subquery
from grantmill.schemas import RESULT_SORT_ORDER
from grantmill.tables import REPORTING_YEARS, Tables


def _inventor_counts_with_country(
    tables: Tables, keep_nameless: bool = False
) -> DataFrame:
    """Return patent counts for inventors with a country and, unless ``keep_nameless``, a name."""
    counts = tables.inventor_counts.filter("country IS NOT NULL")
    return counts if keep_nameless else counts.filter("name IS NOT NULL")


def top_inventors(tables: Tables, n: int = 20, keep_unknown: bool = False) -> DataFrame:
    """Return the top ``n`` inventors by patent count.

    Inventors with a null name or country are included only if ``keep_unknown`` is set.
    """
    counts = (
        tables.inventor_counts
        if keep_unknown
        else _inventor_counts_with_country(tables)
    )
    return top_k(counts, RESULT_SORT_ORDER["top_inventors"], n)


def country_leaders(
    tables: Tables, n: int = 20, all_ties: bool = False, keep_nameless: bool = False
) -> DataFrame:
    """Return each country's top inventor, by descending country total, limited to ``n`` rows.

    Ties are broken by lowest id unless ``all_ties`` is set. ``country_total`` sums the
    per-inventor counts, so a shared patent counts once per inventor.
    """
    counts = _inventor_counts_with_country(tables, keep_nameless)
    sort_key = struct(negative("patent_count"), "inventor_id", "name", "patent_count")
    leaders = (
        counts.groupBy("country")
        .agg(
            F.min(sort_key).alias("leader"),
            F.sum("patent_count").alias("country_total"),
        )
        .select("country", "country_total", "leader.*")
    )
    if all_ties:
        max_counts = leaders.select("country", "patent_count", "country_total")
        leaders = skew_join(counts, max_counts, ["country", "patent_count"])
    columns = (
        "name AS top_inventor",
        "country",
        "patent_count AS inventor_patents",
        "country_total",
    )
    return top_k(
        leaders.selectExpr("inventor_id", *columns),
        RESULT_SORT_ORDER["country_leaders"],
        n,
    )


def inventor_ranking(
    tables: Tables, n: int = 50, keep_nameless: bool = False
) -> DataFrame:
    """Return the top ``n`` inventors with overall rank, country rank and percentage of all links.

    Anyone who outranks a top-``n`` inventor is also in the top ``n``, so ranking only those rows
    is exact.
    """
    counts = _inventor_counts_with_country(tables, keep_nameless)
    window = Window.orderBy(desc("patent_count"))
    share = try_divide("patent_count", total_as_subquery(counts, F.sum("patent_count")))
    ranked = top_k(counts, RESULT_SORT_ORDER["inventor_ranking"], n).select(
        "*",
        rank().over(window).cast("long").alias("overall_rank"),
        rank()
        .over(window.partitionBy("country"))
        .cast("long")
        .alias("rank_in_country"),
        round_places(share * 100, 4).alias("pct_of_all"),
    )
    return top_k(ranked, RESULT_SORT_ORDER["inventor_ranking"], n)


def full_ranking(tables: Tables) -> DataFrame:
    """Rank all inventors with a name and country as in ``inventor_ranking``, without rounding."""
    ranked = with_count_ranks(
        _inventor_counts_with_country(tables), "patent_count", "country"
    )
    percent = try_divide(col("patent_count") * 100, "total")
    return ranked.withColumn("pct_of_all", percent).drop("total")


def career_stats(tables: Tables) -> DataFrame:
    """Summarize each inventor's dated patents: count, lead count, years and longest streak."""
    roles = tables.inventor_mentions.groupBy("patent_id", "inventor_id").agg(
        bool_or(col("inventor_sequence") == 0).alias("is_lead")
    )
    active_years = collect_set("year")
    return (
        skew_join(roles, tables.grant_years(), "patent_id")
        .groupBy("inventor_id")
        .agg(
            count("*").alias("patent_count"),
            count_if("is_lead").alias("lead_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            size(active_years).alias("active_years"),
            longest_run(active_years).alias("longest_run"),
        )
    )


def company_transitions(tables: Tables) -> DataFrame:
    """Count inventor moves between companies: consecutive patents with different lead owners."""
    lead_owners = (
        tables.owner_mentions.filter("assignee_sequence = 0")
        .groupBy("patent_id")
        .agg(F.min("company_id").alias("company_id"))
    )
    grant_dates = tables.grants.select("patent_id", "grant_date").filter(
        isnotnull("grant_date")
    )
    histories = skew_join(
        tables.team_members, grant_dates.join(lead_owners, "patent_id"), "patent_id"
    )
    return (
        find_transitions(
            histories, "inventor_id", "grant_date", "patent_id", "company_id"
        )
        .filter(col("earlier") != col("later"))
        .groupBy(
            col("earlier").alias("from_company_id"), col("later").alias("to_company_id")
        )
        .agg(
            count("*").alias("moves"), count_distinct("inventor_id").alias("inventors")
        )
    )


def team_trends(tables: Tables, years: tuple[int, int] = REPORTING_YEARS) -> DataFrame:
    """Return mean team size and team composition per year.

    Reports the shares of teams that have one inventor, include a woman, or span several countries.
    """
    inventors = tables.inventors.select("inventor_id", "country", "gender_code")
    teams = (
        skew_join(tables.team_members, inventors, "inventor_id")
        .groupBy("patent_id")
        .agg(
            count("*").alias("team_size"),
            bool_or(col("gender_code") == "F").alias("has_woman"),
            (F.min("country") < F.max("country")).alias("is_international"),
        )
    )
    patent_count = count("*")
    return (
        teams.join(tables.grant_years(*years), "patent_id")
        .groupBy("year")
        .agg(
            patent_count.alias("patent_count"),
            avg("team_size").alias("mean_team_size"),
            (count_if(col("team_size") == 1) / patent_count).alias("solo_share"),
            (count_if("has_woman") / patent_count).alias("female_share"),
            (count_if("is_international") / patent_count).alias("international_share"),
        )
    )
