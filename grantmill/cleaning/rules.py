"""Cleaning rules that transform seven raw feeds into six clean tables.

Deduplication keeps the entire first record per ID in file order. Its nulls are never filled from
later records.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, year

from grantmill.functions.parsing import parse_date
from grantmill.functions.technology import technology_area
from grantmill.functions.text import company_name, full_name
from grantmill.operators.rows import keep_first
from grantmill.schemas import CLEAN_TABLE_SCHEMAS
from grantmill.sources.feeds import FeedLoader


def is_withdrawn() -> Column:
    """Return whether a grant record is withdrawn, treating a null flag as not withdrawn."""
    return col("withdrawn").eqNullSafe(1)


def parse_grants(patent_feed: DataFrame) -> DataFrame:
    """Rename grant columns to the clean schema and parse the date and withdrawn flag."""
    return patent_feed.select(
        "line_no",
        "patent_id",
        col("patent_title").alias("title"),
        parse_date(col("patent_date")).alias("grant_date"),
        "patent_type",
        "num_claims",
        is_withdrawn().alias("is_withdrawn"),
    )


def get_non_withdrawn_grants(patent_feed: DataFrame) -> DataFrame:
    """Return the grant records that are not withdrawn."""
    return parse_grants(patent_feed).filter("NOT is_withdrawn").drop("is_withdrawn")


def deduplicate_grants(patent_feed: DataFrame) -> DataFrame:
    """Keep the first non-withdrawn record per patent, even if an earlier record is withdrawn."""
    return keep_first(get_non_withdrawn_grants(patent_feed), "patent_id").drop(
        "line_no"
    )


def parse_abstracts(abstract_feed: DataFrame) -> DataFrame:
    """Rename the abstract column to match the clean schema."""
    return abstract_feed.withColumnRenamed("patent_abstract", "abstract")


def parse_filings(application_feed: DataFrame) -> DataFrame:
    """Parse the filing date of each application record."""
    return application_feed.withColumn("filing_date", parse_date(col("filing_date")))


def build_location_lookup(location_feed: DataFrame) -> DataFrame:
    """Build a (location_id, country, city, state) lookup with one row per ID.

    The lookup does not grow with patent volume, so Spark can broadcast it without a hint.
    """
    return keep_first(location_feed, "location_id").selectExpr(
        "location_id",
        "disambig_country AS country",
        "disambig_city AS city",
        "disambig_state AS state",
    )


def clean_patents(
    patent_feed: DataFrame, abstract_feed: DataFrame, application_feed: DataFrame
) -> DataFrame:
    """Return one row per non-withdrawn patent, with its abstract, filing date and grant year."""
    abstracts = keep_first(parse_abstracts(abstract_feed), "patent_id").drop("line_no")
    filings = keep_first(parse_filings(application_feed), "patent_id").drop("line_no")
    return (
        deduplicate_grants(patent_feed)
        .join(abstracts, "patent_id", "left")
        .join(filings, "patent_id", "left")
        .withColumn("year", year("grant_date"))
        .select(*CLEAN_TABLE_SCHEMAS["patents"].names)
    )


def enrich_inventors(inventors: DataFrame, location_feed: DataFrame) -> DataFrame:
    """Add the full name, country, city and state to each inventor record."""
    name = full_name("disambig_inventor_name_first", "disambig_inventor_name_last")
    with_name = inventors.select(name.alias("name"), "*")
    return with_name.join(build_location_lookup(location_feed), "location_id", "left")


def clean_inventors(inventor_feed: DataFrame, location_feed: DataFrame) -> DataFrame:
    """Return one row per inventor, so the same country applies to all of their patents."""
    enriched = enrich_inventors(keep_first(inventor_feed, "inventor_id"), location_feed)
    return enriched.select(*CLEAN_TABLE_SCHEMAS["inventors"].names)


def clean_companies(assignee_feed: DataFrame, location_feed: DataFrame) -> DataFrame:
    """Return one row per patent owner, whether an organization or an individual."""
    owners = keep_first(assignee_feed, "assignee_id").select(
        col("assignee_id").alias("company_id"),
        company_name(
            "disambig_assignee_organization",
            "disambig_assignee_individual_name_first",
            "disambig_assignee_individual_name_last",
        ).alias("name"),
        "assignee_type",
        "location_id",
    )
    enriched = owners.join(build_location_lookup(location_feed), "location_id", "left")
    return enriched.select(*CLEAN_TABLE_SCHEMAS["companies"].names)


def inventor_mentions(inventor_feed: DataFrame) -> DataFrame:
    """Return (patent, inventor, sequence) for every record with a non-null inventor ID."""
    links = inventor_feed.select("patent_id", "inventor_id", "inventor_sequence")
    return links.filter("inventor_id IS NOT NULL")


def owner_mentions(assignee_feed: DataFrame) -> DataFrame:
    """Return (patent, company, sequence) for every record with a non-null owner ID."""
    links = assignee_feed.selectExpr(
        "patent_id", "assignee_id AS company_id", "assignee_sequence"
    )
    return links.filter("company_id IS NOT NULL")


def inventor_links(inventor_feed: DataFrame) -> DataFrame:
    """Deduplicate patent-inventor links, keeping those with null or unknown patent IDs."""
    return inventor_mentions(inventor_feed).distinct()


def company_links(assignee_feed: DataFrame) -> DataFrame:
    """Deduplicate patent-owner links, keeping those with null or unknown patent IDs."""
    return owner_mentions(assignee_feed).distinct()


def clean_cpc(cpc_feed: DataFrame) -> DataFrame:
    """Drop CPC records without a patent ID or section, and add the technology area.

    Keeps duplicates and ``line_no``, which is used downstream to select the primary code. Also
    supports streaming DataFrames.
    """
    valid = cpc_feed.filter("patent_id IS NOT NULL AND cpc_section IS NOT NULL")
    return valid.withColumn("technology_area", technology_area("cpc_section"))


# Cleaning rule and input feeds per table. The first feed is the main one; the rest enrich it.
RULES = {
    "patents": (clean_patents, ("patent_feed", "abstract_feed", "application_feed")),
    "inventors": (clean_inventors, ("inventor_feed", "location_feed")),
    "patent_inventors": (inventor_links, ("inventor_feed",)),
    "companies": (clean_companies, ("assignee_feed", "location_feed")),
    "patent_companies": (company_links, ("assignee_feed",)),
    "cpc_classifications": (clean_cpc, ("cpc_feed",)),
}
MAIN_FEED = {table: feeds[0] for table, (_, feeds) in RULES.items()}
TABLES_PER_FEED = Counter(feed for _, feeds in RULES.values() for feed in feeds)

# Records with a null in any of these columns are not used by any cleaning rule.
REQUIRED_COLUMNS = {
    "patent_feed": ["patent_id"],
    "abstract_feed": ["patent_id"],
    "application_feed": ["patent_id"],
    "inventor_feed": ["inventor_id"],
    "assignee_feed": ["assignee_id"],
    "location_feed": ["location_id"],
    "cpc_feed": ["patent_id", "cpc_section"],
}


def clean_table(feeds: FeedLoader, name: str) -> DataFrame:
    """Build the named table by applying its cleaning rule to its input feeds."""
    rule, inputs = RULES[name]
    return rule(*map(feeds, inputs))
