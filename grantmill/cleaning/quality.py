"""Data quality checks: feed profiling, rejected records, and issues masked by cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    get,
    grouping,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    octet_length,
    posexplode,
    regexp_replace,
    sha2,
    when,
)

from grantmill.cleaning.rules import clean_table, enrich_inventors, parse_grants
from grantmill.functions.parsing import parse_date
from grantmill.functions.text import blank_to_null
from grantmill.operators.ranking import most_frequent
from grantmill.operators.totals import count_rows, sum_or_zero, union_all
from grantmill.schemas import FEED_SCHEMAS
from grantmill.sources.feeds import FeedLoader

# Maps each feed that can have rejected records to the table with one row per retained record.
CLEAN_TABLE_BY_FEED = {
    "patent_feed": "patents",
    "inventor_feed": "patent_inventors",
    "assignee_feed": "patent_companies",
    "cpc_feed": "cpc_classifications",
}

# Deduplication keys for each feed. The first record per key is kept.
_KEY_COLUMNS = {
    "patent_feed": ("patent_id",),
    "inventor_feed": ("patent_id", "inventor_id", "inventor_sequence"),
    "assignee_feed": ("patent_id", "assignee_id", "assignee_sequence"),
}

_DIGEST_LENGTH = 64


def profile(feeds: FeedLoader) -> DataFrame:
    """Compute row, null and exact distinct counts and the maximum length for every feed column."""
    return union_all(_profile_feed(name, feeds(name)) for name in FEED_SCHEMAS)


def _profile_feed(feed_name: str, feed: DataFrame) -> DataFrame:
    columns = FEED_SCHEMAS[feed_name].names
    unpivoted = feed.select(
        posexplode(array(*(col(column).cast("string") for column in columns)))
    ).toDF("column", "value")
    # Replace long values, such as abstracts, with their SHA-256 digest to reduce shuffle size.
    is_short = octet_length("value") < _DIGEST_LENGTH
    value_key = when(is_short, col("value")).otherwise(sha2("value", 256))
    value_counts = unpivoted.groupBy("column", value_key.alias("value")).agg(
        F.count("*").alias("rows"), F.max(length("value")).alias("length")
    )
    column_indices = feed.sparkSession.range(0, len(columns), numPartitions=1).toDF(
        "column"
    )
    return (
        union_all([value_counts, column_indices])
        .groupBy(
            lit(feed_name).alias("feed"),
            get(lit(columns), col("column").cast("int")).alias("column_name"),
        )
        .agg(
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero(when(isnull("value"), col("rows"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.max("length").alias("max_length"),
        )
    )


def get_rejected_records(feed_name: str, raw_feed: DataFrame) -> DataFrame:
    """Return the records that cleaning drops from a main feed, unchanged, with a ``reason``."""
    flagged = raw_feed.withColumn("reason", _rejection_reason(feed_name))
    if feed_name not in _KEY_COLUMNS:
        return flagged.filter(isnotnull("reason"))
    valid = flagged.filter(isnull("reason"))
    first_lines = valid.groupBy(*map(_normalized_string, _KEY_COLUMNS[feed_name])).agg(
        F.min("line_no").alias("line_no")
    )
    # line_no is unique, so this join is not skewed by heavily duplicated records.
    return flagged.join(first_lines, "line_no", "left_anti").fillna(
        {"reason": "duplicate"}
    )


def _normalized_string(column: str) -> Column:
    return blank_to_null(col(column).cast("string"))


def _rejection_reason(feed_name: str) -> Column:
    """Return the reason a record fails row-level validation, or null if it passes."""
    missing_patent = _normalized_string("patent_id").isNull()
    if feed_name == "patent_feed":
        return when(col("withdrawn") == 1, "withdrawn").when(
            missing_patent, "missing_id"
        )
    if feed_name == "cpc_feed":
        missing_section = _normalized_string("cpc_section").isNull()
        return when(missing_patent, "missing_id").when(
            missing_section, "missing_section"
        )
    id_column = "inventor_id" if feed_name == "inventor_feed" else "assignee_id"
    return when(_normalized_string(id_column).isNull(), "missing_id")


def reconcile(feeds: FeedLoader, feed_name: str, rejected: DataFrame) -> DataFrame:
    """Return one row reconciling a feed's independently counted read, kept and rejected records."""
    counts = count_rows(
        rows_read=feeds(feed_name),
        rows_kept=clean_table(feeds, CLEAN_TABLE_BY_FEED[feed_name]),
        rows_rejected=rejected,
    )
    is_balanced = col("rows_read") == col("rows_kept") + col("rows_rejected")
    return counts.select(
        lit(feed_name).alias("feed"), "*", is_balanced.alias("balanced")
    )


def audit_keys(feeds: FeedLoader) -> DataFrame:
    """Count violations of unenforced key constraints per link table and rule."""
    grants = parse_grants(feeds("patent_feed")).filter(isnotnull("patent_id"))
    grants = grants.select("patent_id", (~col("is_withdrawn")).alias("stands"))
    return union_all(
        _audit_links(table, clean_table(feeds, table), grants)
        for table in ("patent_inventors", "patent_companies")
    )


def _audit_links(table: str, links: DataFrame, grants: DataFrame) -> DataFrame:
    pair_counts = (
        links.toDF("patent_id", "entity_id", "position")
        .groupBy("patent_id", "entity_id")
        .agg(F.count("*").alias("links"), count_if(col("position") == 0).alias("leads"))
    )
    patent_stats = (
        union_all([pair_counts, grants])
        .groupBy("patent_id")
        .agg(
            F.sum("links").alias("links"),
            sum_or_zero("leads").alias("leads"),
            count_if(col("links") > 1).alias("repeated_pairs"),
            bool_or("stands").alias("stands"),
        )
    )
    has_id = isnotnull("patent_id")
    is_active = col("stands")
    link_count = col("links")
    violations = {
        "null_patent": sum_or_zero(when(~has_id, link_count)),
        "unknown_patent": sum_or_zero(when(has_id & is_active.isNull(), link_count)),
        "withdrawn_patent": sum_or_zero(when(~is_active, link_count)),
        "repeated_pair": sum_or_zero(when(has_id, col("repeated_pairs"))),
        "no_lead": count_if(is_active & (col("leads") == 0)),
        "several_leads": count_if(is_active & (col("leads") > 1)),
    }
    totals = patent_stats.agg(
        *(count.alias(rule) for rule, count in violations.items())
    )
    return totals.unpivot(
        lit(table).alias("table_name"), list(violations), "rule", "violations"
    )


def conflicting_inventors(
    inventor_feed: DataFrame, location_feed: DataFrame
) -> DataFrame:
    """Find inventors with name or country conflicts, with their kept and most frequent country."""
    records = enrich_inventors(
        inventor_feed.filter("inventor_id IS NOT NULL"), location_feed
    )
    by_name = ["inventor_id", "name"]
    by_country = ["inventor_id", "country"]
    is_country_group = grouping("country") == 0
    return (
        records.groupingSets([by_name, by_country], "inventor_id", "name", "country")
        .agg(
            when(is_country_group, F.count("*")).alias("rows"),
            when(is_country_group, F.min("line_no")).alias("line_no"),
        )
        .groupBy("inventor_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("name").alias("name_count"),
            F.count("country").alias("country_count"),
            min_by("country", "line_no").alias("kept_country"),
            most_frequent("country", "rows").alias("usual_country"),
        )
        .filter("name_count > 1 OR country_count > 1")
    )


def profile_unparseable_dates(feeds: FeedLoader) -> DataFrame:
    """Count the dates that cleaning sets to null by format pattern, with an example of each.

    The pattern (``shape``) replaces each digit with ``9`` and each run of letters with ``a``. A new
    pattern indicates an upstream format change; ``9999-99-99`` indicates invalid calendar dates.
    """

    def profile_column(feed_name: str, column: str) -> DataFrame:
        is_unparseable = isnotnull(column) & parse_date(col(column)).isNull()
        pattern = regexp_replace(regexp_replace(column, "[0-9]", "9"), r"\p{L}+", "a")
        return (
            feeds(feed_name)
            .filter(is_unparseable)
            .groupBy(lit(feed_name).alias("feed"), pattern.alias("shape"))
            .agg(F.count("*").alias("row_count"), F.min(column).alias("example"))
        )

    return profile_column("patent_feed", "patent_date").union(
        profile_column("application_feed", "filing_date")
    )
