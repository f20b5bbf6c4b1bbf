"""Patent analytics: totals, yearly counts, leads, nested records, grant lag and emerging terms."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline_outer,
    isnull,
    last_day,
    percentile,
    sort_array,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from grantmill.functions.text import terms
from grantmill.operators.joins import filter_by_batch_keys, skew_join
from grantmill.operators.periods import (
    BASELINE_YEARS,
    RECENT_FROM,
    compute_growth_ratio,
)
from grantmill.operators.ranking import top_k
from grantmill.operators.totals import union_all
from grantmill.schemas import RESULT_SORT_ORDER
from grantmill.tables import REPORTING_YEARS, Tables


def dataset_summary(
    tables: Tables, years: tuple[int, int] = REPORTING_YEARS
) -> DataFrame:
    """Return a single row with the patent, inventor and company counts and the years covered."""
    entities = union_all(
        [
            tables.grants.select("patent_id", "year"),
            tables.inventors.select("inventor_id"),
            tables.companies.select("company_id"),
        ]
    )
    reported_year = when(col("year").between(*years), col("year"))
    return entities.agg(
        count("patent_id").alias("total_patents"),
        count("inventor_id").alias("total_inventors"),
        count("company_id").alias("total_companies"),
        F.min(reported_year).alias("first_year"),
        F.max(reported_year).alias("last_year"),
    )


def yearly_trends(
    tables: Tables, years: tuple[int, int] = REPORTING_YEARS
) -> DataFrame:
    """Count patents granted per year. Years with no patents are omitted."""
    counts = (
        tables.grant_years(*years).groupBy("year").agg(count("*").alias("patent_count"))
    )
    return counts.orderBy("year")


def patent_leads(tables: Tables, block_size: int = 128) -> DataFrame:
    """Join every patent to its lead inventors and lead companies, one row per combination.

    To handle skew, a patent with many leads on either side has them hashed into blocks of about
    ``block_size``. Each pair of blocks can then be cross-joined in a separate task. A typical
    patent has a single block pair.
    """
    inventors, owners = _join_lead_details(
        *_lead_links(tables), tables.inventors, tables.companies
    )
    combined = union_all(
        [
            tables.grants.selectExpr("patent_id", "struct(title, year) AS patent"),
            inventors.selectExpr(
                "*", "struct(inventor_name, inventor_country) AS inventor"
            ),
            owners.selectExpr("*", "struct(company_name) AS company"),
        ]
    )
    salted = skew_join(
        combined, _lead_block_counts(tables, block_size), "patent_id", "left"
    )
    for side in ("inventor", "company"):
        num_blocks = f"coalesce({side}_blocks, 1)"
        hashed_block = f"array(pmod(hash({side}_id), {num_blocks}))"
        all_blocks = f"sequence(0, {num_blocks} - 1)"
        salted = salted.selectExpr(
            "*",
            f"explode(if({side} IS NULL, {all_blocks}, {hashed_block})) {side}_block",
        )

    # Block pairs have small input but potentially large output, so set the partition count
    # explicitly to stop AQE from coalescing their partitions.
    num_partitions = int(combined.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_keys = ["patent_id", "inventor_block", "company_block"]
    lead_lists = (collect_list(side).alias(side) for side in ("inventor", "company"))
    return (
        salted.repartition(num_partitions, *block_keys)
        .groupBy(block_keys)
        .agg(F.max("patent").alias("patent"), *lead_lists)
        .filter("patent IS NOT NULL")
        .select(
            "patent_id", "patent.*", inline_outer("inventor"), inline_outer("company")
        )
    )


def _lead_block_counts(tables: Tables, block_size: int) -> DataFrame:
    """Return (patent_id, inventor_blocks, company_blocks) for patents with multiple block pairs."""
    block_exprs = (
        expr(f"int(count({side}_id) DIV {block_size:d}) + 1 AS {side}_blocks")
        for side in ("inventor", "company")
    )
    block_counts = union_all(_lead_links(tables)).groupBy("patent_id").agg(*block_exprs)
    return block_counts.filter("inventor_blocks > 1 OR company_blocks > 1")


def patent_leads_preview(tables: Tables, n: int = 1000) -> DataFrame:
    """Return the first ``n`` rows of ``patent_leads``.

    These rows can only come from the first ``n`` patents, lead inventors and lead companies, so
    each input is limited before the join.
    """
    preview = patents = top_k(
        tables.grants.select("patent_id", "title", "year"), ["patent_id"], n
    )
    links = [
        tables.keep(filter_by_batch_keys(side, patents, "patent_id"))
        for side in _lead_links(tables)
    ]
    # Filter first: a left join cannot broadcast its left side, so it would otherwise shuffle every
    # inventor and company.
    inventors = filter_by_batch_keys(tables.inventors, links[0], "inventor_id")
    companies = filter_by_batch_keys(tables.companies, links[1], "company_id")
    for leads in _join_lead_details(*links, inventors, companies):
        lead_details = leads.drop("inventor_id", "company_id")
        preview = preview.join(
            top_k(lead_details, lead_details.columns, n), "patent_id", "left"
        )
    return top_k(preview, RESULT_SORT_ORDER["patent_leads_preview"], n)


def _lead_links(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the lead (sequence 0) patent-inventor and patent-company links."""
    return (
        tables.patent_inventors.filter("inventor_sequence = 0"),
        tables.patent_companies.filter("assignee_sequence = 0"),
    )


def _join_lead_details(
    inventor_links: DataFrame,
    company_links: DataFrame,
    inventors: DataFrame,
    companies: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Left-join the links to their inventor and company details, keeping the patent id."""
    inventors = skew_join(inventor_links, inventors, "inventor_id", "left")
    owners = skew_join(company_links, companies, "company_id", "left")
    return (
        inventors.selectExpr(
            "patent_id",
            "inventor_id",
            "name AS inventor_name",
            "country AS inventor_country",
        ),
        owners.selectExpr("patent_id", "company_id", "name AS company_name"),
    )


def documents(tables: Tables) -> DataFrame:
    """Build one nested record per patent, with ordered inventor, owner and CPC group arrays."""
    array_specs = {
        "inventor_ids": (tables.inventor_mentions, "inventor_id", "inventor_sequence"),
        "company_ids": (tables.owner_mentions, "company_id", "assignee_sequence"),
        "cpc_groups": (tables.cpc_classifications, "cpc_group", "cpc_sequence"),
    }
    records = tables.grants.select("patent_id", "title", "year")
    for name, (df, value_col, sequence_col) in array_specs.items():
        # collect_set deduplicates before the shuffle. A value that appears at several positions
        # is kept only at the first.
        entries = collect_set(struct(isnull(sequence_col), sequence_col, value_col))
        ordered_arrays = (
            df.filter(f"patent_id IS NOT NULL AND {value_col} IS NOT NULL")
            .groupBy("patent_id")
            .agg(array_distinct(sort_array(entries)[value_col]).alias(name))
        )
        records = records.join(ordered_arrays, "patent_id", "left")
    return records.withColumns({name: coalesce(name, array()) for name in array_specs})


def grant_lag_by_area(
    tables: Tables, years: tuple[int, int] = REPORTING_YEARS
) -> DataFrame:
    """Compute mean and exact median days from filing to grant, per year and technology area.

    The median is computed from a histogram of days, so aggregation state does not grow with the
    number of patents in a group.
    """
    histogram = (
        tables.grant_lags.filter(col("year").between(*years))
        .join(tables.primary_cpc, "patent_id")
        .groupBy("year", "technology_area", "lag_days")
        .agg(count("*").alias("patents"))
    )
    return histogram.groupBy("year", "technology_area").agg(
        F.sum("patents").alias("patent_count"),
        (F.sum(col("lag_days") * col("patents")) / F.sum("patents")).alias("mean_days"),
        percentile("lag_days", 0.5, col("patents")).alias("median_days"),
    )


def filing_backlog(
    tables: Tables, years: tuple[int, int] = REPORTING_YEARS
) -> DataFrame:
    """Compute filings, grants, backlog size and mean backlog age per technology area and month.

    Each filing adds to a running count and a running sum of filing dates, and its grant subtracts
    from both. This avoids exploding each patent into a row per pending month, and the window
    processes only one row per month.
    """
    start_month = f"DATE '{years[0]:04d}-01-01'"
    end_month = f"DATE '{years[1]:04d}-12-01'"
    events = (
        tables.grant_lags.join(tables.primary_cpc, "patent_id", "left")
        .selectExpr(
            "coalesce(technology_area, 'Unclassified') AS technology_area",
            "bigint(unix_date(filing_date)) AS filing_day",
            "stack(2, filing_date, 1, grant_date, -1) AS (day, change)",
        )
        .groupBy("technology_area", trunc("day", "month").alias("month"))
        .agg(
            expr("count_if(change > 0) AS filed"),
            expr("count_if(change < 0) AS granted"),
            expr("sum(change * filing_day) AS filing_days"),
        )
    )
    areas = events.select("technology_area").distinct()
    months = expr(f"sequence({start_month}, {end_month}, INTERVAL 1 MONTH)")
    calendar = areas.withColumn("month", explode(months))

    def cumulative_sum(delta: Column) -> Column:
        return F.sum(delta).over(Window.partitionBy("technology_area").orderBy("month"))

    pending = cumulative_sum(col("filed") - col("granted"))
    total_age = pending * unix_date(last_day("month")) - cumulative_sum(
        col("filing_days")
    )
    return (
        events.join(calendar, ["technology_area", "month"], "full")
        .fillna(0)
        .withColumns(
            {"pending": pending, "mean_age_days": try_divide(total_age, pending)}
        )
        .filter(f"month BETWEEN {start_month} AND {end_month}")
        .drop("filing_days")
    )


def emerging_terms(
    tables: Tables,
    min_recent: int = 50,
    recent_from: int = RECENT_FROM,
    baseline: tuple[int, int] = BASELINE_YEARS,
) -> DataFrame:
    """Compute the growth ratio of each term in titles and abstracts, counted once per patent."""
    term = explode(array_distinct(terms("title", "abstract"))).alias("term")
    occurrences = tables.patents.select("year", term)
    ratios = compute_growth_ratio(occurrences, "term", recent_from, baseline)
    return ratios.filter(col("recent_patents") >= min_recent)
