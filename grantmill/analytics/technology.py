"""Technology analytics by area (using primary CPC codes) and by subclass (using all codes)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    explode,
    expr,
    first,
    floor,
    get,
    isnotnull,
    lit,
    map_from_entries,
    negative,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    year,
)

from grantmill.functions.technology import AREAS
from grantmill.operators.cooccurrence import (
    count_cooccurrences,
    generate_pairs_within_groups,
    with_later_items,
)
from grantmill.operators.joins import skew_join
from grantmill.operators.periods import (
    BASELINE_YEARS,
    RECENT_FROM,
    fill_gaps,
    compute_growth_ratio,
)
from grantmill.operators.ranking import top_k
from grantmill.operators.totals import (
    total_as_subquery,
    pivot_sum,
    sum_or_zero,
    top_with_others,
    union_all,
)
from grantmill.schemas import RESULT_SORT_ORDER
from grantmill.tables import REPORTING_YEARS, Tables

# Default countries for the specialisation report.
MAJOR_COUNTRIES = ("US", "CN", "JP", "KR", "DE", "GB", "FR", "TW")

# Heatmap column name for each technology area, in the same order as ``AREAS``.
AREA_COLUMNS = (
    "human_necessities",
    "operations_transporting",
    "chemistry_metallurgy",
    "textiles_paper",
    "fixed_constructions",
    "mechanical_engineering",
    "physics",
    "electricity",
    "emerging_technologies",
    "other",
)


def _global_window() -> WindowSpec:
    """Return an unpartitioned window for small aggregates (area by year, decade or country)."""
    return Window.partitionBy()


def technology_share(tables: Tables) -> DataFrame:
    """Count patents per technology area, in descending order of count."""
    counts = tables.primary_cpc.groupBy("technology_area").agg(
        F.count("*").alias("patent_count")
    )
    return top_k(counts, RESULT_SORT_ORDER["technology_share"], len(AREAS))


def technology_pie(area_counts: DataFrame, k: int = 8) -> DataFrame:
    """Return the top ``k`` areas of ``technology_share``, with the rest grouped into one slice."""
    return top_with_others(
        area_counts, "technology_area", "patent_count", k, among=len(AREAS)
    )


def technology_trends(
    tables: Tables, years: tuple[int, int] = REPORTING_YEARS
) -> DataFrame:
    """Count patents per grant year and technology area."""
    return (
        tables.primary_cpc.join(tables.grant_years(*years), "patent_id")
        .groupBy("year", "technology_area")
        .agg(F.count("*").alias("patent_count"))
    )


def trend_matrix(
    trends: DataFrame, k: int = 6, years: tuple[int, int] = (2000, 2025)
) -> DataFrame:
    """Pivot the top ``k`` areas of ``technology_trends`` to wide format, one row per year.

    Areas are ranked over all years, so the columns stay the same when ``years`` is narrowed.
    """
    total = F.sum("patent_count").over(Window.partitionBy("technology_area"))
    sort_keys = collect_set(struct(negative("total"), "technology_area")).over(
        _global_window()
    )
    counts = map_from_entries(collect_list(struct("technology_area", "patent_count")))
    yearly_counts = (
        trends.withColumn("total", total)
        .withColumn("areas", sort_array(sort_keys)["technology_area"])
        .filter(col("year").between(*years))
        .groupBy("year", "areas")
        .agg(counts.alias("counts"))
    )
    columns = []
    for rank in range(1, k + 1):
        area = get("areas", rank - 1)
        count = when(area.isNotNull(), coalesce(try_element_at("counts", area), lit(0)))
        columns += [area.alias(f"area_{rank}"), count.alias(f"patents_{rank}")]
    return yearly_counts.select("year", *columns)


def decade_shift(trends: DataFrame) -> DataFrame:
    """Compute each area's share and its decade-over-decade change from ``technology_trends``."""
    decade = (floor(col("year") / 10) * 10).cast("int").alias("decade")
    total = F.sum("patent_count").alias("patent_count")
    counts = trends.groupBy(decade, "technology_area").agg(total)
    decades = collect_set("decade").over(_global_window())
    share = col("patent_count") / F.sum("patent_count").over(
        Window.partitionBy("decade")
    )
    previous_decade = (
        Window.partitionBy("technology_area").orderBy("decade").rangeBetween(-10, -10)
    )
    return (
        fill_gaps(counts, "technology_area", "decade", "patent_count", decades)
        .select("decade", "technology_area", "patent_count", share.alias("share"))
        .withColumn("share_change", col("share") - first("share").over(previous_decade))
    )


def _count_lead_inventors_by_area(tables: Tables) -> DataFrame:
    """Count lead inventors per country and area. A patent with two leads counts twice."""
    leads = tables.patent_inventors.filter(col("inventor_sequence") == 0)
    leads_with_country = skew_join(leads, tables.inventor_countries, "inventor_id")
    return (
        skew_join(leads_with_country, tables.primary_cpc, "patent_id")
        .groupBy("country", "technology_area")
        .agg(F.count("*").alias("patents"))
    )


def country_specialisation(
    tables: Tables, countries: Sequence[str] = MAJOR_COUNTRIES
) -> DataFrame:
    """Count patents per technology area and lead inventor country, for the given countries."""
    return _count_lead_inventors_by_area(tables).filter(col("country").isin(*countries))


def specialisation_matrix(specialisation: DataFrame) -> DataFrame:
    """Pivot ``country_specialisation`` for a heatmap: one row per country, one column per area."""
    columns = dict(zip(AREAS, AREA_COLUMNS, strict=True))
    return pivot_sum(specialisation, "country", "technology_area", "patents", columns)


def specialisation_index(tables: Tables) -> DataFrame:
    """Divide each area's share of a country's patents by its global share; 1 is average."""
    country_share = col("patents") / F.sum("patents").over(
        Window.partitionBy("country")
    )
    area_total = F.sum("patents").over(Window.partitionBy("technology_area"))
    global_share = area_total / F.sum("patents").over(_global_window())
    return _count_lead_inventors_by_area(tables).withColumns(
        {"country_share": country_share, "specialisation": country_share / global_share}
    )


def subclass_velocity(
    tables: Tables,
    recent_from: int = RECENT_FROM,
    baseline: tuple[int, int] = BASELINE_YEARS,
) -> DataFrame:
    """Compute each CPC subclass's growth ratio between the baseline and recent periods."""
    subclass_years = skew_join(
        tables.patent_subclasses, tables.grant_years(), "patent_id"
    )
    return compute_growth_ratio(subclass_years, "cpc_subclass", recent_from, baseline)


def hierarchy_counts(tables: Tables) -> DataFrame:
    """Return row counts and exact distinct patent counts for each code at every CPC level."""
    cpc = tables.cpc_classifications
    levels = ["all", "section", "class", "subclass", "group"]
    codes = array(lit("all"), *(f"cpc_{level}" for level in levels[1:]))
    per_patent = (
        cpc.select("patent_id", posexplode(codes).alias("depth", "code"))
        .filter(isnotnull("code"))
        .groupBy("depth", "code", "patent_id")
        .agg(F.count("*").alias("rows"))
    )
    root = cpc.sparkSession.sql("SELECT 0 AS depth, 'all' AS code")
    return (
        union_all([per_patent, root])
        .groupBy("depth", "code")
        .agg(
            sum_or_zero("rows").alias("row_count"),
            F.count("rows").alias("patent_count"),
        )
        .select(
            get(lit(levels), "depth").alias("level"),
            "code",
            "row_count",
            "patent_count",
        )
    )


def subclass_cooccurrence(tables: Tables) -> DataFrame:
    """Count subclass co-occurrences. A ``lift`` above 1 means more than expected by chance."""
    patent_subclasses = tables.patent_subclasses
    num_patents = total_as_subquery(
        patent_subclasses, count_distinct("patent_id")
    ).cast("double")
    lift = (
        col("shared") * num_patents / (col("groups_a").cast("double") * col("groups_b"))
    )
    return count_cooccurrences(patent_subclasses, "patent_id", "cpc_subclass").select(
        col("item_a").alias("subclass_a"),
        col("item_b").alias("subclass_b"),
        col("shared").alias("joint_patents"),
        lift.alias("lift"),
    )


def novelty(tables: Tables, skew_threshold: int = 100_000) -> DataFrame:
    """For each patent with a grant date, count CPC group pairs that appear in no earlier grant.

    A pair is new for every patent granted on the date it first appears. ``reused_pairs`` counts
    the new pairs that also appear in a later grant, and ``novelty`` is the fraction of the patent's
    pairs that are new. Pairs are partitioned by one of their groups, unless both are hot keys
    (assigned more than ``skew_threshold`` times). The threshold does not affect the result.
    """
    grants = tables.grants.select("patent_id", "grant_date").dropna()
    codes = tables.cpc_classifications.select("patent_id", "cpc_group").dropna()
    counts = codes.groupBy("cpc_group").count()
    hot_keys = (
        counts.filter(col("count") > skew_threshold)
        .agg(collect_list("cpc_group"))
        .scalar()
    )
    codes = codes.withColumn("crowded", array_contains(hot_keys, col("cpc_group")))
    patents = (
        codes.groupBy("patent_id")
        .agg(
            expr(
                "sort_array(collect_set(cpc_group) FILTER (WHERE NOT crowded)) AS ordinary"
            ),
            expr("collect_set(cpc_group) FILTER (WHERE crowded) AS crowded"),
        )
        .join(grants, "patent_id")
        .selectExpr(
            *grants.columns,
            "concat(ordinary, crowded) AS items",
            "size(ordinary) AS heads",
        )
    )
    hot_key_rows = skew_join(codes.filter("crowded").distinct(), grants, "patent_id")
    partial_results = [
        patents.select(*grants.columns, size("items").alias("group_count")),
        _novel_pairs_by_group(patents),
        _novel_pairs_by_pair(hot_key_rows),
    ]
    num_groups = F.sum("group_count")
    return (
        union_all(partial_results)
        .groupBy("patent_id", year("grant_date").alias("year"))
        .agg(
            num_groups.alias("group_count"),
            F.count("reused").alias("new_pairs"),
            count_if("reused").alias("reused_pairs"),
            try_divide(2 * F.count("reused"), num_groups * (num_groups - 1)).alias(
                "novelty"
            ),
        )
    )


def _novel_pairs_by_group(patents: DataFrame) -> DataFrame:
    """Return one row per patent and new pair, repartitioning by first group before exploding."""
    num_partitions = int(patents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # CPC codes share prefixes, so sorting by a hash first avoids most string comparisons.
    pair_window = "OVER (PARTITION BY pair_hash, item_a, item_b)"
    return (
        with_later_items(patents)
        .repartition(num_partitions, "item_a")
        .withColumn("item_b", explode("later_items"))
        .withColumn("pair_hash", F.hash("item_a", "item_b"))
        .selectExpr(
            "patent_id",
            "grant_date",
            f"grant_date = min(grant_date) {pair_window} AS is_new",
            f"grant_date < max(grant_date) {pair_window} AS reused",
        )
        .filter("is_new")
    )


def _novel_pairs_by_pair(codes: DataFrame) -> DataFrame:
    """Return one row per patent and new pair, handling skew when many patents share a pair."""
    codes = codes.withColumn("patent", struct("patent_id", "grant_date"))
    pairs = generate_pairs_within_groups(codes, "patent", "cpc_group").select(
        "patent.*", "item_a", "item_b"
    )
    first_occurrences = pairs.groupBy("item_a", "item_b").agg(
        F.min("grant_date").alias("grant_date"),
        (F.max("grant_date") > F.min("grant_date")).alias("reused"),
    )
    return skew_join(pairs, first_occurrences, ["item_a", "item_b", "grant_date"])
