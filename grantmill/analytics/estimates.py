"""Approximate aggregations using sketches, whose size is bounded regardless of row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
)

from grantmill.operators.joins import skew_join
from grantmill.tables import Tables

# 2**14 HyperLogLog buckets give a standard error below 1%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# A frequent-items sketch tracking t items has a count error of at most factor * rows / t.
_FREQUENCY_ERROR_FACTOR = 2.7
# Pre-merge per-task sketches into this many groups so that no single task merges them all.
_MERGE_GROUPS = 256


def active_inventors(
    tables: Tables, years: tuple[int, int] = (1980, 2025), window_years: int = 5
) -> DataFrame:
    """Estimate distinct inventors with a patent in the last ``window_years``, per country and year.

    One sketch is built per country and year; the rolling windows only merge those sketches.
    """
    start_year, end_year = years
    links = tables.inventor_mentions
    dated_links = skew_join(
        links, tables.grant_years(start_year - window_years + 1, end_year), "patent_id"
    )
    window_end_years = sequence(
        greatest("year", lit(start_year)),
        least(col("year") + window_years - 1, lit(end_year)),
    )
    return (
        skew_join(dated_links, tables.inventor_countries, "inventor_id")
        .groupBy("country", "year")
        .agg(hll_sketch_agg("inventor_id", _HLL_PRECISION).alias("sketch"))
        .withColumn("year", explode(window_end_years))
        .groupBy("country", "year")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("active_inventors"))
    )


def grant_lag_quantiles(
    tables: Tables, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return each subclass's patent count and approximate percentiles of filing-to-grant days."""
    quantiles = [pct / 100 for pct in percentiles]
    return (
        skew_join(tables.patent_subclasses, tables.grant_lags, "patent_id")
        .groupBy("cpc_subclass")
        .agg(
            count("*").alias("patent_count"),
            percentile_approx("lag_days", quantiles, _QUANTILE_ACCURACY).alias("days"),
        )
        .select(
            "cpc_subclass",
            "patent_count",
            *(
                get("days", i).alias(f"p{pct}_days")
                for i, pct in enumerate(percentiles)
            ),
        )
    )


def frequent_groups(tables: Tables, support: float = 0.001) -> DataFrame:
    """Find the CPC groups that appear in at least a ``support`` fraction of all rows.

    The count error is at most ``support / 4`` times the row count, so every such group is
    reported and no group below ``support / 2`` is.
    """
    tolerance = support / 4
    threshold = support - tolerance
    max_tracked = int(_FREQUENCY_ERROR_FACTOR / tolerance)
    max_results = int(1 / (threshold - tolerance))
    sketches = (
        tables.cpc_classifications.filter(isnotnull("cpc_group"))
        .select(
            "cpc_group", pmod(spark_partition_id(), _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(cpc_group, {max_tracked})").alias("sketch"),
            count("*").alias("rows"),
        )
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {max_results})"
    # Combining zero sketches fails, so group by a constant to skip the aggregate on empty input.
    return (
        sketches.groupBy(lit(True))
        .agg(expr(top_k_sql).alias("top"), F.sum("rows").alias("rows"))
        .select("rows", inline("top").alias("cpc_group", "estimated_rows"))
        .filter(col("estimated_rows") >= col("rows") * threshold)
        .drop("rows")
    )
