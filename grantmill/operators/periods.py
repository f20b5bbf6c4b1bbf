"""Time series operators over years and decades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from grantmill.functions.numbers import floored_ratio

# The growth ratio compares all years from RECENT_FROM onwards with the baseline years.
RECENT_FROM = 2015
BASELINE_YEARS = (2000, 2014)


def compute_growth_ratio(
    df: DataFrame,
    key: str,
    recent_from: int = RECENT_FROM,
    baseline: tuple[int, int] = BASELINE_YEARS,
    weight: str | None = None,
) -> DataFrame:
    """Count rows per key in the recent and baseline ``year`` ranges, and compute their ratio.

    Rows are weighted by the ``weight`` column, if given. Totals are not normalised by period
    length. Keys with no rows in either period are omitted.
    """
    row_weight = col(weight) if weight else lit(1)
    is_recent = col("year") >= recent_from
    is_baseline = col("year").between(*baseline)
    return (
        df.filter(is_recent | is_baseline)
        .groupBy(key)
        .agg(
            F.sum(when(is_recent, row_weight).otherwise(0)).alias("recent_patents"),
            F.sum(when(is_baseline, row_weight).otherwise(0)).alias(
                "historical_patents"
            ),
        )
        .withColumn(
            "velocity_ratio",
            floored_ratio(col("recent_patents"), col("historical_patents")),
        )
    )


def fill_gaps(
    series: DataFrame, key: str, period: str, count: str, periods: Column
) -> DataFrame:
    """Return one row per key and element of the ``periods`` array, filling missing counts with 0.

    ``series`` has one row per key and period, so the number of periods bounds the data collected
    for each key.
    """
    counts_by_period = map_from_entries(collect_list(struct(period, count)))
    return (
        series.withColumn("periods", periods)
        .groupBy(key)
        .agg(counts_by_period.alias("known"), any_value("periods").alias("periods"))
        .withColumn(period, explode("periods"))
        .select(
            key, period, coalesce(try_element_at("known", period), lit(0)).alias(count)
        )
    )
