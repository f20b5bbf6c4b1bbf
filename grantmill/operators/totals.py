"""Grand totals, percentages, pivots and unions."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, try_divide, when

from grantmill.functions.numbers import round_places
from grantmill.operators.ranking import top_k_with_position

OTHERS = "Others"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def total_as_subquery(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery for use in any DataFrame.

    The subquery recomputes ``df``; for a small table of counts, a window is cheaper.
    """
    return df.agg(agg_expr).scalar()


def sum_or_zero(value_col: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(value_col), lit(0))


def count_rows(**dfs: DataFrame) -> DataFrame:
    """Count each DataFrame's rows in a single job, returning one row with a column per keyword."""
    markers_df = union_all(df.select(lit(1).alias(name)) for name, df in dfs.items())
    return markers_df.agg(*(count(name).alias(name) for name in dfs))


def top_with_others(
    df: DataFrame, label_col: str, value_col: str, k: int, among: int
) -> DataFrame:
    """Compute pie chart slices from the top ``among`` rows.

    The top ``k`` rows each get a slice. The rest are grouped into ``Others``, which is included
    only if its sum is positive. Returns position, label, the value and its percentage of the
    chart's total, rounded to one decimal place.
    """
    is_top_k = col("position") <= k
    slices_df = (
        top_k_with_position(df, [f"-{value_col}", label_col], among)
        .groupBy(
            least("position", lit(k + 1)).alias("position"),
            when(is_top_k, col(label_col)).otherwise(OTHERS).alias("label"),
        )
        .agg(F.sum(value_col).alias(value_col))
        .filter(is_top_k | (col(value_col) > 0))
    )
    share = try_divide(value_col, F.sum(value_col).over(Window.partitionBy()))
    return slices_df.withColumn("percent", round_places(share * 100, 1)).orderBy(
        "position"
    )


def pivot_sum(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    value_col: str,
    aliases: Mapping[str, str],
) -> DataFrame:
    """Pivot to zero-filled sums per ``index_col``; ``aliases`` maps pivot values to column names."""
    pivoted_df = (
        df.groupBy(index_col)
        .pivot(pivot_col, list(aliases))
        .sum(value_col)
        .toDF(index_col, *aliases.values())
    )
    return pivoted_df.fillna(0, subset=list(aliases.values()))
