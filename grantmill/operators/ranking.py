"""Top-k selection and ranking.

A sort order is a sequence of column names, where a leading minus sign means descending.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    isnotnull,
    negative,
    row_number,
    struct,
    when,
)

from grantmill.operators.joins import skew_join


def to_sort_columns(order_by: Sequence[str]) -> list[Column]:
    """Convert a sort order to sort columns. Ascending columns sort nulls first."""
    return [desc(name[1:]) if name.startswith("-") else asc(name) for name in order_by]


def top_k(df: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` rows. Each task keeps its local top ``k``, avoiding a global sort."""
    return df.orderBy(*to_sort_columns(order_by)).limit(k)


def top_k_with_position(df: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``position`` column."""
    position = row_number().over(Window.orderBy(*to_sort_columns(order_by)))
    return top_k(df, order_by, k).withColumn("position", position)


def top_k_per_group(
    df: DataFrame, group: str, order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based ``position`` column.

    Spark also applies the limit before the shuffle, so a task emits at most ``k`` rows per group.
    """
    position = row_number().over(
        Window.partitionBy(group).orderBy(*to_sort_columns(order_by))
    )
    return df.withColumn("position", position).filter(col("position") <= k)


def most_frequent(value: str, count: str) -> Column:
    """Aggregate to the non-null ``value`` with the highest ``count``; the lowest value wins ties."""
    candidate = when(isnotnull(value), struct(negative(count), value))
    return F.min(candidate)[value]


def with_count_ranks(df: DataFrame, count: str, group: str) -> DataFrame:
    """Add ``overall_rank`` and ``rank_in_<group>`` by descending count, and the counts' ``total``.

    Ties share a rank, and the group must not be null. A global ``rank()`` would move all rows to a
    single partition, so ranks are computed from a histogram instead: counts that sum to n have at
    most sqrt(2n) + 1 distinct values.
    """
    histogram = df.groupBy(group, count).agg(F.count("*").alias("tied"))

    def rank(*partition_by: str) -> Column:
        cumulative_window = Window.partitionBy(*partition_by).orderBy(desc(count))
        tie_window = Window.partitionBy(*partition_by, count)
        return (
            F.sum("tied").over(cumulative_window) - F.sum("tied").over(tie_window) + 1
        )

    ranks = histogram.select(
        group,
        count,
        rank().alias("overall_rank"),
        rank(group).alias(f"rank_in_{group}"),
        F.sum(col(count) * col("tied")).over(Window.partitionBy()).alias("total"),
    )
    return skew_join(df, ranks, [group, count])
