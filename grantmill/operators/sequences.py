"""Transitions and consecutive runs in ordered sequences."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    first,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from grantmill.sources.scratch import materialize


def with_range_buckets(df: DataFrame, *order_cols: str) -> DataFrame:
    """Range-partition by ``order_cols`` into similar-sized buckets, numbered in order as ``piece``.

    Range boundaries are sampled, so the result is materialized to keep buckets stable across reads.
    """
    partitioned_df = df.repartitionByRange(*order_cols)
    return materialize(
        partitioned_df.withColumn("piece", spark_partition_id()), "pieces"
    )


def find_transitions(
    df: DataFrame, key_col: str, date_col: str, tiebreak_col: str, value_col: str
) -> DataFrame:
    """Pair each row's non-null ``value_col`` with the previous value for the same key.

    Rows are ordered by ``date_col``, then ``tiebreak_col``. Returns the key, ``earlier`` and
    ``later``. To avoid sorting all of a key's rows in one task, even if they share a date, the
    first window runs within each range bucket. A second window finds the transitions across bucket
    boundaries from one summary row per bucket.
    """
    bucket_window = Window.partitionBy(key_col, "piece").orderBy(date_col, tiebreak_col)
    lagged_df = with_range_buckets(
        df.select(key_col, date_col, tiebreak_col, value_col),
        key_col,
        date_col,
        tiebreak_col,
    ).select(
        key_col,
        "piece",
        lag(value_col).over(bucket_window).alias("earlier"),
        col(value_col).alias("later"),
        first(value_col).over(bucket_window).alias("opens_piece"),
        lead(value_col).over(bucket_window).isNull().alias("closes_piece"),
    )
    boundary_df = lagged_df.filter("closes_piece").select(
        key_col,
        lag("later")
        .over(Window.partitionBy(key_col).orderBy("piece"))
        .alias("earlier"),
        col("opens_piece").alias("later"),
    )
    return (
        lagged_df.select(key_col, "earlier", "later")
        .union(boundary_df)
        .filter(isnotnull("earlier"))
    )


def longest_run(array_col: Column | str) -> Column:
    """Return the length of the longest consecutive run in an array of distinct integers."""

    def update_run(acc: Column, x: Column) -> Column:
        length = when(x == acc["last"] + 1, acc["length"] + 1).otherwise(1)
        longest = greatest(acc["longest"], length)
        return struct(x.alias("last"), length.alias("length"), longest.alias("longest"))

    initial_state = struct(
        *(lit(0).alias(name) for name in ("last", "length", "longest"))
    )
    return aggregate(sort_array(array_col), initial_state, update_run)["longest"]
