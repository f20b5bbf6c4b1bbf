"""Row deduplication operators."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def keep_first(df: DataFrame, key: str, order_by: str = "line_no") -> DataFrame:
    """Return the row with the lowest ``order_by`` per non-null key, preserving its null values."""
    return _deduplicate_by_key(df, key, order_by, "min_by")


def keep_last(df: DataFrame, key: str, order_by: str = "line_no") -> DataFrame:
    """Return the row with the highest ``order_by`` per non-null key, preserving its null values."""
    return _deduplicate_by_key(df, key, order_by, "max_by")


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle or state.

    Streaming deduplication has no partial aggregation, so on its own it would shuffle all
    duplicates of a row to one task.
    """

    def deduplicate(batches):
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def _deduplicate_by_key(
    df: DataFrame, key: str, order_by: str, agg_func: str
) -> DataFrame:
    # Partial aggregation reduces a hot key before the shuffle. One aggregate per column lets Spark
    # prune unused columns, and eliminate a left join to this result if none of them are used.
    aggregates = [
        expr(f"{agg_func}({name}, {order_by}) AS {name}")
        for name in df.columns
        if name != key
    ]
    return df.filter(f"{key} IS NOT NULL").groupBy(key).agg(*aggregates)
