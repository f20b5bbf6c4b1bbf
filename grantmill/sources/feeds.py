"""Batch and streaming readers for raw feeds that have been landed as Parquet."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from grantmill.schemas import FEED_SCHEMAS, SUPPLEMENTAL_FEED_SCHEMAS, with_line_no

# Loads a feed by name, with typed columns, ``line_no``, and empty strings converted to null.
FeedLoader = Callable[[str], DataFrame]


def get_feed_schema(name: str) -> StructType:
    """Return the schema of a landed feed, including ``line_no``."""
    return with_line_no({**FEED_SCHEMAS, **SUPPLEMENTAL_FEED_SCHEMAS}[name])


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a typed DataFrame that the optimizer knows is empty, so it can prune joins to it."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns."""
    nullif_exprs = {
        name: f"nullif({name}, '') AS {name}"
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    return df.selectExpr([nullif_exprs.get(name, name) for name in df.columns])


def read_raw_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """Read ``<feed_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(get_feed_schema(name)).parquet(
        f"{feed_dir}/{name}.parquet"
    )


def read_feed(
    spark: SparkSession, feed_dir: str, name: str, non_empty_columns: Sequence[str] = ()
) -> DataFrame:
    """Read a feed for the cleaning rules, converting empty strings to null.

    Records with a null or empty value in any of ``non_empty_columns`` are dropped. The filter runs
    before the conversion so that it can be pushed down to the Parquet scan.
    """
    df = read_raw_feed(spark, feed_dir, name)
    for column in non_empty_columns:
        df = df.filter(f"{column} != ''")
    return empty_strings_to_null(df)


def open_feeds(
    spark: SparkSession,
    feed_dir: str,
    non_empty_columns: Mapping[str, Sequence[str]] | None = None,
) -> FeedLoader:
    """Return a loader for ``feed_dir``. Feeds are opened lazily, so unused ones need not exist."""
    return cache(
        lambda name: read_feed(
            spark, feed_dir, name, (non_empty_columns or {}).get(name, ())
        )
    )


def stream_feed(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a feed as a stream of the Parquet files that arrive in ``input_dir``."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return empty_strings_to_null(
        reader.schema(get_feed_schema(name)).parquet(input_dir)
    )
