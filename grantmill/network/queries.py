"""Run the network jobs with default settings on a warehouse or a directory of Parquet feeds."""

from pyspark.sql import DataFrame, SparkSession

from grantmill.cleaning.views import open_tables
from grantmill.network import coinventors


def coinventor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each co-inventor pair with its shared patent count and Jaccard similarity."""
    return coinventors.ties(open_tables(spark, data_dir))


def coinventor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-inventor network."""
    return coinventors.find_inventor_components(open_tables(spark, data_dir))


def inventor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each inventor's PageRank in the co-inventor network."""
    return coinventors.compute_inventor_pagerank(open_tables(spark, data_dir))


def inventor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect research communities in the co-inventor network."""
    return coinventors.detect_communities(open_tables(spark, data_dir))
