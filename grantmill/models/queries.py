"""Run the models with their default settings on a warehouse or a directory of Parquet feeds.

Models that produce metrics log them and write them to ``reports/<name>.json`` in the warehouse at
``out_dir``, or in a new shared directory if ``out_dir`` is not set.
"""

from pyspark.sql import DataFrame, SparkSession

from grantmill.cleaning.views import open_tables
from grantmill.models.forecast import forecast_subclass_counts
from grantmill.models.grant_lag import predict_lags
from grantmill.models.rivals import find_similar_companies
from grantmill.models.sections import predict_sections
from grantmill.models.segments import segment_companies
from grantmill.models.topics import compute_topic_shares
from grantmill.sources.warehouse import Warehouse


def predict_technology_area(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the CPC section of recent, undated and unclassified patents from their text."""
    prediction = predict_sections(open_tables(spark, data_dir))
    Warehouse(spark, out_dir).report_figures(
        "section_accuracy", prediction.quality.collect()
    )
    return prediction.rows


def predict_grant_lag(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the predicted and actual days from filing to grant for recent patents."""
    prediction = predict_lags(open_tables(spark, data_dir))
    Warehouse(spark, out_dir).report_figures(
        "grant_lag_error", prediction.quality.collect()
    )
    return prediction.rows


def cluster_companies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign a technology segment to each company with at least five classified patents."""
    segments = segment_companies(open_tables(spark, data_dir))
    Warehouse(spark, out_dir).report_figures(
        "company_clusters", segments.clusters.collect()
    )
    return segments.companies


def similar_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar peers of each company with at least ten classified patents."""
    return find_similar_companies(open_tables(spark, data_dir))


def forecast_subclass_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each subclass's annual patent count for the next three years."""
    return forecast_subclass_counts(open_tables(spark, data_dir))


def abstract_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twelve topics extracted from the abstracts, with their share of each grant year."""
    return compute_topic_shares(open_tables(spark, data_dir))
