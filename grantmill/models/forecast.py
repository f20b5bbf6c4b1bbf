"""Forecast annual patent counts by fitting an exponential trend to each CPC subclass."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    regr_intercept,
    regr_slope,
    sequence,
)

from grantmill.functions.numbers import round_places
from grantmill.operators.joins import skew_join
from grantmill.operators.periods import fill_gaps
from grantmill.tables import Tables


def forecast_subclass_counts(
    tables: Tables, history: tuple[int, int] = (2015, 2025), horizon: int = 3
) -> DataFrame:
    """Fit a linear trend to log(1 + patents) over ``history`` and extrapolate ``horizon`` years."""
    start_year, end_year = history
    counts = (
        skew_join(
            tables.patent_subclasses,
            tables.grant_years(start_year, end_year),
            "patent_id",
        )
        .groupBy("cpc_subclass", "year")
        .agg(count("*").alias("patents"))
    )
    trends = (
        fill_gaps(
            counts,
            "cpc_subclass",
            "year",
            "patents",
            sequence(lit(start_year), lit(end_year)),
        )
        .groupBy("cpc_subclass")
        .agg(
            regr_slope(log1p("patents"), col("year") - end_year).alias("slope"),
            regr_intercept(log1p("patents"), col("year") - end_year).alias("level"),
        )
    )
    projected = expm1(col("level") + col("slope") * (col("year") - end_year))
    forecast = round_places(greatest(projected, lit(0.0)), 4).alias("forecast_patents")
    forecast_years = explode(sequence(lit(end_year + 1), lit(end_year + horizon)))
    return trends.withColumn("year", forecast_years).select(
        "cpc_subclass", "year", forecast
    )
