"""Predict the days from filing to grant from a patent's type, claim count and primary section."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expm1,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    median,
    upper,
)

from grantmill.functions.technology import SECTIONS
from grantmill.models.holdout import HOLDOUT_FROM, Prediction
from grantmill.sources.scratch import Scratch, materialize
from grantmill.tables import Tables

# A grant lag of more than twenty years is assumed to come from a mistyped filing date.
MAX_LAG_DAYS = 7300

PATENT_TYPES = ("utility", "design", "plant", "reissue")


def _build_feature_vector() -> Column:
    features = [
        *(col("patent_type").eqNullSafe(patent_type) for patent_type in PATENT_TYPES),
        *(upper("cpc_section").eqNullSafe(section) for section in SECTIONS),
        isnull("num_claims"),
        # Log-transform the claim count so that a mistyped value cannot distort the fit.
        log1p(greatest("num_claims", lit(0))),
    ]
    return array_to_vector(array(*(feature.cast("double") for feature in features)))


def train(patents: DataFrame) -> LinearRegressionModel:
    """Fit a linear regression to the log of the grant lag in a single pass.

    The log transform makes effects multiplicative and puts predictions near the median, which
    minimizes absolute error.
    """
    examples = patents.select(
        _build_feature_vector().alias("features"), log1p("lag_days").alias("label")
    )
    return LinearRegression(solver="normal", regParam=1e-4).fit(examples)


def predict(model: LinearRegressionModel, patents: DataFrame) -> DataFrame:
    """Add ``predicted_days``, clamped between 0 and ``MAX_LAG_DAYS``."""
    days = least(greatest(expm1("prediction"), lit(0.0)), lit(MAX_LAG_DAYS))
    scored = model.transform(patents.withColumn("features", _build_feature_vector()))
    return scored.select(*patents.columns, days.alias("predicted_days"))


def predict_lags(tables: Tables, holdout_from: int = HOLDOUT_FROM) -> Prediction:
    """Train on patents granted before ``holdout_from`` and predict the grant lag of later ones."""
    patents = (
        tables.grant_lags.filter(col("lag_days") <= MAX_LAG_DAYS)
        .join(tables.primary_cpc, "patent_id", "left")
        .select(
            "patent_id", "year", "lag_days", "patent_type", "num_claims", "cpc_section"
        )
    )
    with Scratch(patents.sparkSession) as scratch:
        patents = scratch.save(patents)
        train_df = patents.filter(col("year") < holdout_from)
        holdout_df = patents.filter(col("year") >= holdout_from)
        # An exact median is cheap here: it keeps one counter per distinct lag, and there are few.
        median_days = train_df.agg(median("lag_days")).first()[0]
        model = None if median_days is None else train(train_df)
        if model is None:
            scored = holdout_df.withColumn("predicted_days", lit(None).cast("double"))
        else:
            scored = predict(model, holdout_df)
        scored = scored.selectExpr(
            "patent_id", "lag_days AS actual_days", "predicted_days"
        )
        scored = materialize(scored, "grant-lags")

    def mean_absolute_error(prediction: Column) -> Column:
        return avg(F.abs(prediction - col("actual_days")))

    metrics = scored.agg(
        count("*").alias("patents"),
        mean_absolute_error(col("predicted_days")).alias("mean_error_days"),
        mean_absolute_error(lit(median_days)).alias("baseline_error_days"),
    )
    return Prediction(scored, metrics, model)
