"""Time-based holdout for the predictive models: train on older grants, evaluate on recent ones."""

from typing import NamedTuple

from pyspark.ml import Model
from pyspark.sql import DataFrame

HOLDOUT_FROM = 2020


class Prediction(NamedTuple):
    """Per-patent predictions, a single row of model and baseline metrics, and the fitted model."""

    rows: DataFrame
    quality: DataFrame
    model: DataFrame | Model | None
