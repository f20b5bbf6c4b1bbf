"""Predict a patent's primary CPC section from its title and abstract using naive Bayes.

The model is a DataFrame with one row per term, so the vocabulary size does not need a limit.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from grantmill.functions.technology import SECTIONS
from grantmill.functions.text import terms
from grantmill.models.holdout import HOLDOUT_FROM, Prediction
from grantmill.operators.joins import skew_join
from grantmill.sources.scratch import Scratch, materialize
from grantmill.tables import Tables

_TEXT_COLUMNS = ("title", "abstract")

# Sentinel term added to every patent. It cannot occur in text, so its counts are the class sizes.
_CLASS_PRIOR_TERM = ""


def _explode_terms(patents: DataFrame) -> DataFrame:
    patent_terms = array_append(
        array_distinct(terms(*_TEXT_COLUMNS)), _CLASS_PRIOR_TERM
    )
    return patents.withColumn("term", explode(patent_terms)).drop(*_TEXT_COLUMNS)


def train(labelled_patents: DataFrame) -> DataFrame:
    """Build the model: the document frequency of each term, with one column per section."""
    counts = (
        count_if(col("actual_section") == section).alias(section)
        for section in SECTIONS
    )
    return _explode_terms(labelled_patents).groupBy("term").agg(*counts)


def classify(model: DataFrame, patents: DataFrame, smoothing: float = 0.5) -> DataFrame:
    """Replace each patent's text columns with its predicted section and a majority-class baseline.

    A patent with no known terms gets the majority class. Both are null if the model is empty.
    """
    is_word = col("term") != _CLASS_PRIOR_TERM
    totals = model.agg(
        count_if(is_word).alias("vocabulary"),
        struct(*(F.sum(when(is_word, col(s))).alias(s) for s in SECTIONS)).alias(
            "words"
        ),
        struct(*(F.sum(when(~is_word, col(s))).alias(s) for s in SECTIONS)).alias(
            "patents"
        ),
    ).first()
    observed_sections = sorted(
        (s for s in SECTIONS if totals.patents[s]), key=lambda s: -totals.patents[s]
    )

    def score_term(section: str) -> Column:
        smoothed_total = (totals.words[section] or 0) + smoothing * totals.vocabulary
        log_likelihood = log(try_divide(col(section) + smoothing, lit(smoothed_total)))
        return (
            when(is_word, log_likelihood)
            .otherwise(math.log(totals.patents[section]))
            .alias(section)
        )

    scores = array(*(F.sum(section) for section in observed_sections)).cast(
        "array<double>"
    )
    labels = lit(observed_sections).cast("array<string>")
    best_index = array_position(scores, array_max(scores)).cast("int") - 1
    return (
        skew_join(
            _explode_terms(patents),
            model.select("term", *map(score_term, observed_sections)),
            "term",
            "left",
        )
        .groupBy(*patents.drop(*_TEXT_COLUMNS).columns)
        .agg(get(labels, best_index).alias("predicted_section"))
        .withColumn("baseline_section", get(labels, 0))
    )


def predict_sections(tables: Tables, holdout_from: int = HOLDOUT_FROM) -> Prediction:
    """Train on labelled patents granted before ``holdout_from`` and classify all the others."""
    labels = tables.primary_cpc.filter(col("cpc_section").isin(*SECTIONS))
    labels = labels.select("patent_id", col("cpc_section").alias("actual_section"))
    patents = tables.patents.join(labels, "patent_id", "left")
    is_training = (
        isnotnull("actual_section") & (col("year") < holdout_from)
    ).eqNullSafe(True)
    with Scratch(patents.sparkSession) as scratch:
        required_columns = "patent_id", *_TEXT_COLUMNS, "actual_section"
        texts = scratch.save(
            patents.select(*required_columns, is_training.alias("teaches"))
        )
        model = materialize(train(texts.filter("teaches")), "section-model")
        scored = materialize(classify(model, texts.filter("NOT teaches")), "sections")

    def accuracy(prediction_col: str) -> Column:
        return avg((col(prediction_col) == col("actual_section")).cast("int"))

    metrics = scored.agg(
        count("actual_section").alias("patents"),
        accuracy("predicted_section").alias("accuracy"),
        accuracy("baseline_section").alias("baseline_accuracy"),
    )
    return Prediction(scored.drop("teaches", "baseline_section"), metrics, model)
