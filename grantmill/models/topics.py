"""Fit a topic model to patent abstracts and track topic shares by year.

Abstracts are short and cover a single subject, so the model is a mixture of unigrams: each abstract
draws its terms from one topic. The patent classification is not an input, so topics can span
classes. The model is fitted by expectation maximisation (EM) over all abstracts: tasks compute
topic weights for their abstracts, and Spark sums them. Feature hashing maps every term to one of a
fixed number of buckets, which bounds the model size without truncating the vocabulary.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    array_prepend,
    avg,
    col,
    count_if,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    transform,
)

from grantmill.functions.text import terms
from grantmill.operators.ranking import most_frequent
from grantmill.schemas import DOUBLE, INT, columns
from grantmill.sources.scratch import Scratch, materialize
from grantmill.tables import Tables

# Topic assigned to abstracts with no terms left after document frequency filtering.
NO_TOPIC = -1

# Document frequency limits: terms above the maximum fraction of abstracts are dropped as
# boilerplate, and terms below the minimum count as noise.
_MAX_DOC_FRACTION = 0.15
_MIN_DOC_COUNT = 2

_NUM_HASH_BUCKETS = 1 << 18
_SMOOTHING = 0.5

Batches = Iterator[pa.RecordBatch]


def compute_topic_shares(
    tables: Tables,
    topics: int = 12,
    tolerance: float = 0.01,
    iterations: int | None = None,
    top_terms: int = 8,
    seed: int = 7,
) -> DataFrame:
    """Return one row per grant year and topic, labelled with the topic's most distinctive terms.

    ``share`` is the topic's mean weight in that year's abstracts, so a year's shares sum to 1.
    ``patent_count`` counts the abstracts in which the topic is dominant. Every abstract with a year
    is included, under ``NO_TOPIC`` if necessary. Fitting stops once the term weight reassigned in
    an iteration exceeds neither the fraction ``tolerance`` of the total nor the amount reassigned
    in the previous iteration, or after ``iterations``.
    """
    abstracts = tables.patents.filter("abstract IS NOT NULL AND year IS NOT NULL")
    with Scratch(abstracts.sparkSession) as scratch:
        # Deduplicate terms: abstracts often repeat part names, which says nothing about the topic.
        tokenized = abstracts.select(
            "year", array_distinct(terms("abstract")).alias("terms")
        )
        docs = scratch.save(
            tokenized.withColumn("slots", transform("terms", _hash_bucket))
        )
        vocabulary = _select_informative_buckets(docs)
        features = docs.drop("terms")
        buckets = vocabulary["slot"].to_numpy()
        doc_freq = vocabulary["uses"].to_numpy()

        counts = np.random.default_rng(seed).gamma(
            doc_freq[:, None], 1 / topics, (len(doc_freq), topics)
        )
        delta = 0.0
        for _ in islice(count(), iterations):
            totals = (
                _compute_topic_weights(features, buckets, counts, per_term=True)
                .groupBy("key")
                .sum(*_topic_column_names(topics))
            )
            previous_counts, counts = counts, np.column_stack(
                totals.toArrow().sort_by("key").columns[1:]
            )
            previous_delta, delta = delta, np.abs(counts - previous_counts).sum() / 2
            if delta <= min(previous_delta, tolerance * doc_freq.sum()):
                break

        labels = _build_topic_labels(counts, vocabulary["term"].to_numpy(), top_terms)
        return materialize(
            _aggregate_yearly_shares(
                _compute_topic_weights(features, buckets, counts, per_term=False),
                labels,
            ),
            "topics",
        )


def _topic_column_names(topics: int) -> list[str]:
    return [f"topic_{index}" for index in range(topics)]


def _hash_bucket(term: Column) -> Column:
    return pmod(F.hash(term), _NUM_HASH_BUCKETS)


def _select_informative_buckets(docs: DataFrame) -> pa.Table:
    """Return buckets within the document frequency limits, with their frequency and top term."""
    max_doc_count = max(docs.count() * _MAX_DOC_FRACTION, _MIN_DOC_COUNT)
    counts = docs.select(explode("terms").alias("term")).groupBy("term").count()
    buckets = counts.groupBy(_hash_bucket(col("term")).alias("slot")).agg(
        F.sum("count").alias("uses"), most_frequent("term", "count").alias("term")
    )
    return (
        buckets.filter(col("uses").between(_MIN_DOC_COUNT, max_doc_count))
        .toArrow()
        .sort_by("slot")
    )


def _compute_topic_weights(
    features: DataFrame, buckets: np.ndarray, counts: np.ndarray, per_term: bool
) -> DataFrame:
    """Run the E-step, returning a ``key`` column and one weight column per topic.

    With ``per_term``, rows are per-partition totals keyed by index into ``buckets``. Otherwise
    there is one row per abstract, keyed by year. An abstract with no informative terms has zero
    weight in every topic.
    """
    smoothed = counts + _SMOOTHING
    topic_columns = _topic_column_names(counts.shape[1])
    log_likelihood = np.log(smoothed / smoothed.sum(axis=0))

    def run_e_step(batches: Batches) -> Batches:
        totals = np.zeros_like(log_likelihood)
        bucket_to_index = np.full(_NUM_HASH_BUCKETS, -1)
        bucket_to_index[buckets] = np.arange(len(buckets))
        for batch in batches:
            term_ids = bucket_to_index[batch["slots"].flatten().to_numpy()]
            doc_ids = batch["slots"].value_parent_indices().to_numpy()
            doc_ids = doc_ids[term_ids >= 0]
            term_ids = term_ids[term_ids >= 0]
            doc_offsets = np.flatnonzero(np.diff(doc_ids, prepend=-1))
            scores = np.add.reduceat(log_likelihood[term_ids], doc_offsets)
            exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            weights = np.zeros((len(batch), len(topic_columns)))
            weights[doc_ids[doc_offsets]] = exp_scores / exp_scores.sum(
                axis=1, keepdims=True
            )
            if per_term:
                for total, weight in zip(totals.T, weights.T, strict=True):
                    total += np.bincount(term_ids, weight[doc_ids], len(total))
            else:
                yield pa.record_batch(
                    [batch["year"], *weights.T], ["key", *topic_columns]
                )
        seen_ids = np.flatnonzero(totals.any(axis=1)).astype("int32")
        yield pa.record_batch([seen_ids, *totals[seen_ids].T], ["key", *topic_columns])

    return features.mapInArrow(
        run_e_step, columns(key=INT, **dict.fromkeys(topic_columns, DOUBLE))
    )


def _build_topic_labels(
    counts: np.ndarray, vocabulary: np.ndarray, top_terms: int
) -> list[str]:
    """Label each topic with terms that are frequent in it and less frequent in other topics."""
    smoothed = counts + _SMOOTHING
    term_probs = smoothed / smoothed.sum(axis=0)
    relevance = term_probs * np.log(term_probs / term_probs.mean(axis=1, keepdims=True))
    return [
        " ".join(vocabulary[np.argsort(-scores)[:top_terms]]) for scores in relevance.T
    ]


def _aggregate_yearly_shares(doc_weights: DataFrame, labels: list[str]) -> DataFrame:
    topic_weights = array(*_topic_column_names(len(labels)))
    weights = array_prepend(
        topic_weights, (array_max(topic_weights) == 0).cast("double")
    )
    dominant_index = (array_position(weights, array_max(weights)) - 1).alias(
        "strongest"
    )
    return (
        doc_weights.select(
            "key", dominant_index, posexplode(weights).alias("place", "weight")
        )
        .withColumn("topic", col("place") + NO_TOPIC)
        .groupBy(col("key").alias("year"), "topic")
        .agg(
            get(lit(labels), "topic").alias("top_terms"),
            count_if(col("place") == col("strongest")).alias("patent_count"),
            avg("weight").alias("share"),
        )
        .filter((col("topic") != NO_TOPIC) | (col("patent_count") > 0))
    )
