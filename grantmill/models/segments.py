"""Segment companies with k-means on the CPC section shares of their patent portfolios."""

import json
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    from_json,
    greatest,
    lit,
    struct,
    transform,
    zip_with,
)

from grantmill.functions.technology import SECTIONS
from grantmill.operators.joins import skew_join
from grantmill.sources.scratch import materialize
from grantmill.tables import Tables

_SHARE_COLUMNS = [f"share_{section.lower()}" for section in SECTIONS]


class Segments(NamedTuple):
    """Assignments (company_id, patent_count, cluster), and each cluster's size and centroid."""

    companies: DataFrame
    clusters: DataFrame


def compute_section_shares(tables: Tables, min_patents: int) -> DataFrame:
    """Compute CPC section shares for companies with at least ``min_patents`` classified patents."""
    classified = tables.primary_cpc.filter(col("cpc_section").isin(*SECTIONS))
    patent_count = count("*")
    shares = (
        (count_if(col("cpc_section") == section) / patent_count).alias(name)
        for section, name in zip(SECTIONS, _SHARE_COLUMNS, strict=True)
    )
    return (
        skew_join(tables.holdings, classified, "patent_id")
        .groupBy("company_id")
        .agg(patent_count.alias("patent_count"), *shares)
        .filter(col("patent_count") >= min_patents)
    )


def segment_companies(
    tables: Tables,
    min_patents: int = 5,
    max_iterations: int = 20,
    tolerance: float = 0.01,
) -> Segments:
    """Run k-means on the section shares until no centroid moves more than ``tolerance``.

    Clusters are initialised from each company's dominant section, so no random seed is needed.
    Iterations never increase within-cluster variance, so the result is at least as good as that
    initial assignment.
    """
    shares = materialize(compute_section_shares(tables, min_patents), "section-mixes")
    cluster = _dominant_section_index()
    centroids = []
    for _ in range(max_iterations):
        means = sorted(_summarize_clusters(shares, cluster).collect())
        previous, centroids = centroids, [
            [mean[name] for name in _SHARE_COLUMNS] for mean in means
        ]
        if len(previous) == len(centroids) and all(
            math.dist(old, new) <= tolerance
            for old, new in zip(previous, centroids, strict=True)
        ):
            break
        cluster = _nearest_centroid(centroids)
    companies = shares.select("company_id", "patent_count", cluster.alias("cluster"))
    return Segments(companies, _summarize_clusters(shares, cluster))


def _summarize_clusters(shares: DataFrame, cluster: Column) -> DataFrame:
    means = (avg(name).alias(name) for name in _SHARE_COLUMNS)
    return shares.groupBy(cluster.alias("cluster")).agg(
        count("*").alias("companies"), *means
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the index of the nearest centroid.

    The centroids are passed as a single literal so that every iteration reuses the generated code.
    """

    def distance_with_index(centroid: Column, index: Column) -> Column:
        diffs = zip_with(
            centroid, array(*_SHARE_COLUMNS), lambda mean, share: mean - share
        )
        squared_distance = aggregate(
            diffs, lit(0.0), lambda acc, diff: acc + diff * diff
        )
        return struct(squared_distance, index.alias("cluster"))

    centroid_array = from_json(lit(json.dumps(centroids)), "array<array<double>>")
    return array_min(transform(centroid_array, distance_with_index))["cluster"]


def _dominant_section_index() -> Column:
    return (array_position(array(*_SHARE_COLUMNS), greatest(*_SHARE_COLUMNS)) - 1).cast(
        "int"
    )
