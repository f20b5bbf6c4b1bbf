"""Group similar items into connected components without materializing all links of a dense group.

Identical items are deduplicated to one representative before comparison. Each task compares a tile
of representatives and emits one row for each, with its link count and the minimum id reachable
within the tile. These rows form a forest with the same components as the full similarity graph.
"""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from grantmill.llm.runtime import Columns, map_partitions
from grantmill.operators.components import connected_components
from grantmill.operators.joins import skew_join
from grantmill.sources.scratch import Scratch

FOREST_SCHEMA = "id long, root long, n_links long"
EDGES_PER_TASK = 1_000_000


def with_representatives(items: DataFrame) -> DataFrame:
    """Return (id, representative, copies), using the minimum id and item count per ``digest``.

    If the input already has a ``copies`` column, it is summed instead of counting rows.
    """
    copies = F.sum("copies") if "copies" in items.columns else count("*")
    aggregates = F.min("id").alias("representative"), copies.alias("copies")
    groups = items.groupBy("digest").agg(*aggregates)
    return skew_join(items.select("id", "digest"), groups, "digest").drop("digest")


def filter_representatives(items: DataFrame, members: DataFrame) -> DataFrame:
    """Keep the representative of each duplicate group, with the group size in ``copies``."""
    representatives = members.filter("id = representative").select("id", "copies")
    return items.drop("digest", "copies").join(representatives, "id")


def build_tile_forest(
    ids: np.ndarray, copies: np.ndarray, links: Iterable[tuple[np.ndarray, np.ndarray]]
) -> Columns:
    """Reduce blocks of distinct links, given as indices into ``ids``, to ``FOREST_SCHEMA`` rows."""
    roots = np.arange(len(ids))
    degrees = np.zeros(len(ids), np.int64)
    for left, right in links:
        np.add.at(degrees, left, copies[right])
        np.add.at(degrees, right, copies[left])
        roots = _union_roots(roots, left, right)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    linked = np.flatnonzero(degrees)
    return [ids[linked], min_ids[roots[linked]], degrees[linked]]


def assign_components(
    scratch: Scratch,
    members: DataFrame,
    forest: DataFrame,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to the members. Duplicates count as linked."""
    degrees = forest.groupBy("id").agg(F.sum("n_links").alias("outside"))
    linked = degrees.join(components(scratch, forest, edges_per_task), "id")
    joined = skew_join(
        members,
        linked.withColumnRenamed("id", "representative"),
        "representative",
        "left",
    )
    return joined.selectExpr(
        *members.columns,
        "copies - 1 + coalesce(outside, 0) AS n_links",
        "coalesce(component_id, representative) AS component_id",
    )


def components(
    scratch: Scratch, forest: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (id, component_id) for each item in the forest.

    Each task runs union-find on a bounded partition of the edges, then the results are merged.
    """

    def find_local_components(batches):
        if edges := list(batches):
            endpoints = np.stack(
                [column.to_numpy() for column in pa.concat_batches(edges).columns]
            )
            ids, inverse = np.unique(endpoints, return_inverse=True)
            yield [ids, ids[_union_roots(np.arange(len(ids)), *inverse.reshape(2, -1))]]

    n_partitions = max(1, math.ceil(forest.count() / edges_per_task))
    partitioned = forest.select("id", "root").repartition(n_partitions)
    local_roots = scratch.save(
        map_partitions(partitioned, find_local_components, "node long, group long")
    )
    if n_partitions == 1:
        return local_roots.toDF("id", "component_id")
    labelled = scratch.save(connected_components(scratch, local_roots))
    min_ids = labelled.groupBy("component").agg(F.min("node").alias("component_id"))
    return skew_join(labelled, min_ids, "component").selectExpr(
        "node AS id", "component_id"
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union edges into path-compressed ``roots``; return each node's minimum reachable index."""
    while True:
        left, right = roots[left], roots[right]
        disjoint = left != right
        if not disjoint.any():
            return roots
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
