"""Approximate nearest neighbours of sparse, non-negative vectors by cosine similarity.

Vectors are compared only within small blocks, with one matrix product per block, so the cost is
linear in the number of vectors. A few initial passes sort the vectors by a weighted MinHash
signature, which places similar vectors together, and split the sorted rows into blocks. NN-Descent
(Dong, Charikar and Li, 2011) then repeatedly compares each vector's neighbours with one another
until the results converge. Block sizes stay bounded regardless of how similar the vectors are.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    log,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from grantmill.operators.joins import skew_join
from grantmill.operators.ranking import top_k_per_group
from grantmill.operators.totals import sum_or_zero, union_all
from grantmill.sources.scratch import Scratch

BLOCK_SIZE = 32

_NUM_PASSES = 6
_SIGNATURE_LENGTH = 4
# Candidates kept per requested neighbour. The extras help the search reach closer neighbours.
_CANDIDATE_FACTOR = 3


def find_nearest_neighbours(
    scratch: Scratch,
    weights: DataFrame,
    k: int,
    tolerance: float = 1e-3,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find each id's approximate ``k`` nearest neighbours from (id, feature, weight) rows.

    Returns (id, peer, similarity), with exact, positive similarities. The search stops once an
    iteration improves the candidates' total similarity by no more than the fraction ``tolerance``.
    """
    vectors = scratch.save(_build_sparse_vectors(weights))
    num_candidates = _CANDIDATE_FACTOR * k
    pairs = _compare(
        _build_sorted_blocks(vectors, range(_NUM_PASSES), block_size), num_candidates
    )
    previous_total = 0.0
    while True:
        metrics = Observation()
        total = sum_or_zero("similarity").alias("total")
        neighbours = scratch.save(
            _top_k_neighbours(pairs, num_candidates).observe(metrics, total)
        )
        if metrics.get["total"] <= previous_total * (1 + tolerance):
            return neighbours.filter(col("position") <= k).drop("position")
        previous_total = metrics.get["total"]
        neighbours = neighbours.drop("position")
        pairs = neighbours.union(
            _compare(
                _build_neighbourhood_blocks(vectors, neighbours, num_candidates),
                num_candidates,
            )
        )


def _build_sparse_vectors(weights: DataFrame) -> DataFrame:
    entry = struct(xxhash64("feature").alias("feature"), "weight")
    return weights.groupBy("id").agg(sort_array(collect_list(entry)).alias("entries"))


def _build_sorted_blocks(
    vectors: DataFrame, passes: range, block_size: int
) -> DataFrame:
    """Sort the vectors by weighted MinHash signature and split them into blocks, once per pass.

    Each pass orders a vector's features randomly, with higher weights more likely to come first.
    """

    def sampling_key(entry: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64("pass", entry["feature"]), 11) + 1
        ) / 2.0**53
        return struct(
            (-log(uniform) / entry["weight"] ** 2).alias("wait"), entry["feature"]
        )

    signature = F.slice(
        sort_array(transform("entries", sampling_key))["feature"], 1, _SIGNATURE_LENGTH
    )
    block_index = expr(f"monotonically_increasing_id() DIV {block_size}")
    return (
        vectors.withColumn("pass", explode(lit(list(passes))))
        .withColumn("signature", signature)
        .orderBy("pass", "signature", xxhash64("pass", "id"))
        .withColumn("block", xxhash64("pass", block_index))
    )


def _build_neighbourhood_blocks(
    vectors: DataFrame, neighbours: DataFrame, max_reverse: int
) -> DataFrame:
    """Build a block per vector from itself, its neighbours and its closest reverse neighbours."""
    reverse_neighbours = top_k_per_group(
        neighbours, "peer", ["-similarity", "id"], max_reverse
    )
    block_members = [
        neighbours.selectExpr("id AS block", "explode(array(id, peer)) AS id"),
        reverse_neighbours.selectExpr("peer AS block", "id"),
    ]
    return skew_join(union_all(block_members).distinct(), vectors, "id")


def _compare(blocks: DataFrame, k: int) -> DataFrame:
    """Return each vector's ``k`` nearest neighbours within each of its blocks."""

    def find_block_neighbours(block: pa.Table) -> pa.Table:
        entries = block["entries"].combine_chunks()
        features, weights = (field.to_numpy() for field in entries.flatten().flatten())
        unique_features, feature_indices = np.unique(features, return_inverse=True)
        matrix = np.zeros((len(block), len(unique_features)))
        matrix[entries.value_parent_indices().to_numpy(), feature_indices] = weights
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        similarities = np.minimum(matrix @ matrix.T, 1.0)
        np.fill_diagonal(similarities, 0.0)
        num_peers = min(k, len(block))
        peers = np.argpartition(-similarities, num_peers - 1, axis=1)[
            :, :num_peers
        ].ravel()
        rows = np.repeat(np.arange(len(block)), num_peers)
        ids = block["id"]
        return pa.table(
            {
                "id": ids.take(rows),
                "peer": ids.take(peers),
                "similarity": similarities[rows, peers],
            }
        )

    id_type = blocks.schema["id"].dataType.simpleString()
    return (
        blocks.select("block", "id", "entries")
        .groupBy("block")
        .applyInArrow(
            find_block_neighbours, f"id {id_type}, peer {id_type}, similarity double"
        )
        .filter(col("similarity") > 0)
    )


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    deduplicated = pairs.groupBy("id", "peer").agg(
        F.max("similarity").alias("similarity")
    )
    return top_k_per_group(deduplicated, "id", ["-similarity", "peer"], k)
