"""Cluster near-duplicate embeddings using one HNSW index (``hnsw``) per shard.

Identical vectors are deduplicated, then each label is hash-partitioned into shards of bounded
size. Each shard pair is one task, in which vectors from one shard query the other's index. The
task first increases the beam width until a sample reaches the target recall against brute force.
Candidates are verified in double precision, and the edges are merged into connected components.

Each vector is matched against every shard of its label, so its cost grows with the label's size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, struct, xxhash64

from grantmill.llm import linking
from grantmill.llm.arrays import splitmix64
from grantmill.llm.hnsw import BATCH_SIZE, NEIGHBOUR_SLOTS, Graph
from grantmill.llm.runtime import Columns, Workspace, map_groups, map_partitions
from grantmill.operators.joins import skew_join

INITIAL_BEAM_WIDTH = 32
CALIBRATION_QUERIES = 128
_BLOCKING_KEYS = ["label", "dimensions"]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.99,
    shard_size: int = 4096,
) -> DataFrame:
    """Cluster (vec_id, embedding, label) rows by cosine similarity within each label and dimension.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the connected component)
    and ``kept`` (whether the row has that id) per row. Pairs below ``threshold`` are never linked,
    and each shard pair is searched with a beam width calibrated to reach ``recall``.

    Rows with a null label, or a vector that is null, empty, zero or has a null or non-finite
    element, are never linked. Rows with a null id are dropped. Rows that share an id count once,
    using the greatest (label, vector). Other columns are ignored.
    """
    if not 0 < threshold < 1 or not 0 < recall <= 1:
        raise ValueError("need 0 < threshold < 1 and 0 < recall <= 1")
    vectors = embeddings.filter(col("vec_id").isNotNull()).selectExpr(
        "bigint(vec_id) AS id", "label", "CAST(embedding AS array<double>) AS vector"
    )

    def link_shards(batches):
        for batch in batches:
            for index_shard, query_shard in zip(
                batch["indexed"], batch["asking"], strict=True
            ):
                yield _build_tile_forest(index_shard, query_shard, threshold, recall)

    with Workspace(embeddings.sparkSession) as workspace:
        valid_vectors = workspace.save(_get_valid_vectors(vectors))
        members = workspace.save(linking.with_representatives(valid_vectors))
        distinct_vectors = linking.filter_representatives(valid_vectors, members)
        shards = workspace.save(_build_shard_indexes(distinct_vectors, shard_size))
        forest = workspace.save(
            map_partitions(_shard_pairs(shards), link_shards, linking.FOREST_SCHEMA)
        )
        clustered = vectors.join(
            linking.assign_components(workspace, members, forest), "id", "left"
        )
        result = clustered.selectExpr(
            "id AS vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, id) AS component_id",
            "coalesce(component_id, id) = id AS kept",
        )
        return workspace.keep(result, "vector-classes")


def calibrate_beam_width(
    graph: Graph, queries: np.ndarray, threshold: float, recall: float
) -> int:
    """Double the beam width until sample queries reach ``recall``, and return that width.

    Real queries may have no true neighbours, so the sample also includes synthetic probes just
    within the threshold of an indexed vector. A beam as wide as the graph visits every node.
    """
    rng = np.random.default_rng(0)
    targets = rng.permutation(graph.vectors)[:CALIBRATION_QUERIES]
    noise = rng.normal(size=targets.shape)
    noise *= math.sin(math.acos(threshold)) / np.linalg.norm(
        noise, axis=1, keepdims=True
    )
    sample = np.vstack(
        [rng.permutation(queries)[:CALIBRATION_QUERIES], _l2_normalize(targets + noise)]
    )
    expected = sample @ graph.vectors.T >= threshold
    sample = sample[expected.any(axis=1)]
    expected = expected[expected.any(axis=1)]
    beam = INITIAL_BEAM_WIDTH
    while beam < len(graph.vectors):
        recalls = (graph.near(sample, threshold, beam) & expected).sum(
            axis=1
        ) / expected.sum(axis=1)
        if recalls.sum() >= recall * len(recalls):
            break
        beam *= 2
    return beam


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    return (
        vectors.filter(
            f"label IS NOT NULL AND {all_finite} AND exists(vector, x -> x != 0)"
        )
        .groupBy("id")
        .agg(F.max(struct("label", "vector")).alias("row"))
        .selectExpr(
            "id",
            "row.*",
            "size(row.vector) AS dimensions",
            "array(xxhash64(1, row), xxhash64(2, row)) AS digest",
        )
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build_shard_indexes(vectors: DataFrame, shard_size: int) -> DataFrame:
    """Return one row per shard, containing its unit vectors and serialised HNSW graph."""

    def build_graph(shard):
        shard = shard.take(
            np.argsort(splitmix64(shard["id"].to_numpy().view(np.uint64)))
        )
        unit_vectors = _l2_normalize(
            shard["vector"].flatten().to_numpy().reshape(len(shard), -1)
        )
        content = {
            "ids": shard["id"].to_numpy(),
            "copies": shard["copies"].to_numpy(),
            "units": unit_vectors.tobytes(),
            "layers": [links.tobytes() for links in Graph.build(unit_vectors).layers],
        }
        return [*shard.select(keys).slice(0, 1).columns, [content]]

    counts = vectors.groupBy(_BLOCKING_KEYS).agg(
        ceil(count("*") / shard_size).alias("shards")
    )
    shard_id = pmod(xxhash64("id"), "shards")
    sharded = skew_join(vectors, counts, _BLOCKING_KEYS).withColumn("shard", shard_id)
    keys = [*_BLOCKING_KEYS, "shards", "shard"]
    schema = (
        f"{sharded.select(keys).schema.toDDL()}, content"
        " struct<ids: array<long>, copies: array<long>, units: binary, layers: array<binary>>"
    )
    return map_groups(sharded, keys, build_graph, schema)


def _shard_pairs(shards: DataFrame) -> DataFrame:
    index_df = shards.selectExpr(
        *_BLOCKING_KEYS,
        "shard AS low",
        "explode(sequence(shard, shards - 1)) high",
        "content AS indexed",
    )
    query_df = shards.selectExpr(
        *_BLOCKING_KEYS,
        "explode(sequence(0L, shard)) AS low",
        "shard AS high",
        "content AS asking",
    )
    return index_df.join(
        query_df.hint("merge"), [*_BLOCKING_KEYS, "low", "high"]
    ).select("indexed", "asking")


def _build_tile_forest(
    index_shard: pa.StructScalar,
    query_shard: pa.StructScalar,
    threshold: float,
    recall: float,
) -> Columns:
    (ids, copies, vectors), (query_ids, query_copies, queries) = _deserialize_shard(
        index_shard
    ), _deserialize_shard(query_shard)
    flat_layers = (
        np.frombuffer(links, np.int32) for links in index_shard["layers"].as_py()
    )
    layers = [layer.reshape(-1, NEIGHBOUR_SLOTS) for layer in flat_layers]
    graph = Graph(vectors, layers)
    beam = calibrate_beam_width(graph, queries, threshold, recall)
    adjacency = np.zeros((len(queries), len(vectors)), bool)
    for start in range(0, len(queries), BATCH_SIZE):
        rows = slice(start, start + BATCH_SIZE)
        candidates = graph.near(queries[rows], threshold, beam)
        nodes = np.flatnonzero(candidates.any(axis=0))
        adjacency[rows, nodes] = candidates[:, nodes] & (
            queries[rows] @ vectors[nodes].T >= threshold
        )
    if ids[0] == query_ids[0]:
        return linking.build_tile_forest(
            ids, copies, _iter_edge_batches(np.triu(adjacency | adjacency.T, 1), 0)
        )
    ids = np.append(query_ids, ids)
    copies = np.append(query_copies, copies)
    return linking.build_tile_forest(
        ids, copies, _iter_edge_batches(adjacency, len(queries))
    )


def _deserialize_shard(
    shard: pa.StructScalar,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, copies = (shard[name].values.to_numpy() for name in ("ids", "copies"))
    return ids, copies, np.frombuffer(shard["units"].as_py()).reshape(len(ids), -1)


def _iter_edge_batches(
    adjacency: np.ndarray, column_offset: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(adjacency), BATCH_SIZE):
        rows, columns = np.nonzero(adjacency[start : start + BATCH_SIZE])
        yield rows + start, columns + column_offset
