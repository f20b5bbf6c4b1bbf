"""Test HNSW search against brute-force cosine similarity, using synthetic vectors."""

import math

import numpy as np
import pyarrow.parquet as pq

from grantmill.llm import queries
from grantmill.llm.embedding_dedup import (
    INITIAL_BEAM_WIDTH,
    calibrate_beam_width,
    find_near_duplicate_vectors,
)
from grantmill.llm.hnsw import NEIGHBOUR_SLOTS, Graph
from tests.compare import rows_of
from tests.llm.corpus import reference_components


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>, label int"
    )
    return df.selectExpr(
        "*", "'x' AS id", "'x' AS vector", "'x' AS shard", "'x' AS kept"
    )


def brute_force(vectors, labels) -> dict:
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    return reference_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )


def test_meets_recall_target_across_shards_and_in_dense_cluster(spark):
    rng = np.random.default_rng(0)
    centroids = l2_normalize(rng.normal(size=(1500, 32)))
    cluster_ids = np.concatenate(
        [np.arange(1500), rng.integers(1500, size=500), np.zeros(1000, int)]
    )
    vectors = centroids[cluster_ids] + rng.normal(0, 0.022, (3000, 32))
    vectors[-50:] = vectors[0]
    expected = brute_force(vectors, cluster_ids % 2)
    df = make_embeddings_df(
        spark, ((n, vectors[n].tolist(), int(cluster_ids[n] % 2)) for n in range(3000))
    )
    rows = find_near_duplicate_vectors(df, shard_size=700).collect()
    assert len(rows) == 3000 and all(
        row.n_links <= expected[row.vec_id][1] for row in rows
    )
    recalls = [
        row.n_links / expected_links
        for row in rows
        if (expected_links := expected[row.vec_id][1])
    ]
    assert np.mean(recalls) >= 0.99
    assert (
        np.mean([row.component_id == expected[row.vec_id][0] for row in rows]) >= 0.99
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_calibration_increases_beam_width_for_low_quality_graph():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.normal(size=(2000, 32)))
    ring_graph = Graph(
        vectors, [(np.arange(2000)[:, None] + np.arange(1, NEIGHBOUR_SLOTS + 1)) % 2000]
    )
    assert (
        calibrate_beam_width(Graph.build(vectors), vectors, 0.98, 0.99)
        <= 2 * INITIAL_BEAM_WIDTH
    )
    assert (
        calibrate_beam_width(ring_graph, vectors, 0.98, 0.99) > 2 * INITIAL_BEAM_WIDTH
    )


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (12, [1.0, 0.0], None),
        (13, [1.0, 0.0], None),
        (14, [1.0], 1),
        (15, [1.0, 0.0], 2),
    ]
    rows += [(21, [1e300, 0.0], 1), (20, [1e-300, 0.0], 1), (None, [1.0, 0.0], 1)]
    rows += [(22, [1.0, 0.2], 1), (22, [1.0, 0.2], 1), (23, [1.0, 0.21], 1)]
    linked = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        *[(22, 3, 20, False)] * 2,
        (23, 1, 20, False),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(16)]
    assert (
        rows_of(find_near_duplicate_vectors(make_embeddings_df(spark, rows)))
        == singletons + linked
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    table = (
        pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id").to_pydict()
    )
    expected = brute_force(np.array(table["embedding"]), np.array(table["label"]))
    components_df = queries.embedding_dedup(spark, sample_dir)
    actual = rows_of(components_df, "vec_id", "component_id", "n_links")
    assert actual == [(vec_id, *values) for vec_id, values in expected.items()]
