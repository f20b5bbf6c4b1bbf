"""Test that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import count, count_distinct

from grantmill.llm import queries
from grantmill.llm.jaccard_join import JaccardJoin
from grantmill.llm.linking import FOREST_SCHEMA, assign_components
from grantmill.llm.rtree import CountTree
from tests.compare import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_components,
    documents,
    apply_random_edits,
    random_words,
    build_shingles,
    find_similar_pairs,
)


def make_near_duplicates() -> dict:
    variants = [
        apply_random_edits(random_words(i % 3, 60 + 70 * (i % 3)), i % 5, i)
        for i in range(150)
    ]
    sliding_windows = [
        random_words(7, 400)[start : start + 100] for start in range(0, 300, 6)
    ]
    boilerplate = [
        random_words(8, 30) + random_words(1000 + i, i % 12) for i in range(40)
    ]
    short_texts = ["A b", "a\tB", "a b c", "É", "é"]
    return dict(
        enumerate(
            [
                *map(" ".join, variants + sliding_windows + boilerplate),
                *short_texts,
                *EDGE_CASE_TEXTS * 2,
            ]
        )
    )


def expected_components(texts: dict, width: int, threshold: str) -> list[tuple]:
    components = reference_components(
        texts, find_similar_pairs(texts, width, threshold)
    )
    return [
        (doc_id, len(build_shingles(texts[doc_id], width)), *components[doc_id])
        for doc_id in sorted(texts)
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "part_shingles"), [(5, "0.8", 1 << 18), (2, "0.6", 3000)]
)
def test_classes_match_brute_force_across_partition_sizes(
    spark, width, threshold, part_shingles
):
    texts = make_near_duplicates()
    join = JaccardJoin(width, float(threshold), part_shingles=part_shingles)
    result_df = join.classes(documents(spark, texts.items()))
    assert rows_of(result_df) == expected_components(texts, width, threshold)


@pytest.mark.parametrize(
    ("width", "threshold", "part_shingles"),
    [(5, "0.8", 1 << 18), (5, "0.8", 300), (2, "0.6", 900)],
)
def test_components_match_brute_force_across_partition_sizes(
    spark, width, threshold, part_shingles
):
    texts = make_near_duplicates()
    join = JaccardJoin(width, float(threshold), part_shingles=part_shingles)
    result_df = join.components(documents(spark, texts.items()))
    assert rows_of(result_df) == [
        row[:3] for row in expected_components(texts, width, threshold)
    ]


def test_components_scale_linearly_with_near_duplicate_count(spark):
    verified_count = spark.sparkContext.accumulator(0)

    class CountingJoin(JaccardJoin):
        def _verified(self, tile):
            for block in super()._verified(tile):
                verified_count.add(len(block[0]))
                yield block

    def count_verified_links(num_docs):
        # Each suffix token is shared, but each combination is unique, so there are no exact duplicates.
        text_expr = f"concat('{' '.join(random_words(1, 40))} a', id % 100, ' b', id DIV 100) AS text"
        docs_df = spark.range(num_docs).selectExpr("id AS doc_id", text_expr)
        initial_count = verified_count.value
        component_sizes_df = (
            CountingJoin(shingle_words=1)
            .components(docs_df)
            .groupBy("component_id")
            .count()
        )
        assert rows_of(component_sizes_df) == [(0, num_docs)]
        return verified_count.value - initial_count

    assert 12_000 < count_verified_links(12_000) < 6 * count_verified_links(3_000)


def test_pairs_and_exact_duplicates_cover_each_link_once(spark):
    texts = make_near_duplicates()
    links_df, duplicates = JaccardJoin(part_shingles=5000).pairs(
        documents(spark, texts.items())
    )
    expected, duplicates = find_similar_pairs(texts, 5, "0.8"), dict(
        rows_of(duplicates)
    )
    assert set(duplicates) == {
        right for (_, right), score in expected.items() if score == 1
    }
    assert rows_of(links_df) == sorted(
        (*pair, float(score))
        for pair, score in expected.items()
        if not duplicates.keys() & pair
    )


def test_threshold_is_inclusive_and_duplicate_rows_count_as_one_document(spark):
    words = [f"t{number}" for number in range(20)]
    long_doc = random_words(3, 100_000)
    rows = [(1, words), (1, words), (2, words[:17]), (3, words[4:]), (None, words)]
    rows += [(4, long_doc), (5, apply_random_edits(long_doc, 50, 1))]
    result_df = JaccardJoin(1, 0.85).classes(
        documents(spark, [(k, " ".join(w)) for k, w in rows])
    )
    expected = [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 3, 0), (4, 4, 1), (5, 4, 1)]
    assert rows_of(result_df, "doc_id", "component_id", "n_links") == expected


def test_templated_documents_avoid_quadratic_comparisons(spark):
    def make_templated_docs(start_id, num_docs, template_seed, num_unique_words):
        suffix_exprs = "".join(
            f", concat('own{i}-', id)" for i in range(num_unique_words)
        )
        text_expr = f"concat_ws(' ', '{' '.join(random_words(template_seed, 44))}'{suffix_exprs}) AS text"
        return spark.range(start_id, start_id + num_docs).selectExpr(
            "id AS doc_id", text_expr
        )

    similar_df = make_templated_docs(0, 50_000, 1, num_unique_words=1)
    dissimilar_df = make_templated_docs(50_000, 900, 2, num_unique_words=8)
    star_leaves_df = make_templated_docs(60_001, 900, 3, num_unique_words=8)
    components_df = JaccardJoin().classes(
        similar_df.union(dissimilar_df)
        .union(star_leaves_df)
        .union(make_templated_docs(60_000, 1, 3, 0))
    )
    degree_counts_df = components_df.groupBy("n_links").agg(
        count("*"), count_distinct("component_id")
    )
    assert rows_of(degree_counts_df) == [
        (0, 900, 900),
        (1, 900, 1),
        (900, 1, 1),
        (49_999, 50_000, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().classes(documents(spark, [])).collect() == []
    assert JaccardJoin().components(documents(spark, [])).collect() == []


def test_count_tree_candidates_match_brute_force_jaccard_bound():
    points = np.random.default_rng(0).poisson(
        np.arange(1, 301)[:, None] / 9 + 1, (300, 16)
    )
    intersection = np.minimum(points[:, None], points[None]).sum(axis=2)
    union = points.sum(axis=1)[:, None] + points.sum(axis=1) - intersection
    tree = CountTree(points, points.sum(axis=1))
    blocks = tree.candidates(tree, Fraction(4, 5))
    actual = sorted(
        sorted(pair) for block in blocks for pair in np.column_stack(block).tolist()
    )
    assert (
        actual == np.argwhere(np.triu(5 * intersection >= 4 * union, 1)).tolist() != []
    )


def test_assigns_components_when_forest_exceeds_single_task_limit(spark, scratch):
    members_df = spark.range(90).selectExpr(
        "id", "id AS representative", "1L AS copies"
    )
    edges = [(node, node - 3 if node >= 3 else node, 1) for node in range(90)]
    forest_df = spark.createDataFrame(edges, FOREST_SCHEMA)
    components_df = assign_components(scratch, members_df, forest_df, edges_per_task=20)
    assert rows_of(components_df, "id", "component_id") == [
        (node, node % 3) for node in range(90)
    ]


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    result_df = queries.ngram_jaccard_join(spark, sample_dir)
    assert rows_of(result_df) == expected_components(sample_texts, 4, "0.85")
