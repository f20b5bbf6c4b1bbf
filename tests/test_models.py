"""Test the models against holdout data, baselines and brute force. Small inputs are synthetic."""

import json
import random
from collections import Counter
from itertools import islice, product
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest

from grantmill.cleaning.views import clean_tables
from grantmill.functions.technology import SECTIONS
from grantmill.models import queries
from grantmill.models.grant_lag import predict_lags
from grantmill.models.sections import classify, predict_sections
from grantmill.models.topics import NO_TOPIC, compute_topic_shares
from grantmill.operators import neighbours
from tests.compare import query_duckdb, assert_matches_sql, assert_same_rows, rows_of
from tests.feeds import cpc_classification, grant

LABELS_SQL = f"(SELECT patent_id, cpc_section FROM ${{primary_cpc}} WHERE cpc_section IN {SECTIONS})"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def feed_dir(request):
    return request.getfixturevalue(request.param)


def report(warehouse, name):
    return json.loads(Path(warehouse.path("reports", f"{name}.json")).read_text())


def test_predicts_sections_for_all_patents_outside_training_set(
    spark, feed_dir, sample_dir, warehouse
):
    predictions_df = queries.predict_technology_area(spark, feed_dir, warehouse.root)
    holdout_sql = f"""
        SELECT patent_id, cpc_section AS actual_section
        FROM ${{clean_patents}} LEFT JOIN {LABELS_SQL} USING (patent_id)
        WHERE year >= 2020 OR year IS NULL OR cpc_section IS NULL"""
    assert_matches_sql(predictions_df.drop("predicted_section"), feed_dir, holdout_sql)
    predictions_pdf = predictions_df.toPandas()
    assert predictions_pdf.predicted_section.isin(SECTIONS).all()
    accuracy = (
        predictions_pdf.dropna().eval("predicted_section == actual_section").mean()
    )
    (metrics,) = report(warehouse, "section_accuracy")
    assert metrics["accuracy"] == pytest.approx(accuracy)
    if feed_dir == sample_dir:
        assert accuracy >= metrics["baseline_accuracy"] + 0.15


def test_holdout_labels_do_not_leak_and_missing_text_gets_majority_class(tables_of):
    train = {"a": ("lens", "G"), "b": ("wire", "H"), "c": ("coil", "H")}
    holdout = {"x": ("LENS", "A"), "y": (None, "A"), "z": ("unheard", "A")}
    tables = tables_of(
        patent_feed=[
            grant(key, "2019-12-31", title) for key, (title, _) in train.items()
        ]
        + [grant(key, "2020-01-01", title) for key, (title, _) in holdout.items()],
        cpc_feed=[
            cpc_classification(key, section)
            for key, (_, section) in {**train, **holdout}.items()
        ],
    )
    predictions_df, _, model = predict_sections(tables)
    unseen_df = predictions_df.sparkSession.sql(
        "SELECT 'new' AS id, '' AS title, 'A lens.' AS abstract"
    )
    assert rows_of(classify(model, unseen_df)) == [("new", "G", "H")]
    assert rows_of(predictions_df, "patent_id", "predicted_section") == [
        ("x", "G"),
        ("y", "H"),
        ("z", "H"),
    ]
    untrained_df = predict_sections(tables, holdout_from=1900).rows
    assert rows_of(untrained_df, "predicted_section") == [(None,)] * 6


def test_predicts_grant_lag_for_all_holdout_patents(
    spark, feed_dir, sample_dir, warehouse
):
    predictions_df = queries.predict_grant_lag(spark, feed_dir, warehouse.root)
    holdout_sql = """
        SELECT patent_id, (grant_date - filing_date)::INT AS actual_days FROM ${clean_patents}
        WHERE year >= 2020 AND actual_days BETWEEN 0 AND 7300"""
    assert_matches_sql(predictions_df.drop("predicted_days"), feed_dir, holdout_sql)
    predictions_pdf = predictions_df.toPandas()
    assert predictions_pdf.predicted_days.between(0, 7300).all()
    mae = (predictions_pdf.predicted_days - predictions_pdf.actual_days).abs().mean()
    (metrics,) = report(warehouse, "grant_lag_error")
    assert metrics["mean_error_days"] == pytest.approx(mae)
    if feed_dir == sample_dir:
        assert mae <= 0.9 * metrics["baseline_error_days"]


def test_predict_lags_with_one_or_zero_training_examples(tables_of):
    tables = tables_of(
        patent_feed=[grant("old", "2019-01-11"), grant("new", "2020-01-01")],
        application_feed=[
            dict(patent_id=patent_id, filing_date="2019-01-01")
            for patent_id in ("old", "new")
        ],
    )
    assert rows_of(predict_lags(tables).rows) == [("new", 365, pytest.approx(10))]
    assert (
        rows_of(predict_lags(tables, holdout_from=1900).rows, "predicted_days")
        == [(None,)] * 2
    )


def test_clustering_cost_does_not_exceed_dominant_section_baseline(
    spark, feed_dir, warehouse
):
    holdings_pdf = query_duckdb(
        feed_dir, f"FROM ${{holdings}} JOIN {LABELS_SQL} USING (patent_id)"
    ).df()
    counts = pd.crosstab(holdings_pdf.company_id, holdings_pdf.cpc_section)
    counts = counts[counts.sum(axis=1) >= 5]
    shares = counts.div(counts.sum(axis=1), axis=0)

    def compute_cost(labels):
        return (
            ((shares - shares.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assignments = queries.cluster_companies(spark, feed_dir, warehouse.root)
    assignments = assignments.toPandas().set_index("company_id")
    assert assignments.patent_count.to_dict() == counts.sum(axis=1).to_dict()
    assert assignments.cluster.between(0, 8).all()
    assert (
        compute_cost(assignments.cluster) <= compute_cost(shares.idxmax(axis=1)) + 1e-12
    )
    clusters = report(warehouse, "company_clusters")
    assert {row["cluster"]: row["companies"] for row in clusters} == Counter(
        assignments.cluster
    )
    means = shares.G.groupby(assignments.cluster).mean().to_dict()
    assert {row["cluster"]: row["share_g"] for row in clusters} == pytest.approx(means)


def compute_neighbour_recall(weights_pdf, matches, tolerance):
    """Validate (id, peer, similarity) matches and return their recall@5.

    Ground truth is the exact pairwise cosine similarity of the (id, feature, weight) vectors.
    """
    vectors = weights_pdf.pivot(index="id", columns="feature", values="weight").fillna(
        0
    )
    unit_vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    cosines = unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))
    top_scores = {
        query_id: sorted(row[row > 0])[-5:] for query_id, row in cosines.iterrows()
    }
    assert len({row[:2] for row in matches}) == len(matches)
    assert max(Counter(query_id for query_id, _, _ in matches).values()) <= 5
    for query_id, neighbour_id, score in matches:
        assert score > 0 and score == pytest.approx(cosines.at[query_id, neighbour_id])
    hits = sum(
        score >= top_scores[query_id][0] - tolerance for query_id, _, score in matches
    )
    return hits / sum(map(len, top_scores.values()))


def compute_similar_company_recall(spark, feed_dir, tolerance):
    sql = """
        WITH held AS (FROM ${holdings} JOIN ${patent_subclasses} USING (patent_id))
        SELECT company_id AS id, cpc_subclass AS feature, count(*) AS weight FROM held
        WHERE id IN (SELECT company_id FROM held
                     GROUP BY ALL HAVING count(DISTINCT patent_id) >= 10)
        GROUP BY ALL"""
    matches = rows_of(queries.similar_companies(spark, feed_dir))
    return compute_neighbour_recall(
        query_duckdb(feed_dir, sql).df(), matches, tolerance
    )


def test_similar_companies_is_exact_on_small_input(spark, feed_dir):
    assert compute_similar_company_recall(spark, feed_dir, tolerance=1e-9) == 1


def test_similar_companies_has_high_recall_when_input_exceeds_block_size(
    spark, sample_dir
):
    assert (
        compute_similar_company_recall(
            spark, str(Path(sample_dir).with_name("sf0.1")), tolerance=0.02
        )
        >= 0.97
    )


def test_nearest_neighbour_search_avoids_all_pairs_comparison(
    spark, scratch, monkeypatch
):
    rng, rows = random.Random(5), []
    for vector_id in range(1500):
        if vector_id % 3:
            cluster_id = rng.randrange(25)
            features = [f"{cluster_id}-{rng.randrange(6)}" for _ in range(14)]
            features += ["common"] * rng.randint(1, 6)
        else:
            features = ["common"]
        rows += [
            (vector_id, feature, weight)
            for feature, weight in Counter(features).items()
        ]
    weights_pdf = pd.DataFrame(
        [*rows, (-1, "shared with nobody", 1)], columns=["id", "feature", "weight"]
    )
    original_compare = neighbours._compare
    pairs_per_vector = []

    def compare_spy(blocks_df, k):
        pair_count_df = (
            blocks_df.groupBy("block")
            .count()
            .selectExpr("sum(count * (count - 1) / 2)")
        )
        pairs_per_vector.append(pair_count_df.first()[0] / 1501)
        return original_compare(blocks_df, k)

    monkeypatch.setattr(neighbours, "_compare", compare_spy)
    matches_df = neighbours.find_nearest_neighbours(
        scratch, spark.createDataFrame(weights_pdf), k=5
    )
    assert (
        compute_neighbour_recall(weights_pdf, rows_of(matches_df), tolerance=0.02)
        >= 0.9
    )
    assert len(pairs_per_vector) <= 4 and max(pairs_per_vector) < 200


def test_topic_model_recovers_synthetic_topics_and_yearly_shares(tables_of):
    rng = random.Random(6)
    vocabularies = [
        [f"{stem}{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"]
        for stem in ("old", "new")
    ]
    grants, abstracts = [], []
    for i in range(600):
        year = 2000 + i % 2
        vocabulary = vocabularies[rng.random() < (0.2 if year == 2000 else 0.8)]
        text = "The device has " + " ".join(rng.sample(vocabulary, 5) * 3)
        grants.append(grant(str(i), f"{year}-01-01"))
        abstracts.append(
            dict(patent_id=str(i), patent_abstract=text if i else "The 42")
        )
    tables = tables_of(patent_feed=[*grants, grant("bare")], abstract_feed=abstracts)
    shares = compute_topic_shares(tables, topics=2, iterations=15).toPandas()

    topics = shares[shares.topic != NO_TOPIC].copy()
    topics["stems"] = [
        " ".join({term[:3] for term in terms.split()}) for terms in topics.top_terms
    ]
    assert topics.set_index(["year", "stems"]).share.to_dict() == pytest.approx(
        {
            (2000, "old"): 0.8,
            (2000, "new"): 0.2,
            (2001, "old"): 0.2,
            (2001, "new"): 0.8,
        },
        abs=0.08,
    )
    assert shares.groupby("year").share.sum().tolist() == pytest.approx([1, 1])
    assert (topics.patent_count.sum(), shares.patent_count.sum()) == (599, 600)


def make_abstract_tables(tables_of, texts):
    abstracts = [
        dict(patent_id=str(i), patent_abstract=text) for i, text in enumerate(texts)
    ]
    grants = [grant(abstract["patent_id"]) for abstract in abstracts]
    return tables_of(patent_feed=grants, abstract_feed=abstracts)


def test_topic_model_separates_topic_shared_across_sections(tables_of):
    rng = random.Random(7)

    def sample_words(stem, count):
        return [stem + letter for letter in rng.sample(ascii_lowercase, count)]

    stems = ["gear", "acid", "wire"] * 300
    texts = [
        sample_words(stem, 2) + sample_words(stem if n % 4 else "soil", 7)
        for n, stem in enumerate(stems)
    ]
    shares = compute_topic_shares(
        make_abstract_tables(tables_of, map(" ".join, texts)), topics=6
    ).collect()
    soil_rows = [
        row
        for row in shares
        if all(t.startswith("soil") for t in row.top_terms.split())
    ]
    assert sum(row.patent_count for row in soil_rows) == 225


def test_every_abstract_is_assigned_a_topic_with_large_vocabulary(tables_of):
    words = list(map("".join, islice(product(ascii_lowercase, repeat=4), 60_000)))
    shares = compute_topic_shares(
        make_abstract_tables(tables_of, words * 2), topics=3
    ).toPandas()
    assert shares.patent_count.sum() == 120_000 and NO_TOPIC not in set(shares.topic)


def test_topics_are_independent_of_batch_size_and_partitioning(
    spark, sample_dir, configure
):
    tables = clean_tables(spark, sample_dir)
    expected = rows_of(compute_topic_shares(tables, iterations=2))
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_same_rows(rows_of(compute_topic_shares(tables, iterations=2)), expected)
