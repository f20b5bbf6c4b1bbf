"""Test the co-inventor graph jobs against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from grantmill.network import coinventors, queries
from grantmill.operators.graph import build_network
from tests.compare import query_duckdb, assert_same_rows, rows_of
from tests.feeds import inventor


def build_weighted_adjacency(links):
    """Map each inventor to their co-inventors and edge weights, given (patent, inventor) rows."""
    teams = defaultdict(set)
    adjacency = {node: Counter() for _, node in links if node}
    for patent_id, node in links:
        if patent_id and node:
            teams[patent_id].add(node)
    for team in teams.values():
        for node, neighbour in permutations(team, 2):
            adjacency[node][neighbour] += 1
    return adjacency


def with_group_sizes(labels):
    sizes = Counter(labels.values())
    return sorted((node, label, sizes[label]) for node, label in labels.items())


def brute_networks(ties):
    labels = {}
    for root in sorted(ties):
        frontier = [root]
        while frontier:
            node = frontier.pop()
            if node not in labels:
                labels[node] = root
                frontier += ties[node]
    return with_group_sizes(labels)


def brute_influence(ties, iterations=20):
    out_weights = {
        node: neighbours.total() for node, neighbours in ties.items() if neighbours
    }
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(out_weights)
            + 0.85
            * sum(
                scores[n] * weight / out_weights[n] for n, weight in ties[node].items()
            )
            for node in scores
        }
    return [(node, len(ties[node]), score) for node, score in scores.items()]


def brute_communities(ties, iterations=10):
    def select_label(node, labels):
        votes = Counter({labels[node]: max(ties[node].values(), default=1)})
        for neighbour, weight in ties[node].items():
            votes[labels[neighbour]] += weight
        return min(votes, key=lambda label: (-votes[label], label))

    labels = {node: node for node in ties}
    for _ in range(iterations):
        labels = {node: select_label(node, labels) for node in ties}
    return with_group_sizes(labels)


@pytest.fixture(scope="module")
def sample_ties(sample_dir):
    return build_weighted_adjacency(
        query_duckdb(
            sample_dir, "SELECT patent_id, inventor_id FROM inventor_feed"
        ).fetchall()
    )


@pytest.fixture
def tangle(tables_of):
    """Return tables and an adjacency map for a random graph of overlapping teams.

    Covers varied team sizes, repeated teams, isolated nodes, duplicates and null or empty IDs.
    """
    rng = random.Random(4)
    teams = [
        rng.sample(range(90), rng.choice([1, 2, 2, 2, 3, 3, 5, 12])) for _ in range(50)
    ]
    links = [
        (f"p{n}", f"i{node}")
        for n, team in enumerate(teams + teams[:15])
        for node in team
    ]
    links += [
        *links[:9],
        (None, "alone"),
        (None, "apart"),
        ("", "alone"),
        ("", "apart"),
        ("p1", None),
    ]
    records = [inventor(*link, position=rng.randrange(2)) for link in links]
    return tables_of(inventor_feed=records), build_weighted_adjacency(links)


@pytest.mark.parametrize(
    ("job", "brute_force"),
    [
        (queries.coinventor_components, brute_networks),
        (queries.inventor_influence, brute_influence),
        (queries.inventor_communities, brute_communities),
    ],
)
def test_job_matches_brute_force_on_sample_data(
    spark, sample_dir, sample_ties, job, brute_force
):
    assert_same_rows(rows_of(job(spark, sample_dir)), brute_force(sample_ties))


def test_connected_components_match_brute_force_on_random_graph(tangle):
    tables, adjacency = tangle
    assert rows_of(coinventors.find_inventor_components(tables)) == brute_networks(
        adjacency
    )


def test_long_path_graph_is_one_connected_component(tables_of):
    links = [
        inventor(f"p{n}", f"i{n + offset:04}") for n in range(600) for offset in (0, 1)
    ]
    components_df = coinventors.find_inventor_components(tables_of(inventor_feed=links))
    assert (
        rows_of(components_df, "network_id", "network_size") == [("i0000", 601)] * 601
    )


@pytest.mark.parametrize("largest_listed", [1, 3])
def test_results_are_independent_of_large_group_threshold(tangle, largest_listed):
    tables, adjacency = tangle
    scores_df = coinventors.compute_inventor_pagerank(
        tables, iterations=3, largest_listed=largest_listed
    )
    assert_same_rows(rows_of(scores_df), brute_influence(adjacency, iterations=3))
    communities_df = coinventors.detect_communities(
        tables, iterations=3, largest_listed=largest_listed
    )
    assert rows_of(communities_df) == brute_communities(adjacency, iterations=3)


def test_large_overlapping_teams_avoid_pairwise_edge_expansion(spark, scratch):
    team_a_df = spark.range(0, 20_000).selectExpr("'one' AS group", "id AS node")
    team_b_df = spark.range(10_000, 30_000).selectExpr("'other' AS group", "id AS node")
    network = build_network(scratch, team_a_df.union(team_b_df))
    assert network.ties.isEmpty()
    assert network.crowds.ties.count() == 70_000


def test_edge_count_scales_linearly_when_one_team_contains_many_large_teams(
    spark, scratch
):
    def count_stored_edges(size):
        rng = random.Random(size)
        teams = [
            range(size),
            *(rng.sample(range(size), 101) for _ in range(size // 40)),
        ]
        rows = [(group, node) for group, team in enumerate(teams) for node in team]
        members_df = spark.createDataFrame(rows, "group long, node long")
        return build_network(scratch, members_df).crowds.ties.count()

    assert count_stored_edges(4000) < 2.3 * count_stored_edges(2000)
