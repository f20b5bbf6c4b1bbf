"""Centrality and community detection on a graph defined by shared group membership.

An edge's weight is the number of groups that contain both nodes. Edges within very large groups are
never enumerated. PageRank aggregates their contributions once per group; neighbours and votes are
counted once per supernode (see ``operators.crowds``).
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, expr, lit

from grantmill.operators.crowds import (
    MAX_PAIRWISE_GROUP_SIZE,
    Supernodes,
    count_partners,
    build_supernodes,
    sum_supernode_values,
    find_large_groups,
)
from grantmill.operators.joins import skew_join
from grantmill.operators.ranking import most_frequent, top_k_per_group
from grantmill.operators.totals import union_all
from grantmill.sources.scratch import Scratch

# Iterations between checkpoints. A higher value means fewer writes but a longer query plan.
_ITERATIONS_PER_PLAN = 5


class Network(NamedTuple):
    """A weighted graph with explicit edges for small groups and supernodes for large ones.

    ``ties`` holds the (node, partner, weight) edges in both directions. ``crowded`` holds the
    (group, node) rows of the large groups and ``crowds`` their supernodes, if there are any.
    """

    ties: DataFrame
    crowded: DataFrame | None
    crowds: Supernodes | None


def build_network(
    scratch: Scratch,
    members: DataFrame,
    max_pairwise_size: int = MAX_PAIRWISE_GROUP_SIZE,
) -> Network:
    """Build the network from distinct, non-null (group, node) rows."""
    large_groups = find_large_groups(members, max_pairwise_size)
    large_group_members = None
    supernodes = None
    if not large_groups.isEmpty():
        large_groups = scratch.save(large_groups)
        tiered_members = scratch.save(skew_join(members, large_groups, "group"))
        large_group_members = tiered_members.select("group", "node")
        supernodes = Supernodes(
            *map(scratch.save, build_supernodes(tiered_members, large_group_members))
        )
        members = skew_join(members, large_groups, "group", "left_anti")
    edges = (
        members.groupBy("group")
        .agg(collect_list("node").alias("nodes"))
        .select(explode("nodes").alias("node"), "nodes")
        .select("node", explode("nodes").alias("partner"))
        .filter("node != partner")
        .groupBy("node", "partner")
        .agg(count("*").alias("weight"))
    )
    return Network(scratch.save(edges), large_group_members, supernodes)


def pagerank(
    scratch: Scratch, network: Network, iterations: int, damping: float
) -> DataFrame:
    """Compute weighted PageRank from uniform initial scores.

    Returns (node, partners, score) for every node with at least one edge.
    """
    large_group_members = network.crowded
    nodes = scratch.save(_compute_degrees(network))
    uniform_score = 1 / max(nodes.count(), 1)

    def build_transitions(edges: DataFrame, target: str) -> DataFrame:
        joined = skew_join(
            edges, nodes.selectExpr("node AS partner", "strength"), "partner"
        )
        return scratch.save(
            joined.selectExpr(target, "partner", "weight / strength AS fraction")
        )

    def compute_contributions(transitions: DataFrame, scores: DataFrame) -> DataFrame:
        joined = skew_join(transitions, scores.toDF("partner", "score"), "partner")
        return joined.withColumn("amount", col("fraction") * col("score"))

    node_transitions = build_transitions(_build_corrected_edges(network), "node")
    group_transitions = large_group_members and build_transitions(
        large_group_members.selectExpr("group", "node partner", "1 weight"), "group"
    )
    total = F.sum("amount")
    new_score = ((1 - damping) * uniform_score + damping * total).alias("score")
    scores = nodes.select("node", lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        contributions = compute_contributions(node_transitions, scores)
        if large_group_members:
            group_totals = (
                compute_contributions(group_transitions, scores)
                .groupBy("group")
                .agg(total.alias("amount"))
            )
            contributions = union_all(
                [contributions, skew_join(large_group_members, group_totals, "group")]
            )
        scores = _checkpoint_if_due(
            scratch, network, contributions.groupBy("node").agg(new_score), iteration
        )
    return nodes.drop("strength").join(scores, "node")


def label_propagation(scratch: Scratch, network: Network, iterations: int) -> DataFrame:
    """Run weighted label propagation and return (node, label) for every node with an edge.

    Each neighbour votes for its label with the edge weight. A node also votes for its own label
    with its maximum edge weight, which prevents labels from oscillating between two neighbours.
    Ties are broken by the lowest label.
    """
    if iterations < 1:
        raise ValueError("label propagation takes at least one iteration")
    max_weights = (
        _compute_label_votes(network.ties, network.crowds, labels=None)
        .filter("label != node")
        .groupBy("node")
        .agg(F.max("votes").alias("weight"))
    )
    edges = scratch.save(
        _build_corrected_edges(network).union(
            _build_self_loops(max_weights, col("weight"))
        )
    )
    top_label = most_frequent("label", "votes").alias("label")
    labels = None
    for iteration in range(1, iterations + 1):
        new_labels = (
            _compute_label_votes(edges, network.crowds, labels)
            .groupBy("node")
            .agg(top_label)
        )
        labels = _checkpoint_if_due(scratch, network, new_labels, iteration)
    return labels


def _build_self_loops(nodes: DataFrame, weight: Column) -> DataFrame:
    return nodes.select("node", col("node").alias("partner"), weight.alias("weight"))


def _build_corrected_edges(network: Network) -> DataFrame:
    """Add negative self-loops that cancel each node's own contribution to large-group sums."""
    if not network.crowds:
        return network.ties
    return network.ties.union(
        _build_self_loops(network.crowded.groupBy("node").count(), -col("count"))
    )


def _compute_degrees(network: Network) -> DataFrame:
    """Return (node, partners, strength): each node's degree and weighted degree."""
    weights = _build_corrected_edges(network)
    if large_group_members := network.crowded:
        sizes = large_group_members.groupBy("group").agg(count("*").alias("weight"))
        weights = union_all([weights, skew_join(large_group_members, sizes, "group")])
    return (
        weights.groupBy("node")
        .agg(
            F.sum("weight").alias("strength"),
            expr("count_if(node = partner) AS itself"),
        )
        .join(count_partners(network.ties, network.crowds), "node")
        .selectExpr("node", "partners - itself AS partners", "strength")
    )


def _compute_label_votes(
    edges: DataFrame, supernodes: Supernodes | None, labels: DataFrame | None
) -> DataFrame:
    """Return (node, label, votes), with exact totals for every label that could win at the node.

    If ``labels`` is None, each node is labelled with its own id.
    """

    def attach_labels(df: DataFrame) -> DataFrame:
        if labels is None:
            return df.withColumnRenamed("partner", "label")
        return skew_join(df, labels.toDF("partner", "label"), "partner")

    def sum_votes(df: DataFrame, target: str) -> DataFrame:
        return df.groupBy(target, "label").agg(F.sum("weight").alias("votes"))

    if not supernodes:
        return sum_votes(attach_labels(edges), "node")

    supernode_votes = sum_votes(attach_labels(supernodes.ties), "crowd")

    def add_inherited_votes(df: DataFrame, memberships: DataFrame) -> DataFrame:
        inherited = sum_supernode_values(df.drop("votes"), memberships, supernode_votes)
        return sum_votes(
            df.union(inherited).withColumnRenamed("votes", "weight"), df.columns[0]
        )

    # A label that reaches a node only through supernodes can win only if it ranks first in the
    # node's lowest-tier supernode, or second if the node's own label ranks first.
    top_labels = top_k_per_group(
        add_inherited_votes(supernode_votes, supernodes.above),
        "crowd",
        ["-votes", "label"],
        2,
    )
    candidates = skew_join(supernodes.members, top_labels, "crowd").withColumn(
        "weight", lit(0)
    )
    return add_inherited_votes(
        sum_votes(union_all([attach_labels(edges), candidates]), "node"),
        supernodes.members,
    )


def _checkpoint_if_due(
    scratch: Scratch, network: Network, state: DataFrame, iteration: int
) -> DataFrame:
    """Checkpoint the state periodically.

    With supernodes the state is read more than once, so it is checkpointed on every iteration.
    """
    return (
        scratch.save(state)
        if network.crowds or iteration % _ITERATIONS_PER_PLAN == 0
        else state
    )
