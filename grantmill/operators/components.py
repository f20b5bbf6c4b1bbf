"""Connected components of a graph whose nodes are linked by shared group membership."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from grantmill.operators.joins import skew_join
from grantmill.sources.scratch import Scratch


def connected_components(scratch: Scratch, members: DataFrame) -> DataFrame:
    """Return (node, component) for every node that shares a ``group`` with another ``node``.

    Each group is modelled as a star around one member, so its edge count is linear in its size.
    The graph is then reduced by randomised contraction (Boegeholz, Brand and Todor, 2020), which
    merges nodes into a nearby node with a low hash. Each iteration removes a constant fraction of
    the nodes on average, so even a long path takes only O(log n) iterations.
    """
    hubs = members.groupBy("group").agg(F.min("node").alias("partner"))
    edges = scratch.save(_simplify_edges(skew_join(members, hubs, "group")))
    mappings = []
    for iteration in count():
        mapping = scratch.save(_moves(edges, seed=iteration))
        mappings.append(mapping)
        edges = scratch.save(_contract_edges(edges, mapping))
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_components = components.toDF("component", "final")
        components = skew_join(mapping, final_components, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = least("node", "partner").alias("node"), greatest(
        "node", "partner"
    ).alias("partner")
    return edges.filter(col("node") != col("partner")).select(*endpoints).distinct()


def _moves(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its representative for one contraction step.

    The representative is the node's min-hash neighbour or that neighbour's min-hash neighbour,
    whichever hashes lower. Looking two hops ahead contracts a whole star in one step, regardless of
    its centre's hash.
    """

    def hash_node(column: str) -> Column:
        # A string seed is not inlined in the generated code, so the code is compiled only once.
        return xxhash64(lit(str(seed)), column)

    both_directions = (
        "inline(array(struct(node, partner), struct(partner AS node, node AS partner)))"
    )
    min_neighbours = (
        edges.selectExpr(both_directions)
        .groupBy("node")
        .agg(min_by("partner", hash_node("partner")).alias("near"))
    )
    representative = when(hash_node("near") < hash_node("far"), col("near")).otherwise(
        col("far")
    )
    two_hops = skew_join(min_neighbours, min_neighbours.toDF("near", "far"), "near")
    return two_hops.select("node", representative.alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("node", "partner"):
        joined = skew_join(edges, mapping.toDF(endpoint, "component"), endpoint)
        edges = joined.withColumn(endpoint, col("component")).drop("component")
    return _simplify_edges(edges)
