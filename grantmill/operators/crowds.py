"""Compress very large groups into supernodes to avoid enumerating their pairs.

Pair generation is quadratic in group size, so it is used only for groups up to a fixed size. Larger
groups are bucketed into tiers by size. In each of its tiers a node belongs to a *supernode* (the
``crowd`` column): the nodes with identical group memberships in that tier and all higher ones. A
tier's neighbours (``partner``) are stored once per supernode, so a very large group is replicated
only for each combination of similar-sized or larger groups, regardless of how smaller groups split
its members. Results are the same as with full pair enumeration.

Memberships are distinct, non-null (group, node) rows.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    log,
    xxhash64,
)

from grantmill.operators.joins import skew_join
from grantmill.operators.totals import union_all
from grantmill.sources.scratch import materialize

MAX_PAIRWISE_GROUP_SIZE = 100

# Groups in the same tier differ in size by less than this factor.
_TIER_FACTOR = 2.0


class Supernodes(NamedTuple):
    """Supernode memberships, edges and hierarchy.

    ``members`` is (node, crowd). ``ties`` is the (crowd, partner, weight) edges from the
    supernode's own tier. ``above`` is (below, crowd) and maps each supernode to its ancestors, the
    higher-tier supernodes that contain it.
    """

    members: DataFrame
    ties: DataFrame
    above: DataFrame


def find_large_groups(members: DataFrame, max_pairwise_size: int) -> DataFrame:
    """Return (group, tier) for groups that are too large for pair enumeration."""
    large_groups = (
        members.groupBy("group").count().filter(col("count") > max_pairwise_size)
    )
    return large_groups.select("group", floor(log(_TIER_FACTOR, "count")).alias("tier"))


def build_supernodes(members: DataFrame, partners: DataFrame) -> Supernodes:
    """Build supernodes from (group, node, tier) rows, with edges to their groups' ``partners``.

    A supernode is identified by a 128-bit hash of its set of groups.
    """
    tier_window = Window.partitionBy("node").orderBy(desc("tier"))
    hash_parts = {
        f"half_{part}": bit_xor(xxhash64(lit(part), "group")) for part in range(2)
    }
    supernode_id = array(*(bit_xor(name).over(tier_window) for name in hash_parts))
    assignments = (
        members.groupBy("node", "tier")
        .agg(*(digest.alias(name) for name, digest in hash_parts.items()))
        .select("node", "tier", supernode_id.alias("crowd"))
    )
    # One representative node is enough to look up a supernode's groups and ancestors.
    representatives = assignments.groupBy("crowd", "tier").agg(
        F.min("node").alias("node")
    )
    supernode_groups = skew_join(members, representatives, ["node", "tier"])
    edges = (
        skew_join(partners.toDF("group", "partner"), supernode_groups, "group")
        .groupBy("crowd", "partner")
        .agg(count("*").alias("weight"))
    )
    ancestors = (
        representatives.toDF("below", "own_tier", "node")
        .join(assignments, "node")
        .filter("tier > own_tier")
    )
    return Supernodes(
        assignments.drop("tier"), edges, ancestors.select("below", "crowd")
    )


def sum_supernode_values(
    df: DataFrame, memberships: DataFrame, values: DataFrame
) -> DataFrame:
    """For each (owner, key) row, sum the key's values across the owner's supernodes.

    Inputs are read by position as (owner, key), (owner, crowd) and (crowd, key, value). Returns the
    columns of ``df`` with the sum as ``inherited``. Rows with no matching value are dropped.
    """
    lookup_keys = skew_join(
        df.toDF("owner", "key"), memberships.toDF("owner", "crowd"), "owner"
    )
    matched = skew_join(
        lookup_keys, values.toDF("crowd", "key", "value"), ["crowd", "key"]
    )
    return matched.groupBy("owner", "key").sum("value").toDF(*df.columns, "inherited")


def count_partners(edges: DataFrame, supernodes: Supernodes | None) -> DataFrame:
    """Return (node, partners) counts across distinct (node, partner) edges and supernodes."""
    if not supernodes:
        return edges.groupBy("node").agg(count("*").alias("partners"))

    def count_new_partners(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
        combined = union_all(
            [pairs, sum_supernode_values(pairs, memberships, supernodes.ties)]
        )
        new_count = expr("sum(if(inherited IS NULL, 1, -1)) AS new")
        return combined.groupBy(pairs.columns[0]).agg(new_count)

    supernode_counts = count_new_partners(
        supernodes.ties.drop("weight"), supernodes.above
    )
    direct_counts = count_new_partners(
        edges.select("node", "partner"), supernodes.members
    )
    counts = union_all(
        [direct_counts, skew_join(supernodes.members, supernode_counts, "crowd")]
    )
    return counts.groupBy("node").agg(F.sum("new").alias("partners"))


def count_distinct_partners(
    members: DataFrame,
    partners: DataFrame,
    max_pairwise_size: int = MAX_PAIRWISE_GROUP_SIZE,
) -> DataFrame:
    """Return (node, partners): the number of distinct partners sharing a group with each member.

    ``partners`` may contain duplicates. The check for large groups runs eagerly, so that supernodes
    can be left out of the query plan if there are none.
    """
    members, partners = members.toDF("group", "node"), partners.toDF("group", "partner")
    large_groups = find_large_groups(partners, max_pairwise_size)
    supernodes = None
    if not large_groups.isEmpty():
        tiered_members = materialize(
            skew_join(members, large_groups, "group"), "crowded"
        )
        supernodes = Supernodes(
            *(
                materialize(df, "crowds")
                for df in build_supernodes(tiered_members, partners)
            )
        )
        members = skew_join(members, large_groups, "group", "left_anti")
    edges = skew_join(partners, members, "group").select("node", "partner").distinct()
    return count_partners(edges, supernodes)
