"""Graph analysis of the co-inventor network.

Two inventors are co-inventors if any patent lists both, including withdrawn and unknown patents.
The iterative jobs run eagerly and return results materialized in the shared folder.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, monotonically_increasing_id

from grantmill.operators.components import connected_components
from grantmill.operators.cooccurrence import count_cooccurrences
from grantmill.operators.crowds import MAX_PAIRWISE_GROUP_SIZE
from grantmill.operators.graph import build_network, label_propagation, pagerank
from grantmill.operators.joins import skew_join
from grantmill.sources.scratch import Scratch, materialize
from grantmill.tables import Tables


def ties(tables: Tables) -> DataFrame:
    """Return each co-inventor pair with its shared patent count and Jaccard similarity."""
    union_size = col("groups_a") + col("groups_b") - col("shared")
    return count_cooccurrences(tables.team_members, "patent_id", "inventor_id").select(
        col("item_a").alias("inventor_a"),
        col("item_b").alias("inventor_b"),
        col("shared").alias("shared_patents"),
        (col("shared") / union_size).alias("overlap"),
    )


def find_inventor_components(tables: Tables) -> DataFrame:
    """Assign each inventor to a connected component, identified by its lowest inventor id."""
    with Scratch(tables.team_members.sparkSession) as scratch:
        inventors, members = _numbered(scratch, tables)
        assignments = scratch.save(
            inventors.join(
                connected_components(scratch, members), "node", "left"
            ).select("inventor_id", coalesce("component", "node").alias("component"))
        )
        summaries = assignments.groupBy("component").agg(
            F.min("inventor_id").alias("network_id"), count("*").alias("network_size")
        )
        return materialize(
            skew_join(assignments, summaries, "component").drop("component"), "networks"
        )


def compute_inventor_pagerank(
    tables: Tables,
    iterations: int = 20,
    damping: float = 0.85,
    largest_listed: int = MAX_PAIRWISE_GROUP_SIZE,
) -> DataFrame:
    """Compute weighted PageRank for every inventor who has a co-inventor. The scores sum to 1."""
    with Scratch(tables.team_members.sparkSession) as scratch:
        inventors, members = _numbered(scratch, tables)
        network = build_network(scratch, members, largest_listed)
        scores = inventors.join(
            pagerank(scratch, network, iterations, damping), "node"
        ).select(
            "inventor_id",
            col("partners").alias("coinventors"),
            col("score").alias("influence"),
        )
        return materialize(scores, "influence")


def detect_communities(
    tables: Tables, iterations: int = 10, largest_listed: int = MAX_PAIRWISE_GROUP_SIZE
) -> DataFrame:
    """Assign each inventor to a community by label propagation.

    ``community_id`` is the id of the inventor from whom the label originated.
    """
    with Scratch(tables.team_members.sparkSession) as scratch:
        inventors, members = _numbered(scratch, tables)
        network = build_network(scratch, members, largest_listed)
        labels = label_propagation(scratch, network, iterations)
        assignments = inventors.join(labels, "node", "left").select(
            "inventor_id", coalesce("label", "node").alias("label")
        )
        community_ids = inventors.selectExpr(
            "node AS label", "inventor_id AS community_id"
        )
        sizes = assignments.groupBy("label").agg(count("*").alias("community_size"))
        communities = skew_join(
            assignments, community_ids.join(sizes, "label"), "label"
        )
        return materialize(communities.drop("label"), "communities")


def _numbered(scratch: Scratch, tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the (inventor_id, node) mapping and the team memberships as (group, node).

    Node ids are assigned in inventor id order, and let iterations shuffle integers instead of
    strings. The mapping is saved first so that the ids stay stable across task retries.
    """
    ids = (
        tables.inventor_mentions.select("inventor_id").distinct().orderBy("inventor_id")
    )
    inventors = scratch.save(ids.withColumn("node", monotonically_increasing_id()))
    members = skew_join(tables.team_members, inventors, "inventor_id")
    return inventors, scratch.save(
        members.select(col("patent_id").alias("group"), "node")
    )
