"""Find each company's nearest neighbours by patent portfolio similarity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from grantmill.operators.joins import skew_join
from grantmill.operators.neighbours import find_nearest_neighbours
from grantmill.sources.scratch import Scratch, materialize
from grantmill.tables import Tables


def build_subclass_profiles(tables: Tables, min_patents: int) -> DataFrame:
    """Return patent counts as (company_id, cpc_subclass, patents).

    Only companies with at least ``min_patents`` classified patents are included.
    """
    company_patents = skew_join(tables.patent_subclasses, tables.holdings, "patent_id")
    portfolio_sizes = company_patents.groupBy("company_id").agg(
        count_distinct("patent_id").alias("size")
    )
    return (
        company_patents.groupBy("company_id", "cpc_subclass")
        .agg(count("*").alias("patents"))
        .join(
            portfolio_sizes.filter(col("size") >= min_patents),
            "company_id",
            "left_semi",
        )
    )


def find_similar_companies(
    tables: Tables, k: int = 5, min_patents: int = 10
) -> DataFrame:
    """Return up to ``k`` peers per company, by cosine similarity of patent counts per subclass.

    Only companies with at least ``min_patents`` classified patents are compared.
    """
    weights = build_subclass_profiles(tables, min_patents).toDF(
        "id", "feature", "weight"
    )
    with Scratch(weights.sparkSession) as scratch:
        neighbours = find_nearest_neighbours(scratch, weights, k)
        return materialize(
            neighbours.toDF("company_id", "peer_id", "similarity"), "rivals"
        )
