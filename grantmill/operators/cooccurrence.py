"""Count pairwise co-occurrences of items within groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    when,
)

from grantmill.operators.joins import skew_join

BLOCK_SIZE = 128


def count_cooccurrences(
    members: DataFrame, group: str, item: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Count the groups shared by each item pair, given distinct, non-null (group, item) rows.

    Returns ``item_a`` < ``item_b``, the number of ``shared`` groups, and each item's total group
    count in ``groups_a`` and ``groups_b``. Use this only when the pairs themselves are needed;
    ``operators.graph`` computes graph metrics without enumerating every pair.
    """
    pairs = generate_pairs_within_groups(members, group, item, block_size)
    counts = pairs.groupBy("item_a", "item_b").agg(count("*").alias("shared"))
    totals = members.groupBy(item).count()
    for side in "ab":
        counts = skew_join(
            counts, totals.toDF(f"item_{side}", f"groups_{side}"), f"item_{side}"
        )
    return counts.select("item_a", "item_b", "shared", "groups_a", "groups_b")


def generate_pairs_within_groups(
    members: DataFrame, group: str, item: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Generate all ``item_a`` < ``item_b`` pairs per group, splitting large groups across tasks."""
    return (
        _build_tiles(members.select(group, col(item).alias("item")), group, block_size)
        .select("*", posexplode("low_items").alias("index", "one"))
        .withColumn("other", explode(coalesce("high_items", _items_after("index"))))
        .selectExpr(
            group, "least(one, other) AS item_a", "greatest(one, other) AS item_b"
        )
    )


def with_later_items(df: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Explode the first ``heads`` elements of ``items`` into ``item_a`` and ``later_items``.

    ``later_items`` holds the elements after ``item_a``, which shuffles far less data than one row
    per pair. Long arrays are split across tasks.
    """
    other_columns = [name for name in df.columns if name not in ("items", "heads")]
    df, is_long = df.filter("heads > 0"), col("heads") > block_size
    blocks = (
        df.filter(is_long)
        .withColumn("start", explode(expr(f"sequence(0, heads - 1, {block_size:d})")))
        .withColumn("items", expr("slice(items, start + 1, size(items))"))
        .withColumn("heads", expr(f"least(heads - start, {block_size:d})"))
        .repartition(*other_columns, "start")
        .drop("start")
    )
    return (
        df.filter(~is_long)
        .unionByName(blocks)
        .selectExpr("*", "posexplode(slice(items, 1, heads)) AS (index, item_a)")
        .selectExpr(
            *other_columns,
            "item_a",
            "slice(items, index + 2, size(items)) AS later_items",
        )
        .filter("size(later_items) > 0")
    )


def _items_after(index: str) -> Column:
    return F.slice("low_items", col(index) + 2, size("low_items"))


def _build_tiles(members: DataFrame, group: str, block_size: int) -> DataFrame:
    """Partition each group's pair matrix into tiles that can be processed in parallel.

    A large group is hashed into blocks of about ``block_size`` items, and a tile pairs two blocks.
    ``high_items`` is null for diagonal tiles, which pair a block with itself. A group that fits in
    one block has a single diagonal tile.
    """
    large_groups = (
        members.groupBy(group)
        .agg(ceil(count("*") / block_size).cast("int").alias("blocks"))
        .filter(col("blocks") > 1)
    )
    num_blocks = coalesce("blocks", lit(1))
    replicated = skew_join(members, large_groups, group, "left").select(
        group,
        "item",
        pmod(F.hash("item"), num_blocks).alias("block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("meets"),
    )
    is_low = col("block") <= col("meets")
    return (
        replicated.withColumns(
            {"low": least("block", "meets"), "high": greatest("block", "meets")}
        )
        .groupBy(group, "low", "high")
        .agg(
            collect_list(when(is_low, col("item"))).alias("low_items"),
            collect_list(when(~is_low, col("item"))).alias("high_items"),
        )
        .select(
            group,
            "low_items",
            when(col("low") < col("high"), col("high_items")).alias("high_items"),
        )
    )
