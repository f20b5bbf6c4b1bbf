"""Test the generic DataFrame operators against plain Python reference results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import lit

from grantmill.operators.cooccurrence import count_cooccurrences
from grantmill.operators.crowds import count_distinct_partners
from grantmill.operators.joins import exclude_existing_keys, skew_join
from grantmill.operators.periods import fill_gaps
from grantmill.operators.ranking import top_k_per_group, with_count_ranks
from grantmill.operators.rows import keep_first, keep_last, deduplicate_within_batches
from grantmill.operators.sequences import (
    with_range_buckets,
    longest_run,
    find_transitions,
)
from grantmill.operators.totals import pivot_sum, top_with_others
from tests.compare import rows_of


@pytest.mark.parametrize("partitions", [1, 5])
def test_keep_first_and_keep_last_preserve_entire_rows(spark, partitions):
    records = [
        (9, "a", "late", 1),
        (2, "a", None, 2),
        (5, "a", "mid", None),
        (1, None, "x", 3),
    ]
    df = spark.createDataFrame(records, "line_no long, id string, word string, n int")
    assert rows_of(keep_first(df.repartition(partitions), "id")) == [("a", 2, None, 2)]
    assert rows_of(keep_last(df.repartition(partitions), "id")) == [("a", 9, "late", 1)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), (None, 4)], "id string, n int"
    )
    lookup_df = spark.createDataFrame(
        [("a", "x"), ("a", "y"), (None, "z")], "id string, d string"
    )
    assert rows_of(skew_join(df, lookup_df, "id", how)) == rows_of(
        df.join(lookup_df, "id", how)
    )


def test_batch_deduplication_keeps_distinct_rows_and_reduces_hot_key_duplicates(spark):
    df = spark.range(0, 30_000, 1, 2).selectExpr(
        "if(id % 3 = 0, NULL, id) AS id", "'x' AS word"
    )
    row_counts = Counter(rows_of(deduplicate_within_batches(df)))
    assert row_counts.keys() == set(rows_of(df))
    assert row_counts[None, "x"] <= 4


def test_exclude_existing_keys(spark):
    assert rows_of(exclude_existing_keys(spark.range(3, 7), spark.range(5), "id")) == [
        (5,),
        (6,),
    ]


def test_top_k_per_group_breaks_ties_by_secondary_sort_key(spark):
    df = spark.createDataFrame(
        [(1, 5, "b"), (1, 5, "a"), (1, 9, "z"), (2, 0, "q")], "g n id".split()
    )
    top_df = top_k_per_group(df, "g", ["-n", "id"], 2)
    assert rows_of(top_df, "g", "position", "id") == [
        (1, 1, "z"),
        (1, 2, "a"),
        (2, 1, "q"),
    ]


def test_with_count_ranks_computes_global_and_group_ranks(spark):
    rng = random.Random(0)
    records = [(row_id, rng.choice("AAB"), rng.randint(0, 6)) for row_id in range(80)]
    expected = [
        (
            *(row_id, group, count),
            1 + sum(n > count for _, _, n in records),
            1
            + sum(n > count and other_group == group for _, other_group, n in records),
            sum(n for _, _, n in records),
        )
        for row_id, group, count in records
    ]
    df = spark.createDataFrame(records, "id long, land string, n long")
    assert rows_of(with_count_ranks(df, "n", "land")) == expected


def test_others_row_is_included_only_when_nonzero(spark):
    df = spark.createDataFrame(
        [("a", 5), ("b", 3), ("c", 2), ("d", 0)], "name string, n long"
    )
    top_rows = [(1, "a", 5, 50.0), (2, "b", 3, 30.0)]
    assert rows_of(top_with_others(df, "name", "n", 2, 4)) == [
        *top_rows,
        (3, "Others", 2, 20.0),
    ]
    assert rows_of(top_with_others(df, "name", "n", 3, 4)) == [
        *top_rows,
        (3, "c", 2, 20.0),
    ]
    assert rows_of(top_with_others(df, "name", "n", 1, 2))[-1] == (2, "Others", 3, 37.5)


def test_pivot_sum_and_fill_gaps_default_missing_values_to_zero(spark):
    df = spark.createDataFrame(
        [("a", 1, 5), ("a", 3, 7)], "key string, year int, n long"
    )
    assert rows_of(pivot_sum(df, "year", "key", "n", {"a": "x", "b": "y"})) == [
        (1, 5, 0),
        (3, 7, 0),
    ]
    filled_df = fill_gaps(df, "key", "year", "n", lit([1, 2, 3]))
    assert rows_of(filled_df) == [("a", 1, 5), ("a", 2, 0), ("a", 3, 7)]


def test_transitions_cross_day_boundaries(spark):
    rng = random.Random(1)
    events = [
        (rng.choice("aab"), rng.randint(1, 20), seq, rng.randint(1, 99))
        for seq in range(90)
    ]
    expected = [(a[0], a[3], b[3]) for a, b in pairwise(sorted(events)) if a[0] == b[0]]
    df = spark.createDataFrame(events, "key day tie value".split())
    assert rows_of(find_transitions(df, "key", "day", "tie", "value")) == sorted(
        expected
    )


def test_single_day_hot_key_is_bucketed_without_losing_transitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(4000).selectExpr(
        "'hot' AS key", "1 AS day", "id AS tie", "id AS value"
    )
    sizes = Counter(
        row.piece for row in with_range_buckets(df, "key", "day", "tie").collect()
    )
    assert max(sizes.values()) < 1000
    expected = [("hot", *pair) for pair in pairwise(range(4000))]
    assert rows_of(find_transitions(df, "key", "day", "tie", "value")) == expected


def test_longest_run(spark):
    arrays = [([1],), ([9, 3, 8, 1, 7, 2, 10],), ([5, 7],), ([],)]
    run_lengths_df = spark.createDataFrame(arrays, "years array<int>").select(
        longest_run("years")
    )
    assert [row[0] for row in run_lengths_df.collect()] == [1, 4, 1, 0]


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_cooccurrence_counts_are_exact_for_any_block_size(spark, block_size):
    rng = random.Random(2)
    groups = [list(range(40))] + [
        sorted(rng.sample(range(50), rng.randint(1, 9))) for _ in range(30)
    ]
    pair_counts = Counter(pair for items in groups for pair in combinations(items, 2))
    totals = Counter(item for items in groups for item in items)
    members = [(group, item) for group, items in enumerate(groups) for item in items]
    pairs_df = count_cooccurrences(
        spark.createDataFrame(members, ["team", "who"]), "team", "who", block_size
    )
    assert rows_of(pairs_df) == sorted(
        (a, b, n, totals[a], totals[b]) for (a, b), n in pair_counts.items()
    )


@pytest.mark.parametrize("largest_listed", [0, 4, 1000])
def test_distinct_partner_counts_are_exact_for_any_large_group_threshold(
    spark, largest_listed
):
    rng = random.Random(3)
    owners = {(rng.randrange(30), f"c{rng.randrange(25)}") for _ in range(60)}
    inventors = {
        (int(30 * rng.random() ** 2), f"i{rng.randrange(40)}") for _ in range(120)
    }
    pairs = {
        (owner, inventor)
        for left_key, owner in owners
        for right_key, inventor in inventors
        if left_key == right_key
    }
    dfs = (
        spark.createDataFrame(sorted(rows), ["patent", "who"])
        for rows in (owners, inventors)
    )
    counts_df = count_distinct_partners(*dfs, largest_listed)
    assert dict(counts_df.collect()) == Counter(owner for owner, _ in pairs)
