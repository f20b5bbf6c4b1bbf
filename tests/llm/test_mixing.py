"""Test that source mixing meets its targets and that shard assignment approximates a global shuffle."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, lit

from grantmill.llm import queries
from grantmill.llm.mixing import sample_hypergeometric, plan_mix, allocate_shard_slots
from tests.compare import rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, tokenize


def compute_redistributed_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_meets_targets(rows: list, texts: dict) -> None:
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(tokenize(text)) for doc_id, text in texts.items()
    }
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sources)}
    for source, target in compute_redistributed_targets(
        sizes, weights, sum(sizes.values())
    ).items():
        source_rows = rows_by_source[source]
        assert all(
            r.source_size == sizes[source] and r.target == pytest.approx(target)
            for r in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


@pytest.fixture
def uneven(spark):
    texts = dict(enumerate(EDGE_CASE_TEXTS + ["w " * (1 + i % 40) for i in range(600)]))
    source_expr = """CASE WHEN doc_id < 3 THEN 'wordless' WHEN doc_id < 20 THEN NULL
        WHEN doc_id < 60 THEN 'é' WHEN doc_id < 160 THEN 'Z' ELSE 'a' END"""
    rows = [*texts.items(), (100, texts[100]), (None, "no id")]
    return texts, documents(spark, rows).withColumn("source", expr(source_expr))


def test_caps_small_sources_at_three_epochs_and_redistributes_excess(uneven):
    texts, docs_df = uneven
    rows = plan_mix(docs_df, (1, 2, 3), block_words=50).usage().collect()
    assert_meets_targets(rows, texts)
    assert all(row.taken == 3 * row.size for row in rows if row.source is None)


def test_shard_positions_are_contiguous_and_independent_of_partitioning(uneven):
    _, docs_df = uneven

    def collect_sharded_rows(df, seed):
        mix = plan_mix(
            df, {"a": 1, None: 1}, 0.5, block_words=50, min_shards=5, seed=seed
        )
        return rows_of(
            mix.deal(df), "shard", "position", "doc_id", "epoch", "source", "row"
        )

    rows = collect_sharded_rows(docs_df, seed=1)
    assert (
        rows
        == collect_sharded_rows(docs_df.repartition(7), seed=1)
        != collect_sharded_rows(docs_df, seed=2)
    )
    shard_sizes = Counter(row[0] for row in rows)
    assert [row[:2] for row in rows] == [
        (shard, pos) for shard in range(5) for pos in range(shard_sizes[shard])
    ]
    assert len({row[2:4] for row in rows}) == len(rows)
    assert {row[4:] for row in rows} == {("a", "row"), (None, "row")}


def test_allocates_each_slot_once_and_balances_shards(spark):
    quotas = [3000, 0, 7, 1000]
    sources_df = spark.createDataFrame(
        list(enumerate(quotas)), "source_no int, quota long"
    )
    rows = rows_of(allocate_shard_slots(sources_df, shards=300, seed=0))
    assert [row[:2] for row in rows] == [
        (i, slot) for i, quota in enumerate(quotas) for slot in range(quota)
    ]
    assert set(Counter(shard for *_, shard in rows).values()) == {13, 14}
    counts = Counter(shard for source, _, shard in rows if source == 3)
    variance = sum((counts[shard] - 1000 / 300) ** 2 for shard in range(300)) / 300
    assert variance == pytest.approx(4007 / 300 * 0.25 * 0.75, rel=0.25)


def test_samples_follow_hypergeometric_distribution(spark):
    successes, population, draws = (lit(value).cast("long") for value in (6, 10, 7))
    samples_df = spark.range(20_000).select(
        sample_hypergeometric(successes, population, draws, col("id"))
    )
    observed_pmf = {
        k: count / 20_000 for (k,), count in Counter(rows_of(samples_df)).items()
    }
    expected_pmf = {
        k: math.comb(6, k) * math.comb(4, 7 - k) / math.comb(10, 7) for k in range(3, 7)
    }
    assert observed_pmf == pytest.approx(expected_pmf, abs=0.01)


def test_empty_input_returns_empty_mix(spark):
    docs_df = documents(spark, []).withColumn("source", lit("a"))
    mix = plan_mix(docs_df, (1,))
    assert mix.usage().collect() == mix.deal(docs_df).collect() == []


def test_query_meets_targets_without_python_udfs_or_cartesian_product(
    spark, sample_dir, sample_texts
):
    result_df = queries.source_mixing(spark, sample_dir)
    assert_meets_targets(result_df.collect(), sample_texts)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Cartesian")
    )
