"""Mix sources to target weights and split them into shuffled shards, using only DataFrame functions.

Each source's documents are shuffled with a seed and sampled in that order, over multiple epochs if
needed, until the source's target is reached. That stream is split into blocks with a fixed word
count, giving the source an exact block quota. A binary tree over the shards then splits the quotas:
each node samples its left child's blocks from its own without replacement, a multivariate
hypergeometric draw. Per-shard source counts are therefore distributed as in a global shuffle,
without a global sort. Each shard takes its own range of every source's permuted blocks and shuffles
them locally.

Only tables with one row per source pass through a single task. Each tree node stores a count per
source, which scales to thousands of sources but not millions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from grantmill.llm.words import WORD_PATTERN
from grantmill.operators.joins import skew_join
from grantmill.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# A prime larger than any quota, so multiplying by it permutes the block numbers modulo the quota.
_BLOCK_STRIDE = 2**61 - 1
# Number of tree levels between repartitions, which redistribute the nodes across the cluster.
_LEVELS_PER_STAGE = 8


@dataclass(frozen=True)
class MixPlan:
    """The sampling and sharding plan for a data mix.

    ``documents`` has (doc_id, source, size, source_size, target) for every document, and ``draws``
    has (doc_id, epoch, size, shard, shuffle_key) for each time a document is sampled.
    """

    documents: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken`` (words sampled, including repeats) and ``shards``."""
        sample_stats = self.draws.groupBy("doc_id").agg(
            F.sum("size").alias("taken"),
            sort_array(collect_list("shard")).alias("shards"),
        )
        return self.documents.join(sample_stats, "doc_id", "left").withColumns(
            {"taken": zeroifnull("taken"), "shards": coalesce("shards", array())}
        )

    def deal(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs`` with ``epoch``, ``shard`` and in-shard ``position``.

        Input columns with those three names are overwritten.
        """
        rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
        sampled = self.draws.join(
            rows.repartition("doc_id").dropDuplicates(["doc_id"]), "doc_id"
        )
        shard_window = Window.partitionBy("shard").orderBy(
            "shuffle_key", "doc_id", "epoch"
        )
        row = col("row").dropFields("epoch", "shard", "position")
        position = row_number().over(shard_window).cast("long") - 1
        numbered = sampled.withColumns({"row": row, "position": position})
        return numbered.select("row.*", "epoch", "shard", "position")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1 << 12,
    shard_words: int = 1 << 24,
    min_shards: int = 64,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with ``budget`` times the word count of ``docs`` (doc_id, text, source).

    ``weights`` is either a mapping from source to weight, where unlisted sources get zero, or a
    sequence assigned round-robin to the sources in code point order, nulls last. Each source is
    capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others by weight. A
    source's sampled word count is within half a document of its target. The mix is deterministic
    for a given seed, regardless of input partitioning.

    Null is treated as a separate source. Texts that are null or have no words have size 0 and are
    never sampled. Rows with a null ID are dropped; the rest are deduplicated by ID, keeping the
    largest.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or budget < 0 or max_epochs < 1:
        raise ValueError(
            "need weights and a budget that are not negative, and max_epochs >= 1"
        )
    sizes = materialize(_sizes(docs), "document-sizes")
    targets = _allocate_source_targets(sizes, weights, budget, max_epochs)
    sources = materialize(
        targets.withColumn("quota", ceil(col("target") / block_words)), "source-targets"
    )
    n_blocks = sources.agg(zeroifnull(F.sum("quota"))).first()[0]
    shards = max(min_shards, math.ceil(n_blocks * block_words / shard_words))

    documents = skew_join(sizes, sources, "source_key")
    draws = _sample_documents(documents, max_epochs, block_words, seed)
    sharded = draws.join(
        allocate_shard_slots(sources, shards, seed), ["source_no", "slot"]
    )
    shuffle_key = xxhash64(lit(seed), "shard", "doc_id", "epoch").alias("shuffle_key")
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        sharded.select("doc_id", "epoch", "size", "shard", shuffle_key),
    )


def allocate_shard_slots(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """Assign each source's ``quota`` of slots to shards, returning (source_no, slot, shard).

    Sources must be numbered consecutively from 0. Shard totals differ by at most one slot.
    """
    source_quotas = sort_array(collect_list(struct("source_no", "quota")))
    nodes = sources.agg(source_quotas["quota"].alias("counts")).select(
        lit(0).cast("long").alias("low"),
        lit(shards).cast("long").alias("high"),
        "counts",
        transform("counts", lambda count: count * 0).alias("firsts"),
    )
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = _bisect_shard_ranges(nodes, seed)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition("low")
    allocations = nodes.select("low", posexplode(arrays_zip("counts", "firsts")))
    return allocations.filter("col.counts > 0").selectExpr(
        "pos AS source_no",
        "explode(sequence(col.firsts, col.firsts + col.counts - 1)) AS slot",
        "low AS shard",
    )


def sample_hypergeometric(
    successes: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many ``successes`` appear in ``draws`` from ``population`` without replacement.

    Uses the Gumbel-max trick: the outcome that maximizes log-probability plus Gumbel noise is an
    exact sample. Outcomes more than ``5 * sqrt(successes)`` from the mean have a probability below
    1e-21 and are skipped.
    """
    failures = population - successes
    mean = successes * (draws / greatest(population, lit(1)))
    radius = 5 * sqrt(successes)
    lower = greatest(lit(0), draws - failures, floor(mean - radius))
    upper = least(successes, draws, ceil(mean + radius))

    def make_state(log_weight: Column, best: Column) -> Column:
        return struct(log_weight.alias("log_weight"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return struct(score.alias("score"), outcome.alias("outcome"))

    def update_state(acc: Column, k: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, k), 12) + 0.5) / 2.0**52
        score = acc["log_weight"] - log(-log(uniform))
        next_ratio = (
            (successes - k) / (k + 1) * (draws - k) / (failures - draws + k + 1)
        )
        best = greatest(acc["best"], make_candidate(score, k))
        return make_state(acc["log_weight"] + log(next_ratio), best)

    initial = make_state(lit(0.0), make_candidate(lit(-math.inf), lower))
    return aggregate(
        sequence(lower, upper),
        initial,
        update_state,
        lambda acc: acc["best"]["outcome"],
    )


def _sizes(docs: DataFrame) -> DataFrame:
    word_count = regexp_count(col("text").cast("string"), lit(WORD_PATTERN))
    # Wrap the source in an array to make the join key null-safe.
    doc_sizes = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        zeroifnull(word_count).cast("long").alias("size"),
        array(col("source").cast("string")).alias("source_key"),
    )
    largest = doc_sizes.groupBy("doc_id").agg(
        F.max(struct("size", "source_key")).alias("row")
    )
    return largest.select("doc_id", "row.*")


def _allocate_source_targets(
    sizes: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate targets by water-filling: each source gets ``level * weight``, up to its capacity.

    Sources are sorted by capacity / weight, and each computes a candidate level assuming that all
    earlier sources are exhausted. Candidates never exceed the true level, and the candidate of the
    first source that is not exhausted is exact.
    """
    source_window = Window.orderBy(col("source").asc_nulls_last())
    sources = (
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
        .withColumn("source", col("source_key")[0])
        .withColumn("source_no", row_number().over(source_window) - 1)
        .withColumn("weight", _source_weight(weights))
    )
    weight = col("weight")
    global_window = Window.partitionBy()
    capacity = when(weight > 0, col("source_size") * max_epochs).otherwise(0)
    exhaustion_window = Window.orderBy(try_divide(capacity, weight), "source_no")
    exhausted_words = F.sum(capacity).over(
        exhaustion_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_weight = F.sum(weight).over(
        exhaustion_window.rowsBetween(0, Window.unboundedFollowing)
    )
    budget_words = F.sum("source_size").over(global_window) * budget
    level = try_divide(budget_words - zeroifnull(exhausted_words), remaining_weight)
    target = least(capacity.cast("double"), F.max("level").over(global_window) * weight)
    return (
        sources.withColumn("level", level)
        .withColumn("target", target)
        .drop("level", "weight")
    )


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return lit([float(weight) for weight in weights])[
            col("source_no") % len(weights)
        ]
    weight_cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*weight_cases, lit(0.0))


def _sample_documents(
    documents: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Return each (document, epoch) whose midpoint is before the target, with its block's slot.

    Word offsets come from a two-level prefix sum, within and across buckets. Using
    ``sqrt(source_docs)`` buckets per source keeps the partitions of both windows small.
    """
    key = xxhash64(lit(seed), "doc_id")
    bucketed = documents.filter("size > 0").withColumns(
        {"key": key, "bucket": pmod(key, ceil(sqrt("source_docs")))}
    )
    source_window = Window.partitionBy("source_no").orderBy("bucket")
    buckets = (
        bucketed.groupBy("source_no", "bucket")
        .agg(F.sum("size").alias("words"))
        .withColumn("bucket_start", F.sum("words").over(source_window) - col("words"))
    )
    bucket_window = Window.partitionBy("source_no", "bucket").orderBy("key", "doc_id")
    word_offset = col("bucket_start") + F.sum("size").over(bucket_window) - col("size")
    block = expr(f"CAST(offset DIV {block_words} AS DECIMAL(18))")
    slot = pmod(block * _BLOCK_STRIDE + F.hash(lit(seed), "source_no"), "quota").cast(
        "long"
    )
    return (
        bucketed.join(buckets, ["source_no", "bucket"])
        .withColumn("before", word_offset)
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("offset", col("epoch") * col("source_size") + col("before"))
        .filter("offset + size / 2 < target")
        .select("doc_id", "epoch", "size", "source_no", slot.alias("slot"))
    )


def _bisect_shard_ranges(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node (a shard range with per-source block counts) into its two children."""

    def make_state(population: Column, draws: Column, drawn: Column) -> Column:
        return struct(
            population.alias("population"), draws.alias("draws"), drawn.alias("drawn")
        )

    def sample_source(acc: Column, count: Column) -> Column:
        source_seed = xxhash64(lit(seed), "low", "high", size(acc["drawn"]))
        outcome = array(
            sample_hypergeometric(count, acc["population"], acc["draws"], source_seed)
        )
        # Bind the outcome to a lambda variable so it is evaluated once despite being used twice.
        return transform(
            outcome,
            lambda k: make_state(
                acc["population"] - count,
                acc["draws"] - k,
                array_append(acc["drawn"], k),
            ),
        )[0]

    left_total = expr("total * (middle - low) DIV (high - low)")
    initial = make_state(col("total"), left_total, array().cast("array<long>"))
    children_expr = """inline(array(
        struct(low, middle AS high, drawn AS counts, firsts),
        struct(middle AS low, high,
               zip_with(counts, drawn, (had, gone) -> had - gone) AS counts,
               zip_with(firsts, drawn, (slot, gone) -> slot + gone) AS firsts)))"""
    return (
        nodes.withColumn("middle", expr("(low + high) DIV 2"))
        .withColumn("total", expr("aggregate(counts, 0L, (sum, count) -> sum + count)"))
        .withColumn(
            "drawn",
            aggregate("counts", initial, sample_source, lambda acc: acc["drawn"]),
        )
        .selectExpr(children_expr)
        .filter("low < high")
    )
