"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Candidate pairs come from count-vector R-trees (``rtree``) and are verified against the shingle
sets. Four steps first reduce each tree's input without introducing false negatives:

1. Prune documents that have too many unshared shingles to match anything. Counting a fixed fraction
   of the hash range is enough to rule out most documents.
2. Deduplicate documents with identical sets, keeping one representative.
3. Deduplicate *equivalent sets*, such as pages from one template: sets of equal size that differ
   only in unshared shingles. They are equally similar to every other set.
4. Apply the prefix filter: similar sets share one of their rarest shingles. Each such shingle maps
   to a bucket (``home``), keyed by its minimum document id, and a set goes to all of its buckets.

An oversized bucket is split into partitions, and each pair of partitions (a *tile*) is a separate
task. Counting links requires every tile. Finding connected components does not, because sets known
to be connected need not be compared. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from grantmill.llm import linking
from grantmill.llm.arrays import (
    gram_hashes,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    segment_sums,
)
from grantmill.llm.rtree import CountTree, count_vectors
from grantmill.llm.runtime import (
    Workspace,
    select_texts_with_id,
    list_column,
    list_offsets,
    map_groups,
    map_slices,
)
from grantmill.llm.words import FOLD_CASE, TokenizedTexts
from grantmill.operators.joins import skew_join

_TILE_KEYS = ("home", "low_part", "high_part")
# Each set counts as at least this many shingles, which also bounds the sets per partition.
_MIN_WEIGHT = 256
# Sets per partition in the first pass over an oversized bucket, which need only connect most sets.
_FIRST_PASS_SETS = 64


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` words, split on ASCII whitespace with A-Z lowercased. A shorter
    text is one shingle; a null or blank text has none and never matches. Rows with a null
    ``doc_id`` are dropped, rows with the same ``doc_id`` are treated as duplicates of one document,
    and other columns are ignored. ``groups`` (count vector dimensions) and ``part_shingles``
    (partition size) do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    groups: int = 128
    part_shingles: int = 1 << 18

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError("need shingle_words >= 1 and 0 < threshold <= 1")

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

        ``component_id`` is the minimum id in the connected component, and ``n_links`` is the number
        of other documents that are directly linked.
        """
        return self._classes(docs, self._whole_forest)

    def components(self, docs: DataFrame) -> DataFrame:
        """Return the same rows as ``classes``, without ``n_links``.

        For a densely linked group of near-duplicates, the cost is linear rather than quadratic.
        """
        return self._classes(docs, self._spanning_forest).drop("n_links")

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the similar pairs of representatives and the duplicate-to-representative mapping.

        The first DataFrame has (left_id, right_id, similarity) with ``left_id < right_id``. The
        second has (doc_id, representative) for each document whose set equals that of a smaller id.
        """

        def find_tile_pairs(tile):
            empty = np.zeros(0, np.int64)
            blocks = zip(
                (empty, empty, np.zeros(0)), *self._verified(tile), strict=True
            )
            left, right, similarity = map(np.concatenate, blocks)
            pair_ids = tile["id"].to_numpy()[np.stack([left, right])]
            return [pair_ids.min(axis=0), pair_ids.max(axis=0), similarity]

        with Workspace(docs.sparkSession) as workspace:
            _, members, sets = self._distinct_sets(
                workspace, select_texts_with_id(docs)
            )
            tiles = _replicate_to_tiles(
                _partition_all_pairs(self._visits(workspace, sets)), sets
            )
            schema = "left_id long, right_id long, similarity double"
            links = workspace.keep(
                map_groups(tiles, _TILE_KEYS, find_tile_pairs, schema), "similar-pairs"
            )
            duplicates = members.filter("id != representative").drop("copies")
            return links, workspace.keep(
                duplicates.withColumnRenamed("id", "doc_id"), "equal-sets"
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _spare(self) -> Column:
        """Return the maximum number of a set's ``size`` shingles that a match may be missing."""
        ratio = self._ratio
        return expr(
            f"size * {ratio.denominator - ratio.numerator} DIV {ratio.denominator}"
        )

    def _classes(
        self, docs: DataFrame, build_forest: Callable[[Workspace, DataFrame], DataFrame]
    ) -> DataFrame:
        with Workspace(docs.sparkSession) as workspace:
            sizes, members, sets = self._distinct_sets(
                workspace, select_texts_with_id(docs)
            )
            equivalents = workspace.save(linking.with_representatives(sets))
            forest = build_forest(
                workspace,
                workspace.save(linking.filter_representatives(sets, equivalents)),
            )
            linked = self._twins_apart(
                linking.assign_components(workspace, equivalents, forest), sets
            )
            classes = sizes.join(
                skew_join(members, linked, "representative", "left"), "id", "left"
            )
            result = classes.selectExpr(
                "id AS doc_id",
                "size AS n_shingles",
                "coalesce(component_id, representative, id) AS component_id",
                "coalesce(n_links, copies - 1, 0) AS n_links",
            )
            return workspace.keep(result, "similarity-classes")

    def _whole_forest(self, workspace: Workspace, sets: DataFrame) -> DataFrame:
        """Build the forest that counts every link exactly once."""
        return workspace.save(
            self._forest(_partition_all_pairs(self._visits(workspace, sets)), sets)
        )

    def _spanning_forest(self, workspace: Workspace, sets: DataFrame) -> DataFrame:
        """Build a forest with the same components, whose counts only show if a set has any link.

        In an oversized bucket, each set is first compared with a few others. The largest resulting
        component by weight is the *core*. A second pass compares all pairs not within the core.
        """
        assignments = self._visits(workspace, sets)
        forest = workspace.save(
            self._forest(_partition_tree_neighbours(assignments), sets)
        )
        oversized = assignments.filter("parts > 1")
        if oversized.isEmpty():
            return forest
        labelled = oversized.join(linking.components(workspace, forest), "id", "left")
        labelled = workspace.save(
            labelled.withColumn("component_id", coalesce("component_id", "id"))
        )
        remaining = _partition_unconnected(labelled, self.part_shingles)
        return forest.union(workspace.save(self._forest(remaining, sets)))

    def _forest(self, assignments: DataFrame, sets: DataFrame) -> DataFrame:
        def link_tile(tile):
            links = ((left, right) for left, right, _ in self._verified(tile))
            return linking.build_tile_forest(
                tile["id"].to_numpy(), tile["copies"].to_numpy(), links
            )

        return map_groups(
            _replicate_to_tiles(assignments, sets),
            _TILE_KEYS,
            link_tile,
            linking.FOREST_SCHEMA,
        )

    def _distinct_sets(
        self, workspace: Workspace, texts: DataFrame
    ) -> tuple[DataFrame, ...]:
        """Return all set sizes, the candidate documents and their deduplicated sets."""
        probed = workspace.save(self._probed(texts))
        candidates = texts.join(self._not_ruled_out(probed), "doc_id", "left_semi")
        sets = workspace.save(
            self._sets(candidates.groupBy("doc_id").agg(F.max("text").alias("text")))
        )
        members = workspace.save(linking.with_representatives(sets))
        distinct = workspace.save(linking.filter_representatives(sets, members))
        return (
            probed.select("id", "size"),
            members,
            workspace.save(self._trimmed(distinct)),
        )

    def _twins_apart(self, classes: DataFrame, sets: DataFrame) -> DataFrame:
        """Unlink equivalent sets whose unshared shingles put them below the threshold."""
        ratio = self._ratio
        is_similar = (
            f"shared * {ratio.denominator} >= (2 * size - shared) * {ratio.numerator}"
        )
        set_stats = sets.selectExpr(
            "id", "copies AS own_copies", f"{is_similar} AS alike"
        )
        return classes.join(set_stats, "id").selectExpr(
            "id AS representative",
            "if(alike, n_links, n_links - copies + own_copies) AS n_links",
            "if(alike OR n_links >= copies, component_id, id) AS component_id",
        )

    def _visits(self, workspace: Workspace, sets: DataFrame) -> DataFrame:
        """Assign sets to buckets, adding each bucket's set count (``visitors``) and ``parts``."""
        weight = greatest("size", lit(_MIN_WEIGHT)).alias("weight")
        buckets = workspace.save(self._homes(sets))
        assignments = buckets.select(
            "id", weight, "homes", explode("homes").alias("home")
        )
        n_parts = ceil(F.sum("weight") / self.part_shingles).alias("parts")
        bucket_stats = assignments.groupBy("home").agg(
            n_parts, count("*").alias("visitors")
        )
        return skew_join(assignments, bucket_stats, "home")

    def _probed(self, texts: DataFrame) -> DataFrame:
        """Return set sizes and shingles hash-sampled at a rate well above the allowed mismatch."""
        sample_rate = min(1, max(Fraction(1, 16), (1 - self._ratio) * 5 / 3))
        max_hash = int(sample_rate * (2**64 - 1)) - 2**63

        def probe_sets(batch):
            sets = _shingle_sets(batch["text"], self.shingle_words)
            probes = [
                hashes[: hashes.searchsorted(max_hash, "right")] for hashes in sets
            ]
            return [
                batch["doc_id"],
                [len(hashes) for hashes in sets],
                _sets_to_list_array(probes),
            ]

        return map_slices(texts, probe_sets, "id long, size long, probes array<long>")

    def _not_ruled_out(self, probed: DataFrame) -> DataFrame:
        unshared = (
            probed.select("id", explode("probes").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("id").alias("id"), count("*").alias("holders"))
            .filter("holders = 1")
            .groupBy("id")
            .agg(count("*").alias("unshared"))
        )
        counts = (
            probed.select("id", "size").filter("size > 0").join(unshared, "id", "left")
        )
        return counts.filter(zeroifnull("unshared") <= self._spare()).selectExpr(
            "id AS doc_id"
        )

    def _sets(self, texts: DataFrame) -> DataFrame:
        def build_sets(batch):
            sets = _shingle_sets(batch["text"], self.shingle_words)
            digests = [blake2b(hashes, digest_size=16).digest() for hashes in sets]
            return [batch["doc_id"], digests, _sets_to_list_array(sets)]

        sets = map_slices(
            texts, build_sets, "id long, digest binary, shingles array<long>"
        )
        return sets.filter(size("shingles") > 0)

    def _trimmed(self, sets: DataFrame) -> DataFrame:
        """Keep only shared shingles, rarest first; drop sets with too few and add a digest."""
        postings = sets.selectExpr(
            "id",
            "copies",
            "bigint(size(shingles)) AS size",
            "explode(shingles) AS shingle",
        )
        shared = (
            postings.groupBy("shingle")
            .agg(count("*").alias("holders"))
            .filter("holders > 1")
        )
        by_frequency = sort_array(collect_list(struct("holders", "shingle")))["shingle"]
        digest = array(*(xxhash64(lit(salt), "size", "shingles") for salt in range(2)))
        return (
            skew_join(postings, shared, "shingle")
            .groupBy("id", "copies", "size")
            .agg(by_frequency.alias("shingles"), count("*").alias("shared"))
            .filter(col("size") - col("shared") <= self._spare())
            .withColumn("digest", digest)
        )

    def _homes(self, sets: DataFrame) -> DataFrame:
        """Return (id, size, homes) for sets whose prefix of rarest shingles overlaps another's."""
        # Unshared shingles are the rarest: they count towards the prefix length but never match.
        prefix_length = self._spare() + 1 - (col("size") - col("shared"))
        prefix = F.slice("shingles", 1, prefix_length.cast("int"))
        prefixes = sets.select("id", "size", explode(prefix).alias("shingle"))
        shingle_buckets = (
            prefixes.groupBy("shingle")
            .agg(F.min("id").alias("home"), count("*").alias("holders"))
            .filter("holders > 1")
        )
        assignments = skew_join(prefixes, shingle_buckets.drop("holders"), "shingle")
        return assignments.groupBy("id", "size").agg(collect_set("home").alias("homes"))

    def _verified(self, tile: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (row, row, similarity) blocks, emitting a pair only in its first common bucket."""
        ratio = self._ratio
        shingles = _EncodedSets(tile["shingles"])
        prior_buckets = _EncodedSets(tile["earlier_homes"])
        points = count_vectors(shingles.values, shingles.offsets, self.groups)
        part, low, high = (
            tile[name].to_numpy() for name in ("part", "low_part", "high_part")
        )
        low_rows = np.flatnonzero(part == low)
        high_rows = np.flatnonzero(part == high)
        if not len(low_rows) or not len(high_rows):
            return
        sizes = tile["size"].to_numpy()
        low_tree = CountTree(points[low_rows], sizes[low_rows])
        high_tree = (
            low_tree
            if low[0] == high[0]
            else CountTree(points[high_rows], sizes[high_rows])
        )
        for left, right in low_tree.candidates(high_tree, ratio):
            left, right = low_rows[left], high_rows[right]
            is_first_bucket = prior_buckets.overlaps(left, right) == 0
            left = left[is_first_bucket]
            right = right[is_first_bucket]
            intersection = shingles.overlaps(left, right)
            union = sizes[left] + sizes[right] - intersection
            is_match = intersection * ratio.denominator >= union * ratio.numerator
            yield left[is_match], right[is_match], intersection[is_match] / union[
                is_match
            ]


def _partition_all_pairs(assignments: DataFrame) -> DataFrame:
    """Hash-partition each bucket and pair every partition with all of them via ``facing``."""
    return assignments.selectExpr(
        "*", "pmod(xxhash64(id), parts) AS part", "sequence(0L, parts - 1) AS facing"
    )


def _partition_tree_neighbours(assignments: DataFrame) -> DataFrame:
    """Split oversized buckets into small partitions paired with their binary tree neighbours."""
    n_parts = f"if(parts = 1, 1, greatest(parts, visitors DIV {_FIRST_PASS_SETS}))"
    neighbours = "array_distinct(array(part, part DIV 2, 2 * part, 2 * part + 1))"
    return (
        assignments.withColumn("parts", expr(n_parts))
        .withColumn("part", expr("pmod(xxhash64(id, home), parts)"))
        .withColumn("facing", expr(f"filter({neighbours}, other -> other < parts)"))
    )


def _partition_unconnected(assignments: DataFrame, part_weight: int) -> DataFrame:
    """Partition each bucket's core separately, pairing it only with the non-core partitions."""
    cores = (
        assignments.groupBy("home", "component_id")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("home")
        .agg(
            expr("max(struct(weight, component_id)) AS core"),
            F.sum("weight").alias("total"),
        )
        .selectExpr(
            "home",
            "core.component_id AS core_id",
            f"ceil(core.weight / {part_weight}) AS core_parts",
            f"ceil((total - core.weight) / {part_weight}) AS loose_parts",
        )
    )
    return skew_join(assignments, cores.filter("loose_parts > 0"), "home").selectExpr(
        "*",
        """if(component_id = core_id, loose_parts + pmod(xxhash64(id), core_parts),
              pmod(xxhash64(id), loose_parts)) AS part""",
        "sequence(0L, loose_parts - 1 + if(component_id = core_id, 0, core_parts)) AS facing",
    )


def _replicate_to_tiles(assignments: DataFrame, sets: DataFrame) -> DataFrame:
    """Replicate each set to every tile that pairs its ``part`` with a partition in ``facing``."""
    replicated = assignments.join(sets, "id").withColumn("faced", explode("facing"))
    return replicated.selectExpr(
        "home",
        "least(part, faced) AS low_part",
        "greatest(part, faced) AS high_part",
        "part",
        "id",
        "copies",
        "size",
        "shingles",
        "filter(homes, other -> other < home) AS earlier_homes",
    )


class _EncodedSets:
    """A column of sets, dictionary-encoded so that intersections are table lookups."""

    def __init__(self, column: pa.ListArray):
        self.values = column.flatten().to_numpy()
        self.offsets = list_offsets(column)
        self.sizes = np.diff(self.offsets)
        self._codes = column.flatten().dictionary_encode().indices.to_numpy()

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size for each pair of rows."""
        counts = np.zeros(len(left), np.int64)
        in_left = np.zeros(len(self._codes), bool)
        pairs = np.flatnonzero(self.sizes[left] * self.sizes[right])
        pairs = pairs[np.argsort(left[pairs])]
        for start, end in pairwise([*run_starts(left[pairs]), len(pairs)]):
            left_row = left[pairs[start]]
            right_rows = right[pairs[start:end]]
            left_codes = self._codes[
                self.offsets[left_row] : self.offsets[left_row + 1]
            ]
            right_codes = self._codes[
                concat_ranges(self.offsets[right_rows], self.sizes[right_rows])
            ]
            in_left[left_codes] = True
            counts[pairs[start:end]] = segment_sums(
                in_left[right_codes], lengths_to_offsets(self.sizes[right_rows])
            )
            in_left[left_codes] = False
        return counts


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = TokenizedTexts(texts, FOLD_CASE)
    hashes = words.hashes()
    shingles = gram_hashes(hashes, width).view(np.int64)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < width:
            sets.append(gram_hashes(hashes[start:end], end - start).view(np.int64))
        else:
            doc_shingles = np.sort(shingles[start : end - width + 1])
            sets.append(doc_shingles[run_starts(doc_shingles)])
    return sets


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return list_column(
        lengths_to_offsets([len(hashes) for hashes in sets]), np.concatenate(sets)
    )
