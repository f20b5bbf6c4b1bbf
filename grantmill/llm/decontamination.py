"""Detect benchmark contamination by finding exact and fuzzy matches of items in documents.

Items are grouped by length and indexed by their LSH keys (``cgk``). Each document window of the
same length is looked up in that index, and candidates are verified by exact word-level edit
distance. Windows with too few benchmark bigrams cannot match, so they are pruned before hashing
with no loss of recall.

The benchmark is broadcast in blocks of bounded size, so no text is shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from grantmill.llm.arrays import gram_hashes, merge_spans, concat_ranges
from grantmill.llm.cgk import calibrate_hasher, closest_substring
from grantmill.llm.runtime import select_texts_with_id, map_slices
from grantmill.llm.words import CASE_AND_PUNCTUATION_FOLD_TABLE, TokenizedTexts

# Shorter items are indistinguishable from ordinary prose; longer ones are split into equal chunks.
MIN_WORDS, MAX_WORDS = 4, 80
_KEY_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class BenchmarkSearch:
    """Search documents for the ``text`` of benchmark items, keyed by an integer ``item_id``.

    A match may insert, delete or substitute at most ``max_edit_share`` of the item's words.
    ASCII case and punctuation are ignored. Exact matches are always found and there are no false
    positives. The number of LSH repetitions is calibrated to reach ``recall`` at the maximum
    allowed edit distance.

    Items of fewer than ``MIN_WORDS`` words, null texts and rows with a null id never match. Other
    columns are ignored. Items are broadcast in blocks of about ``block_bytes``.
    """

    max_edit_share: float = 0.2
    recall: float = 0.95
    block_bytes: int = 1 << 21

    def __post_init__(self):
        if not 0 <= self.max_edit_share <= 0.3 or not 0 < self.recall <= 1:
            raise ValueError("need 0 <= max_edit_share <= 0.3 and 0 < recall <= 1")

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the best match per document and item as (doc_id, item_id, distance, end_word)."""
        items = benchmark.selectExpr(
            "bigint(item_id) AS item_id", "string(text) AS text"
        ).dropna()
        total_bytes = items.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
        n_blocks = max(1, math.ceil(total_bytes / self.block_bytes))
        blocks = (
            items.filter(pmod(xxhash64("item_id"), n_blocks) == i)
            for i in range(n_blocks)
        )
        all_matches = reduce(
            DataFrame.union, (self._search(docs, block) for block in blocks)
        )
        closest = F.min(struct("distance", "end_word")).alias("closest")
        best_matches = all_matches.groupBy("doc_id", "item_id").agg(closest)
        return best_matches.select("doc_id", "item_id", "closest.*")

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return (doc_id, contaminated, n_items) and the closest (item_id, distance) per row."""
        closest = F.min(struct("distance", "item_id")).alias("closest")
        matches = self.matches(docs, benchmark)
        match_stats = matches.groupBy("doc_id").agg(closest, count("*").alias("n"))
        return (
            select_texts_with_id(docs)
            .join(match_stats, "doc_id", "left")
            .selectExpr(
                "doc_id",
                "n IS NOT NULL AS contaminated",
                "coalesce(n, 0) AS n_items",
                "closest.item_id",
                "closest.distance",
            )
        )

    def _search(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        index = docs.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(items.toArrow(), self)
        )

        def search_texts(batch):
            matches = list(
                index.value.matches(
                    TokenizedTexts(batch["text"], CASE_AND_PUNCTUATION_FOLD_TABLE)
                )
            )
            rows, *match_columns = np.array(matches, np.int64).reshape(-1, 4).T
            return [batch["doc_id"].take(rows), *match_columns]

        schema = "doc_id long, item_id long, distance int, end_word long"
        return map_slices(
            select_texts_with_id(docs), search_texts, schema, slice_bytes=1 << 20
        )


class _BenchmarkIndex:
    """Index of a block of items by length, with a bitmask of passage lengths per bigram hash."""

    def __init__(self, items: pa.Table, config: BenchmarkSearch):
        words = TokenizedTexts(
            items["text"].combine_chunks(), CASE_AND_PUNCTUATION_FOLD_TABLE
        )
        hashes = words.hashes()
        by_length = defaultdict(list)
        for row, item_id in enumerate(items["item_id"].to_pylist()):
            item = hashes[words.offsets[row] : words.offsets[row + 1]]
            if len(item) >= MIN_WORDS:
                for chunk in np.array_split(item, math.ceil(len(item) / MAX_WORDS)):
                    by_length[len(chunk)].append((item_id, chunk.tolist()))
        self._sizes = [
            _FixedLengthIndex(sorted(passages), config)
            for passages in by_length.values()
        ]
        self._bits = min(22, len(hashes).bit_length() + 5)
        self._pairs = np.zeros(1 << self._bits, np.uint64)
        for length_index in self._sizes:
            self._pairs[self._cells(length_index.passages.ravel())] |= length_index.flag

    def matches(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Yield (row, item_id, distance, end_word) for each verified match in a batch of texts."""
        hashes = words.hashes()
        flags = self._pairs[self._cells(hashes)]
        bigram_hits = np.flatnonzero(flags)
        flags = flags[bigram_hits]
        for length_index in self._sizes:
            starts = length_index.windows(bigram_hits[flags & length_index.flag != 0])
            if len(starts):
                yield from length_index.verified(hashes, words.offsets, starts)

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return (gram_hashes(hashes, 2) >> 64 - self._bits).view(np.int64)


class _FixedLengthIndex:
    """LSH index over passages of the same length."""

    def __init__(self, passages: list[tuple[int, list[int]]], config: BenchmarkSearch):
        self.item_ids = [item_id for item_id, _ in passages]
        self.passages = np.array([passage for _, passage in passages], np.uint64)
        self.size = self.passages.shape[1]
        self.edits = math.floor(round(self.size * config.max_edit_share, 9))
        self.flag = np.uint64(1 << self.size % 64)
        self._hasher = calibrate_hasher(self.passages, self.edits, config.recall)
        keys = self._hasher.keys(self.passages).ravel()
        order = np.argsort(keys)
        self._keys, self._owners = keys[order], (
            order // self._hasher.repetitions
        ).astype(np.int32)

    def windows(self, bigram_hits: np.ndarray) -> np.ndarray:
        """Return the starts of windows with enough matching bigrams; an edit breaks at most two."""
        min_bigrams = self.size - 1 - 2 * self.edits
        earliest = np.maximum(bigram_hits[min_bigrams - 1 :] + 2 - self.size, 0)
        valid_idx = np.flatnonzero(earliest <= bigram_hits[: len(earliest)])
        if not len(valid_idx):
            return valid_idx
        starts, ends = merge_spans(earliest[valid_idx], bigram_hits[valid_idx] + 1)
        return concat_ranges(starts, ends - starts)

    def verified(
        self, hashes: np.ndarray, offsets: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Verify each LSH candidate by exact edit distance against the text around its window."""
        for idx, hits in self._candidates(hashes, starts).items():
            spans = np.maximum(hits - self.size, 0), np.minimum(
                hits + 2 * self.size, len(hashes)
            )
            for low, high in zip(*merge_spans(*spans), strict=True):
                rows = range(
                    offsets.searchsorted(low, "right") - 1, offsets.searchsorted(high)
                )
                for row in rows:
                    start = max(low, offsets[row])
                    stop = min(high, offsets[row + 1])
                    passage = self.passages[idx].tolist()
                    text = hashes[start:stop].tolist()
                    distance, end = closest_substring(passage, text)
                    if distance <= self.edits:
                        yield row, self.item_ids[idx], distance, start + end - offsets[
                            row
                        ]

    def _candidates(
        self, hashes: np.ndarray, starts: np.ndarray
    ) -> dict[int, np.ndarray]:
        repetitions = self._hasher.repetitions
        hits_by_passage = defaultdict(list)
        for batch in np.array_split(
            starts, math.ceil(len(starts) * repetitions / _KEY_BATCH_SIZE)
        ):
            windows = hashes.take(batch[:, None] + np.arange(self.size), mode="clip")
            keys = self._hasher.keys(windows).ravel()
            bucket_starts = self._keys.searchsorted(keys)
            counts = self._keys.searchsorted(keys, "right") - bucket_starts
            hits = np.repeat(np.repeat(batch, repetitions), counts)
            passage_indices = self._owners[concat_ranges(bucket_starts, counts)]
            for idx, hit in set(
                zip(passage_indices.tolist(), hits.tolist(), strict=True)
            ):
                hits_by_passage[idx].append(hit)
        return {idx: np.array(hits) for idx, hits in hits_by_passage.items()}
