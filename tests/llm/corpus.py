"""Synthetic test documents and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from grantmill.llm.words import FOLD_CASE, WORD_PATTERN

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "x", "É é \x00 \U0001f600 z", "y" * 3000]
# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "id size anchor start end spans other digest score shard epoch row word key".split()
)


def random_words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of ``words`` with random insertions, deletions and substitutions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        index, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[index : index + num_deleted] = [f"e{rng.randrange(10**6)}"] * num_inserted
    return words


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a three-partition (doc_id, text) DataFrame with extra columns to test name collisions."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").repartition(3)
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def tokenize(text: str | None, translation_table: bytes | None = None) -> list[str]:
    return re.findall(
        WORD_PATTERN, (text or "").encode().translate(translation_table).decode()
    )


def reference_components(ids, edges) -> dict[int, tuple[int, int]]:
    """Map each id to (smallest id in its connected component, degree) using union-find."""
    parent = {node: node for node in ids}
    degree = Counter()

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        degree.update(edge)
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: (find_root(node), degree[node]) for node in ids}


def build_shingles(text: str | None, width: int) -> set[tuple]:
    words = tokenize(text, FOLD_CASE)
    starts = range(max(1, len(words) - width + 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def find_similar_pairs(
    texts: dict, width: int, threshold: str
) -> dict[tuple, Fraction]:
    shingle_sets = sorted(
        (doc_id, build_shingles(text, width)) for doc_id, text in texts.items()
    )
    overlaps = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
    )
    scores = {
        (a, b): Fraction(overlap, total - overlap)
        for a, b, overlap, total in overlaps
        if overlap
    }
    return {
        pair: score for pair, score in scores.items() if score >= Fraction(threshold)
    }


def without_earlier_passages(texts: dict, window: int) -> dict[int, list[str]]:
    first_seen, deduplicated = {}, {}
    for doc_id in sorted(texts):
        words, duplicate_indices = tokenize(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            if (
                first_seen.setdefault(" ".join(words[start : start + window]), doc_id)
                < doc_id
            ):
                duplicate_indices.update(range(start, start + window))
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_indices
        ]
    return deduplicated


def find_repeated_byte_spans(texts: dict, window: int) -> dict[int, list[list[int]]]:
    def hash_windows(text):
        data = (text or "").encode()
        return [
            hash(data[start : start + window])
            for start in range(len(data) - window + 1)
        ]

    counts = Counter(digest for text in texts.values() for digest in hash_windows(text))
    spans = {}
    for doc_id, text in texts.items():
        doc_spans = spans[doc_id] = []
        for start in (
            start
            for start, digest in enumerate(hash_windows(text))
            if counts[digest] > 1
        ):
            if doc_spans and start <= doc_spans[-1][1]:
                doc_spans[-1][1] = start + window
            else:
                doc_spans.append([start, start + window])
    return spans


def remove_byte_spans(text: str | None, spans: list[list[int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def edit_distances(pattern, text, anywhere: bool = False) -> list[int]:
    """Return the Levenshtein distance from ``pattern`` to each prefix of ``text``.

    With ``anywhere``, return the distance to the closest substring ending at each position.
    """
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row
