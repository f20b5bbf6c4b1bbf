"""Remove long passages that duplicate an earlier document, using seed-and-extend matching.

1. Select an anchor for each window of words by winnowing, so identical windows share an anchor.
2. Join each occurrence of an anchor to its first occurrence only, rather than to all occurrences,
   and extend the match in both directions until the words differ.
3. A window not covered by the extension may still match a window in another document. Step 2
   leaves both unmatched, so join them using the hash of the whole window as the seed.
4. Merge each document's matches into maximal repeated spans and remove them.

First occurrences are found by partial aggregation, so the work stays linear and avoids skew even
if one passage appears in every document. Words are compared by 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, col, explode, expr, inline, struct

from grantmill.llm.arrays import (
    Anchors,
    gram_hashes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    splitmix64,
    winnow,
)
from grantmill.llm.runtime import (
    Workspace,
    select_texts_with_id,
    list_column,
    map_slices,
)
from grantmill.llm.spans import (
    SPANS_TYPE,
    MergedSpans,
    group_spans_by_document,
    with_excerpts,
    remove_byte_spans,
)
from grantmill.llm.words import TokenizedTexts
from grantmill.operators.joins import skew_join


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every run of ``min_words`` words also found in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    on the original input, and repeats within a single document are kept. Returns per row:

    - ``doc_id``, and ``other``: a struct of all input columns except the text;
    - ``text``: the remaining text with its original spacing; null or empty text is unchanged;
    - ``n_words`` and ``n_removed``;
    - ``removed``: the maximal repeats, as spans of word positions.

    Rows with a null id are dropped. Rows that share an id are treated as redeliveries of one
    document: they are not deduplicated against each other, and the spans found for that id are
    removed from each.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = select_texts_with_id(docs)
    with Workspace(docs.sparkSession) as workspace:
        seeds = workspace.save(_extract_seeds(texts, min_words))
        contexts = workspace.save(
            with_excerpts(_filter_cross_document_seeds(seeds, "anchor"), texts)
        )
        matches = workspace.save(
            _extend_matches(_pair_with_first_occurrence(contexts), min_words)
        )
        repeated_spans = workspace.keep(
            group_spans_by_document(_find_repeated_spans(matches, min_words)),
            "repeated-passages",
        )
    valid_docs = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        expr("struct(* EXCEPT (text))").alias("other"),
    )
    return _remove_passages(valid_docs.join(repeated_spans, "doc_id", "left"))


def _extract_seeds(texts: DataFrame, window_size: int) -> DataFrame:
    """Return each anchor with its context's word position, leading word count and byte span.

    Periodic text repeats the same context many times. Each context is emitted once per document,
    and ``echoes`` holds the relative word offsets of its later occurrences.
    """

    def winnow_words(batch):
        words = TokenizedTexts(batch["text"])
        word_hashes = words.hashes()
        anchors = winnow(
            word_hashes, words.offsets, max(1, window_size // 3), window_size
        )
        # A context is shorter than two windows, so its first and last windows identify it.
        window_hashes = gram_hashes(word_hashes, window_size)
        last_window = anchors.end - window_size
        context_hashes = splitmix64(
            window_hashes[anchors.start] + (last_window - anchors.start).view(np.uint64)
        )
        context_hashes += window_hashes[last_window]
        order = np.argsort(context_hashes, kind="stable")
        group_starts = run_starts(context_hashes[order], anchors.sequence[order])
        repeat_counts = np.diff(group_starts, append=len(order)) - 1
        text_order = np.argsort(order[group_starts])
        group_starts, repeat_counts = (
            group_starts[text_order],
            repeat_counts[text_order],
        )

        repeat_starts = anchors.start[
            order[concat_ranges(group_starts + 1, repeat_counts)]
        ]
        anchors = Anchors(*(values[order[group_starts]] for values in anchors))
        first_byte = words.byte_offsets[anchors.sequence]
        return [
            batch["doc_id"].take(anchors.sequence),
            anchors.key,
            anchors.start - words.offsets[anchors.sequence],
            anchors.position - anchors.start,
            words.starts[anchors.start] - first_byte,
            words.ends[anchors.end - 1] - first_byte,
            list_column(
                lengths_to_offsets(repeat_counts),
                repeat_starts - np.repeat(anchors.start, repeat_counts),
            ),
        ]

    schema = "doc_id long, anchor long, word int, lead int, start int, end int, echoes array<int>"
    return map_slices(texts, winnow_words, schema)


def _filter_cross_document_seeds(seeds: DataFrame, key_col: str) -> DataFrame:
    """Keep seeds whose key occurs in multiple documents, adding the smallest id as ``first_id``."""
    doc_id_ranges = seeds.groupBy(key_col).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    return skew_join(
        seeds, doc_id_ranges.filter("first_id < last_id").drop("last_id"), key_col
    )


def _pair_with_first_occurrence(contexts: DataFrame) -> DataFrame:
    first_occurrences = (
        contexts.filter("doc_id = first_id")
        .groupBy("anchor")
        .agg(F.min(struct("word", "lead", "excerpt")).alias("first"))
    )
    pairs = skew_join(contexts.drop("start", "end"), first_occurrences, "anchor")
    return pairs.filter("doc_id != first_id OR word != first.word")


def _extend_matches(pairs: DataFrame, window_size: int) -> DataFrame:
    """Return the matching word span around each anchor, with unmatched windows in ``open``."""

    def extend_batch(batch):
        context = TokenizedTexts(batch["excerpt"])
        first_context = TokenizedTexts(batch["first"].field("excerpt"))
        word_hashes = context.hashes()
        rows = parent_indices(context.offsets)
        positions = np.arange(len(word_hashes))
        anchors = context.offsets[:-1] + batch["lead"].to_numpy()
        first_anchors = (
            first_context.offsets[:-1] + batch["first"].field("lead").to_numpy()
        )
        aligned_positions = positions + (first_anchors - anchors)[rows]
        is_match = (aligned_positions >= first_context.offsets[rows]) & (
            aligned_positions < first_context.offsets[rows + 1]
        )
        is_match[is_match] = (
            word_hashes[is_match] == first_context.hashes()[aligned_positions[is_match]]
        )

        mismatches = np.concatenate(
            [[-1], np.flatnonzero(~is_match), [len(word_hashes)]]
        )
        next_mismatch = np.minimum(
            np.searchsorted(mismatches, anchors), len(mismatches) - 1
        )
        match_starts = np.maximum(
            mismatches[next_mismatch - 1] + 1, context.offsets[:-1]
        )
        match_ends = np.minimum(mismatches[next_mismatch], context.offsets[1:])

        is_covered = (positions >= match_starts[rows]) & (
            positions + window_size <= match_ends[rows]
        )
        unmatched = np.flatnonzero(
            (positions + window_size <= context.offsets[rows + 1]) & ~is_covered
        )
        doc_shifts = batch["word"].to_numpy() - context.offsets[:-1]
        seeds = gram_hashes(word_hashes, window_size)[unmatched].view(np.int64)
        windows = pa.StructArray.from_arrays(
            [unmatched + doc_shifts[rows[unmatched]], seeds], ["start", "seed"]
        )
        unmatched_windows = list_column(
            np.searchsorted(unmatched, context.offsets), windows
        )
        passthrough_cols = batch.select(["doc_id", "first_id", "echoes"]).columns
        return [
            *passthrough_cols,
            match_starts + doc_shifts,
            match_ends + doc_shifts,
            unmatched_windows,
        ]

    schema = (
        "doc_id long, first_id long, echoes array<int>, start long, end long,"
        " open array<struct<start: long, seed: long>>"
    )
    return map_slices(pairs, extend_batch, schema, column="excerpt")


def _find_repeated_spans(matches: DataFrame, window_size: int) -> DataFrame:
    extended_matches = matches.filter(col("end") - col("start") >= window_size).drop(
        "open"
    )
    window_seeds = _filter_cross_document_seeds(
        matches.select("doc_id", "echoes", inline("open")), "seed"
    )
    window_matches = window_seeds.withColumn("end", col("start") + window_size).drop(
        "seed"
    )
    return (
        extended_matches.unionByName(window_matches)
        .filter("doc_id > first_id")
        .withColumn("shift", explode(array_prepend("echoes", 0)))
        .selectExpr("doc_id", "start + shift AS start", "end + shift AS end")
    )


def _remove_passages(docs: DataFrame) -> DataFrame:
    def remove_spans(batch):
        words = TokenizedTexts(batch["text"])
        spans = MergedSpans(batch["spans"], words.counts)
        first_word = words.offsets[spans.rows]
        first_byte = words.byte_offsets[spans.rows]
        starts = words.starts[first_word + spans.starts]
        # Also remove each span's trailing whitespace, up to the next word or the end of the text.
        next_word_starts = np.append(words.starts, len(words.data))[
            first_word + spans.ends
        ]
        ends = np.minimum(next_word_starts, words.byte_offsets[spans.rows + 1] - 1)
        remaining = remove_byte_spans(
            batch["text"], spans.rows, starts - first_byte, ends - first_byte
        )
        text = pc.if_else(batch["text"].is_valid(), remaining, None)
        return [
            batch["doc_id"],
            batch["other"],
            text,
            words.counts,
            spans.covered(),
            spans.column(),
        ]

    schema = (
        f"{docs.select('doc_id', 'other').schema.toDDL()}, text binary,"
        f" n_words long, n_removed long, removed {SPANS_TYPE}"
    )
    return map_slices(docs, remove_spans, schema).withColumn(
        "text", col("text").cast("string")
    )
