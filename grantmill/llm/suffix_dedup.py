"""Remove every long byte string that occurs more than once, using sharded suffix arrays.

A suffix array over the whole corpus does not fit on one machine, so windows are partitioned to
co-locate identical ones. Each window is assigned an anchor by winnowing, and the span of text whose
windows share an anchor is a *segment*. A segment whose anchor occurs once contains no repeats, and
identical segments are counted rather than sorted again. The rest are grouped by anchor into small
shards. In a shard's suffix array, a repeated window is a long common prefix of adjacent suffixes.

If an anchor has more distinct segments than fit in a shard, as at the boundary of a very common
passage, its segments are repartitioned by longer anchors. The longest anchor is the whole window,
which has only one distinct segment.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, first, length, lit, sha1, unhex

from grantmill.llm.arrays import (
    Anchors,
    merge_spans,
    lengths_to_offsets,
    run_starts,
    winnow,
)
from grantmill.llm.runtime import (
    Workspace,
    select_texts_with_id,
    map_partitions,
    map_slices,
)
from grantmill.llm.spans import (
    SPANS_TYPE,
    MergedSpans,
    group_spans_by_document,
    with_excerpts,
    remove_byte_spans,
)
from grantmill.llm.suffix_array import MAX_BYTES, lcp_array, suffix_array
from grantmill.llm.words import texts_to_bytes
from grantmill.operators.joins import skew_join

# Small anchor groups are sorted together in shards of about this size, which fit in the CPU cache.
SHARD_BYTES = 1 << 16
MAX_ANCHOR_BYTES = MAX_BYTES - SHARD_BYTES


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, anchor_bytes: int = MAX_ANCHOR_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Text is treated as UTF-8, and null as empty. Matches never span document boundaries, but may
    overlap or occur within one document. All occurrences are removed. ``anchor_bytes`` limits the
    bytes one anchor can contribute to a shard; it does not affect the result. Returns per row
    ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (the maximal byte spans) and ``kept``, which
    is binary because a span boundary may split a multi-byte character.

    Rows with a null id are dropped, and other columns are ignored. A duplicate row counts as another
    occurrence of its text. The spans found for an id are removed from every row with that id.
    """
    if not 1 <= min_bytes < anchor_bytes <= MAX_ANCHOR_BYTES:
        raise ValueError(f"need 1 <= min_bytes < anchor_bytes <= {MAX_ANCHOR_BYTES}")
    texts = select_texts_with_id(docs)
    gram_sizes = sorted(
        {max(1, min_bytes // 3), min_bytes - min_bytes // 24, min_bytes}
    )
    with Workspace(docs.sparkSession) as workspace:
        spans = _find_repeated_spans(workspace, texts, gram_sizes, anchor_bytes)
        repeated_spans = workspace.keep(
            group_spans_by_document(spans), "repeated-bytes"
        )

    def remove_spans(batch):
        byte_lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        merged = MergedSpans(batch["spans"], byte_lengths)
        remaining = remove_byte_spans(
            batch["text"], merged.rows, merged.starts, merged.ends
        )
        return [
            batch["doc_id"],
            byte_lengths,
            merged.covered(),
            merged.column(),
            remaining,
        ]

    schema = (
        f"doc_id long, n_bytes long, n_removed long, removed {SPANS_TYPE}, kept binary"
    )
    return map_slices(
        texts.join(repeated_spans, "doc_id", "left"), remove_spans, schema
    )


def _find_repeated_spans(
    workspace: Workspace, texts: DataFrame, gram_sizes: list[int], anchor_bytes: int
) -> DataFrame:
    """Return (doc_id, start, end) spans that cover exactly the repeated windows of ``texts``.

    ``gram_sizes`` lists the anchor lengths to try; its last element is the window size.
    """
    window_size = gram_sizes[-1]
    segment_spans = workspace.save(_extract_segments(texts, gram_sizes[0], window_size))
    repeated_anchors = (
        segment_spans.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
    )
    candidates = skew_join(
        segment_spans.drop("uses"), repeated_anchors.select("anchor"), "anchor"
    )
    digest = unhex(sha1("excerpt"))
    segments = workspace.save(
        with_excerpts(candidates, texts).withColumn("digest", digest)
    )
    distinct_segments = workspace.save(
        segments.groupBy("anchor", "digest")
        .agg(first("excerpt").alias("excerpt"), (count("*") > 1).alias("copied"))
        .withColumn("size", length("excerpt"))
    )
    is_oversized = (col("load") > anchor_bytes) & lit(len(gram_sizes) > 1)
    unresolved_anchors = workspace.save(
        distinct_segments.groupBy("anchor")
        .agg(F.sum(col("size") + 1).alias("load"), every("copied").alias("settled"))
        .filter(~col("settled"))
        .select("anchor", is_oversized.alias("crowded"))
    )

    repeated_spans = distinct_segments.filter("copied").selectExpr(
        "digest", "0 AS first", "size AS last"
    )
    repeated_spans = repeated_spans.union(
        _find_repeats_in_shards(
            distinct_segments.join(unresolved_anchors.filter("NOT crowded"), "anchor"),
            window_size,
        )
    )
    if not unresolved_anchors.filter("crowded").isEmpty():
        skewed_segments = skew_join(
            distinct_segments, unresolved_anchors.filter("crowded"), "anchor"
        )
        segment_texts = skewed_segments.selectExpr(
            "digest AS doc_id", "excerpt AS text"
        )
        repeated_spans = repeated_spans.union(
            _find_repeated_spans(workspace, segment_texts, gram_sizes[1:], anchor_bytes)
        )
    return skew_join(
        segments.select("doc_id", "start", "digest"), repeated_spans, "digest"
    ).selectExpr("doc_id", "start + first AS start", "start + last AS end")


def _extract_segments(texts: DataFrame, gram_size: int, window_size: int) -> DataFrame:
    """Return each segment's span, anchor and number of selected anchor occurrences (``uses``)."""

    def winnow_bytes(batch):
        data, offsets = texts_to_bytes(batch["text"])
        anchors = winnow(data, offsets, gram_size, window_size)
        starts = anchors.start - offsets[anchors.sequence]
        ends = anchors.end - offsets[anchors.sequence]
        first_indices = _segment_starts(
            anchors, window_size if gram_size < window_size else 1
        )
        counts = np.diff(first_indices, append=len(starts))
        doc_ids = batch["doc_id"].take(anchors.sequence[first_indices])
        return [
            doc_ids,
            anchors.key[first_indices],
            starts[first_indices],
            ends[first_indices + counts - 1],
            counts,
        ]

    schema = f"{texts.select('doc_id').schema.toDDL()}, anchor long, start int, end int, uses int"
    return map_slices(texts, winnow_bytes, schema)


def _segment_starts(anchors: Anchors, bucket_bytes: int) -> np.ndarray:
    """Return the indices of the anchor occurrences that start a segment.

    Every occurrence starts one, except in periodic text, where the same anchor repeats. There, the
    first and last occurrences include the surrounding text, and those in between are merged into
    buckets of ``bucket_bytes``, so they yield the same segments wherever the text appears.
    """
    group_starts = run_starts(anchors.sequence, anchors.key)
    counts = np.diff(group_starts, append=len(anchors.key))
    buckets = (
        anchors.start - np.repeat(anchors.start[group_starts + (counts > 1)], counts)
    ) // bucket_bytes
    buckets[group_starts + counts - 1] += 1
    return run_starts(anchors.sequence, anchors.key, buckets)


def _find_repeats_in_shards(segments: DataFrame, window_size: int) -> DataFrame:
    """Return the (digest, first, last) spans of each segment that repeat within its shard."""

    def find_partition_repeats(batches):
        for shard in _iter_shards(batches):
            data, offsets = texts_to_bytes(shard["excerpt"], suffix=b"\xff")
            starts = _find_repeated_windows(data, offsets, window_size)
            starts, ends = merge_spans(starts, starts + window_size)
            rows = np.searchsorted(offsets, starts, "right") - 1
            yield [
                shard["digest"].take(rows),
                starts - offsets[rows],
                ends - offsets[rows],
            ]

    partitioned = segments.select("anchor", "digest", "excerpt").repartition("anchor")
    schema = "digest binary, first int, last int"
    return map_partitions(
        partitioned.sortWithinPartitions("anchor"), find_partition_repeats, schema
    )


def _find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the start positions of repeated windows, ignoring any that cross a segment boundary."""
    order = suffix_array(data)
    group_ids = np.cumsum(lcp_array(data, order) < window_size)
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    in_bounds = np.flatnonzero((remaining_bytes > window_size)[order])
    group_ids = group_ids[in_bounds]
    return order[in_bounds[np.bincount(group_ids)[group_ids] > 1]]


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by anchor into shards, keeping each anchor's rows in one shard."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        anchor_starts = run_starts(rows["anchor"].to_numpy())
        byte_offsets = lengths_to_offsets(
            pc.binary_length(rows["excerpt"]).to_numpy() + 1
        )[anchor_starts]
        shard_starts = anchor_starts[run_starts(byte_offsets // SHARD_BYTES)]
        yield from (
            rows.slice(start, end - start) for start, end in pairwise(shard_starts)
        )
        pending = [rows.slice(shard_starts[-1])]
    yield from pending
