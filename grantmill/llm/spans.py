"""Extract, merge and remove document spans. A span is the half-open interval ``[start, end)``."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, length, struct

from grantmill.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    parent_indices,
    segment_sums,
)
from grantmill.llm.runtime import list_column, list_offsets, map_slices
from grantmill.llm.words import build_binary_array, texts_to_bytes

SPANS_TYPE = "array<struct<start: long, end: long>>"


def group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect the other columns into a ``spans`` array per doc_id, bounded by document length."""
    span_struct = struct(*(name for name in spans.columns if name != "doc_id"))
    return spans.groupBy("doc_id").agg(collect_list(span_struct).alias("spans"))


def with_excerpts(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each span's bytes as ``excerpt``, dropping out-of-bounds spans.

    Spans are grouped by document before the join, so each text is transferred only once.
    """
    reordered = spans.select(
        "doc_id", *(name for name in spans.columns if name != "doc_id")
    )

    def extract_excerpts(batch):
        rows = parent_indices(list_offsets(batch["spans"]))
        flat_spans = batch["spans"].flatten()
        text_bytes = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
        starts, ends = (
            flat_spans.field(name).to_numpy().tolist() for name in ("start", "end")
        )
        ranges = zip(rows.tolist(), starts, ends, strict=True)
        excerpts = [text_bytes[row][start:end] for row, start, end in ranges]
        return [batch["doc_id"].take(rows), *flat_spans.flatten(), excerpts]

    joined = texts.join(group_spans_by_document(spans), "doc_id")
    extracted = map_slices(
        joined, extract_excerpts, f"{reordered.schema.toDDL()}, excerpt binary"
    )
    return extracted.filter(length("excerpt") == col("end") - col("start"))


class MergedSpans:
    """Each row's spans, clipped to the row's length and merged into maximal intervals."""

    def __init__(self, spans: pa.ListArray, lengths: np.ndarray):
        rows = parent_indices(list_offsets(spans))
        flat_spans = spans.flatten()
        # Pad each row by one so that spans from adjacent rows are not merged.
        row_offsets = lengths_to_offsets(lengths + 1)
        starts = flat_spans.field("start").to_numpy() + row_offsets[rows]
        ends = (
            np.minimum(flat_spans.field("end").to_numpy(), lengths[rows])
            + row_offsets[rows]
        )
        starts, ends = merge_spans(starts[starts < ends], ends[starts < ends])
        self.offsets = np.searchsorted(starts, row_offsets)
        self.rows = parent_indices(self.offsets)
        self.starts, self.ends = (
            starts - row_offsets[self.rows],
            ends - row_offsets[self.rows],
        )

    def covered(self) -> np.ndarray:
        """Return the total length of each row's merged spans."""
        return segment_sums(self.ends - self.starts, self.offsets)

    def column(self) -> pa.ListArray:
        """Return the merged spans as a ``SPANS_TYPE`` column."""
        spans = pa.StructArray.from_arrays([self.starts, self.ends], ["start", "end"])
        return list_column(self.offsets, spans)


def remove_byte_spans(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts as bytes with the given spans removed. Spans must be sorted and disjoint."""
    data, offsets = texts_to_bytes(texts)
    boundaries = np.column_stack([starts, ends]) + offsets[rows, None]
    segment_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    removed_before = lengths_to_offsets(ends - starts)[
        np.searchsorted(rows, np.arange(len(offsets)))
    ]
    return build_binary_array(data[keep_mask], offsets - removed_before)
