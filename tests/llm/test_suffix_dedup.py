"""Test the suffix array against a naive sort, and byte deduplication against brute-force window counts."""

from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantmill.llm import queries
from grantmill.llm.suffix_array import lcp_array, suffix_array
from grantmill.llm.suffix_dedup import MAX_ANCHOR_BYTES, remove_repeated_bytes
from tests.compare import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    remove_byte_spans,
    documents,
    apply_random_edits,
    random_words,
    find_repeated_byte_spans,
)

BYTE_RUNS = st.lists(
    st.tuples(st.sampled_from(b"\x00\x01ab\xff"), st.sampled_from([1, 1, 2, 7, 8, 17]))
)


@settings(max_examples=500, deadline=None, database=None)
@given(BYTE_RUNS, st.integers(1, 3), st.binary(max_size=3))
def test_suffix_and_lcp_arrays_match_naive_sort(runs, repeats, tail):
    text = b"".join(bytes([byte]) * count for byte, count in runs) * repeats + tail
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    suffix_order = suffix_array(data)
    assert suffix_order.tolist() == expected
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in pairwise([len(text), *expected])
    ]
    assert lcp_array(data, suffix_order).tolist() == expected_lcp


@pytest.mark.parametrize(
    ("window", "anchor_bytes"), [(60, MAX_ANCHOR_BYTES), (60, 500), (7, 900)]
)
def test_removed_bytes_match_brute_force_including_skewed_anchors(
    spark, window, anchor_bytes
):
    passage = random_words(0, 40)
    word_lists = [
        random_words(i, i % 9) + apply_random_edits(passage, i % 3, i)
        for i in range(1, 70)
    ]
    phrase = " ".join(random_words(100, 30))
    intra_doc_repeats = [
        f"{phrase} é {phrase}",
        "ab" * 31,
        "é" * 5000,
        "q" * window,
        "r" * (window + 1),
    ]
    texts = dict(
        enumerate(
            [*map(" ".join, word_lists), *EDGE_CASE_TEXTS, *intra_doc_repeats], start=-3
        )
    )
    expected_spans = find_repeated_byte_spans(texts, window)
    rows = remove_repeated_bytes(
        documents(spark, texts.items()), window, anchor_bytes
    ).collect()
    assert {
        row.doc_id: [list(span) for span in row.removed] for row in rows
    } == expected_spans
    for row in rows:
        assert row.kept == remove_byte_spans(
            texts[row.doc_id], expected_spans[row.doc_id]
        )
        assert row.n_bytes - row.n_removed == len(row.kept)


def test_counts_duplicate_rows_as_repeats_and_drops_null_ids(spark):
    long_text = " ".join(random_words(1, 100_000))
    other_text = " ".join(random_words(2, 200))
    rows = [
        (1, long_text),
        (1, long_text),
        (1, "tiny"),
        (2, other_text),
        (None, other_text),
    ]
    result_df = remove_repeated_bytes(documents(spark, rows))
    assert rows_of(result_df, "doc_id", "n_removed") == [
        (1, 4),
        *[(1, len(long_text))] * 2,
        (2, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


def test_query_returns_counts_and_hash_of_retained_bytes(
    spark, sample_dir, sample_texts
):
    expected = []
    for doc_id, spans in sorted(find_repeated_byte_spans(sample_texts, 400).items()):
        byte_count = len(sample_texts[doc_id].encode())
        retained = remove_byte_spans(sample_texts[doc_id], spans)
        expected.append(
            (
                doc_id,
                byte_count,
                byte_count - len(retained),
                len(spans),
                sha256(retained).hexdigest(),
            )
        )
    assert rows_of(queries.suffix_array_dedup(spark, sample_dir)) == expected
