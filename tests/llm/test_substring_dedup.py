"""Test seed-and-extend substring deduplication against a brute-force search over all windows."""

import random
from hashlib import sha256

import pytest

from grantmill.llm import queries
from grantmill.llm.substring_dedup import remove_repeated_passages
from tests.compare import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    without_earlier_passages,
    tokenize,
)


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 300), (9, 2), (20, 5000)])
def test_removed_words_match_brute_force(spark, window, vocabulary):
    passage = random_words(0, 60, vocabulary)
    word_lists = [
        random_words(i, i % 30, vocabulary)
        + apply_random_edits(passage, i % 4, i)
        + random_words(-i - 99, 9)
        for i in range(1, 80)
    ]
    texts = (
        [" ".join(words) for words in word_lists]
        + EDGE_CASE_TEXTS * 2
        + ["la " * 500, "la\n" * 30]
    )
    random.Random(window).shuffle(texts)
    texts = dict(enumerate(texts, start=-5))
    expected = without_earlier_passages(texts, window)
    rows = remove_repeated_passages(documents(spark, texts.items()), window).collect()
    assert {row.doc_id: tokenize(row.text) for row in rows} == expected
    for row in rows:
        assert row.n_words == len(tokenize(texts[row.doc_id]))
        assert row.n_removed == row.n_words - len(expected[row.doc_id])
        assert row.n_removed or row.text == texts[row.doc_id]


def test_removes_maximal_spans_and_preserves_whitespace_and_columns(spark):
    passage = " ".join(random_words(1, 100_000))
    rows = [
        (1, passage),
        (1, passage),
        (2, f" a\tb\n{passage}  c\nd "),
        (None, passage),
    ]
    result_df = remove_repeated_passages(documents(spark, rows))
    assert rows_of(result_df, "doc_id", "text", "removed", "other.spans") == [
        (1, passage, [], "spans"),
        (1, passage, [], "spans"),
        (2, " a\tb\nc\nd ", [(2, 100_002)], "spans"),
    ]


def test_removes_long_periodic_text_as_single_span(spark):
    rows = [(1, "la " * 60), (2, "la " * 10**6 + "end")]
    result_df = remove_repeated_passages(documents(spark, rows))
    assert rows_of(result_df, "doc_id", "removed") == [(1, []), (2, [(0, 10**6)])]


def test_keeps_one_row_per_text_for_duplicate_ids(spark):
    passage = " ".join(random_words(1, 200))
    rows = [(1, passage), (1, "short"), (2, passage), (2, None), (2, "a b")]
    result_df = remove_repeated_passages(documents(spark, rows))
    assert rows_of(result_df, "doc_id", "n_words") == [
        (1, 1),
        (1, 200),
        (2, 0),
        (2, 2),
        (2, 200),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_returns_counts_and_hash_of_retained_words(
    spark, sample_dir, sample_texts
):
    expected = []
    for doc_id, retained_words in without_earlier_passages(sample_texts, 50).items():
        word_count = len(tokenize(sample_texts[doc_id]))
        digest = sha256(" ".join(retained_words).encode()).hexdigest()
        expected.append((doc_id, word_count, word_count - len(retained_words), digest))
    assert rows_of(queries.substring_dedup(spark, sample_dir)) == expected
