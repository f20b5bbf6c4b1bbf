"""Test benchmark search against a reference edit distance, using synthetic benchmark items."""

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from grantmill.llm import queries
from grantmill.llm.cgk import calibrate_hasher, closest_substring
from grantmill.llm.decontamination import BenchmarkSearch
from tests.compare import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edit_distances,
    apply_random_edits,
    random_words,
)


def make_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=70), st.text("abc"))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    distances = edit_distances(pattern, text, anywhere=True)
    assert closest_substring(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


def test_hasher_repetitions_increase_with_edit_distance():
    passages = np.random.default_rng(0).integers(2**64, size=(5, 40), dtype=np.uint64)
    low_edit_reps, high_edit_reps = (
        calibrate_hasher(passages, edits, 0.99).repetitions for edits in (1, 12)
    )
    assert low_edit_reps < high_edit_reps


def test_finds_edited_items_with_exact_distance_and_no_false_positives(spark):
    items = {item_id: random_words(item_id, 10 + 3 * item_id) for item_id in range(20)}
    texts, expected = {}, set()
    for doc_id in range(600):
        item = items[doc_id % 20]
        edited_item = apply_random_edits(
            item, len(item) * (doc_id // 20 % 4) // 10, doc_id
        )
        texts[doc_id] = (
            random_words(1000 + doc_id, doc_id % 7)
            + edited_item
            + random_words(2000 + doc_id, doc_id % 3)
        )
        if (distance := min(edit_distances(item, texts[doc_id], anywhere=True))) <= len(
            item
        ) // 5:
            expected.add((doc_id, doc_id % 20, distance))
    docs_df = documents(
        spark, ((doc_id, " ".join(words)) for doc_id, words in texts.items())
    )
    benchmark_df = make_benchmark_df(
        spark, ((item_id, " ".join(words)) for item_id, words in items.items())
    )
    actual = {
        row[:3]
        for row in rows_of(
            BenchmarkSearch(block_bytes=2000).matches(docs_df, benchmark_df)
        )
    }
    assert {match for match in expected if match[2] == 0} <= actual <= expected
    assert len(actual) >= 0.97 * len(expected) and len(expected) < 600


def test_report_handles_edge_case_documents_and_items(spark):
    long_item = random_words(1, 300)
    question = "Which river flows through the old town?"
    items = [
        (1, question),
        (1, question),
        (2, " ".join(long_item)),
        (3, "too short"),
        (4, None),
    ]
    long_doc = " ".join(
        [*random_words(2, 200_000), "WHICH river, flows\nthrough the old town"]
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (6, "too short, with no id here"),
        (7, long_doc),
        (7, long_doc),
    ]
    rows += [(8, " ".join(apply_random_edits(long_item, 40, 1))), (None, question)]
    benchmark_df = make_benchmark_df(spark, [*items, (None, "with no id here")])
    report_df = BenchmarkSearch().report(documents(spark, rows), benchmark_df)
    expected = [(doc_id, False, 0, None) for doc_id in range(7)]
    expected += [(7, True, 1, 1), (7, True, 1, 1), (8, True, 1, 2)]
    assert rows_of(report_df.drop("distance")) == expected


def test_matches_do_not_cross_document_boundaries(spark):
    item = random_words(1, 40)
    split_item_df = documents(
        spark, [(1, " ".join(item[:20])), (2, " ".join(item[20:]))]
    )
    benchmark_df = make_benchmark_df(spark, [(1, " ".join(item))])
    assert (
        BenchmarkSearch()
        .matches(split_item_df.coalesce(1).orderBy("doc_id"), benchmark_df)
        .collect()
        == []
    )


def test_report_handles_empty_inputs(spark):
    rows = [(1, "one two three four five")]
    search = BenchmarkSearch()
    assert (
        search.report(documents(spark, []), make_benchmark_df(spark, rows)).collect()
        == []
    )
    report_df = search.report(documents(spark, rows), make_benchmark_df(spark, []))
    assert rows_of(report_df) == [(1, False, 0, None, None)]


def test_query_flags_documents_containing_benchmark_items(
    spark, sample_dir, sample_texts
):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in sample_texts.items()
    ]
    assert (
        rows_of(queries.decontamination(spark, sample_dir), "doc_id", "contaminated")
        == expected
    )
