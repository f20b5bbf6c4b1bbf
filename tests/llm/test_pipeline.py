"""Test that each corpus pipeline stage removes only the documents it targets, using synthetic texts."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, when

import corpus_pipeline
from grantmill.llm.queries import read_table
from tests.compare import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
)


def make_corpus_df(spark, rows):
    source_col = when(col("doc_id") % 2 == 0, "even")
    return documents(spark, rows).withColumns(
        {"source": source_col, "n_chars": length("text")}
    )


def test_each_stage_drops_only_targeted_documents(spark, sample_dir, scratch):
    benchmark_item = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"][0].as_py()
    original = random_words(1, 300)
    suffix = random_words(2, 200)
    words_by_id = {
        10: original,
        11: [*random_words(3, 40), "you stupid worthless idiot"],
        12: original,
        13: apply_random_edits(original, 2, seed=1),
        14: original[:60] + suffix,
        15: original[100:170],
        16: [*random_words(4, 80), benchmark_item],
    }
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((doc_id, " ".join(words)) for doc_id, words in words_by_id.items()),
    ]
    docs_df = make_corpus_df(spark, [*rows, rows[6], (None, "no id")])
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [{None, 11}, {12, 13}, {15}, {16}], strict=True
    ):
        output_df = scratch.save(stage(spark, docs_df, sample_dir))
        assert output_df.dtypes == docs_df.dtypes
        assert {
            doc_id
            for (doc_id,) in {*rows_of(docs_df, "doc_id")}
            - {*rows_of(output_df, "doc_id")}
        } == dropped_ids
        docs_df = output_df
    expected_rows = [*rows[:7], (14, " ".join(suffix))]
    assert rows_of(docs_df) == rows_of(make_corpus_df(spark, expected_rows))
    assert {*rows_of(mix_stage(spark, docs_df, sample_dir), "doc_id", "text")} == {
        *expected_rows[3:]
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, sample_dir, name, stage):
    assert stage(spark, make_corpus_df(spark, []), sample_dir).collect() == []


def test_pipeline_output_is_deduplicated_and_decontaminated(spark, sample_dir):
    mixed_df = corpus_pipeline.run(spark, sample_dir)
    docs_df = read_table(spark, sample_dir, "documents")
    assert mixed_df.columns == [*docs_df.columns, "epoch", "shard", "position"]
    texts = dict(rows_of(mixed_df, "doc_id", "text"))
    assert len(texts) == len(set(texts.values())) > docs_df.count() / 2
    benchmark_items = pq.read_table(f"{sample_dir}/benchmark.parquet")[
        "text"
    ].to_pylist()
    assert not any(item in text for item in benchmark_items for text in texts.values())
