"""Turn raw documents into a shuffled training mix: ``python corpus_pipeline.py TABLES OUTPUT``.

Each stage consumes the output of the previous one, and all but the last preserve their input
columns. Rows without a ``doc_id`` are dropped. Null or empty texts pass the filters but are
excluded from the mix, which samples by word count. Labels and benchmark are read from ``TABLES``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from grantmill.llm.decontamination import BenchmarkSearch
from grantmill.llm.jaccard_join import JaccardJoin
from grantmill.llm.mixing import plan_mix
from grantmill.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    read_table,
    train_toxicity_model,
)
from grantmill.llm.runtime import Workspace
from grantmill.llm.substring_dedup import remove_repeated_passages
from grantmill.session import start_session
from grantmill.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at least ``TOXICITY_THRESHOLD``."""
    scores = train_toxicity_model(spark, sf_dir).score(docs)
    return _exclude_rejected(docs, scores.filter(col("score") >= TOXICITY_THRESHOLD))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, Jaccard >= 0.8)."""
    components = JaccardJoin(shingle_words=5, threshold=0.8).components(docs)
    duplicates = components.filter("doc_id != component_id")
    return _exclude_rejected(docs.repartition("doc_id"), duplicates).dropDuplicates(
        ["doc_id"]
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and drop any document this empties."""
    deduped = remove_repeated_passages(docs, min_words=50)
    columns = {name: col("other")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("n_removed") > 0, length).otherwise(
            columns["n_chars"]
        )
    remaining = deduped.filter("n_removed = 0 OR n_removed < n_words")
    return remaining.select(*(value.alias(name) for name, value in columns.items()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _exclude_rejected(
        docs, BenchmarkSearch().matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, using the input's total word count as the budget.

    Returns one row per sampled copy of a document, each assigned to a shard.
    """
    return plan_mix(docs, SOURCE_WEIGHTS).deal(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            docs = workspace.save(stage(spark, docs, sf_dir))
        return workspace.keep(final_stage(spark, docs, sf_dir), final_name)


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    # Materialize the ids so Spark knows their size and can broadcast a small set, which avoids
    # shuffling the document text.
    rejected_ids = materialize(rejected.select("doc_id"), "rejected-documents")
    valid_docs = docs.filter(col("doc_id").isNotNull()).join(
        rejected_ids, "doc_id", "left_anti"
    )
    return valid_docs.select(*(f"`{name}`" for name in docs.columns))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a shuffled training mix."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    arguments = parser.parse_args()
    run(start_session(), arguments.tables).write.parquet(arguments.output)
