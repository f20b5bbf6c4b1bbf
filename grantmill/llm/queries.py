"""Run the corpus operators with production settings on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from grantmill.llm.decontamination import BenchmarkSearch
from grantmill.llm.embedding_dedup import find_near_duplicate_vectors
from grantmill.llm.jaccard_join import JaccardJoin
from grantmill.llm.lm_scoring import fit_language_model
from grantmill.llm.mixing import plan_mix
from grantmill.llm.substring_dedup import remove_repeated_passages
from grantmill.llm.suffix_dedup import remove_repeated_bytes
from grantmill.llm.token_counts import count_tokens, read_piece_scores
from grantmill.llm.toxicity import ToxicityModel, fit_toxicity

# Assigned round-robin to the sources in code point order.
SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.5
TOKENIZER_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``: documents, labels, benchmark, embeddings or pages."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(modulus: int) -> Column:
    """Flag about one in ``modulus`` documents as held out from training, by hashing ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % modulus == 0).alias("held_out")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on an 80% split of the labelled documents."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(5))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the matches it is based on."""
    scores = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(5), "score", predicted, *scores.columns[2:])


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count tokens per document with a SentencePiece model, by default from ``TOKENIZER_DIR``."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(
        read_table(spark, data_dir, "documents"), read_piece_scores(path)
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label at cosine similarity >= 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item, allowing up to 20% of its words to differ."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return BenchmarkSearch().report(docs, benchmark)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on a 90% split."""
    docs = read_table(spark, data_dir, "documents")
    scores = fit_language_model(docs.filter(~held_out(10))).score(docs)
    return scores.select("doc_id", held_out(10), *scores.columns[1:])


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have Jaccard similarity >= 0.85."""
    join = JaccardJoin(shingle_words=4, threshold=0.85)
    return join.classes(read_table(spark, data_dir, "documents"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings; return per-document stats and an output hash."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and assigned shards in a corpus-sized mix."""
    usage = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).usage()
    shards = array_join(col("shards").cast("array<string>"), ",").alias("shards")
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", shards
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that appear in earlier documents.

    Returns per-document stats and a hash of the remaining text, with whitespace normalized.
    """
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_words=50
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )
