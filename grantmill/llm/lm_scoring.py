"""Score whole documents with a recurrent language model trained on the corpus itself.

Each text is tokenized into words, with A-Z lowercased, followed by an EOS token. All training
tokens are counted. The network (``gru``) predicts the most frequent words, EOS, and a single
out-of-vocabulary (OOV) token whose probability is split among the remaining words by smoothed
count. The scores therefore form a normalized distribution over the same words as the unigram
baseline.

Each partition trains a replica of the network on its own text and the parameters are averaged.
Replicas start from a short shared warm-up so that their hidden units are aligned. Frequent-word
counts are broadcast; rare-word counts are joined, since their number grows with the corpus. Words
are identified by 64-bit hashes.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from grantmill.llm.arrays import lengths_to_offsets, run_starts, segment_sums
from grantmill.llm.gru import EOS_TOKEN, Network, NetworkShape, Trainer
from grantmill.llm.runtime import (
    Workspace,
    select_texts_with_id,
    list_column,
    map_partitions,
    slice_batch,
)
from grantmill.llm.words import FOLD_CASE, TokenizedTexts
from grantmill.operators.joins import skew_join
from grantmill.sources.scratch import materialize

SMOOTHING = 0.1
WARM_UP_TOKENS = 500_000
_END_KEY, _OTHER = 0, EOS_TOKEN + 1


@dataclass(frozen=True)
class Vocabulary:
    """Training token totals and the frequent tokens: EOS first, then words by descending count."""

    total: int
    distinct: int
    keys: np.ndarray
    counts: np.ndarray
    modelled: int

    @property
    def mass(self) -> float:
        """The sum of all smoothed counts, including one pseudocount for unseen words."""
        return self.total + SMOOTHING * (self.distinct + 1)

    @property
    def other_mass(self) -> float:
        """The portion of ``mass`` from words that map to the OOV token."""
        modelled_counts = self.counts[: self.modelled]
        n_unmodelled = self.distinct - np.count_nonzero(modelled_counts)
        return float(
            self.total - modelled_counts.sum() + SMOOTHING * (n_unmodelled + 1)
        )

    def probabilities(self) -> np.ndarray:
        """Return the unigram probabilities of the network's tokens."""
        masses = np.insert(
            self.counts[: self.modelled] + SMOOTHING, _OTHER, self.other_mass
        )
        return masses / masses.sum()

    def encode(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's frequent-token index (-1 if absent) and its network token ID."""
        indices = self._index.get_indexer(keys)
        tokens = np.where(
            (indices < 0) | (indices >= self.modelled), _OTHER, indices + (indices > 0)
        )
        return indices, tokens.astype(np.int32)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its broadcast ``Vocabulary``, and a (key, count) table of rare words."""

    network: Network
    vocabulary: Broadcast
    rare_counts: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, n_tokens, n_known, train_tokens, base_score, score) for each row.

        ``score`` is the log10 probability of the whole text, ``base_score`` is the same under the
        smoothed unigram model, and ``n_known`` counts the tokens seen in training. A null or empty
        text is scored as a single EOS token. Duplicate rows are scored separately, rows with a null
        ID are dropped, and other columns are ignored.
        """
        vocabulary = self.vocabulary.value
        with Workspace(docs.sparkSession) as workspace:
            partial_scores = workspace.save(self._read(select_texts_with_id(docs)))
            rare_words = partial_scores.select("row_no", explode("rare").alias("key"))
            gain = F.sum(log10(col("count") / SMOOTHING + 1)).alias("gain")
            rare_matches = skew_join(rare_words, self.rare_counts, "key").groupBy(
                "row_no"
            )
            joined = partial_scores.join(
                rare_matches.agg(gain, count("*").alias("seen")), "row_no", "left"
            )
            rare_logs = size("rare") * math.log10(SMOOTHING) + zeroifnull("gain")
            base = col("frequent_logs") - col("n_tokens") * math.log10(vocabulary.mass)
            oov_logs = col("other_logs") - col("n_other") * math.log10(
                vocabulary.other_mass
            )
            scores = joined.select(
                "doc_id",
                "n_tokens",
                (col("n_frequent") + zeroifnull("seen")).alias("n_known"),
                lit(vocabulary.total).cast("long").alias("train_tokens"),
                (base + rare_logs).alias("base_score"),
                (col("network_score") + oov_logs + rare_logs).alias("score"),
            )
            return workspace.keep(scores, "language-model-scores")

    def _read(self, texts: DataFrame) -> DataFrame:
        """Compute each text's network score, frequent-word aggregates, and rare-word keys."""
        network = self.network
        broadcast_vocab = self.vocabulary

        def score_texts(batches):
            vocabulary = broadcast_vocab.value
            # Rare words have index -1, which selects the appended zero.
            log_counts = np.append(np.log10(vocabulary.counts + SMOOTHING), 0)
            is_known = np.append(vocabulary.counts > 0, False)
            for batch in batches:
                encoded, summaries = [], []
                for chunk in slice_batch(batch):
                    keys, offsets = _hash_tokens(chunk["text"])
                    indices, tokens = vocabulary.encode(keys)
                    logs, is_oov = log_counts[indices], tokens == _OTHER
                    rare_positions = np.flatnonzero(indices < 0)
                    totals = [
                        segment_sums(x, offsets)
                        for x in (is_known[indices], is_oov, logs, logs * is_oov)
                    ]
                    rare_keys = list_column(
                        rare_positions.searchsorted(offsets), keys[rare_positions]
                    )
                    summaries.append(
                        [*map(pa.array, [np.diff(offsets), *totals]), rare_keys]
                    )
                    encoded.append(tokens)
                columns = [
                    pa.concat_arrays(column) for column in zip(*summaries, strict=True)
                ]
                offsets = lengths_to_offsets(columns[0].to_numpy())
                scores = network.log_likelihoods(np.concatenate(encoded), offsets)
                yield [batch["doc_id"], *columns, scores / math.log(10)]

        schema = (
            "doc_id long, n_tokens long, n_frequent long, n_other long, frequent_logs double,"
            " other_logs double, rare array<long>, network_score double"
        )
        scored = map_partitions(texts, score_texts, schema)
        return scored.withColumn("row_no", monotonically_increasing_id())


def fit_language_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    epochs: int = 1,
    learning_rate: float = 0.02,
    max_broadcast_words: int = 1 << 21,
) -> LanguageModel:
    """Count tokens and train on ``docs``. With no texts, every token has probability 1/2.

    A word is frequent if it accounts for at least one in ``max_broadcast_words`` tokens, which
    bounds the broadcast size. Counts are exact. The trained weights depend on input partitioning.
    """
    texts = select_texts_with_id(docs)
    counts = materialize(_count_tokens(texts), "token-counts")
    total, distinct = counts.agg(zeroifnull(F.sum("count")), count("*")).first()
    is_frequent = (col("count") >= total / max_broadcast_words) | (
        col("key") == _END_KEY
    )
    frequent = counts.where(is_frequent).toArrow().to_pandas().set_index("key")["count"]
    word_counts = frequent.drop(_END_KEY, errors="ignore").sort_index()
    ordered_keys = [
        _END_KEY,
        *word_counts.sort_values(ascending=False, kind="stable").index,
    ]
    frequent = frequent.reindex(ordered_keys, fill_value=0)
    vocabulary = Vocabulary(
        total, distinct, np.array(ordered_keys), frequent.to_numpy(), shape.tokens - 1
    )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    network = Network.unigram(shape, vocabulary.probabilities())
    sample_modulus = max(1, math.ceil(total / WARM_UP_TOKENS))
    warm_up = texts.where(pmod(xxhash64("doc_id"), sample_modulus) == 0)
    for train_df in [
        warm_up.repartition(1).sortWithinPartitions("doc_id"),
        *[texts] * epochs,
    ]:
        network = _train_averaged_epoch(
            train_df, network, broadcast_vocab, learning_rate
        )
    return LanguageModel(network, broadcast_vocab, counts.where(~is_frequent))


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(texts, FOLD_CASE)
    keys = np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_KEY)
    return keys, lengths_to_offsets(words.counts + 1)


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_tokens(batches):
        for batch in batches:
            keys = np.concatenate(
                [_hash_tokens(chunk["text"])[0] for chunk in slice_batch(batch)]
            )
            keys.sort()
            starts = run_starts(keys)
            yield [keys[starts], np.diff(starts, append=len(keys))]

    partial_counts = map_partitions(texts, count_tokens, "key long, count long")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _train_averaged_epoch(
    texts: DataFrame,
    initial_network: Network,
    vocabulary: Broadcast,
    learning_rate: float,
) -> Network:
    """Train one replica per partition and average their parameters, weighted by token count."""

    def train_replica(batches):
        trainer = Trainer(initial_network, learning_rate)
        n_tokens = 0
        for batch in batches:
            key_chunks = (
                _hash_tokens(chunk["text"])[0] for chunk in slice_batch(batch)
            )
            tokens = np.concatenate(
                [vocabulary.value.encode(keys)[1] for keys in key_chunks]
            )
            trainer.learn(tokens)
            n_tokens += len(tokens)
        if n_tokens:
            weights = trainer.network.vector
            yield [np.arange(len(weights)), weights, np.full(len(weights), n_tokens)]

    replicas = map_partitions(
        texts, train_replica, "slot int, weight float, tokens long"
    )
    weighted_mean = F.sum(col("weight").cast("double") * col("tokens")) / F.sum(
        "tokens"
    )
    averaged = replicas.groupBy("slot").agg(weighted_mean.alias("weight")).toArrow()
    vector = initial_network.vector.copy()
    vector[averaged["slot"].to_numpy()] = averaged["weight"].to_numpy()
    return Network(initial_network.shape, vector)
