"""Test the GRU against finite differences and a reference loop, and unigram counts against plain Python."""

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from grantmill.llm import queries
from grantmill.llm.arrays import lengths_to_offsets
from grantmill.llm.gru import EOS_TOKEN, Network, NetworkShape
from grantmill.llm.lm_scoring import fit_language_model
from grantmill.llm.words import FOLD_CASE
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, tokenize

TINY_SHAPE = NetworkShape(hidden=3, classes=2, class_size=3)
UNIGRAM_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


@pytest.fixture
def network():
    num_params = len(Network.unigram(TINY_SHAPE, np.ones(1)).vector)
    return Network(TINY_SHAPE, np.random.default_rng(0).normal(size=num_params))


def reference_score(network, tokens) -> float:
    state = np.zeros(3)
    prev_token = EOS_TOKEN
    log_likelihood = 0.0
    for token in tokens:
        state = state * (prev_token != EOS_TOKEN)
        input_proj = (
            network.input @ network.embedding[prev_token] + network.bias[:, 0]
        ).reshape(3, 3)
        hidden_proj = (network.recurrent @ state).reshape(3, 3)
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, index_in_class = divmod(token, 3)
        for weights, target in (
            (network.to_class, class_id),
            (network.to_token[class_id], index_in_class),
        ):
            exp_logits = np.exp(weights @ np.append(state, 1))
            log_likelihood += math.log(exp_logits[target] / exp_logits.sum())
        prev_token = token
    return log_likelihood


def expected_unigram_rows(train_texts, eval_rows) -> list[tuple]:
    def tokenize_with_eos(text):
        return [*tokenize(text, FOLD_CASE), None]

    counts = Counter(token for text in train_texts for token in tokenize_with_eos(text))
    rows = []
    total = counts.total()
    for doc_id, text in eval_rows:
        token_freqs = [counts[token] for token in tokenize_with_eos(text)]
        base_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_freqs
        )
        rows.append(
            (
                doc_id,
                len(token_freqs),
                sum(count > 0 for count in token_freqs),
                total,
                base_score,
            )
        )
    return rows


def test_hidden_state_persists_across_windows_and_resets_per_document(network):
    rng = np.random.default_rng(1)
    sequences = [
        [*rng.integers(1, 6, size), EOS_TOKEN]
        for size in (9000, 0, 5000, 3, 70, 4500, 32)
    ]
    scores = network.log_likelihoods(
        np.concatenate(sequences), lengths_to_offsets([*map(len, sequences)])
    )
    assert scores == pytest.approx(
        [reference_score(network, tokens) for tokens in sequences]
    )


def test_backpropagation_matches_finite_differences(network):
    targets = np.array([[3, 1, EOS_TOKEN, 5, 2, 4], [2, 2, 4, EOS_TOKEN, -1, -1]]).T
    inputs = np.vstack([[EOS_TOKEN, EOS_TOKEN], targets[:-1]]).clip(EOS_TOKEN)
    analytic_grad, _ = network.gradient(inputs, targets, network.empty_state(2))

    def loss(params):
        return -sum(
            reference_score(Network(TINY_SHAPE, params), seq[seq >= 0])
            for seq in targets.T
        )

    perturbations = 1e-6 * np.eye(len(analytic_grad))
    numeric_grad = [
        (loss(network.vector + d) - loss(network.vector - d)) / 2e-6
        for d in perturbations
    ]
    assert analytic_grad == pytest.approx(numeric_grad, abs=1e-6)


def test_model_learns_word_order_and_join_matches_broadcast(spark):
    train_texts = [
        f"one two three four {' '.join(random_words(n, 2, 90))}" for n in range(3000)
    ] + EDGE_CASE_TEXTS
    eval_rows = [
        (0, "One two three four w1 w2"),
        (1, "four three w2 two w1 one"),
        (2, "new w3"),
    ]
    eval_rows += [
        *enumerate(EDGE_CASE_TEXTS, start=3),
        (2, "new w3"),
        (9, "one " * 30_000),
    ]
    train_df = documents(spark, enumerate(train_texts))
    eval_df = documents(spark, [*eval_rows, (None, "x")])
    broadcast_df, joined_df = (
        fit_language_model(
            train_df, NetworkShape(8, 2, 3), max_broadcast_words=threshold
        ).score(eval_df)
        for threshold in (1 << 20, 20)
    )
    assert_same_rows(
        rows_of(joined_df, *UNIGRAM_COLUMNS),
        expected_unigram_rows(train_texts, eval_rows),
    )
    assert_same_rows(rows_of(joined_df), rows_of(broadcast_df))
    scores = dict(rows_of(joined_df, "doc_id", "score"))
    assert scores[0] == pytest.approx(2 * math.log10(1 / 90), abs=0.5)
    assert scores[1] < scores[0] - 5


def test_empty_training_set_gives_uniform_token_probabilities(spark):
    model = fit_language_model(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    (row,) = model.score(documents(spark, [(1, "a b")])).collect()
    assert (row.n_known, row.train_tokens, row.score) == (
        0,
        0,
        pytest.approx(math.log10(1 / 8)),
    )


def test_query_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir, sample_texts
):
    held_out = {doc_id: crc32(b"%d" % doc_id) % 10 == 0 for doc_id in sample_texts}
    train_texts = [
        text for doc_id, text in sample_texts.items() if not held_out[doc_id]
    ]
    result_df = queries.language_model_scores(spark, sample_dir)
    assert dict(rows_of(result_df, "doc_id", "held_out")) == held_out
    assert_same_rows(
        rows_of(result_df, *UNIGRAM_COLUMNS),
        expected_unigram_rows(train_texts, sample_texts.items()),
    )
    gain = (
        result_df.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
    )
    assert gain > 0.1
