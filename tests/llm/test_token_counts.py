"""Test the trie-based forward pass against a brute-force search over all segmentations."""

import math
import os
import random
import re

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from grantmill.llm import queries, token_counts
from grantmill.llm.token_counts import UnigramModel, count_tokens
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

TOKEN_SCORES = {
    b"a": -1,
    b"b": -2,
    b"ab": -3,
    b" a": -2,
    b"bab": -2.5,
    b"  ": -1,
    "é".encode(): -4,
}


def segmentations(word: bytes):
    """Yield (score, token count) for every segmentation of the word."""
    if not word:
        yield 0.0, 0
    for size in range(1, min(len(word), 3) + 1):
        if (
            score := TOKEN_SCORES.get(word[:size], -14 if size == 1 else None)
        ) is not None:
            yield from (
                (score + suffix_score, count + 1)
                for suffix_score, count in segmentations(word[size:])
            )


def reference_token_counts(doc_id, text) -> tuple:
    pretokens = (
        re.findall(r"\n| +[^ \n]*|[^ \n]+", f" {text}".replace("▁", " "))
        if text
        else []
    )
    candidate_lists = [list(segmentations(pretoken.encode())) for pretoken in pretokens]
    best = [
        min(candidates, key=lambda seg: (-seg[0], seg[1]))
        for candidates in candidate_lists
    ]
    log_marginal = math.fsum(
        math.log(sum(math.exp(s) for s, _ in candidates))
        for candidates in candidate_lists
    )
    return (
        doc_id,
        len(pretokens),
        sum(n for _, n in best),
        math.fsum(score for score, _ in best),
        log_marginal,
    )


def test_counts_and_scores_match_brute_force(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aaabbé▁  \n?", k=n % 30)) for n in range(300)]
    texts += EDGE_CASE_TEXTS[:-1]
    rows = [*enumerate(texts), (7, texts[7])]
    result_df = count_tokens(documents(spark, [*rows, (None, "a")]), TOKEN_SCORES)
    assert_same_rows(rows_of(result_df), [reference_token_counts(*row) for row in rows])


def test_long_texts_are_not_truncated(spark):
    docs_df = documents(spark, [(1, "é" * 50_000), (2, "a " * 500_000)])
    counts = rows_of(count_tokens(docs_df, TOKEN_SCORES), "n_pretokens", "n_tokens")
    assert counts == [(1, 50_001), (500_001, 500_001)]


def test_matches_tokens_at_any_offset_in_long_words():
    words = pa.array([b"?bab" * 5_000, b"??" + b"?bab" * 5_000, b"bab" * 5_000])
    assert UnigramModel(TOKEN_SCORES).forward(words).tokens.tolist() == [
        10_000,
        10_002,
        5_000,
    ]


@pytest.mark.parametrize("depth", [1, 3, 8])
def test_results_are_independent_of_trie_depth(monkeypatch, depth):
    rng = random.Random(depth)
    model = UnigramModel(TOKEN_SCORES)
    words = pa.array(["".join(rng.choices("aaabbbé ?", k=n)) for n in range(1, 120)])
    baseline = model.forward(words)
    monkeypatch.setattr(token_counts, "_TRIE_DEPTH", depth)
    monkeypatch.setattr(token_counts, "_STRIPE_BYTES", 50)
    for actual, expected in zip(model.forward(words), baseline, strict=True):
        assert actual == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text_has_no_tokens(spark, rows):
    assert rows_of(count_tokens(documents(spark, rows), TOKEN_SCORES)) == [
        (1, 0, 0, 0, 0)
    ] * len(rows)


def test_query_approximates_sentencepiece_token_count(spark, sample_dir, sample_texts):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizer files")
    tokenizer = SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    expected_total = sum(len(tokenizer.encode(text)) for text in sample_texts.values())
    counts = dict(
        rows_of(queries.token_counts(spark, sample_dir), "doc_id", "n_tokens")
    )
    assert counts.keys() == sample_texts.keys()
    assert sum(counts.values()) == pytest.approx(expected_total, rel=0.03)
