"""Test the shared array kernels against reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantmill.llm import arrays
from grantmill.llm.words import FOLD_CASE, TokenizedTexts
from tests.llm.corpus import tokenize


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aaaAbÉ\0\x1c\xa0 \t\r", max_size=60), min_size=2))
def test_tokenizer_splits_on_ascii_whitespace_and_hashes_all_token_bytes(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()).slice(1), FOLD_CASE)
    expected = [tokenize(text, FOLD_CASE) for text in texts[1:]]
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    word_hashes = set(zip(sum(expected, []), tokenized.hashes().tolist(), strict=True))
    assert (
        len(word_hashes)
        == len({word for word, _ in word_hashes})
        == len({digest for _, digest in word_hashes})
    )


@pytest.mark.parametrize("stripe", [7, 1000])
@pytest.mark.parametrize(("gram", "window"), [(3, 12), (5, 5)])
def test_winnow_selects_minimum_hash_ngram_per_window(
    monkeypatch, stripe, gram, window
):
    monkeypatch.setattr(arrays, "_STRIPE", stripe)
    values = np.random.default_rng(0).integers(3, size=300, dtype=np.uint8)
    offsets = np.array([0, 0, 4, 100, 100, 112, 297, 300])
    ranks = arrays.gram_hashes(values, gram) >> 32
    fingerprints = arrays.winnow(values, offsets, gram, window)
    selected = [
        (sequence, window_start, position)
        for sequence, position, _, start, end in zip(*fingerprints, strict=True)
        for window_start in range(start, end - window + 1)
    ]
    assert len(set(fingerprints.position)) == len(fingerprints.position)
    assert selected == [
        (
            sequence,
            window_start,
            window_start
            + ranks[window_start : window_start + window - gram + 1].argmin(),
        )
        for sequence in range(len(offsets) - 1)
        for window_start in range(offsets[sequence], offsets[sequence + 1] - window + 1)
    ]
