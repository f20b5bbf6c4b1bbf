"""Locality-sensitive hashing (LSH) for edit distance, with exact verification of candidates.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current symbol, and a random bit derived from the step and symbol decides whether to
advance. Walks misaligned by an edit quickly realign, so a small edit distance gives a small
Hamming distance. Sampling a few coordinates gives a hash key that similar sequences tend to share.
"""

from collections.abc import Sequence

import numpy as np

MAX_REPETITIONS = 4096
_CALIBRATION_PROBES = 256


class WalkHasher:
    """Hash sequences of ``size`` symbols with independent walks sampled at ``samples`` steps."""

    def __init__(self, size: int, repetitions: int, samples: int):
        rng = np.random.default_rng([size, repetitions, samples])
        # A walk needs two steps per symbol on average; later steps would mostly read padding.
        shape = (max(samples, 7 * size // 4), repetitions)
        self.repetitions = repetitions
        self._coins = rng.integers(2**64, size=shape, dtype=np.uint64) | 1
        sample_mask = rng.random(shape).argsort(axis=0) < samples
        self._factors = (
            rng.integers(2**64, size=shape, dtype=np.uint64) | 1
        ) * sample_mask

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Compute one LSH key per repetition for each row of hashed symbols."""
        count, steps = len(sequences), len(self._coins)
        padded = np.pad(
            sequences, [(0, 0), (0, steps - sequences.shape[1])], constant_values=1
        )
        cursors = np.repeat(
            np.arange(count, dtype=np.uint64)[:, None] * steps, self.repetitions, 1
        )
        keys = np.zeros_like(cursors)
        for step_seeds, factors in zip(self._coins, self._factors, strict=True):
            symbols = padded.take(cursors.view(np.int64))
            keys += symbols * factors
            cursors += symbols * step_seeds >> 63
        return keys


def calibrate_hasher(passages: np.ndarray, edits: int, recall: float) -> WalkHasher:
    """Build a hasher with enough repetitions to reach ``recall`` after ``edits`` random edits."""
    count, size = passages.shape
    rng = np.random.default_rng(size)
    originals = passages[rng.integers(count, size=_CALIBRATION_PROBES)]
    probes = np.array(
        [_apply_random_edits(passage, edits, rng) for passage in originals], np.uint64
    )
    # Larger passage sets need longer keys to limit collisions.
    samples = 2 + int(np.log10(count) / 2)
    repetitions = 8
    while repetitions <= MAX_REPETITIONS:
        hasher = WalkHasher(size, repetitions, samples)
        if (hasher.keys(originals) == hasher.keys(probes)).any(axis=1).mean() >= recall:
            return hasher
        repetitions *= 2
    raise ValueError(f"{MAX_REPETITIONS} repetitions do not reach a recall of {recall}")


def closest_substring(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the edit distance and earliest end of the best match for ``pattern`` in ``text``.

    Uses the bit-parallel algorithm of Myers (1999): each column of the distance matrix is stored
    as two bit vectors marking the +1 and -1 vertical deltas.
    """
    symbol_masks = {}
    mask = (1 << len(pattern)) - 1
    top_bit = len(pattern) - 1
    for idx, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << idx
    v_pos = mask
    v_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, start=1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> top_bit & 1) - (h_neg >> top_bit & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & mask
        v_neg = h_pos << 1 & diag_zero & mask
        best = min(best, (distance, end))
    return best


def _apply_random_edits(
    passage: np.ndarray, edits: int, rng: np.random.Generator
) -> list[int]:
    """Return a randomly edited copy of the passage, padded or truncated to its original length."""
    symbols = passage.tolist()
    random_symbols = rng.integers(2**63, size=2 * edits).tolist()
    for rel_pos, edit_type in zip(
        rng.random(edits), rng.integers(3, size=edits), strict=True
    ):
        start, (removed, added) = (
            int(rel_pos * len(symbols)),
            ((1, 1), (1, 0), (0, 1))[edit_type],
        )
        symbols[start : start + removed] = [random_symbols.pop()] * added
    return (symbols + random_symbols)[: len(passage)]
