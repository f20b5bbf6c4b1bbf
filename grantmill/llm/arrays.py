"""Vectorised operations on ragged arrays stored as flat values and offsets.

Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``, as in an Arrow list.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Number of windows per winnowing chunk; bounds memory use for very long sequences.
_STRIPE = 1 << 15
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 hash to unsigned 64-bit integers."""
    mixed = values + _SPLITMIX[0]
    mixed ^= mixed >> 30
    mixed *= _SPLITMIX[1]
    mixed ^= mixed >> 27
    mixed *= _SPLITMIX[2]
    mixed ^= mixed >> 31
    return mixed


_HASH_MULTIPLIERS = splitmix64(np.arange(64, dtype=np.uint64)) | 3


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence, returning 0 for empty sequences."""
    non_empty = np.flatnonzero(np.diff(offsets))
    non_empty_sums = np.add.reduceat(values, offsets[non_empty])
    totals = np.zeros(len(offsets) - 1, non_empty_sums.dtype)
    totals[non_empty] = non_empty_sums
    return totals


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index where any column differs from its previous value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def gram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash for each complete n-gram of ``width`` values."""
    hashes = values * _HASH_MULTIPLIERS[0]
    for multiplier, shift in zip(
        _HASH_MULTIPLIERS[1:], _doubling_shifts(width), strict=False
    ):
        shifted = hashes[shift:]
        hashes = hashes[:-shift] * multiplier
        hashes += shifted
    return hashes


class Anchors(NamedTuple):
    """Runs of consecutive windows that share the same minimizer n-gram."""

    sequence: np.ndarray
    position: np.ndarray
    key: np.ndarray
    start: np.ndarray
    end: np.ndarray


def winnow(
    values: np.ndarray, offsets: np.ndarray, ngram_size: int, window: int
) -> Anchors:
    """Select the minimum-hash n-gram in each window of a sequence, taking the leftmost on ties.

    Selection depends only on the window's content, so identical windows select the same n-gram at
    the same offset (Schleimer, Wilkerson and Aiken, 2003). Each anchor includes the span from
    ``start`` to ``end`` that its windows cover.
    """
    chunk_starts = range(0, max(1, len(values) - window + 1), _STRIPE)
    minimizers = (
        _select_minimizers(values, first, ngram_size, window) for first in chunk_starts
    )
    changes, positions, keys = map(np.concatenate, zip(*minimizers, strict=True))

    limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.unique(
        np.concatenate([changes[run_starts(positions)], offsets, limits])
    )
    seq_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < limits[seq_idx]
    start = boundaries[:-1][in_bounds]
    end = boundaries[1:][in_bounds] + window - 1
    minimizer_idx = np.searchsorted(changes, start, "right") - 1
    return Anchors(
        seq_idx[in_bounds], positions[minimizer_idx], keys[minimizer_idx], start, end
    )


def _select_minimizers(
    values: np.ndarray, first: int, ngram_size: int, window: int
) -> tuple[np.ndarray, ...]:
    """Return the window start, n-gram position and hash for each minimizer change in a chunk."""
    hashes = gram_hashes(values[first : first + _STRIPE + window - 1], ngram_size)
    minimizers = hashes & ~_LOW_32_BITS_MASK
    minimizers |= np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(window - ngram_size + 1):
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
    changes = run_starts(minimizers)
    positions = (minimizers[changes] & _LOW_32_BITS_MASK).view(np.int64)
    return changes + first, positions + first, hashes[positions].view(np.int64)


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding aggregate from 1 to ``width`` values by doubling."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        yield shift
        covered += shift
