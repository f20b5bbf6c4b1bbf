"""Tokenize a text column and hash its words without allocating a Python object per word."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from grantmill.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
_PUNCTUATION = string.punctuation.encode()
FOLD_CASE = bytes.maketrans(_UPPER, _LOWER)
CASE_AND_PUNCTUATION_FOLD_TABLE = bytes.maketrans(
    _UPPER + _PUNCTUATION, _LOWER + b" " * len(_PUNCTUATION)
)

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def texts_to_bytes(
    texts: pa.Array, suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, each followed by ``suffix``, and their offsets.

    Nulls are treated as empty strings.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if suffix:
        empty, separator = (
            pa.scalar(part, pa.large_binary()) for part in (b"", suffix)
        )
        texts = pc.binary_join_element_wise(texts, empty, separator)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose row ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TokenizedTexts:
    """A batch of texts split into words, after an optional byte translation such as ``FOLD_CASE``.

    Text ``i`` starts at byte ``byte_offsets[i]`` and has the words ``offsets[i]:offsets[i + 1]``;
    word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    def __init__(self, texts: pa.Array, fold: bytes | None = None):
        data, self.byte_offsets = texts_to_bytes(texts, suffix=b" ")
        self.data = (
            np.frombuffer(data.tobytes().translate(fold), np.uint8) if fold else data
        )
        in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes in 8-byte chunks."""
        windows = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = splitmix64(
            windows[self.starts] & LEADING_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = windows[self.starts[word_indices] + chunk_offsets]
        chunks &= LEADING_BYTE_MASKS[
            np.minimum(lengths[word_indices] - chunk_offsets, 8)
        ]
        chunks = splitmix64(splitmix64(chunks) + chunk_offsets.view(np.uint64))
        hashes[long_words] += np.add.reduceat(
            chunks, lengths_to_offsets(n_extra_chunks)[:-1]
        )
        return hashes + lengths.view(np.uint64)
