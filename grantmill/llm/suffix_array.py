"""Build suffix arrays by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

A suffix is *S-type* if it is smaller than the next suffix, and *L-type* otherwise. Only S-type
suffixes are sorted by comparison; the L-type order is induced from them in one scan over the
first-byte buckets.
"""

import numpy as np

from grantmill.llm.arrays import sliding_uint64, lengths_to_offsets, run_starts
from grantmill.llm.words import LEADING_BYTE_MASKS

# Bits per field when two ranks and a position are packed into one 64-bit sort key.
_BITS = 21
MAX_BYTES = (1 << _BITS) - 1


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, for up to ``MAX_BYTES`` of input."""
    if len(data) > MAX_BYTES:
        raise ValueError(
            f"cannot sort the suffixes of more than {MAX_BYTES} bytes at once"
        )
    if not len(data):
        return np.zeros(0, np.int64)
    runs = run_starts(data)
    is_s_type_run = np.append(data[runs[:-1]] < data[runs[1:]], False)
    is_s_type = np.repeat(is_s_type_run, np.diff(runs, append=len(data)))
    s_positions = np.flatnonzero(is_s_type)
    return _induced_sort(
        data,
        is_s_type,
        s_positions[_sort_by_doubling(_rank_lms_substrings(data, s_positions))],
    )


def lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor in ``order``.

    When both suffixes are preceded by the same byte, the LCP is that of the previous text position
    minus one, so only the remaining pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size, blocks = len(data), sliding_uint64(data)
    preceding_bytes = np.where(order > 0, data[order - 1].astype(np.int16), -1)
    irreducible = np.flatnonzero(preceding_bytes[1:] != preceding_bytes[:-1])
    suffixes = positions = order[irreducible + 1]
    prev_positions = order[irreducible]
    match_ends = np.arange(size)
    while len(suffixes):
        diff_bits = blocks[positions] ^ blocks[prev_positions]
        equal_bytes = np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) >> 3
        step = np.minimum(equal_bytes, size - np.maximum(positions, prev_positions))
        match_ends[suffixes] = positions + step
        active = np.flatnonzero(step == 8)
        suffixes = suffixes[active]
        positions = positions[active] + 8
        prev_positions = prev_positions[active] + 8
    return np.maximum.accumulate(match_ends)[order] - order


def _rank_lms_substrings(data: np.ndarray, s_positions: np.ndarray) -> np.ndarray:
    """Rank the substrings from each S-type position to the next, inclusive.

    A substring that is a prefix of another starts the larger suffix, so substrings are padded with
    0xFF. The last one extends to the end of the data and must sort lower, so it is padded with 0.
    """
    blocks = sliding_uint64(data)
    ends = np.append(s_positions[1:] + 1, 2 * len(data) + 8)[: len(s_positions)]
    ranks = np.zeros(len(s_positions), np.int64)
    tied = np.arange(len(s_positions))
    depth = 0
    while len(tied):
        starts = s_positions[tied] + depth
        padding = ~LEADING_BYTE_MASKS[np.clip(ends[tied] - starts, 0, 8)]
        keys = (blocks[np.minimum(starts, len(data))] | padding).byteswap()
        order = np.lexsort((keys, ranks[tied])) if depth else np.argsort(keys)
        tied, depth = tied[order], depth + 8
        group_starts = run_starts(ranks[tied], keys[order])
        sizes = _refine_ranks(ranks, tied, ranks[tied], group_starts)
        has_more_bytes = np.minimum(ends[tied], len(data)) > s_positions[tied] + depth
        tied = tied[
            np.repeat(
                (sizes > 1) & np.logical_or.reduceat(has_more_bytes, group_starts),
                sizes,
            )
        ]
    return ranks


def _sort_by_doubling(ranks: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a rank sequence by prefix doubling, re-sorting only ties in each pass."""
    count = len(ranks)
    ranks = np.append(ranks + 1, 0)
    tied, prefix_len = np.arange(count), 1
    while len(tied):
        keys = (
            ranks[tied] << 2 * _BITS
            | ranks.take(tied + prefix_len, mode="clip") << _BITS
            | tied
        )
        keys.sort()
        tied = keys & MAX_BYTES
        sizes = _refine_ranks(ranks, tied, keys >> 2 * _BITS, run_starts(keys >> _BITS))
        tied = tied[np.repeat(sizes > 1, sizes)]
        prefix_len = 2 * prefix_len
    order = np.empty(count, np.int64)
    order[ranks[:-1] - 1] = np.arange(count)
    return order


def _refine_ranks(
    ranks: np.ndarray,
    sorted_indices: np.ndarray,
    prev_ranks: np.ndarray,
    group_starts: np.ndarray,
) -> np.ndarray:
    """Assign each new group the rank of its first element, in place, and return the group sizes."""
    prev_group_ranks = prev_ranks[group_starts]
    prev_group_starts = np.maximum.accumulate(
        group_starts * (np.diff(prev_group_ranks, prepend=-1) != 0)
    )
    sizes = np.diff(group_starts, append=len(sorted_indices))
    ranks[sorted_indices] = np.repeat(
        prev_group_ranks + group_starts - prev_group_starts, sizes
    )
    return sizes


def _induced_sort(
    data: np.ndarray, is_s_type: np.ndarray, sorted_s_positions: np.ndarray
) -> np.ndarray:
    """Place S-type suffixes at the ends of their buckets, then scan to induce the L-type order."""
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    s_bucket_starts = bucket_offsets[1:] - np.bincount(
        data[sorted_s_positions], minlength=256
    )
    order = np.empty(len(data), np.int64)
    l_heads = bucket_offsets[:-1].copy()
    follows_l_type = np.append(False, ~is_s_type)

    def insert_suffixes(suffixes: np.ndarray, heads: np.ndarray) -> None:
        first_bytes = data[suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        shifts = np.repeat(heads - lengths_to_offsets(counts)[:-1], counts)
        order[shifts + np.arange(len(suffixes))] = suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        heads += counts

    def induce_predecessors(suffixes: np.ndarray) -> None:
        insert_suffixes(suffixes[follows_l_type[suffixes]] - 1, l_heads)

    insert_suffixes(sorted_s_positions, s_bucket_starts.copy())
    induce_predecessors(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[byte]
        while scan_start < (scan_end := l_heads[byte]):
            induce_predecessors(order[scan_start:scan_end])
            scan_start = scan_end
        induce_predecessors(order[s_bucket_starts[byte] : bucket_offsets[byte + 1]])
    return order
