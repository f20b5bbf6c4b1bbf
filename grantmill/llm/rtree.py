"""A packed R-tree over count vectors that generates candidate pairs for set similarity joins.

Tokens are hashed into buckets, and each set is represented by its vector of per-bucket counts. The
intersection size of two sets is at most the sum of their element-wise minima. The same sum over the
upper corners of two bounding boxes is an upper bound for every pair of points in them (Zhang, Li,
Wang, Zhang, Xing and Yuan, 2017).
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from grantmill.llm.arrays import parent_indices, splitmix64

FANOUT = 8
# Number of node pairs expanded per batch, which bounds memory use during a search.
_STEP = 512


class BoundingBoxes(NamedTuple):
    """One level of the tree: each box's upper corner and its minimum and maximum set size."""

    corner: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def count_vectors(
    tokens: np.ndarray, offsets: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Count each set's tokens per hash bucket."""
    buckets = (splitmix64(tokens.view(np.uint64)) % n_buckets).view(np.int64)
    counts = np.bincount(
        parent_indices(offsets) * n_buckets + buckets,
        minlength=(len(offsets) - 1) * n_buckets,
    )
    return counts.astype(np.min_scalar_type(counts.max())).reshape(-1, n_buckets)


class CountTree:
    """A packed R-tree; the children of node ``i`` start at ``i * FANOUT`` in the level below."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        """Build the tree. ``sizes`` may count tokens unique to a set that ``points`` omits."""
        self.order = _packing_order(points, np.arange(len(points)))
        sizes = sizes[self.order]
        self.levels = [BoundingBoxes(points[self.order], sizes, sizes)]
        while len((children := self.levels[-1]).corner) > 1:
            starts = np.arange(0, len(children.corner), FANOUT)
            self.levels.append(
                BoundingBoxes(
                    np.maximum.reduceat(children.corner, starts),
                    np.minimum.reduceat(children.smallest, starts),
                    np.maximum.reduceat(children.largest, starts),
                )
            )

    def level(self, height: int) -> BoundingBoxes:
        """Return the bounding boxes ``height`` levels above the points, clamped to the root."""
        return self.levels[min(height, len(self.levels) - 1)]

    def candidates(
        self, other: "CountTree", threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of point index pairs whose Jaccard upper bound is at least ``threshold``.

        Both trees are traversed together. A self-join yields each pair once.
        """
        left_child, right_child = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)

        def traverse(height, left, right):
            left_boxes = self.level(height)
            right_boxes = other.level(height)
            is_valid = (left < len(left_boxes.corner)) & (
                right < len(right_boxes.corner)
            )
            if other is self:
                is_valid &= left <= right if height else left < right
            left, right = left[is_valid], right[is_valid]
            max_overlap = np.minimum(
                left_boxes.corner[left], right_boxes.corner[right]
            ).sum(axis=1, dtype=np.int64)
            max_overlap = np.minimum(
                max_overlap,
                np.minimum(left_boxes.largest[left], right_boxes.largest[right]),
            )
            min_union = (
                left_boxes.smallest[left] + right_boxes.smallest[right] - max_overlap
            )
            is_candidate = (
                max_overlap * threshold.denominator >= min_union * threshold.numerator
            )
            left = left[is_candidate]
            right = right[is_candidate]
            if not height:
                yield self.order[left], other.order[right]
                return
            for start in range(0, len(left), _STEP):
                yield from traverse(
                    height - 1,
                    (left[start : start + _STEP, None] * FANOUT + left_child).ravel(),
                    (right[start : start + _STEP, None] * FANOUT + right_child).ravel(),
                )

        root = np.zeros(1, np.int64)
        return traverse(max(len(self.levels), len(other.levels)) - 1, root, root)


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points for bulk loading by recursively splitting each node along its widest axis."""
    if len(indices) <= FANOUT:
        return indices
    split_axis = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, split_axis], kind="stable")]
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(indices):
        subtree_size *= FANOUT
    subtrees = np.split(indices, range(subtree_size, len(indices), subtree_size))
    return np.concatenate([_packing_order(points, subtree) for subtree in subtrees])
