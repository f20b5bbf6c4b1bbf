"""Hierarchical navigable small-world (HNSW) graphs (Malkov and Yashunin, 2018) over unit vectors.

Searches and insertions are batched, advancing all vectors one step at a time. The input must be
shuffled: each layer indexes a prefix of the vectors, and the first vector is the entry point.
"""

import math

import numpy as np

# The size ratio between adjacent layers, and the number of neighbours for a new node (M).
DEGREE = 12
# Edges per node: twice the degree, plus one to the next node to keep every node reachable.
NEIGHBOUR_SLOTS = 2 * DEGREE + 1
BATCH_SIZE = 256
_EF_CONSTRUCTION = 32
_NO_NODE = -1


class Graph:
    """An HNSW index. ``layers`` holds the adjacency tables from the top layer to the base layer."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        """Build an index over one or more vectors. Each layer extends a copy of the one above."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * DEGREE:
            layer_sizes.append(layer_sizes[-1] // DEGREE)
        graph = cls(vectors, [])
        adjacency = np.full((1, NEIGHBOUR_SLOTS - 1), _NO_NODE, np.int32)
        for size in reversed(layer_sizes):
            n_indexed = len(adjacency)
            adjacency = np.pad(
                adjacency, [(0, size - n_indexed), (0, 0)], constant_values=_NO_NODE
            )
            for start in range(n_indexed, size, BATCH_SIZE):
                graph._insert(
                    adjacency, np.arange(start, min(start + BATCH_SIZE, size))
                )
            successors = np.roll(np.arange(size, dtype=np.int32), -1)[:, None]
            successors[(adjacency == successors).any(axis=1)] = _NO_NODE
            graph.layers.append(np.hstack([adjacency, successors]))
        return graph

    def near(self, queries: np.ndarray, min_cosine: float, beam: int) -> np.ndarray:
        """Return a query-by-node mask of matches with similarity of about ``min_cosine`` or more.

        The beam search results are expanded along edges that stay within range of the query, so the
        beam width does not limit the number of results.
        """
        queries = queries.astype(np.float32)
        threshold = math.cos(min(math.pi, 1.25 * math.acos(min_cosine))) - 1e-4
        entry_points = self._entries(self.layers[:-1], queries)
        nodes, scores = self._search(self.layers[-1], queries, entry_points, beam)
        found = np.zeros((len(queries), len(self.vectors) + 1), bool)
        rows = np.nonzero(scores >= threshold)[0]
        nodes = nodes[scores >= threshold]
        while len(rows):
            found[rows, nodes] = True
            frontier = np.zeros_like(found)
            for slot in self.layers[-1].T:
                frontier[rows, slot[nodes]] = True
            frontier &= ~found
            columns = np.flatnonzero(frontier[:, :-1].any(axis=0))
            in_range = queries @ self.vectors[columns].T >= threshold
            rows, indices = np.nonzero(frontier[:, columns] & in_range)
            nodes = columns[indices]
        return found[:, :-1]

    def _entries(self, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
        nodes = np.zeros((len(queries), 1), np.int32)
        for adjacency in layers:
            nodes, _ = self._search(adjacency, queries, nodes, beam=1)
        return nodes

    def _search(
        self,
        adjacency: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``beam`` nodes and their cosine similarities once all are expanded."""
        nodes = np.full((len(queries), beam), _NO_NODE, np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        pending = np.zeros(nodes.shape, bool)
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[:, _NO_NODE] = True
        rows = np.arange(len(queries))
        candidates = entry_points
        while len(rows):
            unvisited = ~visited[rows[:, None], candidates]
            visited[rows[:, None], candidates] = True
            candidates = np.where(unvisited, candidates, _NO_NODE)
            merged = np.hstack([scores[rows], self._cosines(queries[rows], candidates)])
            top_k = (
                np.arange(len(rows))[:, None],
                np.argsort(-merged, kind="stable")[:, :beam],
            )
            scores[rows], nodes[rows] = (
                merged[top_k],
                np.hstack([nodes[rows], candidates])[top_k],
            )
            pending[rows] = np.hstack([pending[rows], unvisited])[top_k]
            rows = rows[pending[rows].any(axis=1)]
            expanded = rows, pending[rows].argmax(axis=1)
            pending[expanded] = False
            candidates = adjacency[nodes[expanded]]
        return nodes, scores

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == _NO_NODE, -np.inf, cosines)

    def _insert(self, adjacency: np.ndarray, nodes: np.ndarray) -> None:
        """Connect a batch to existing and in-batch neighbours, then add and prune reverse edges."""
        queries = self.vectors[nodes]
        nearest, _ = self._search(
            adjacency, queries, self._entries(self.layers, queries), _EF_CONSTRUCTION
        )
        batch_neighbours = nodes[np.argsort(-queries @ queries.T)[:, : DEGREE + 1]]
        selected = self._diverse(nodes, np.hstack([nearest, batch_neighbours]), DEGREE)
        adjacency[nodes, :DEGREE] = selected

        rows, slots = np.nonzero(selected != _NO_NODE)
        order = np.lexsort((slots, selected[rows, slots]))
        targets, first_indices, inverse = np.unique(
            selected[rows, slots][order], True, True
        )
        ranks = np.arange(len(order)) - first_indices[inverse]
        reverse_edges = np.full((len(targets), max(DEGREE, ranks.max() + 1)), _NO_NODE)
        reverse_edges[inverse, ranks] = nodes[rows[order]]
        candidates = np.hstack([adjacency[targets], reverse_edges[:, :DEGREE]])
        adjacency[targets] = -np.sort(-candidates)[:, : NEIGHBOUR_SLOTS - 1]
        prune = np.count_nonzero(candidates != _NO_NODE, axis=1) >= NEIGHBOUR_SLOTS
        prune |= targets >= nodes[0]
        adjacency[targets[prune]] = self._diverse(
            targets[prune], candidates[prune], NEIGHBOUR_SLOTS - 1
        )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbours, preferring those closer to the node than to any already selected."""
        candidates = np.sort(candidates)
        is_duplicate = np.diff(candidates, prepend=_NO_NODE) == 0
        candidates[is_duplicate | (candidates == nodes[:, None])] = _NO_NODE
        cosines = self._cosines(self.vectors[nodes], candidates)
        rows = np.arange(len(nodes))[:, None]
        order = rows, np.argsort(-cosines)
        candidates = candidates[order]
        cosines = cosines[order]
        vectors = self.vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.mT > cosines[:, None]
        pruned = candidates == _NO_NODE
        for rank in range(candidates.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        return candidates[rows, np.argsort(pruned, kind="stable")[:, :count]]
