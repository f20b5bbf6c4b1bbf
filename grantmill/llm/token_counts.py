"""Count tokens with a unigram tokenizer, scoring each shared word prefix only once.

Text is split into pre-tokens, whose boundaries no token crosses. Each batch's distinct pre-tokens
are inserted into a trie. The unigram model's forward pass (Kudo, 2018) at a byte depends only on
the preceding bytes, so it is computed once per trie node, level by level. A pre-token's terminal
node holds its token count, and a document's count is the sum over its pre-tokens. No shuffle is
required.
"""

import math
from collections import deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from grantmill.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    segment_sums,
)
from grantmill.llm.runtime import select_texts_with_id, map_slices
from grantmill.llm.words import build_binary_array, texts_to_bytes

# Deeper levels have too few nodes to benefit from vectorization. This does not affect results.
_TRIE_DEPTH = 256
# SentencePiece's space marker, and its penalty for unknown pieces relative to the lowest score.
_SPACE_SIGN, _FALLBACK_PENALTY = "▁", 10.0
_TRIE_TEXT_BYTES, _STRIPE_BYTES = 1 << 23, 1 << 16


class ForwardScores(NamedTuple):
    """Best-segmentation and marginal log-probabilities, and the best segmentation's token count."""

    best: np.ndarray
    total: np.ndarray
    tokens: np.ndarray


class UnigramModel:
    """A vocabulary of pieces with log-probabilities. Unknown bytes become single-byte tokens."""

    def __init__(self, scores: Mapping[bytes, float]):
        fallback_score = min(scores.values(), default=0.0) - _FALLBACK_PENALTY
        edges, state_scores = {}, {}
        byte_scores = {bytes([byte]): fallback_score for byte in range(256)}
        self._pieces = {**byte_scores, **scores}
        self._longest = max(map(len, self._pieces))
        for piece, score in self._pieces.items():
            state = 0
            for byte in piece:
                state = edges.setdefault(state << 8 | byte, len(edges) + 1)
            state_scores[state] = score
        self._edges = pd.Index(list(edges))
        self._scores = np.array(
            [state_scores.get(state, -np.inf) for state in range(len(edges) + 1)]
        )

    def forward(self, pretokens: pa.Array) -> ForwardScores:
        """Return the forward scores of each non-empty pre-token, breaking ties by fewest tokens.

        Very long pre-tokens are split at positions that no piece spans. Every segmentation has a
        boundary there, so the scores of the parts sum to the score of the whole pre-token.
        """
        data, offsets = texts_to_bytes(pretokens)
        starts = self._part_starts(data, offsets)
        exceeds_depth = np.diff(starts) > _TRIE_DEPTH
        scores = self._through_trie(data, starts, np.flatnonzero(~exceeds_depth))
        for part in np.flatnonzero(exceeds_depth):
            sequence = data[starts[part] : starts[part + 1]].tobytes()
            scores.best[part], scores.total[part], scores.tokens[part] = self._along(
                sequence
            )
        return ForwardScores(
            *(segment_sums(values, starts.searchsorted(offsets)) for values in scores)
        )

    def _part_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return ``offsets`` plus the positions in very long pre-tokens that no piece spans."""
        in_long_pretoken = np.repeat(np.diff(offsets) > _TRIE_DEPTH, np.diff(offsets))
        is_boundary = np.append(in_long_pretoken, True)
        for stripe_start in range(0, len(data), _STRIPE_BYTES):
            positions = stripe_start + np.flatnonzero(
                in_long_pretoken[stripe_start : stripe_start + _STRIPE_BYTES]
            )
            states = np.zeros(len(positions), np.int64)
            length = 0
            while len(positions):
                states = (
                    self._edges.get_indexer(states << 8 | data[positions + length]) + 1
                )
                length += 1
                is_boundary[
                    positions[np.isfinite(self._scores[states]), None]
                    + np.arange(1, length)
                ] = False
                is_active = (states > 0) & (positions + length < len(data))
                positions = positions[is_active]
                states = states[is_active]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _along(self, sequence: bytes) -> tuple[float, float, int]:
        """Run the forward pass over a single byte sequence, such as a long run of one character."""
        recent_scores = deque([(0.0, 0.0, 0)], self._longest)
        for end in range(1, len(sequence) + 1):
            candidates = [
                (best + score, total + score, tokens + 1)
                for length, (best, total, tokens) in enumerate(recent_scores, start=1)
                if (score := self._pieces.get(sequence[end - length : end])) is not None
            ]
            best, _, tokens = max(
                candidates, key=lambda candidate: (candidate[0], -candidate[2])
            )
            max_total = max(total for _, total, _ in candidates)
            total = max_total + math.log(
                sum(math.exp(total - max_total) for _, total, _ in candidates)
            )
            recent_scores.appendleft((best, total, tokens))
        return recent_scores[0]

    def _through_trie(
        self, data: np.ndarray, offsets: np.ndarray, active_ids: np.ndarray
    ) -> ForwardScores:
        """Return forward scores for the sequences indexed by ``active_ids``, and zeros for the rest.

        Each node tracks its partial piece matches, along with the forward scores at their start
        positions. A child node extends its parent's matches and starts one new match.
        """
        num_sequences = len(offsets) - 1
        positions = offsets[active_ids]
        terminal_scores = ForwardScores(
            *np.zeros((2, num_sequences)), np.zeros(num_sequences, np.int64)
        )
        nodes = np.zeros(len(active_ids), np.int64)
        match_offsets = np.array([0, 1])
        states = np.zeros(1, np.int64)
        start_scores = ForwardScores(np.zeros(1), np.zeros(1), np.zeros(1, np.int64))
        while len(active_ids):
            nodes, edges = pd.factorize(nodes << 8 | data[positions])
            match_counts = np.diff(match_offsets)[edges >> 8]
            matches, match_nodes = concat_ranges(
                match_offsets[edges >> 8], match_counts
            ), parent_indices(lengths_to_offsets(match_counts))
            states = (
                self._edges.get_indexer(
                    states[matches] << 8 | edges[match_nodes] & 0xFF
                )
                + 1
            )
            valid_indices = np.flatnonzero(states)
            states = states[valid_indices]
            match_nodes = match_nodes[valid_indices]
            start_scores = ForwardScores(
                *(values[matches[valid_indices]] for values in start_scores)
            )

            node_starts, piece_scores = run_starts(match_nodes), self._scores[states]
            best = np.maximum.reduceat(start_scores.best + piece_scores, node_starts)
            tokens = (
                np.where(
                    start_scores.best + piece_scores == best[match_nodes],
                    start_scores.tokens,
                    len(data),
                )
                + 1
            )
            total = np.logaddexp.reduceat(
                start_scores.total + piece_scores, node_starts
            )
            node_scores = ForwardScores(
                best, total, np.minimum.reduceat(tokens, node_starts)
            )

            match_offsets = lengths_to_offsets(
                np.diff(node_starts, append=len(states)) + 1
            )
            states = np.insert(states, node_starts, 0)
            score_pairs = zip(start_scores, node_scores, strict=True)
            start_scores = ForwardScores(
                *(np.insert(old, node_starts, new) for old, new in score_pairs)
            )
            is_terminal = positions + 1 == offsets[active_ids + 1]
            for output, values in zip(terminal_scores, node_scores, strict=True):
                output[active_ids[is_terminal]] = values[nodes[is_terminal]]
            active_ids = active_ids[~is_terminal]
            positions = positions[~is_terminal] + 1
            nodes = nodes[~is_terminal]
        return terminal_scores


def read_piece_scores(path: str) -> dict[bytes, float]:
    """Read the non-special pieces and their log-probabilities from a SentencePiece model file.

    A BPE model stores ranks instead of log-probabilities. Its pieces are assigned probabilities
    using Zipf's law, so token counts approximate the model's own but may not match exactly.
    """
    # Import lazily so that executors do not need sentencepiece installed.
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = [model.get_score(piece_id) for piece_id in piece_ids]
    if all(score.is_integer() for score in scores):
        harmonic_sum = sum(1 / rank for rank in range(1, len(piece_ids) + 1))
        scores = [
            -math.log(rank * harmonic_sum) for rank in range(1, len(piece_ids) + 1)
        ]
    pieces = (
        model.id_to_piece(piece_id).replace(_SPACE_SIGN, " ").encode()
        for piece_id in piece_ids
    )
    return dict(zip(pieces, scores, strict=True))


def count_tokens(docs: DataFrame, piece_scores: Mapping[bytes, float]) -> DataFrame:
    """Return ``doc_id``, ``n_pretokens``, ``n_tokens``, ``best_score`` and ``total_score`` per row.

    ``n_tokens`` and ``best_score`` describe the most likely segmentation, and ``total_score`` is the
    natural log of the total probability of all segmentations. Each text is prefixed with a space. A
    pre-token is a line feed, or a run of spaces plus the text up to the next space or line feed.

    Null or empty text has no tokens and scores 0. Duplicate rows are counted separately, rows with
    a null id are dropped, and other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        UnigramModel(piece_scores)
    )

    def count_batch_tokens(batch):
        pretokens, offsets = _pretokenize(batch["text"])
        encoded = pretokens.dictionary_encode()
        best, total, tokens = broadcast_model.value.forward(encoded.dictionary)
        indices = encoded.indices.to_numpy()
        doc_totals = [
            segment_sums(values[indices], offsets) for values in (tokens, best, total)
        ]
        return [batch["doc_id"], np.diff(offsets), *doc_totals]

    schema = "doc_id long, n_pretokens long, n_tokens long, best_score double, total_score double"
    return map_slices(
        select_texts_with_id(docs),
        count_batch_tokens,
        schema,
        slice_bytes=_TRIE_TEXT_BYTES,
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all pre-tokens in order, and each text's offsets into it."""
    texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_SIGN, " ")
    prefixed = pc.if_else(
        pc.equal(texts, ""), None, pc.binary_join_element_wise("", texts, " ")
    )
    data, offsets = texts_to_bytes(prefixed)
    is_space = data == ord(" ")
    is_line_feed = data == ord("\n")
    is_boundary = np.append(is_line_feed, True)
    is_boundary[1:-1] |= is_space[1:] & ~is_space[:-1] | is_line_feed[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return build_binary_array(data, starts), starts.searchsorted(offsets)
