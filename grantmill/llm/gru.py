"""A NumPy GRU language model (Cho et al., 2014) with a class-factored softmax.

P(token) = P(class) * P(token | class), so each step evaluates the class logits and a single class
instead of the full vocabulary. Documents are packed into parallel streams (the batch dimension) and
processed in windows. The hidden state carries across windows and resets only at document
boundaries. Scoring keeps each document in one stream; training splits the text into equal-length
streams and truncates backpropagation at the start of each window. Arrays are batch-last.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from grantmill.llm.arrays import lengths_to_offsets

EOS_TOKEN = 0
WINDOW = 32
_PADDING = -1
_MAX_LANES = 384
# Target stream length for training, so that small inputs still produce many updates.
_TOKENS_PER_LANE = 4096
_MASKED_LOGIT = -1e4


@dataclass(frozen=True)
class NetworkShape:
    """Hidden size and vocabulary layout. Token ``t`` belongs to class ``t // class_size``."""

    hidden: int = 16
    classes: int = 32
    class_size: int = 64

    @property
    def tokens(self) -> int:
        """The vocabulary size."""
        return self.classes * self.class_size

    def parts(self) -> list[tuple[int, ...]]:
        """Return the weight shapes. The last column of the output weights is the bias."""
        gate_shape = (3 * self.hidden, self.hidden)
        output_width = self.hidden + 1
        return [
            (self.tokens, self.hidden),
            gate_shape,
            gate_shape,
            (3 * self.hidden, 1),
            (self.classes, output_width),
            (self.classes, self.class_size, output_width),
        ]


class _ForwardCache(NamedTuple):
    """Per-step activations from a window's forward pass, cached for the backward pass."""

    embedded: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


class Network:
    """A GRU whose weights are named views into one flat parameter vector."""

    def __init__(self, shape: NetworkShape, vector: np.ndarray):
        self.shape, self.vector = shape, vector
        splits = np.cumsum([math.prod(dims) for dims in shape.parts()])[:-1]
        views = map(np.reshape, np.split(vector, splits), shape.parts())
        (
            self.embedding,
            self.input,
            self.recurrent,
            self.bias,
            self.to_class,
            self.to_token,
        ) = views

    def __reduce__(self):
        return Network, (self.shape, self.vector)

    @classmethod
    def unigram(
        cls, shape: NetworkShape, probabilities: np.ndarray, seed: int = 0
    ) -> "Network":
        """Initialize a network to predict these unigram probabilities, masking all other tokens."""
        n_params = sum(math.prod(dims) for dims in shape.parts())
        network = cls(shape, np.zeros(n_params, np.float32))
        rng = np.random.default_rng(seed)
        for weights in (network.embedding, network.input, network.recurrent):
            weights[:] = rng.normal(0, 0.5 / math.sqrt(shape.hidden), weights.shape)
        # Spread the update gate biases from nearly closed to open to cover a range of time scales.
        network.bias[: shape.hidden, 0] = np.linspace(-3, 1, shape.hidden)
        probs = np.zeros((shape.classes, shape.class_size))
        probs.flat[: len(probabilities)] = probabilities
        for weights, mass in (
            (network.to_class, probs.sum(axis=1)),
            (network.to_token, probs),
        ):
            weights[..., -1] = np.log(
                mass, out=np.full(mass.shape, _MASKED_LOGIT), where=mass > 0
            )
        return network

    def log_likelihoods(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each document's natural log-likelihood. Documents must end with ``EOS_TOKEN``."""
        batch, doc_spans = _pack_documents(tokens, offsets)
        scores = np.zeros(batch.shape, self.vector.dtype)
        state = self.empty_state(len(batch))
        for steps, inputs, targets in _iter_windows(
            batch, WINDOW * _MAX_LANES // len(batch)
        ):
            states = self._read(inputs, state).after
            output = _HierarchicalSoftmax(self, states, targets)
            window_scores = np.zeros(targets.size)
            window_scores[output.cells] = output.log_probabilities()
            scores[:, steps], state = window_scores.reshape(targets.shape).T, states[-1]
        return np.array([scores[span].sum(dtype=np.float64) for span in doc_spans])

    def empty_state(self, batch_size: int) -> np.ndarray:
        """Return the all-zero initial hidden state."""
        return np.zeros((self.shape.hidden, batch_size), self.vector.dtype)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's negative log-likelihood and the final hidden state."""
        grad = Network(self.shape, np.zeros_like(self.vector))
        hidden_size = self.shape.hidden
        cache = self._read(inputs, state)
        d_output = _HierarchicalSoftmax(self, cache.after, targets).backward(grad)
        d_gates = np.empty_like(cache.gates)
        d_candidate = np.empty_like(cache.after)
        d_state = self.empty_state(inputs.shape[1])
        for step in reversed(range(len(inputs))):
            update, reset, candidate = cache.gates[step].reshape(3, hidden_size, -1)
            d_update, d_reset, d_candidate_proj = d_gates[step].reshape(
                3, hidden_size, -1
            )
            d_state += d_output[step]
            d_gated = d_state * update
            d_update[:] = d_gated * (1 - update) * (candidate - cache.before[step])
            d_candidate[step] = d_gated * (1 - candidate * candidate)
            d_candidate_proj[:] = d_candidate[step] * reset
            d_reset[:] = d_candidate_proj * (1 - reset) * cache.recalled[step]
            d_state += self.recurrent.T @ d_gates[step] - d_gated
            d_state *= inputs[step] != EOS_TOKEN

        grad.recurrent[:] = (d_gates @ cache.before.mT).sum(axis=0)
        d_gates[:, 2 * hidden_size :] = d_candidate
        grad.input[:] = (d_gates @ cache.embedded).sum(axis=0)
        grad.bias[:, 0] = d_gates.sum(axis=0).sum(axis=1)
        d_embedded = self.input.T @ d_gates
        token_ids = inputs.ravel()
        for unit in range(hidden_size):
            d_unit = d_embedded[:, unit].ravel()
            grad.embedding[:, unit] = np.bincount(token_ids, d_unit, self.shape.tokens)
        return grad.vector, cache.after[-1]

    def _read(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        hidden_size = self.shape.hidden
        embedded = self.embedding.take(inputs, axis=0)
        gates = self.input @ embedded.mT
        gates += self.bias
        prev_states, candidate_proj, states = np.empty(
            (3, len(inputs), *state.shape), state.dtype
        )
        for step, state_mask in enumerate((inputs != EOS_TOKEN).astype(state.dtype)):
            state = np.multiply(state, state_mask, out=prev_states[step])
            proj = self.recurrent @ state
            candidate_proj[step] = proj[2 * hidden_size :]
            update_reset = gates[step, : 2 * hidden_size]
            candidate = gates[step, 2 * hidden_size :]
            update_reset[:] = 0.5 + 0.5 * np.tanh(
                0.5 * (update_reset + proj[: 2 * hidden_size])
            )
            np.tanh(
                candidate + update_reset[hidden_size:] * candidate_proj[step],
                out=candidate,
            )
            state = np.add(
                state,
                update_reset[:hidden_size] * (candidate - state),
                out=states[step],
            )
        return _ForwardCache(embedded, prev_states, gates, candidate_proj, states)


class Trainer:
    """Trains a copy of a network with Adam, taking one step per window."""

    def __init__(self, start: Network, learning_rate: float):
        self.network = Network(start.shape, start.vector.copy())
        self._rate, self._steps = learning_rate, 0
        self._mean, self._square = np.zeros((2, len(start.vector)), start.vector.dtype)

    def learn(self, tokens: np.ndarray) -> None:
        """Train for one epoch with a linearly decaying learning rate."""
        batch_size = min(_MAX_LANES, math.ceil(len(tokens) / _TOKENS_PER_LANE))
        padded = np.pad(
            tokens, (0, -len(tokens) % batch_size), constant_values=_PADDING
        )
        batch = padded.reshape(batch_size, -1)
        state = self.network.empty_state(batch_size)
        for steps, inputs, targets in _iter_windows(batch, WINDOW):
            grad, state = self.network.gradient(inputs, targets, state)
            self._steps += 1
            self._mean += max(0.1, 1 / self._steps) * (grad - self._mean)
            self._square += max(0.01, 1 / self._steps) * (grad * grad - self._square)
            learning_rate = self._rate * (1 - 0.9 * steps.start / batch.shape[1])
            # The gradient is summed over tokens, so epsilon damps updates to rarely used weights.
            self.network.vector -= (
                learning_rate * self._mean / (np.sqrt(self._square) + 0.1)
            )


class _HierarchicalSoftmax:
    """Class and within-class softmaxes for a window's target tokens, sorted by class."""

    def __init__(self, network: Network, states: np.ndarray, targets: np.ndarray):
        self._network = network
        self._layout = states.mT.shape
        shape = network.shape
        class_ids = (targets.ravel() // shape.class_size).astype(np.int16)
        self.cells = np.argsort(class_ids, kind="stable")[
            np.count_nonzero(class_ids < 0) :
        ]
        states_with_bias = np.ones((*targets.shape, shape.hidden + 1), states.dtype)
        states_with_bias[..., :-1] = states.mT
        self._states = states_with_bias.reshape(targets.size, -1).take(
            self.cells, axis=0
        )

        class_ids, member_ids = np.divmod(targets.ravel()[self.cells], shape.class_size)
        offsets = lengths_to_offsets(np.bincount(class_ids)).tolist()
        present = np.flatnonzero(np.diff(offsets))
        self._classes = [
            (class_id, slice(*offsets[class_id : class_id + 2])) for class_id in present
        ]
        logits = np.empty((shape.class_size, len(self.cells)), states.dtype)
        for class_id, span in self._classes:
            np.matmul(
                network.to_token[class_id], self._states[span].T, out=logits[:, span]
            )
        self._of_class = _softmax(network.to_class @ self._states.T)
        self._within = _softmax(logits)
        columns = np.arange(len(self.cells))
        self._true_class = (class_ids, columns)
        self._true_member = (member_ids, columns)

    def log_probabilities(self) -> np.ndarray:
        probs = self._of_class[self._true_class] * self._within[self._true_member]
        return np.log(np.maximum(probs, np.finfo(probs.dtype).tiny))

    def backward(self, grad: Network) -> np.ndarray:
        """Write the output weight gradients to ``grad`` and return the hidden state gradients."""
        self._of_class[self._true_class] -= 1
        self._within[self._true_member] -= 1
        grad.to_class[:] = self._of_class @ self._states
        d_states = self._of_class.T @ self._network.to_class
        for class_id, span in self._classes:
            grad.to_token[class_id] = self._within[:, span] @ self._states[span]
            d_states[span] += self._within[:, span].T @ self._network.to_token[class_id]
        scattered = np.zeros(self._layout, d_states.dtype)
        scattered.reshape(-1, self._layout[-1])[self.cells] = d_states[:, :-1]
        return scattered.mT


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits


def _pack_documents(
    tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, list[tuple]]:
    """Pack whole documents into balanced streams; return the batch and each document's span."""
    lengths = np.diff(offsets)
    batch_size = min(_MAX_LANES, math.ceil(len(tokens) / lengths.max()))
    stream_heap = [(0, stream) for stream in range(batch_size)]
    doc_spans = [()] * len(lengths)
    for document in np.argsort(-lengths, kind="stable").tolist():
        start, stream = stream_heap[0]
        end = start + int(lengths[document])
        doc_spans[document] = stream, slice(start, end)
        heapq.heapreplace(stream_heap, (end, stream))
    batch = np.full((batch_size, max(stream_heap)[0]), _PADDING, np.int32)
    for span, document in zip(doc_spans, np.split(tokens, offsets[1:-1]), strict=True):
        batch[span] = document
    return batch, doc_spans


def _iter_windows(
    batch: np.ndarray, width: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (time step slice, input tokens, target tokens) for each window."""
    prev_tokens = np.full(len(batch), EOS_TOKEN)
    for start in range(0, batch.shape[1], width):
        steps = slice(start, start + width)
        targets = np.ascontiguousarray(batch[:, steps].T)
        yield steps, np.maximum(
            np.vstack([prev_tokens, targets[:-1]]), EOS_TOKEN
        ), targets
        prev_tokens = targets[-1]
