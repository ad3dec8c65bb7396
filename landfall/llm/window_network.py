"""A small NumPy neural network that predicts a masked token from its left and right context.

Context embeddings are concatenated and passed through one tanh layer. The vocabulary is arranged in
a square table, and the output is factorised as P(row) * P(column | row) (Li, Qin, Yang and Liu,
2016). This gives an exact distribution over the vocabulary at the cost of two small softmaxes.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from landfall.llm.batches import counts_to_offsets, offsets_to_row_indices

# Padding token for positions beyond either end of a sequence.
BOUNDARY_TOKEN_ID = 0


@dataclass(frozen=True)
class WindowNetwork:
    """Network architecture: ``side ** 2`` tokens, a context radius of ``reach``, and layer sizes.

    Weights are stored in one flat array so that they are easy to serialise and average.
    """

    side: int = 64
    reach: int = 2
    embedding: int = 16
    hidden: int = 32

    @property
    def tokens(self) -> int:
        """The vocabulary size."""
        return self.side**2

    def initial_weights(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Return small random weights, with output biases initialised from unigram counts."""
        size = sum(rows * columns for rows, columns in self._shapes().values())
        weights = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
        layers = self._layers(weights)
        table = (counts + 0.01).reshape(self.side, self.side)
        layers["row_bias"][:] = np.log(table.sum(axis=1) / table.sum())
        layers["column_bias"][:] = np.log(table / table.sum(axis=1, keepdims=True))
        return weights

    def contexts(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's context window within its sequence, excluding the token itself."""
        padded = np.insert(tokens, np.repeat(offsets, self.reach), BOUNDARY_TOKEN_ID)
        centres = np.arange(len(tokens)) + self.reach * (
            offsets_to_row_indices(offsets) + 1
        )
        shifts = [shift for shift in range(-self.reach, self.reach + 1) if shift]
        return np.stack([padded[centres + shift] for shift in shifts], axis=1)

    def log_probabilities(
        self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target given its context."""
        row, column = np.divmod(targets, self.side)
        *_, row_logits, column_logits = self._forward(
            self._layers(weights), contexts, row
        )
        return _log_softmax_at(row_logits, row) + _log_softmax_at(column_logits, column)

    def gradient(
        self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood by backpropagation."""
        row, column = np.divmod(targets, self.side)
        layers = self._layers(weights)
        flat_grad = np.empty_like(weights)
        inputs, hidden, col_hidden, row_logits, column_logits = self._forward(
            layers, contexts, row
        )
        row_grad = _softmax_gradient(row_logits, row)
        column_grad = _softmax_gradient(column_logits, column)
        col_preact_grad = (column_grad @ layers["to_column"].T) * (1 - col_hidden**2)
        preact_grad = (row_grad @ layers["to_row"].T) * (
            1 - hidden**2
        ) + col_preact_grad
        input_grad = (preact_grad @ layers["to_hidden"].T).reshape(-1, self.embedding)

        grads = self._layers(flat_grad)
        grads["embeddings"][:] = _sum_by_key(contexts.ravel(), input_grad, self.tokens)
        grads["to_hidden"][:] = inputs.T @ preact_grad
        grads["hidden_bias"][:] = preact_grad.sum(axis=0)
        grads["to_row"][:] = hidden.T @ row_grad
        grads["row_bias"][:] = row_grad.sum(axis=0)
        row_one_hot = np.eye(self.side, dtype=weights.dtype)[row].T
        grads["row_hints"][:] = row_one_hot @ col_preact_grad
        grads["to_column"][:] = col_hidden.T @ column_grad
        grads["column_bias"][:] = row_one_hot @ column_grad
        return flat_grad

    def train(
        self,
        weights: np.ndarray,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        lr: float,
    ) -> tuple[np.ndarray, int]:
        """Run one Adam step per (contexts, targets) batch; return new weights and target count."""
        weights, num_targets = weights.copy(), 0
        first_moment = np.zeros_like(weights)
        second_moment = np.zeros_like(weights)
        for step, (contexts, targets) in enumerate(batches, start=1):
            # The epsilon keeps the moments of unused weights from decaying into slow denormals.
            grad = self.gradient(weights, contexts, targets) + 1e-15
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad * grad - second_moment)
            step_size = lr * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
            num_targets += len(targets)
        return weights, num_targets

    def _forward(self, layers: dict, contexts: np.ndarray, row: np.ndarray) -> tuple:
        inputs = layers["embeddings"].take(contexts, axis=0).reshape(len(contexts), -1)
        preact = inputs @ layers["to_hidden"] + layers["hidden_bias"]
        hidden = np.tanh(preact)
        col_hidden = np.tanh(preact + layers["row_hints"].take(row, axis=0))
        row_logits = hidden @ layers["to_row"] + layers["row_bias"]
        column_logits = col_hidden @ layers["to_column"] + layers["column_bias"].take(
            row, axis=0
        )
        return inputs, hidden, col_hidden, row_logits, column_logits

    def _shapes(self) -> dict[str, tuple[int, int]]:
        return {
            "embeddings": (self.tokens, self.embedding),
            "to_hidden": (2 * self.reach * self.embedding, self.hidden),
            "hidden_bias": (1, self.hidden),
            "to_row": (self.hidden, self.side),
            "row_bias": (1, self.side),
            "row_hints": (self.side, self.hidden),
            "to_column": (self.hidden, self.side),
            "column_bias": (self.side, self.side),
        }

    def _layers(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        shapes = self._shapes()
        parts = np.split(
            weights, counts_to_offsets([a * b for a, b in shapes.values()])[1:-1]
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(shapes.items(), parts)
        }


def _softmax_terms(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the exponentiated logits and their row sums.

    Logits are clipped in place, which is faster than subtracting the row maxima.
    """
    exp_logits = np.exp(np.clip(logits, -60, 60, out=logits))
    return exp_logits, exp_logits @ np.ones(exp_logits.shape[1], exp_logits.dtype)


def _log_softmax_at(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    _, row_sums = _softmax_terms(logits)
    return logits[np.arange(len(targets)), targets] - np.log(row_sums)


def _softmax_gradient(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    grad, row_sums = _softmax_terms(logits)
    grad /= len(targets) * row_sums[:, None]
    grad[np.arange(len(targets)), targets] -= 1 / len(targets)
    return grad


def _sum_by_key(keys: np.ndarray, rows: np.ndarray, num_keys: int) -> np.ndarray:
    keys = keys.astype(np.intp)
    return np.stack([np.bincount(keys, column, num_keys) for column in rows.T], axis=1)
