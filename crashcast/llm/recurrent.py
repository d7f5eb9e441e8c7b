"""Forward and backward passes of a bidirectional GRU with attention pooling.

The last array axis is the batch of windows. The two directions are stacked on a separate axis and computed together.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(n_inputs: int, n_units: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights. Each direction's rows are ordered as reset gate, update gate and candidate state."""
    shapes = {
        "input": (2, 3 * n_units, n_inputs),
        "recurrent": (2, 3 * n_units, n_units),
        "heads": (2, 2 * n_units),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    return weights | {"bias": np.zeros((2, 3 * n_units, 1), np.float32)}


class ForwardPass:
    """Compute per-window ``logits`` from ``inputs[step, feature, window]``, caching activations for backpropagation."""

    def __init__(self, weights: Weights, inputs: np.ndarray):
        n_steps, _, n_windows = inputs.shape
        n = weights["recurrent"].shape[-1]
        self._weights = weights
        self._inputs = np.stack([inputs, inputs[::-1]], 1)
        self._states = np.zeros((n_steps + 1, 2, n, n_windows), inputs.dtype)
        self._steps = []
        for step, state in enumerate(self._states[:-1]):
            x_proj = weights["input"] @ self._inputs[step] + weights["bias"]
            h_proj = weights["recurrent"] @ state
            gates = sigmoid(x_proj[:, : 2 * n] + h_proj[:, : 2 * n])
            reset, update = gates[:, :n], gates[:, n:]
            candidate = np.tanh(x_proj[:, 2 * n :] + reset * h_proj[:, 2 * n :])
            self._states[step + 1] = candidate + update * (state - candidate)
            self._steps.append((reset, update, candidate, h_proj[:, 2 * n :]))

        self._outputs = np.concatenate([self._states[1:, 0], self._states[:0:-1, 1]], 1)
        attention_scores, self._values = (weights["heads"] @ self._outputs).swapaxes(
            0, 1
        )
        self._attention = np.exp(attention_scores - attention_scores.max(0))
        self._attention /= self._attention.sum(0)
        self.logits = (self._attention * self._values).sum(0)

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the gradients with respect to the weights and the inputs."""
        weights = self._weights
        grad_values = grad_logits * self._attention
        grad_heads = np.stack(
            [grad_values * (self._values - self.logits), grad_values], 1
        )
        grad_forward, grad_reverse = np.split(weights["heads"].T @ grad_heads, 2, 1)
        grad_outputs = np.stack([grad_forward, grad_reverse[::-1]], 1)

        grad_x_proj, grad_h_proj, grad_state = [], [], 0
        for step, (reset, update, candidate, h_proj) in reversed(
            list(enumerate(self._steps))
        ):
            grad_state = grad_state + grad_outputs[step]
            grad_candidate = grad_state * (1 - update) * (1 - candidate * candidate)
            grad_update = (
                grad_state * (self._states[step] - candidate) * update * (1 - update)
            )
            grad_reset = grad_candidate * h_proj * reset * (1 - reset)
            grad_x_proj.append(
                np.concatenate([grad_reset, grad_update, grad_candidate], 1)
            )
            grad_h_proj.append(
                np.concatenate([grad_reset, grad_update, grad_candidate * reset], 1)
            )
            grad_state = grad_state * update + weights["recurrent"].mT @ grad_h_proj[-1]

        grad_x_proj = np.stack(grad_x_proj[::-1])
        grad_h_proj = np.stack(grad_h_proj[::-1])
        grad_inputs = weights["input"].mT @ grad_x_proj
        grad_weights = {
            "input": (grad_x_proj @ self._inputs.mT).sum(0),
            "recurrent": (grad_h_proj @ self._states[:-1].mT).sum(0),
            "heads": (grad_heads @ self._outputs.mT).sum(0),
            "bias": grad_x_proj.sum(0).sum(-1, keepdims=True),
        }
        return grad_weights, grad_inputs[:, 0] + grad_inputs[::-1, 1]
