"""A fitted dense neural network, used for persistence and inference."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike

from crashcast.errors import ModelError
from crashcast.functions.vectors import TILE_ROWS, RowWiseFunction, apply_in_tiles


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Compute a numerically stable softmax along ``axis``."""
    exponentials = np.exp(logits - logits.max(axis, keepdims=True))
    return exponentials / exponentials.sum(axis, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute a numerically stable sigmoid."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True, eq=False)
class Network:
    """Dense ``(weights, bias)`` layers with a ReLU activation on all but the last."""

    layers: tuple[tuple[np.ndarray, np.ndarray], ...]

    @classmethod
    def checked(
        cls,
        layers: Iterable[tuple[ArrayLike, ArrayLike]],
        n_inputs: int,
        n_outputs: int,
    ) -> "Network":
        """Build a network from stored layers, validating that they are finite and map ``n_inputs`` to ``n_outputs``."""
        try:
            parsed_layers = tuple(
                (np.array(weights, float), np.array(bias, float))
                for weights, bias in layers
            )
        except (TypeError, ValueError) as error:
            raise ModelError("a layer is missing or its weights are ragged") from error
        width = n_inputs
        for layer_idx, (weights, bias) in enumerate(parsed_layers):
            if bias.ndim != 1 or weights.shape != (width, len(bias)):
                raise ModelError(
                    f"layer {layer_idx} does not map {width} inputs to its {bias.size} units"
                )
            if not (np.isfinite(weights).all() and np.isfinite(bias).all()):
                raise ModelError(
                    f"layer {layer_idx} holds a value that is not a finite number"
                )
            width = len(bias)
        if not parsed_layers or width != n_outputs:
            raise ModelError(f"the layers do not end in {n_outputs} outputs")
        return cls(parsed_layers)

    def as_lists(self) -> list:
        """Serialize the layers to nested lists that ``checked`` accepts."""
        return [[weights.tolist(), bias.tolist()] for weights, bias in self.layers]

    def astype(self, dtype: type) -> "Network":
        """Return a copy with the weights and biases cast to ``dtype``."""
        return Network(
            tuple(
                (weights.astype(dtype), bias.astype(dtype))
                for weights, bias in self.layers
            )
        )

    def _hidden_layers(self, n_rows: int) -> RowWiseFunction:
        """Return a function that applies the hidden layers to a batch of ``n_rows`` rows.

        Biases and ReLU zeros are tiled to avoid broadcasting, since NumPy is several times faster on equal shapes.
        """
        layers = [
            (weights, np.tile(bias, (n_rows, 1))) for weights, bias in self.layers[:-1]
        ]
        relu_zeros = [np.zeros_like(bias) for _, bias in layers]

        def apply_hidden(inputs: np.ndarray) -> np.ndarray:
            # Clip extreme inputs so the output saturates instead of overflowing in intermediate layers.
            limit = np.sqrt(np.finfo(inputs.dtype).max)
            activations = inputs.clip(-limit, limit)
            for (weights, bias), zeros in zip(layers, relu_zeros):
                activations = activations @ weights
                activations += bias
                np.maximum(activations, zeros, out=activations)
            return activations

        return apply_hidden

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        """Return the activations of the last hidden layer."""
        return self._hidden_layers(1)(inputs)

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        """Return the raw outputs of the last layer."""
        apply_hidden, (weights, bias) = (
            self._hidden_layers(TILE_ROWS if len(inputs) > TILE_ROWS else 1),
            self.layers[-1],
        )
        return apply_in_tiles(lambda tile: apply_hidden(tile) @ weights, inputs) + bias

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the predicted class probabilities."""
        return softmax(np.ascontiguousarray(self.scores(inputs).T), axis=0).T
