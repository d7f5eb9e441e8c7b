"""Training objectives that compute a network's loss and gradients for a mini-batch."""

from dataclasses import dataclass
from functools import cached_property
from typing import Literal, Protocol

import numpy as np

from crashcast.functions.probabilities import PROBABILITY_FLOOR
from crashcast.models.blocks import Arrays
from crashcast.models.network import Network, sigmoid, softmax

_BATCH_NORM_MOMENTUM = 0.9
_BATCH_NORM_EPSILON = 1e-3


class Objective(Protocol):
    """An objective for ``models.training``. Its metrics are the total loss and the number of correct predictions."""

    def initial(self, rng: np.random.Generator) -> Arrays:
        """Return the initial parameters."""

    def gradients(
        self, params: Arrays, batch: Arrays, rng: np.random.Generator
    ) -> tuple[Arrays, np.ndarray]:
        """Return the gradients of the mean batch loss, keyed by parameter name, and the batch metrics."""

    def tally(self, params: Arrays, batch: Arrays) -> np.ndarray:
        """Return the metrics for a validation batch. Only required when training with validation data."""


@dataclass(frozen=True)
class DenseLayerStack:
    """Trainable dense layers. Each hidden layer applies ReLU, then optional batch normalization and dropout."""

    widths: tuple[int, ...]
    normalize: bool = False
    dropout: float = 0.0
    name: str = "layer"

    @cached_property
    def _layers(self) -> list[str]:
        return [f"{self.name}{i}." for i in range(len(self.widths) - 1)]

    def initial(self, rng: np.random.Generator) -> Arrays:
        """Initialize the parameters with Glorot uniform weights (Glorot and Bengio, 2010)."""
        params = {}
        for layer, n_in, n_out in zip(self._layers, self.widths, self.widths[1:]):
            params[layer + "weights"] = rng.uniform(-1, 1, (n_in, n_out)) * np.sqrt(
                6 / (n_in + n_out)
            )
            params[layer + "bias"] = np.zeros(n_out)
            if self.normalize and layer != self._layers[-1]:
                batch_norm_init = {
                    "gain": 1.0,
                    "shift": 0.0,
                    "mean": 0.0,
                    "variance": 1.0,
                }
                params.update(
                    {
                        layer + name: np.full(n_out, value)
                        for name, value in batch_norm_init.items()
                    }
                )
        return params

    def forward(
        self, params: Arrays, x: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, list]:
        """Return the training-mode outputs and the tape for ``backward``. Updates batch norm running statistics."""
        *hidden_layers, output_layer = self._layers
        tape = []
        for layer in hidden_layers:
            cache = {"inputs": x}
            x = cache["rectified"] = (
                x @ params[layer + "weights"] + params[layer + "bias"]
            )
            np.maximum(x, np.zeros(x.shape, x.dtype), out=x)
            if self.normalize:
                mean = x.mean(0)
                centred = x - mean
                variance = (centred * centred).mean(0)
                params[layer + "mean"] += (1 - _BATCH_NORM_MOMENTUM) * (
                    mean - params[layer + "mean"]
                )
                params[layer + "variance"] += (1 - _BATCH_NORM_MOMENTUM) * (
                    variance - params[layer + "variance"]
                )
                cache["deviation"] = np.sqrt(variance + _BATCH_NORM_EPSILON)
                cache["normalized"] = centred / cache["deviation"]
                x = (
                    cache["normalized"] * params[layer + "gain"]
                    + params[layer + "shift"]
                )
            if self.dropout:
                keep_mask = rng.random(x.shape, np.float32) >= self.dropout
                cache["kept"] = keep_mask * np.float32(1 / (1 - self.dropout))
                x = x * cache["kept"]
            tape.append(cache)
        return x @ params[output_layer + "weights"] + params[output_layer + "bias"], [
            *tape,
            {"inputs": x},
        ]

    def backward(
        self, params: Arrays, tape: list, delta: np.ndarray, to_inputs: bool = True
    ) -> tuple[Arrays, np.ndarray | None]:
        """Backpropagate the output gradient ``delta`` to the parameters and, if ``to_inputs``, to the inputs."""
        grads = {}
        for layer, cache in zip(reversed(self._layers), reversed(tape)):
            if "kept" in cache:
                delta = delta * cache["kept"]
            if "normalized" in cache:
                gain_grad = grads[layer + "gain"] = (delta * cache["normalized"]).sum(0)
                shift_grad = grads[layer + "shift"] = delta.sum(0)
                batch_stats_grad = (shift_grad + cache["normalized"] * gain_grad) / len(
                    delta
                )
                delta = (delta - batch_stats_grad) * (
                    params[layer + "gain"] / cache["deviation"]
                )
            if "rectified" in cache:
                delta = delta * (cache["rectified"] > 0)
            grads[layer + "weights"] = cache["inputs"].T @ delta
            grads[layer + "bias"] = delta.sum(0)
            delta = (
                delta @ params[layer + "weights"].T
                if to_inputs or cache is not tape[0]
                else None
            )
        return grads, delta

    def export(self, params: Arrays) -> Network:
        """Build the inference network, folding batch norm into the next layer using the running statistics."""
        layers = []
        scale = np.ones(self.widths[0])
        shift = np.zeros(self.widths[0])
        for layer, width in zip(self._layers, self.widths[1:]):
            weights = params[layer + "weights"]
            layers.append(
                (scale[:, None] * weights, shift @ weights + params[layer + "bias"])
            )
            scale, shift = np.ones(width), np.zeros(width)
            if layer + "gain" in params:
                scale *= params[layer + "gain"] / np.sqrt(
                    params[layer + "variance"] + _BATCH_NORM_EPSILON
                )
                shift += params[layer + "shift"] - scale * params[layer + "mean"]
        return Network(tuple(layers))


@dataclass(frozen=True)
class SupervisedObjective:
    """Predict a zero-based class or numeric target ``y`` from ``x``, or reconstruct ``x`` through a sigmoid output.

    If the batch includes ``weight``, it is applied to the training loss as a sample weight.
    """

    stack: DenseLayerStack
    task: Literal["classify", "regress", "reconstruct"]

    def initial(self, rng: np.random.Generator) -> Arrays:
        return self.stack.initial(rng)

    def gradients(
        self, params: Arrays, batch: Arrays, rng: np.random.Generator
    ) -> tuple[Arrays, np.ndarray]:
        outputs, tape = self.stack.forward(params, batch["x"], rng)
        losses, delta, n_correct = self._judge(outputs, batch)
        if "weight" in batch:
            losses = losses * batch["weight"]
            delta = delta * batch["weight"][:, None]
        grads, _ = self.stack.backward(
            params, tape, delta / len(delta), to_inputs=False
        )
        return grads, np.array([losses.sum(), n_correct])

    def tally(self, params: Arrays, batch: Arrays) -> np.ndarray:
        losses, _, n_correct = self._judge(
            self.stack.export(params).scores(batch["x"]), batch
        )
        return np.array([losses.sum(), n_correct])

    def _judge(
        self, outputs: np.ndarray, batch: Arrays
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the per-row loss, its gradient with respect to the outputs, and the number of correct predictions."""
        if self.task == "classify":
            delta = softmax(outputs)
            label_idx = (np.arange(len(outputs)), batch["y"])
            losses = -np.log(np.maximum(delta[label_idx], PROBABILITY_FLOOR))
            delta[label_idx] -= 1
            return losses, delta, np.count_nonzero(outputs.argmax(1) == batch["y"])
        if self.task == "regress":
            errors = outputs - batch["y"].reshape(outputs.shape)
            activation_grad = 1
        else:
            outputs = sigmoid(outputs)
            errors = outputs - batch["x"]
            activation_grad = outputs * (1 - outputs)
        return (
            (errors * errors).mean(1),
            errors * activation_grad * (2 / outputs.shape[1]),
            0,
        )
