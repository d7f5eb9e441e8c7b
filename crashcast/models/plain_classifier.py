"""Fast path for computing a plain classifier's gradients over the consecutive mini-batches of a block.

Mini-batches are so small that allocating arrays and computing metrics take about as long as the matrix products,
so buffers are preallocated and metrics are computed once at the end. Results match ``SupervisedObjective.gradients``.
"""

from collections.abc import Iterator

import numpy as np

from crashcast.functions.probabilities import PROBABILITY_FLOOR
from crashcast.models.blocks import Arrays
from crashcast.models.objectives import Objective, SupervisedObjective


def is_plain_classifier(objective: Objective, data: Arrays) -> bool:
    """Return whether this is float32 classification without batch normalization, dropout or sample weights."""
    if (
        type(objective) is not SupervisedObjective
        or objective.stack.normalize
        or objective.stack.dropout
    ):
        return False
    return (
        objective.task == "classify"
        and "weight" not in data
        and data["x"].dtype == np.float32
    )


def _split_weights_and_biases(arrays: Arrays) -> list[list[np.ndarray]]:
    return [
        [array for name, array in arrays.items() if name.endswith(suffix)]
        for suffix in ("weights", "bias")
    ]


def write_gradients(
    params: Arrays, grad_buffers: Arrays, batches: Arrays, metrics: np.ndarray
) -> Iterator[None]:
    """Write each batch's gradients to ``grad_buffers``, then yield so the caller can update ``params`` in place.

    Arrays in ``batches`` are indexed by batch, then row. Once the generator is exhausted, ``metrics`` holds each
    batch's total loss and number of correct predictions.
    """
    x, y = batches["x"], batches["y"]
    (weights, biases), (weight_grads, bias_grads) = _split_weights_and_biases(
        params
    ), _split_weights_and_biases(grad_buffers)
    batch_size = y.shape[1]
    n_classes = len(biases[-1])
    hidden, deltas, relu_zeros, relu_masks = (
        [np.zeros((batch_size, len(b)), np.float32) for b in biases[:-1]]
        for _ in range(4)
    )
    logits, probs = np.empty((2, *y.shape, n_classes), np.float32)
    one_hot_labels = np.eye(n_classes, dtype=np.float32).take(y, 0)
    divisor = np.array(batch_size, np.float32)
    forward_layers = list(zip(weights, biases, hidden, relu_zeros))
    backward_layers = list(
        zip(
            (w.T for w in weights[1:]),
            weight_grads[1:],
            bias_grads[1:],
            hidden,
            deltas,
            relu_zeros,
            relu_masks,
        )
    )

    for inputs, batch_logits, batch_probs, batch_labels in zip(
        x, logits, probs, one_hot_labels
    ):
        activations = inputs
        for layer_weights, bias, outputs, zeros in forward_layers:
            activations = np.matmul(activations, layer_weights, outputs)
            activations += bias
            np.maximum(activations, zeros, out=activations)
        np.matmul(activations, weights[-1], batch_logits)
        batch_logits += biases[-1]
        # Transpose before taking the row max, since NumPy is slow to reduce many short rows.
        np.subtract(
            batch_logits, np.maximum.reduce(batch_logits.T.copy())[:, None], batch_probs
        )
        np.exp(batch_probs, batch_probs)
        batch_probs /= np.add.reduce(batch_probs, 1, keepdims=True)

        delta = np.subtract(batch_probs, batch_labels, batch_labels)
        delta /= divisor
        for (
            weights_t,
            weight_grad,
            bias_grad,
            activations,
            delta_buffer,
            zeros,
            relu_mask,
        ) in reversed(backward_layers):
            np.matmul(activations.T, delta, weight_grad)
            np.add.reduce(delta, out=bias_grad)
            delta = np.matmul(delta, weights_t, delta_buffer)
            relu_mask[...] = activations > zeros
            delta *= relu_mask
        np.matmul(inputs.T, delta, weight_grads[0])
        np.add.reduce(delta, out=bias_grads[0])
        yield

    losses = -np.log(
        np.maximum(
            np.take_along_axis(probs, y[..., None], 2)[..., 0], PROBABILITY_FLOOR
        )
    )
    metrics[:, 0], metrics[:, 1] = losses.sum(1), (logits.argmax(2) == y).sum(1)
