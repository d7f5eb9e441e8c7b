"""Data-parallel network training with early stopping, learning rate decay and resumable checkpoints.

Each epoch is one Spark job that processes every row once. Every task starts from the same weights and runs
mini-batch Adam on its own block, whose size is independent of the dataset. The weights and optimizer moments are
then averaged, weighted by row count (McMahan et al., 2017). Validation and checkpointing run concurrently with
the next epoch, unless the validation loss could trigger early stopping or reduce the learning rate.
All randomness is derived from the seed, the epoch and the block ID, so retried tasks and resumed runs
produce exactly the same results as an uninterrupted run.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from functools import partial

import numpy as np

from crashcast.models.blocks import Arrays, Blocks
from crashcast.models.checkpoints import Checkpoints
from crashcast.models.objectives import Objective
from crashcast.models.plain_classifier import is_plain_classifier, write_gradients
from crashcast.schema import SEED
from crashcast.session import run_concurrently

log = logging.getLogger(__name__)

_SECOND_MOMENT_DECAY = 0.999
_ADAM_EPSILON = 1e-7
# Prevents the moments of zero-gradient weights from decaying into subnormal floats, which make arithmetic very slow.
_GRADIENT_FLOOR = 1e-15


@dataclass(frozen=True)
class TrainingSchedule:
    """Hyperparameters for network training.

    Attributes:
        patience: number of consecutive epochs without validation loss improvement before stopping early.
        plateau: number of such epochs before the learning rate is halved, down to ``min_learning_rate``.
        averaging: decay of the exponential moving average of the weights, updated on each improving epoch. Values
            above 0 enable averaging, which stabilizes networks that oscillate around their optimum, such as GANs.
    """

    max_epochs: int = 50
    batch_size: int = 64
    learning_rate: float = 1e-3
    momentum: float = 0.9
    patience: int | None = 5
    plateau: int = 3
    min_learning_rate: float = 1e-6
    averaging: float = 0.0
    seed: int = SEED


@dataclass(frozen=True)
class EpochRecord:
    """Metrics for a completed epoch. ``attempt`` starts at 1 and increments each time training resumes."""

    epoch: int
    attempt: int
    learning_rate: float
    loss: float
    accuracy: float
    val_loss: float | None = None
    val_accuracy: float | None = None


@dataclass
class TrainingRun:
    """Training state carried between epochs.

    ``params`` are from the best epoch, which is always the latest if there is no validation data. ``optimizer``
    holds the ``steps`` count and the ``state``: the current weights and Adam's two moments, as three flat rows.
    """

    params: Arrays
    optimizer: Arrays
    history: list[EpochRecord] = field(default_factory=list)

    @property
    def best(self) -> EpochRecord | None:
        """The first epoch with the lowest validation loss."""
        return min(
            self.history,
            key=lambda e: -e.epoch if e.val_loss is None else e.val_loss,
            default=None,
        )

    @property
    def epochs_without_gain(self) -> int:
        """The number of epochs since the last improvement."""
        return len(self.history) - self.best.epoch if self.history else 0

    def is_finished(self, schedule: TrainingSchedule) -> bool:
        """Return whether training has reached ``max_epochs`` or triggered early stopping."""
        return (
            len(self.history) >= schedule.max_epochs
            or self.epochs_without_gain == schedule.patience
        )

    def next_learning_rate(self, schedule: TrainingSchedule) -> float:
        """Return the learning rate for the next epoch."""
        lr = self.history[-1].learning_rate if self.history else schedule.learning_rate
        on_plateau = (
            self.epochs_without_gain > 0
            and self.epochs_without_gain % schedule.plateau == 0
        )
        return max(lr / 2, schedule.min_learning_rate) if on_plateau else lr

    def is_sure_to_go_on(self, schedule: TrainingSchedule) -> bool:
        """Return whether training continues at the same rate after the next epoch, regardless of validation loss."""
        max_stalled_epochs = self.epochs_without_gain + 1
        may_stop = len(
            self.history
        ) + 1 >= schedule.max_epochs or schedule.patience in (0, max_stalled_epochs)
        return not may_stop and max_stalled_epochs % schedule.plateau != 0


def _unflatten_params(
    flat_params: np.ndarray, shapes: dict[str, tuple[int, ...]]
) -> Arrays:
    """Split a flat vector into named parameter views that share its memory."""
    chunks = np.split(
        flat_params, np.cumsum([math.prod(shape) for shape in shapes.values()])
    )
    return {
        name: chunk.reshape(shape)
        for (name, shape), chunk in zip(shapes.items(), chunks)
    }


def _iter_mini_batches(
    block: Arrays, order: np.ndarray, batch_size: int
) -> Iterator[Arrays]:
    """Yield the rows in ``order`` as mini-batches of up to ``batch_size`` rows, with sizes differing by at most one.

    Batches of equal size are yielded together, stacked in arrays whose leading axes are (batch, row).
    """
    min_size, n_larger = divmod(len(order), math.ceil(len(order) / batch_size))
    for indices, size in zip(
        np.split(order, [n_larger * (min_size + 1)]), (min_size + 1, min_size)
    ):
        if len(indices):
            yield {
                name: values.take(indices.reshape(-1, size), 0)
                for name, values in block.items()
            }


class _Adam:
    """Adam optimizer that updates the weights and moments in ``state`` in place using the current ``gradient``."""

    def __init__(self, optimizer: Arrays, momentum: float, learning_rate: float):
        self.state = optimizer["state"].astype(np.float32)
        self.steps = float(optimizer["steps"])
        self.weights, self._first, self._second = self.state
        self.gradient, self._change, self._scale = np.zeros_like(self.state)
        self._momentum = momentum
        self._learning_rate = learning_rate
        # Convert the Python scalars once, since NumPy would otherwise convert them on every step.
        self._constants = [
            np.array(c, np.float32)
            for c in (1 - momentum, 1 - _SECOND_MOMENT_DECAY, _ADAM_EPSILON)
        ]

    def _approach(
        self, moment: np.ndarray, target: np.ndarray, alpha: np.ndarray
    ) -> None:
        """Update a moment's exponential moving average in place, without allocating an array."""
        delta = np.subtract(target, moment, self._change)
        delta *= alpha
        moment += delta

    def step(self) -> None:
        """Update the moment estimates, then the weights."""
        (first_alpha, second_alpha, epsilon), update, scale = (
            self._constants,
            self._change,
            self._scale,
        )
        self.steps += 1
        self._approach(self._first, self.gradient, first_alpha)
        self._approach(self._second, np.square(self.gradient, update), second_alpha)
        bias_correction = math.sqrt(1 - _SECOND_MOMENT_DECAY**self.steps) / (
            1 - self._momentum**self.steps
        )
        np.multiply(self._first, self._learning_rate * bias_correction, update)
        update /= np.add(np.sqrt(self._second, scale), epsilon, scale)
        self.weights -= update


@dataclass(frozen=True)
class _EpochTrainer:
    """Runs one training epoch from a given optimizer state."""

    objective: Objective
    schedule: TrainingSchedule
    shapes: dict[str, tuple[int, ...]]
    optimizer: Arrays
    epoch: int
    learning_rate: float

    def over(self, train_data: Blocks) -> tuple[Arrays, list[float]]:
        """Train for one epoch and return the updated optimizer state with the mean training loss and accuracy."""
        sums = train_data.total(self._local_steps)
        optimizer = {
            "state": (sums["state"] / sums["n"]).astype(np.float32),
            "steps": sums["steps"] / sums["n"],
        }
        return optimizer, (sums["tally"] / sums["n"]).tolist()

    def _local_steps(self, block_id: int, block: Arrays) -> Arrays:
        """Train on one block and return its results scaled by row count for weighted averaging."""
        schedule, n_rows = self.schedule, len(block["x"])
        rng = np.random.default_rng([schedule.seed, self.epoch, block_id])
        adam = _Adam(self.optimizer, schedule.momentum, self.learning_rate)
        floor = np.array(_GRADIENT_FLOOR, "f4")
        params = _unflatten_params(adam.weights, self.shapes)
        grad_views = _unflatten_params(adam.gradient, self.shapes)

        metrics = []
        for batches in _iter_mini_batches(
            block, rng.permutation(n_rows), schedule.batch_size
        ):
            metrics.append(batch_metrics := np.empty((len(batches["x"]), 2)))
            if is_plain_classifier(self.objective, block):
                for _ in write_gradients(params, grad_views, batches, batch_metrics):
                    adam.gradient += floor
                    adam.step()
                continue
            for i, batch in enumerate(zip(*batches.values())):
                gradients, batch_metrics[i] = self.objective.gradients(
                    params, dict(zip(batches, batch)), rng
                )
                for name, values in gradients.items():
                    np.add(values, _GRADIENT_FLOOR, out=grad_views[name])
                adam.step()
        totals = np.concatenate(metrics).sum(0)
        return {
            "state": adam.state * np.float32(n_rows),
            "steps": adam.steps * n_rows,
            "tally": totals,
            "n": n_rows,
        }


def _restore_run(arrays: Arrays, metadata: dict) -> TrainingRun:
    optimizer = {name: arrays.pop(name) for name in ("state", "steps")}
    return TrainingRun(
        arrays, optimizer, [EpochRecord(**epoch) for epoch in metadata["history"]]
    )


def _initialize_run(objective: Objective, seed: int) -> TrainingRun:
    params = objective.initial(np.random.default_rng(seed))
    weights = np.concatenate([values.ravel() for values in params.values()])
    return TrainingRun(
        params, {"state": np.stack([weights, 0 * weights, 0 * weights]), "steps": 0.0}
    )


def _validate(
    objective: Objective, params: Arrays, validation: Blocks | None
) -> list[float]:
    """Return the mean validation loss and accuracy, or an empty list if there is no validation data."""
    if validation is None or not validation.n_rows:
        return []
    sums = validation.total(
        lambda _, block: {"tally": objective.tally(params, block), "n": len(block["x"])}
    )
    return (sums["tally"] / sums["n"]).tolist()


def train(
    objective: Objective,
    train_data: Blocks,
    schedule: TrainingSchedule,
    *,
    validation: Blocks | None = None,
    checkpoints: str | None = None,
    stop_after: int | None = None,
) -> TrainingRun:
    """Fit the objective's parameters to the training data.

    If a ``checkpoints`` path is given, every epoch is saved there and training resumes from the latest complete
    checkpoint, unless the settings or any training or validation row have changed. ``stop_after`` ends this attempt
    after the given epoch, so that a later attempt can resume it.
    """
    store = None
    if checkpoints:
        checksums = train_data.checksums() + (
            validation.checksums() if validation else []
        )
        store = Checkpoints(
            train_data.spark, checkpoints, repr((objective, schedule)), checksums
        )
    run = (
        _restore_run(*checkpoint)
        if (checkpoint := store and store.load())
        else _initialize_run(objective, schedule.seed)
    )
    attempt = run.history[-1].attempt + 1 if run.history else 1
    if not train_data.n_rows:
        log.warning("There are no training rows; the network keeps its initial weights")
        return run
    shapes = {name: values.shape for name, values in run.params.items()}

    def train_epoch(epoch: int, lr: float) -> tuple[Arrays, list[float]]:
        return _EpochTrainer(
            objective, schedule, shapes, run.optimizer, epoch, lr
        ).over(train_data)

    def finalize_epoch(epoch: int, lr: float, metrics: list[float]) -> None:
        latest = _unflatten_params(run.optimizer["state"][0], shapes)
        params = {
            name: weights + schedule.averaging * (run.params[name] - weights)
            for name, weights in latest.items()
        }
        run.history.append(
            EpochRecord(
                epoch, attempt, lr, *metrics, *_validate(objective, params, validation)
            )
        )
        if run.epochs_without_gain == 0:
            run.params = params
        log.info("%s", run.history[-1])
        if store:
            store.save(
                {**run.params, **run.optimizer}, history=[*map(asdict, run.history)]
            )

    next_epoch_result = None
    while not run.is_finished(schedule) and (
        stop_after is None or len(run.history) < stop_after
    ):
        epoch, lr = len(run.history) + 1, run.next_learning_rate(schedule)
        run.optimizer, metrics = next_epoch_result or train_epoch(epoch, lr)
        if epoch != stop_after and run.is_sure_to_go_on(schedule):
            jobs = partial(finalize_epoch, epoch, lr, metrics), partial(
                train_epoch, epoch + 1, lr
            )
            _, next_epoch_result = run_concurrently(train_data.spark, *jobs)
        else:
            finalize_epoch(epoch, lr, metrics)
            next_epoch_result = None
    return run
