"""Tests for the plain classifier's training fast path."""

from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from crashcast.models.blocks import Blocks
from crashcast.models.objectives import DenseLayerStack, SupervisedObjective
from crashcast.models.training import TrainingSchedule, train


@dataclass(frozen=True)
class PerBatchObjective:
    """Objective wrapper that bypasses the fast path, forcing a `gradients` call for every batch."""

    inner: SupervisedObjective

    def initial(self, rng):
        return self.inner.initial(rng)

    def gradients(self, params, batch, rng):
        return self.inner.gradients(params, batch, rng)


@pytest.mark.parametrize(
    "widths, n_rows",
    [
        ((3, 64, 64, 4), 1000),
        ((3, 5, 11), 640),
        ((3, 2), 65),
        ((3, 8, 1), 7),
        ((3, 8, 4), 1),
    ],
)
def test_fast_path_matches_generic_path_exactly(spark, widths, n_rows):
    columns = {
        "x": expr("array(sin(id), id % 3, 1)").cast("array<float>"),
        "y": col("id") % widths[-1],
    }
    objective = SupervisedObjective(DenseLayerStack(widths), "classify")
    with Blocks.pack(spark.range(n_rows), ["id"], columns) as blocks:
        fast_run, generic_run = (
            train(variant, blocks, TrainingSchedule(max_epochs=2))
            for variant in (objective, PerBatchObjective(objective))
        )
    assert fast_run.history == generic_run.history
    np.testing.assert_equal(
        (fast_run.params, fast_run.optimizer),
        (generic_run.params, generic_run.optimizer),
    )


def test_fast_path_avoids_per_batch_layer_allocations(monkeypatch):
    rng = np.random.default_rng(0)
    block = {"x": rng.random((500, 3), np.float32), "y": rng.integers(4, size=500)}
    stub_blocks = SimpleNamespace(n_rows=500, total=lambda func: func(0, block))
    monkeypatch.setattr(
        DenseLayerStack,
        "forward",
        lambda *_: pytest.fail("New arrays were made for a single batch"),
    )
    assert (
        train(
            SupervisedObjective(DenseLayerStack((3, 8, 4)), "classify"),
            stub_blocks,
            TrainingSchedule(max_epochs=1),
        ).optimizer["steps"]
        == 8
    )
