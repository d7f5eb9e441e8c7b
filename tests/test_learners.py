"""Tests for training internals: gradients, blocks, schedules, checkpoints and feature selection."""

from dataclasses import dataclass, replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql.functions import array, col, expr, lit

from crashcast.models import blocks as block_module
from crashcast.models.blocks import Blocks, partition_count
from crashcast.models.generative import Adversarial, Variational
from crashcast.models.objectives import DenseLayerStack, SupervisedObjective
from crashcast.models.training import EpochRecord, TrainingSchedule, TrainingRun, train
from crashcast.operators.selection import (
    select_features_above_mean,
    select_top_features,
)
from tests.support import frame

CLASSIFIER = SupervisedObjective(
    DenseLayerStack((3, 8, 4), normalize=True, dropout=0.3), "classify"
)


@pytest.fixture(scope="module")
def examples(spark):
    """Return rows whose label depends on an interaction of two features; the third feature is constant."""
    return (
        spark.range(6000)
        .selectExpr("id", "randn(1) AS a", "double(rand(2) < 0.3) AS b")
        .selectExpr(
            "id",
            "array(a, b / 3, 1D) AS x",
            "IF(a > 0.5, 2, 0) + int((a > -0.5) = (b > 0)) AS y",
            "id % 5 = 0 AS held_out",
        )
    )


def pack_blocks(df, *extra_columns, **options):
    columns = {
        "x": col("x").cast("array<float>"),
        **{name: col(name) for name in extra_columns},
    }
    return Blocks.pack(df, ["id"], columns, **options)


@pytest.mark.parametrize(
    "objective",
    [
        SupervisedObjective(
            DenseLayerStack((3, 5, 4, 4), normalize=True, dropout=0.3), "classify"
        ),
        SupervisedObjective(DenseLayerStack((3, 5, 1)), "regress"),
        SupervisedObjective(DenseLayerStack((3, 5, 3)), "reconstruct"),
        Variational.of(3, hidden=5, latent=2),
        Adversarial.of(3, n_conditions=4, hidden=5, noise_width=2),
    ],
)
def test_gradients_match_finite_differences(objective):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 4, 9)
    batch = {
        "x": rng.random((9, 3)),
        "y": labels,
        "weight": rng.random(9),
        "condition": np.eye(4)[labels],
    }
    params = {
        name: values + 0.1 * rng.normal(size=values.shape)
        for name, values in objective.initial(rng).items()
    }

    def evaluate(name=None, delta=0.0):
        perturbed = {
            key: values + (delta if key == name else 0)
            for key, values in params.items()
        }
        return objective.gradients(perturbed, batch, np.random.default_rng(1))

    # The adversarial objective reports the critic's loss, which cannot be used to check the generator's gradients.
    for name, gradient in (
        (n, g) for n, g in evaluate()[0].items() if not n.startswith("generator")
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        finite_difference = (
            evaluate(name, step)[1][0] - evaluate(name, -step)[1][0]
        ) / (2 * len(labels))
        assert finite_difference == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-12
        ), name


def test_batch_norm_is_folded_into_exported_layers():
    rng = np.random.default_rng(0)
    stack = DenseLayerStack((3, 6, 5, 2), normalize=True)
    params = {
        name: values + 0.2 * rng.random(values.shape)
        for name, values in stack.initial(rng).items()
    }
    inputs = rng.normal(size=(50, 3))
    for _ in range(300):
        outputs, _ = stack.forward(params, inputs, rng)
    np.testing.assert_allclose(stack.export(params).scores(inputs), outputs, atol=1e-9)


@pytest.mark.parametrize("n_rows", [1, 384, 385])
def test_scores_are_independent_of_batch_size(n_rows):
    rng = np.random.default_rng(0)
    stack = DenseLayerStack((3, 6, 5, 2))
    network = stack.export(
        {
            name: rng.normal(size=values.shape)
            for name, values in stack.initial(rng).items()
        }
    )
    inputs = rng.normal(size=(1000, 3))
    np.testing.assert_array_equal(
        network.scores(inputs[:n_rows]), network.scores(inputs)[:n_rows]
    )


def test_plateau_halves_learning_rate_and_triggers_early_stopping():
    schedule = TrainingSchedule(learning_rate=3e-6)
    run = TrainingRun({}, {})
    for val_loss in [5, 4, 4, 4.5, 4, 3, 3, 3, 3, 3, 3, 1]:
        if not run.is_finished(schedule):
            run.history.append(
                EpochRecord(
                    len(run.history) + 1,
                    1,
                    run.next_learning_rate(schedule),
                    0,
                    0,
                    val_loss,
                    0,
                )
            )
    assert [epoch.learning_rate for epoch in run.history] == [3e-6] * 5 + [
        1.5e-6
    ] * 4 + [1e-6] * 2
    assert run.best.epoch == 6


@pytest.mark.parametrize("n_rows", [0, 1, 10**4, 10**7, 10**11])
def test_partition_size_is_bounded(n_rows):
    assert n_rows / partition_count(n_rows) <= block_module.MAX_PARTITION_ROWS


@dataclass(frozen=True)
class ChecksumObjective:
    """Stub objective that reports the sums of row IDs and squared row IDs as its metrics."""

    def initial(self, rng):
        return {"weight": np.zeros(1)}

    def gradients(self, params, batch, rng):
        return {}, np.array([batch["id"].sum(), (batch["id"] ** 2).sum()])


@pytest.mark.parametrize(
    "n_rows, n_steps",
    [(600, 10), (8191, 128), (8193, 129), (65_535, 1024), (65_537, 1024)],
)
def test_epoch_processes_each_row_once_and_step_count_scales_smoothly(
    spark, n_rows, n_steps
):
    with pack_blocks(
        spark.range(n_rows).withColumn("x", array(lit(0))), "id"
    ) as blocks:
        run = train(ChecksumObjective(), blocks, TrainingSchedule(max_epochs=1))
    ids = np.arange(n_rows)
    assert (run.best.loss, run.best.accuracy) == pytest.approx(
        (ids.mean(), (ids**2).mean()), rel=1e-12
    )
    assert run.optimizer["steps"] == pytest.approx(n_steps, abs=1)


def test_tree_aggregation_sums_all_blocks(examples, monkeypatch):
    monkeypatch.setattr(block_module, "FAN_IN", 3)
    with pack_blocks(examples, "y", block_rows=550) as blocks:
        sums = blocks.total(
            lambda _, block: {
                "blocks": 1,
                "labels": np.bincount(block["y"], minlength=4),
            }
        )
    assert sums["blocks"] == 11
    assert list(sums["labels"]) == list(np.bincount(frame(examples).y))


def test_block_aggregation_avoids_arrow_conversion(examples, monkeypatch):
    with pack_blocks(examples, "y", block_rows=2000) as blocks:
        for method_name in ("mapInArrow", "toArrow"):
            monkeypatch.setattr(
                type(examples),
                method_name,
                lambda *_: pytest.fail("The blocks were converted"),
            )
        assert blocks.total(lambda _, block: {"n": len(block.pop("y"))})["n"] == 6000
        assert (
            blocks.repeated(2).total(lambda _, block: {"n": len(block["y"])})["n"]
            == 12_000
        )


@pytest.mark.parametrize("block_rows", [1500, 200])
def test_aggregation_collects_one_result_regardless_of_block_count(
    examples, monkeypatch, block_rows
):
    def spy_collect(rdd):
        collected.extend(results := original_collect(rdd))
        return results

    collected, original_collect = [], RDD.collect
    with pack_blocks(examples, block_rows=block_rows) as blocks:
        monkeypatch.setattr(RDD, "collect", spy_collect)
        sums = blocks.total(lambda _, block: {"weights": np.ones(1000)})
    assert len(collected) == 1 and (sums["weights"] == 6000 / block_rows).all()


def test_resumed_run_matches_uninterrupted_run_after_repartition(examples, tmp_path):
    schedule = TrainingSchedule(max_epochs=3)
    with pack_blocks(examples, "y", block_rows=2500) as blocks:
        uninterrupted = train(CLASSIFIER, blocks, schedule, validation=blocks)
        train(
            CLASSIFIER,
            blocks,
            schedule,
            validation=blocks,
            checkpoints=str(tmp_path),
            stop_after=1,
        )
    (tmp_path / "v00000002").mkdir()
    (tmp_path / "v00000002" / "progress.json").write_text('{"cut off')

    with pack_blocks(examples.repartition(3), "y", block_rows=2500) as blocks:
        resumed = train(
            CLASSIFIER, blocks, schedule, validation=blocks, checkpoints=str(tmp_path)
        )
    assert [epoch.attempt for epoch in resumed.history] == [1, 2, 2]
    assert [
        replace(epoch, attempt=1) for epoch in resumed.history
    ] == uninterrupted.history
    np.testing.assert_equal(resumed.params, uninterrupted.params)


def test_overlapping_training_and_validation_matches_sequential_run(
    examples, monkeypatch
):
    schedule = TrainingSchedule(
        max_epochs=12, learning_rate=0.02, patience=4, plateau=2
    )
    flipped_labels_df = examples.withColumn("y", 3 - col("y"))
    with pack_blocks(examples, "y") as blocks, pack_blocks(
        flipped_labels_df, "y"
    ) as validation:
        overlapped = train(CLASSIFIER, blocks, schedule, validation=validation)
        monkeypatch.setattr(
            TrainingRun, "is_sure_to_go_on", lambda run, schedule: False
        )
        sequential = train(CLASSIFIER, blocks, schedule, validation=validation)
    assert (
        len(sequential.history) < schedule.max_epochs
        and sequential.history[-1].learning_rate < schedule.learning_rate
    )
    assert overlapped.history == sequential.history
    np.testing.assert_equal(
        (overlapped.params, overlapped.optimizer),
        (sequential.params, sequential.optimizer),
    )


def test_checkpoint_is_ignored_when_data_or_settings_change(examples, tmp_path):
    schedule = TrainingSchedule(max_epochs=2)
    subset_df = examples.filter("id > 0")
    for df, run_schedule, stop_after in (
        (examples, schedule, 1),
        (subset_df, schedule, 2),
        (subset_df, TrainingSchedule(max_epochs=3), 3),
    ):
        with pack_blocks(df, "y") as blocks:
            run = train(
                CLASSIFIER,
                blocks,
                run_schedule,
                checkpoints=str(tmp_path),
                stop_after=stop_after,
            )
        assert [epoch.attempt for epoch in run.history] == [1] * stop_after


@pytest.mark.parametrize("side", ["train", "validation"])
@pytest.mark.parametrize(
    "column, change",
    [
        ("x", "array(-x[0], x[1], x[2])"),
        ("y", "CASE id WHEN 1 THEN 2 WHEN 2 THEN 1 ELSE y END"),
    ],
    ids=["a negated feature", "two swapped labels"],
)
def test_sum_preserving_data_changes_invalidate_checkpoint(
    spark, tmp_path, side, column, change
):
    df = spark.range(201).selectExpr(
        "id", "array(id - 100, 0, 1) AS x", "int(id % 4) AS y"
    )
    with pack_blocks(df, "y") as original, pack_blocks(
        df.withColumn(column, expr(change)), "y"
    ) as changed:
        train(
            CLASSIFIER,
            original,
            TrainingSchedule(max_epochs=2),
            validation=original,
            checkpoints=str(tmp_path),
            stop_after=1,
        )
        training, validation = (
            (changed, original) if side == "train" else (original, changed)
        )
        run = train(
            CLASSIFIER,
            training,
            TrainingSchedule(max_epochs=2),
            validation=validation,
            checkpoints=str(tmp_path),
        )
    assert [epoch.attempt for epoch in run.history] == [1, 1]


@dataclass(frozen=True)
class OverfittingObjective:
    """Stub objective whose single weight, and with it the validation loss, increases at every training step."""

    def initial(self, rng):
        return {"weight": np.zeros(1)}

    def gradients(self, params, batch, rng):
        return {"weight": -np.ones(1)}, np.zeros(2)

    def tally(self, params, batch):
        return np.array([params["weight"][0] * len(batch["x"]), 0])


def test_restores_best_epoch_weights(examples):
    with pack_blocks(examples) as blocks:
        run = train(
            OverfittingObjective(), blocks, TrainingSchedule(), validation=blocks
        )
    assert (len(run.history), run.best.epoch) == (6, 1)
    # With a constant gradient, each epoch's weight update is proportional to the learning rate actually applied.
    weight_updates = np.diff([0, *(epoch.val_loss for epoch in run.history)])
    np.testing.assert_allclose(
        weight_updates / weight_updates[0], [1, 1, 1, 1, 0.5, 0.5], rtol=1e-3
    )
    assert run.params["weight"][0] == pytest.approx(run.best.val_loss)


def test_top_features_sort_by_importance_and_above_mean_features_keep_input_order():
    importances = {"a": 0.25, "d": 0.125, "c": 0.5, "b": 0.125}
    assert list(select_top_features(importances, 3)) == ["c", "a", "b"]
    assert list(select_features_above_mean(importances)) == ["a", "c"]
    assert len(select_features_above_mean(dict.fromkeys("abc", 0.1))) == 3
