"""A quality classifier: Gaussian-kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features approximate the kernel (Rahimi and Recht, 2007), so training only needs fixed-size normal
equations, summed across all partitions of the labelled data. The equations are aggregated per fold, which gives every
labelled row an out-of-fold score. Isotonic regression maps those scores to probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
    zeroifnull,
)

from crashcast.llm.batches import Columns, batch_builder, lists_to_matrix, map_texts
from crashcast.llm.corpus import texts, with_labels
from crashcast.llm.text_statistics import STATISTIC_NAMES, text_statistics
from crashcast.workspace import materialize, ensure_min_partitions

N_FOLDS = 4
ROWS_PER_BATCH = 2048
# Labelled rows are narrow and each task emits full matrices, so use many rows per task.
ROWS_PER_TASK = 50_000
# The regression targets are 0 and 1. For calibration, scores are clipped to this range and binned by this step.
SCORE_RANGE = (-1.0, 2.0)
SCORE_STEP = 0.001


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel, followed by an intercept column."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, length_scales: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample random features for the kernel ``exp(-sum(((x - y) / length_scales) ** 2) / 2)``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(centre), n_features)) / length_scales[:, None]
        )
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos((statistics - self.centre) @ self.frequencies + self.phases)
        return np.column_stack(
            [cosines * np.sqrt(2 / len(self.phases)), np.ones(len(statistics))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over Fourier features, with an isotonic curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return ``doc_id``, the calibrated ``score`` and ``ridge_score`` for each row of ``document_statistics``."""
        schema = "doc_id long, score double, ridge_score double"
        build_batch = batch_builder(schema)

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, features in _steps(batches, self.features):
                ridge_score = features @ self.weights
                score = np.interp(ridge_score, self.knots, self.probabilities)
                yield build_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "score": score,
                        "ridge_score": ridge_score,
                    }
                )

        return statistics.mapInArrow(score_partition, schema)


def _steps(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            rows = batch.slice(start, ROWS_PER_BATCH)
            yield rows, features(lists_to_matrix(rows["statistics"]))


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, text ``statistics`` and a ``fold`` for each row. Duplicate texts share the same fold."""

    def compute_statistics(batch: pa.RecordBatch) -> Columns:
        values = pa.FixedSizeListArray.from_arrays(
            text_statistics(batch["text"]).ravel(), len(STATISTIC_NAMES)
        )
        return {"doc_id": batch["doc_id"], "fold": batch["fold"], "statistics": values}

    df = ensure_min_partitions(texts(docs)).withColumn(
        "fold", pmod(xxhash64("text"), lit(N_FOLDS))
    )
    return map_texts(
        df, compute_statistics, "doc_id long, fold int, statistics array<double>"
    )


def _normal_equations(labelled: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Return each fold's augmented matrix: the sum of ``z z^T`` with the sum of ``z y`` as the last column."""
    dim = len(features.phases) + 1
    schema = "line int, sums array<double>"
    build_batch = batch_builder(schema)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((N_FOLDS, dim, dim + 1))
        for rows, values in _steps(batches, features):
            augmented = np.column_stack([values, rows["label"].to_numpy()])
            folds = rows["fold"].to_numpy()
            for fold in range(N_FOLDS):
                sums[fold] += values[folds == fold].T @ augmented[folds == fold]
        yield build_batch(
            {"line": np.arange(N_FOLDS * dim), "sums": list(sums.reshape(-1, dim + 1))}
        )

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for row_idx, values in zip(
                batch["line"].to_pylist(), lists_to_matrix(batch["sums"])
            ):
                sums[row_idx] = sums.get(row_idx, 0) + values
        yield build_batch({"line": list(sums), "sums": list(sums.values())})

    totals = (
        labelled.mapInArrow(sum_partition, schema)
        .repartition("line")
        .mapInArrow(merge_sums, schema)
        .toArrow()
    )
    return lists_to_matrix(totals.sort_by("line")["sums"]).reshape(
        N_FOLDS, dim, dim + 1
    )


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def fit_isotonic_curve(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on ascending score bins. Return each pool's mean score and positive rate."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, positives, counts]):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, positive_sums, sizes = np.array(pools).T
    return score_sums / sizes, positive_sums / sizes


def _calibrate(
    labelled: DataFrame, features: FourierFeatures, fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    schema = "step long, label int"
    build_batch = batch_builder(schema)

    def score_out_of_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, values in _steps(batches, features):
            scores = np.einsum(
                "ij,ij->i", values, fold_weights[rows["fold"].to_numpy()]
            )
            yield build_batch(
                {
                    "step": np.rint(scores.clip(*SCORE_RANGE) / SCORE_STEP).astype(int),
                    "label": rows["label"],
                }
            )

    histogram = (
        labelled.mapInArrow(score_out_of_fold, schema)
        .groupBy("step")
        .agg(F.sum("label"), count("*"))
    )
    bins, positives, counts = np.array(sorted(histogram.collect()), float).T
    return fit_isotonic_curve(bins * SCORE_STEP, positives, counts)


def fit_quality(
    labelled: DataFrame,
    *,
    n_features: int = 384,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on ``document_statistics`` rows with a ``label``. With no training rows, every score is 0.5.

    ``bandwidth`` is the kernel's length scale, in standard deviations of each statistic.
    """
    labelled = materialize(labelled)
    columns = [col("statistics")[i] for i in range(len(STATISTIC_NAMES))]
    moments = (
        array(*(zeroifnull(moment(column)) for column in columns))
        for moment in (avg, stddev_pop)
    )
    n_rows, means, stddevs = labelled.agg(count("*"), *moments).first()
    length_scales = bandwidth * np.where(np.array(stddevs) > 1e-9, stddevs, 1)
    features = FourierFeatures.draw(np.array(means), length_scales, n_features, seed)
    if not n_rows:
        return QualityModel(
            features, np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5)
        )

    labelled = labelled.coalesce(-(-n_rows // ROWS_PER_TASK))
    fold_equations = _normal_equations(labelled, features)
    total = fold_equations.sum(0)
    fold_weights = np.array(
        [_solve_ridge(total - held_out, ridge) for held_out in fold_equations]
    )
    return QualityModel(
        features,
        _solve_ridge(total, ridge),
        *_calibrate(labelled, features, fold_weights),
    )


def quality_scores(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """Fit on the documents that have a ``label`` and return ``doc_id``, ``score`` and ``ridge_score`` for every row.

    The score is the probability of label 1, based only on the full text. Null text is treated as empty, and empty text
    is scored normally. Null ids and duplicate rows are also scored, empty input produces empty output, and other
    columns are ignored. See ``with_labels`` for label edge cases and ``fit_quality`` for the settings.
    """
    statistics = materialize(document_statistics(docs))
    return fit_quality(with_labels(statistics, labels), **settings).score(statistics)
