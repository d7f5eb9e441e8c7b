"""Helpers for reading test tables and comparing results."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from crashcast.cli import get_jobs
from crashcast.schema import TABLES
from crashcast.session import StrategyThreshold

PROBABILITY_COLUMNS = ["p1", "p2", "p3", "p4"]
LARGE_SCALE_CONF = {
    StrategyThreshold.BROADCAST_BYTES.key: "0",
    StrategyThreshold.ROWS_PER_TASK.key: "30",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}


@dataclass(frozen=True)
class Tables:
    """A directory of Parquet input tables."""

    folder: Path

    @property
    def path(self):
        return str(self.folder)

    def arrow(self, name):
        return pq.read_table(self.folder / f"{name}.parquet")

    def rows(self, name):
        return self.arrow(name).to_pylist()

    def frame(self, name):
        return self.arrow(name).to_pandas()

    def model(self, name):
        return next(
            row for row in self.rows("saved_models") if row["model_name"] == name
        )

    def add(self, name, table, n_files=1):
        """Append rows to a table by writing new part files to its directory."""
        table_dir = self.folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in range(n_files):
            rows = table.take(np.arange(part, len(table), n_files))
            pq.write_table(
                rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            )
        return self

    def sql(self, query):
        with duckdb.connect() as connection:
            for name in TABLES:
                if (self.folder / f"{name}.parquet").exists():
                    connection.register("loaded", self.arrow(name))
                    connection.execute(f"CREATE TABLE {name} AS FROM loaded")
            return pa.table(connection.sql(query))


@contextmanager
def settings(spark, values):
    """Set Spark session config values within a block and unset them on exit."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def run_jobs_concurrently(request, spark, tables):
    """Run the jobs named by the ``job`` parameter of the module's selected tests.

    Jobs run concurrently because each spends most of its time waiting when the tables are small.
    """
    job_names = {
        test.callspec.params["job"]
        for test in request.session.items
        if test.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda job: job(spark, tables.path).toArrow(), get_jobs()[name]
            )
            for name in job_names
        }


def frame(df):
    """Convert a Spark DataFrame to a pandas DataFrame."""
    return df.toArrow().to_pandas()


def to_matrix(column):
    """Convert a pandas Series of equal-length lists to a 2D array."""
    return np.array(column.tolist(), float)


def _close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_close, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that two DataFrames, Arrow tables or lists of dicts match within float tolerance, ignoring row order."""

    def to_sorted_rows(result):
        result = result.toArrow() if hasattr(result, "toArrow") else result
        rows = result.to_pylist() if isinstance(result, pa.Table) else result
        return sorted(
            rows,
            key=lambda row: repr(
                [v for v in row.values() if not isinstance(v, (float, list))]
            ),
        )

    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _close(actual_row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"row {list(actual_row.values())[:3]}, as (actual, expected): {mismatches}"
    assert len(actual) == len(expected)


def assert_distributions(probabilities):
    assert (probabilities >= 0).all()
    np.testing.assert_allclose(probabilities.sum(1), 1, atol=1e-9)


def auc(is_positive, scores):
    """Compute ROC AUC by comparing every positive-negative pair."""
    is_positive = np.asarray(is_positive, bool)
    scores = np.asarray(scores)
    positives = scores[is_positive][:, None]
    negatives = scores[~is_positive]
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def mean_auc(severity, probabilities):
    return np.mean(
        [auc(severity == level, probabilities[:, level - 1]) for level in (1, 2, 3, 4)]
    )


def mean_recall(severity, predicted):
    return (predicted == severity).groupby(severity).mean().mean()


def relative_rmse(df, target_col):
    """Return the test RMSE relative to a baseline that always predicts the training mean."""
    test = df[(df.split == "test") & df.predicted.notna()]
    baseline = df[target_col][df.split == "train"].mean()
    return math.sqrt(
        ((test.predicted - test[target_col]) ** 2).mean()
        / ((baseline - test[target_col]) ** 2).mean()
    )


def assert_holdout_fraction(split):
    counts = split.value_counts()
    assert counts["test"] == math.ceil((counts["test"] + counts["train"]) / 5)
