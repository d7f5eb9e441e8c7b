"""Predict accident duration from accident extent, weather and road features."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, octet_length

from crashcast.functions.vectors import map_vectors
from crashcast.models.blocks import Blocks
from crashcast.models.durations import (
    INPUT_COLUMNS,
    DurationModel,
    log_duration_minutes,
    unscale_prediction,
    with_numeric_inputs,
)
from crashcast.models.regression import BayesianRegression, fit_regression
from crashcast.operators.joins import lookup
from crashcast.operators.preprocessing import Feature, Preprocessor
from crashcast.operators.splits import compute_split
from crashcast.plans.ingest import parse_and_quarantine
from crashcast.sources.exports import LINE_KEY
from crashcast.sources.tables import read_table
from crashcast.workspace import resolve_output_dir

__all__ = ["predict_duration", "duration_uncertainty", "estimate_export_durations"]

HIDDEN_LAYERS = (64,)


@dataclass(frozen=True)
class _Durations:
    """Accidents with a positive duration, with ``split``, ``features`` and log duration in minutes as ``target``."""

    rows: DataFrame
    inputs: tuple[Feature, ...]
    target: Feature
    n_train: int

    @classmethod
    def prepare(cls, accidents_df: DataFrame) -> "_Durations":
        durations_df = with_numeric_inputs(accidents_df).filter("end_time > start_time")
        durations_df = durations_df.select(
            "id", log_duration_minutes().alias("target"), *INPUT_COLUMNS
        )
        split = compute_split(durations_df, ["id"])
        durations_df = durations_df.withColumn("split", split.side)
        preprocessor = Preprocessor.fit(
            durations_df.filter("split = 'train'"), [*INPUT_COLUMNS, "target"]
        )
        features_df = preprocessor.select(INPUT_COLUMNS).transform(durations_df, ["id"])
        return cls(
            features_df,
            preprocessor.features[:-1],
            preprocessor.features[-1],
            split.size("train"),
        )

    def train_blocks(self) -> Blocks:
        """Pack the training rows into blocks, with the target standardized."""
        target = expr(self.target.scaled_sql("target"))
        columns = {"x": col("features").cast("array<float>"), "y": target.cast("float")}
        return Blocks.pack(
            self.rows.filter("split = 'train'"), ["id"], columns, n_rows=self.n_train
        )

    def fit(self, hidden_layers: tuple[int, ...]) -> DurationModel:
        """Fit a duration model on the training split."""
        with self.train_blocks() as blocks:
            return DurationModel(
                self.inputs,
                self.target,
                fit_regression(blocks, len(INPUT_COLUMNS), hidden_layers),
            )


def predict_duration(
    spark: SparkSession, tables_dir: str, hidden_layers: tuple[int, ...] = HIDDEN_LAYERS
) -> DataFrame:
    """Train a neural network to predict log duration, and score every accident with a positive duration."""
    dataset = _Durations.prepare(read_table(spark, tables_dir, "accidents"))
    return dataset.rows.select(
        "id",
        "target",
        "split",
        dataset.fit(hidden_layers).estimate().alias("predicted"),
    )


def estimate_durations(records: DataFrame, model_path: str) -> DataFrame:
    """Load a saved model and add each accident's estimated log duration in minutes as ``predicted``."""
    return with_numeric_inputs(records).withColumn(
        "predicted", DurationModel.load(records.sparkSession, model_path).estimate()
    )


def estimate_export_durations(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a duration ``model`` on the stored accidents, then reload it to score every exported record."""
    output = resolve_output_dir(spark, output, "durations")
    accidents_df = read_table(spark, tables_dir, "accidents")
    model = _Durations.prepare(accidents_df).fit(HIDDEN_LAYERS)
    model.save(spark, f"{output}/model")

    records_df = parse_and_quarantine(
        read_table(spark, tables_dir, "accident_lines"), output
    )
    id_bytes = accidents_df.agg(F.sum(octet_length("id") + 64)).first()[0] or 0
    stored_ids_df = accidents_df.select("id", lit(True).alias("is_stored"))
    records_df = lookup(
        records_df,
        stored_ids_df,
        ["id"],
        table_bytes=id_bytes,
        row_key=LINE_KEY,
        how="left",
    )
    return estimate_durations(records_df, f"{output}/model").select(
        *LINE_KEY,
        "id",
        isnull("is_stored").alias("is_new"),
        log_duration_minutes().alias("target"),
        model.estimate().alias("before_save"),
        "predicted",
    )


def duration_uncertainty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each log duration's predictive distribution, including observation noise and weight uncertainty."""
    dataset = _Durations.prepare(read_table(spark, tables_dir, "accidents"))
    with dataset.train_blocks() as blocks:
        model = BayesianRegression.fit(
            fit_regression(blocks, len(INPUT_COLUMNS)), blocks
        )
    forecast = col("forecast")
    return dataset.rows.withColumn(
        "forecast", map_vectors(model.predict, "features")
    ).select(
        "id",
        "target",
        "split",
        unscale_prediction(dataset.target, forecast[0]).alias("predicted"),
        (forecast[1] * dataset.target.scale).alias("model_sd"),
        (forecast[2] * dataset.target.scale).alias("total_sd"),
    )
