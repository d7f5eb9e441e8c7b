"""A neural network that predicts accident duration, with the preprocessing needed to score new records."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, ln, when

from crashcast.functions.calendar import calendar_features, minutes_between
from crashcast.functions.sql import array, finite_or_null
from crashcast.functions.vectors import map_vectors
from crashcast.models.network import Network
from crashcast.models.saved import resolve_model_dir, needed
from crashcast.operators.preprocessing import Feature
from crashcast.sources import files
from crashcast.sources.store import new_version

INPUT_COLUMNS = (
    "distance",
    "visibility",
    "precipitation",
    "junction",
    "traffic_signal",
    "is_night",
)


def with_numeric_inputs(accidents_df: DataFrame) -> DataFrame:
    """Add ``is_night`` and cast all ``INPUT_COLUMNS`` to double."""
    df = accidents_df.withColumn(
        "is_night", calendar_features("start_time")["is_night"]
    )
    return df.withColumns({name: col(name).cast("double") for name in INPUT_COLUMNS})


def log_duration_minutes() -> Column:
    """Return the natural log of the duration in minutes, or null unless ``end_time`` is after ``start_time``."""
    return when(
        col("end_time") > col("start_time"),
        ln(minutes_between("start_time", "end_time")),
    )


def unscale_prediction(target: Feature, prediction: Column) -> Column:
    """Convert a standardized prediction back to the target's original scale."""
    return prediction * target.scale + (target.mean or 0.0)


@dataclass(frozen=True)
class DurationModel:
    """A regression network with the training mean and scale of its ordered ``inputs`` and its ``target``."""

    inputs: tuple[Feature, ...]
    target: Feature
    network: Network

    def estimate(self) -> Column:
        """Predict ``log_duration_minutes`` for the output of ``with_numeric_inputs``.

        Null and non-finite inputs are imputed with the training mean.
        """
        features = expr(
            array(
                feature.scaled_sql(finite_or_null(feature.name))
                for feature in self.inputs
            )
        )
        return unscale_prediction(
            self.target, map_vectors(self.network.scores, features)[0]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``."""
        payload = {
            "inputs": [*map(vars, self.inputs)],
            "target": vars(self.target),
            "layers": self.network.as_lists(),
        }
        with new_version(spark, path) as model_dir:
            files.write_json(spark, f"{model_dir}/model.json", payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DurationModel":
        """Load the latest complete version under ``path``."""
        payload = files.read_json(
            spark, needed(spark, resolve_model_dir(spark, path), "model.json")
        )
        inputs = tuple(Feature(**feature) for feature in payload["inputs"])
        return cls(
            inputs,
            Feature(**payload["target"]),
            Network.checked(payload["layers"], len(inputs), 1),
        )
