"""Path resolution for saved model artifacts."""

from pyspark.sql import SparkSession

from crashcast.errors import ModelError
from crashcast.sources import files
from crashcast.sources.store import find_latest_version


def resolve_model_dir(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest complete version under ``path``, or raise ``ModelError`` if none exists."""
    model_dir = find_latest_version(spark, path)
    if model_dir is None:
        raise ModelError(f"No complete model is saved at {path}")
    return model_dir


def needed(spark: SparkSession, model_dir: str, artifact_name: str) -> str:
    """Return the path of a required model artifact, or raise ``ModelError`` if it is missing."""
    if not files.exists(spark, f"{model_dir}/{artifact_name}"):
        raise ModelError(f"The saved model in {model_dir} lacks {artifact_name}")
    return f"{model_dir}/{artifact_name}"
