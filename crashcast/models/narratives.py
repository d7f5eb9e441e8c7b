"""A bag-of-words classifier that predicts whether a narrative reports an injury."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, lit, lower, regexp_extract_all, upper

from crashcast.models.linear import (
    NUM_HASH_FEATURES,
    fit_logistic,
    with_probability,
    with_term_vector,
)
from crashcast.models.saved import resolve_model_dir, needed
from crashcast.sources import files
from crashcast.sources.store import new_version
from crashcast.workspace import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _with_features(
    reports_df: DataFrame, word_pattern: str, n_features: int
) -> DataFrame:
    tokens = regexp_extract_all(lower(upper("narrative")), lit(word_pattern), 0)
    return with_term_vector(
        reports_df, coalesce(tokens, array()), "features", n_features
    )


@dataclass(frozen=True)
class NarrativeModel:
    """A text classifier with its tokenizer regex (``word_pattern``) and number of hash buckets (``n_slots``)."""

    word_pattern: str
    n_slots: int
    classifier: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls, train_df: DataFrame, n_features: int = NUM_HASH_FEATURES
    ) -> "NarrativeModel":
        """Fit a classifier that predicts ``injury`` from ``narrative``."""
        features_df = materialize(
            _with_features(train_df, WORD_PATTERN, n_features).select(
                "injury", "features"
            )
        )
        return cls(WORD_PATTERN, n_features, fit_logistic(features_df, "injury"))

    def score(self, reports_df: DataFrame) -> DataFrame:
        """Add the injury ``probability``, ignoring case and whitespace and treating null narratives as empty."""
        features_df = _with_features(reports_df, self.word_pattern, self.n_slots)
        return with_probability(features_df, self.classifier).drop("features")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``."""
        metadata = {
            "word_pattern": self.word_pattern,
            "n_slots": self.n_slots,
            "is_fitted": self.classifier is not None,
        }
        with new_version(spark, path) as model_dir:
            files.write_json(spark, f"{model_dir}/model.json", metadata)
            if self.classifier is not None:
                self.classifier.save(f"{model_dir}/classifier")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NarrativeModel":
        """Load the latest complete version under ``path``."""
        model_dir = resolve_model_dir(spark, path)
        classifier = None
        metadata = files.read_json(spark, needed(spark, model_dir, "model.json"))
        if metadata["is_fitted"]:
            for subdir in ("metadata", "data"):
                needed(spark, model_dir, f"classifier/{subdir}")
            classifier = LogisticRegressionModel.load(f"{model_dir}/classifier")
        return cls(metadata["word_pattern"], metadata["n_slots"], classifier)
