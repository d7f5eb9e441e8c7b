"""Severity model that combines preprocessing with a neural network, boosted trees, or an ensemble of both."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from crashcast.functions.probabilities import BLEND_WEIGHTS, blend_probabilities
from crashcast.functions.vectors import map_vectors
from crashcast.models.blocks import decode, encode
from crashcast.models.network import Network
from crashcast.models.saved import resolve_model_dir, needed
from crashcast.models.trees import TreeEnsemble
from crashcast.operators.features import FEATURE_SETS, FeatureSet, with_derived_features
from crashcast.operators.preprocessing import (
    MissingValueStrategy,
    Preprocessor,
    UnseenCategoryStrategy,
)
from crashcast.schema import ACCIDENT_COLUMNS, REQUEST_FIELDS, SEVERITIES
from crashcast.sources import files
from crashcast.sources.store import new_version

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SeverityModel:
    """The artifacts required for scoring, whether newly trained, loaded from files or deployed in a table."""

    feature_set: FeatureSet
    preprocessor: Preprocessor
    network: Network | None = None
    trees: TreeEnsemble | None = None
    blend_weights: tuple[float, float] = BLEND_WEIGHTS
    metadata: Mapping[str, Any] = field(default_factory=dict)
    classes: tuple[int, ...] = SEVERITIES

    @property
    def request_fields(self) -> dict[str, str]:
        """Supported request fields and their data types: the standard fields plus this model's features."""
        feature_types = {
            feature.name: (
                ACCIDENT_COLUMNS.get(feature.name, "string")
                if feature.categorical
                else "double"
            )
            for feature in self.preprocessor.features
        }
        return feature_types | REQUEST_FIELDS

    def prepare_requests(
        self,
        requests: DataFrame,
        row_key: Sequence[str],
        missing_strategy: MissingValueStrategy = "zero",
        unseen_strategy: UnseenCategoryStrategy = "zero",
    ) -> DataFrame:
        """Filter to valid requests and add the ``features`` column. All request fields are optional."""
        return self.preprocessor.transform(
            self.feature_set.accepted_requests(requests),
            row_key,
            missing_strategy,
            unseen_strategy,
        )

    def prepare_accidents(
        self, accidents: DataFrame, row_key: Sequence[str] = ("id",)
    ) -> DataFrame:
        """Preprocess accident records and add the ``features`` column."""
        return self.preprocessor.transform(with_derived_features(accidents), row_key)

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add the final ``probabilities``, plus the ``network`` and ``trees`` probabilities for an ensemble."""
        if self.network is None or self.trees is None:
            classifier = self.network or self.trees
            return features_df.withColumn(
                "probabilities", map_vectors(classifier.probabilities, "features")
            )
        scored_df = features_df.withColumns(
            {
                "network": map_vectors(self.network.probabilities, "features"),
                "trees": map_vectors(self.trees.probabilities, "features"),
            }
        )
        return scored_df.withColumn(
            "probabilities", blend_probabilities(self.blend_weights, len(self.classes))
        )

    def save(self, path: str) -> str:
        """Save the model as a new version under ``path`` and return the version directory."""
        spark = self.preprocessor.dictionary.entries.sparkSession
        manifest = {
            "feature_set": self.feature_set.name,
            "layers": self.network and self.network.as_lists(),
            "has_trees": self.trees is not None,
            "blend_weights": self.blend_weights,
            "classes": self.classes,
        }
        with new_version(spark, path) as model_dir:
            self.preprocessor.save(model_dir)
            files.write_json(spark, f"{model_dir}/model.json", manifest)
            files.write_json(spark, f"{model_dir}/metadata.json", self.metadata)
            if self.trees is not None:
                files.write_bytes(
                    spark, f"{model_dir}/trees.arrays", encode(asdict(self.trees))
                )
        log.info("Saved the %s model to %s", self.feature_set.name, model_dir)
        return model_dir

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SeverityModel":
        """Load the latest complete version under ``path``. Only the metadata file is optional."""
        model_dir = resolve_model_dir(spark, path)
        manifest = files.read_json(spark, needed(spark, model_dir, "model.json"))
        classes = tuple(manifest.get("classes", SEVERITIES))
        preprocessor = Preprocessor.load(spark, model_dir)
        network, trees, metadata = None, None, {}
        if manifest["layers"] is not None:
            network = Network.checked(
                manifest["layers"], len(preprocessor.features), len(classes)
            )
        if manifest["has_trees"]:
            trees = TreeEnsemble(
                **decode(
                    files.read_bytes(spark, needed(spark, model_dir, "trees.arrays"))
                )
            )
        if files.exists(spark, f"{model_dir}/metadata.json"):
            metadata = files.read_json(spark, f"{model_dir}/metadata.json")
        else:
            log.warning("The saved model in %s has no metadata", model_dir)
        feature_set = FEATURE_SETS[manifest["feature_set"]]
        weights = tuple(manifest["blend_weights"])
        return cls(
            feature_set, preprocessor, network, trees, weights, metadata, classes
        )
