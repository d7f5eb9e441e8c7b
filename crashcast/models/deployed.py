"""Load and validate models deployed as rows of the ``saved_models`` table."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from crashcast.errors import ModelError
from crashcast.models.network import Network
from crashcast.models.severity import SeverityModel
from crashcast.models.trees import TreeEnsemble
from crashcast.operators.dictionaries import CategoryDictionary
from crashcast.operators.features import ROBUST, FeatureSet
from crashcast.operators.preprocessing import Feature, Preprocessor
from crashcast.schema import SEVERITIES
from crashcast.sources.tables import read_table

# A deployed model is collected to the driver. Larger dictionaries belong in a model folder, where they stay a table.
MAX_CATEGORY_BYTES = 64 << 20


@contextmanager
def _model_row(saved_models: DataFrame, name: str) -> Iterator[Mapping]:
    """Yield the model's single row, adding the model name to any ``ModelError`` raised in the ``with`` block."""
    feature_bytes_sql = "zeroifnull(octet_length(array_join(feature.categories, ',')))"
    category_bytes = expr(
        f"aggregate(features, 0L, (total, feature) -> total + {feature_bytes_sql})"
    )
    within_limit = coalesce(category_bytes <= MAX_CATEGORY_BYTES, lit(True))
    model_df = saved_models.filter(col("model_name") == name)
    model_df = model_df.withColumns(
        {"fits": within_limit, "features": when(within_limit, col("features"))}
    )
    rows = model_df.toArrow().to_pylist()
    if len(rows) != 1:
        raise ModelError(
            f"Expected one saved model named '{name}', but found {len(rows)}"
        )
    if not rows[0]["fits"]:
        raise ModelError(
            f"The categories of '{name}' are too large for a table row; save the model as a folder"
        )
    try:
        yield rows[0]
    except ModelError as error:
        raise ModelError(f"The saved model '{name}' is ill-formed: {error}") from error


def _parse_network(row: Mapping, n_inputs: int, n_outputs: int) -> Network:
    layers = (
        (layer["weights"], layer["bias"]) if layer else ([], [])
        for layer in row["layers"] or ()
    )
    return Network.checked(layers, n_inputs, n_outputs)


def _parse_feature(stored: Mapping | None) -> Feature:
    if not stored or not stored["name"]:
        raise ModelError("a feature has no name")
    name, mean, scale, categories = (
        stored[field] for field in ("name", "mean", "scale", "categories")
    )
    if (
        mean is None
        or scale is None
        or not math.isfinite(mean)
        or not 0 < scale < math.inf
    ):
        raise ModelError(f"feature '{name}' needs a finite mean and a positive scale")
    if categories and len(set(categories) - {None}) != len(categories):
        raise ModelError(f"feature '{name}' has a null or repeated category")
    return Feature(name, mean, scale, categories is not None)


def _parse_features(row: Mapping) -> tuple[Feature, ...]:
    features = tuple(map(_parse_feature, row["features"] or ()))
    if not features or len({feature.name for feature in features}) != len(features):
        raise ModelError("its features are missing or repeated")
    return features


def load_severity_model(
    saved_models: DataFrame, feature_set: FeatureSet
) -> SeverityModel:
    """Load the deployed model for a feature set: a network, plus a tree ensemble for the robust set."""
    with _model_row(saved_models, feature_set.name) as row:
        features = _parse_features(row)
        network = _parse_network(row, len(features), len(SEVERITIES))
        trees = (
            TreeEnsemble.checked(row["trees"], len(features))
            if feature_set is ROBUST
            else None
        )
    categories_by_feature = {
        f["name"]: f["categories"]
        for f in row["features"]
        if f["categories"] is not None
    }
    dictionary = CategoryDictionary.from_lists(
        saved_models.sparkSession, categories_by_feature
    )
    return SeverityModel(
        feature_set, Preprocessor(features, dictionary), network, trees
    )


def load_plain_network(
    saved_models: DataFrame, name: str, n_inputs: int, n_outputs: int
) -> Network:
    """Load the network of a deployed model that has no preprocessing."""
    with _model_row(saved_models, name) as row:
        return _parse_network(row, n_inputs, n_outputs)


def iter_tree_models(
    saved_models: DataFrame,
) -> Iterator[tuple[str, list[str], TreeEnsemble]]:
    """Lazily yield the name, feature names and tree ensemble of each deployed model that has trees."""
    if saved_models.isEmpty():
        raise ModelError("There are no saved models")
    for (name,) in (
        saved_models.filter("size(trees) > 0").select("model_name").collect()
    ):
        with _model_row(saved_models, name) as row:
            feature_names = [feature.name for feature in _parse_features(row)]
            trees = TreeEnsemble.checked(row["trees"], len(feature_names))
        yield name, feature_names, trees


def load_deployed(
    spark: SparkSession, tables_dir: str, feature_set: FeatureSet
) -> SeverityModel:
    """Load the deployed model for a feature set from the input tables directory."""
    return load_severity_model(
        read_table(spark, tables_dir, "saved_models"), feature_set
    )
