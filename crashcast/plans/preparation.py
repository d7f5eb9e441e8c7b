"""Feature engineering and preprocessing jobs for accidents, as individual steps and end-to-end pipelines."""

from pyspark.sql import DataFrame, SparkSession

from crashcast.functions.sql import finite_or_null, quoted, without_codegen
from crashcast.operators.dictionaries import (
    CategoryDictionary,
    build_dictionary_entries,
)
from crashcast.operators.features import (
    BASIC,
    INTERACTIONS,
    ROBUST,
    TIME_FEATURES,
    FeatureSet,
    with_derived_features,
)
from crashcast.operators.preprocessing import Preprocessor, impute_means, measure
from crashcast.schema import CATEGORY_COLUMNS, MEASURE_COLUMNS
from crashcast.sources import exports
from crashcast.sources.store import new_version, save_report, save_table
from crashcast.sources.tables import read_table
from crashcast.workspace import resolve_output_dir, ensure_min_partitions

__all__ = [
    "accident_time_features",
    "interaction_features",
    "category_dictionaries",
    "encode_categories",
    "impute_measurements",
    "scale_measurements",
    "basic_feature_matrix",
    "robust_feature_matrix",
    "apply_saved_preprocessing",
]


def build_feature_matrix(
    accidents: DataFrame, feature_set: FeatureSet
) -> tuple[DataFrame, Preprocessor]:
    """Return ``id``, ``severity`` and ``features`` for all training-eligible rows, and the preprocessor fit on them."""
    training_df, feature_names = feature_set.training_rows(accidents)
    preprocessor = Preprocessor.fit(training_df, feature_names)
    return (
        preprocessor.transform(training_df, ["id"]).select(
            "id", "severity", "features"
        ),
        preprocessor,
    )


def _save_preprocessing(
    spark: SparkSession, preprocessor: Preprocessor, output: str
) -> str:
    with new_version(spark, f"{output}/preprocessing") as version_dir:
        preprocessor.save(version_dir)
    return version_dir


def accident_time_features(spark: SparkSession, tables: str) -> DataFrame:
    """Derive the calendar, night, rush hour, season, holiday and duration features of every accident."""
    return with_derived_features(read_table(spark, tables, "accidents")).select(
        "id", *TIME_FEATURES
    )


def interaction_features(spark: SparkSession, tables: str) -> DataFrame:
    """Derive the weather interaction features, imputing missing values with each interaction's own mean."""
    accidents = with_derived_features(read_table(spark, tables, "accidents"))
    return impute_means(accidents, measure(accidents, list(INTERACTIONS)), "id")


def category_dictionaries(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build the integer codes for each categorical column, and write them to ``dictionaries``."""
    output = resolve_output_dir(spark, output, "dictionaries")
    entries = build_dictionary_entries(
        read_table(spark, tables, "accidents"), CATEGORY_COLUMNS
    )
    save_report(spark, f"{output}/category_columns", CATEGORY_COLUMNS)
    return save_table(entries, f"{output}/dictionaries")


def encode_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Encode the categorical columns of the accident table as integer codes."""
    accidents = read_table(spark, tables, "accidents")
    joined, codes = CategoryDictionary.fit(accidents, CATEGORY_COLUMNS).codes(
        accidents, ["id"]
    )
    return joined.selectExpr(
        f"{without_codegen('id')} AS id",
        *(f"{code} AS {quoted(name)}" for name, code in codes.items()),
    )


def impute_measurements(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Impute missing measurements with their column means, and write those to ``means``."""
    accidents = read_table(spark, tables, "accidents")
    column_stats = measure(accidents, MEASURE_COLUMNS)
    means = {name: stats.mean for name, stats in column_stats.items()}
    save_report(
        spark, f"{resolve_output_dir(spark, output, 'imputation')}/means", means
    )
    return impute_means(accidents, column_stats, "id")


def scale_measurements(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Impute and standardize the measurements, and write each column's mean and scale to ``scaling``."""
    accidents = read_table(spark, tables, "accidents")
    features = {
        feature.name: feature
        for feature in Preprocessor.fit(accidents, MEASURE_COLUMNS).features
    }
    scaling_params = {
        name: {"mean": feature.mean, "scale": feature.scale}
        for name, feature in features.items()
    }
    save_report(
        spark, f"{resolve_output_dir(spark, output, 'scaling')}/scaling", scaling_params
    )
    scaled_exprs = (
        f"{feature.scaled_sql(finite_or_null(quoted(name)))} AS {quoted(name)}"
        for name, feature in features.items()
    )
    return accidents.selectExpr("id", *scaled_exprs)


def basic_feature_matrix(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build the basic model's labelled feature matrix, and save the fitted preprocessor to ``preprocessing``."""
    matrix, preprocessor = build_feature_matrix(
        read_table(spark, tables, "accidents"), BASIC
    )
    _save_preprocessing(
        spark, preprocessor, resolve_output_dir(spark, output, "basic-matrix")
    )
    return matrix.selectExpr("id", "severity - 1 AS label", "features")


def robust_feature_matrix(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build the ensemble's labelled feature matrix, and save the fitted ``preprocessing`` and a ``shape`` report."""
    output = resolve_output_dir(spark, output, "robust-matrix")
    accidents = read_table(spark, tables, "accidents")
    matrix, preprocessor = build_feature_matrix(accidents, ROBUST)
    _save_preprocessing(spark, preprocessor, output)
    n_training_rows = preprocessor.dictionary.vocabularies[CATEGORY_COLUMNS[0]].n_rows
    shape = {
        "rows_dropped": accidents.count() - n_training_rows,
        "rows": n_training_rows,
        "features": len(preprocessor.features),
    }
    save_report(spark, f"{output}/shape", shape)
    return matrix.selectExpr("id", "severity - 1 AS label", "features")


def apply_saved_preprocessing(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit a preprocessor on the stored accidents and save it, then reload it and apply it to the exported records."""
    preprocessor = Preprocessor.fit(
        *ROBUST.training_rows(read_table(spark, tables, "accidents"))
    )
    version_dir = _save_preprocessing(
        spark, preprocessor, resolve_output_dir(spark, output, "preprocessing")
    )
    records, _ = exports.parse_exports(
        ensure_min_partitions(read_table(spark, tables, "accident_lines"))
    )
    features_df = Preprocessor.load(spark, version_dir).transform(
        with_derived_features(records), exports.LINE_KEY
    )
    return features_df.select(*exports.LINE_KEY, "id", "features", "n_unseen")
