"""Training and scoring jobs for witness report narratives, photos and report pairs."""

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, greatest, least, transform

from crashcast.functions.draws import random_normal_array
from crashcast.functions.probabilities import one_hot, argmax_level
from crashcast.functions.sql import quoted
from crashcast.functions.vectors import map_vectors
from crashcast.models.blocks import Blocks
from crashcast.models.generative import Adversarial
from crashcast.models.linear import (
    NUM_HASH_FEATURES,
    fit_logistic,
    with_probability,
    with_term_vector,
)
from crashcast.models.narratives import NarrativeModel
from crashcast.models.network import sigmoid
from crashcast.models.objectives import DenseLayerStack, SupervisedObjective
from crashcast.models.training import TrainingSchedule, train
from crashcast.operators import reports
from crashcast.operators.preprocessing import Preprocessor
from crashcast.operators.reports import (
    MAX_GREY,
    N_SCENES,
    PHOTO_PIXELS,
    PHOTO_VECTOR_DIM,
)
from crashcast.operators.splits import with_holdout
from crashcast.schema import SEED
from crashcast.sources.tables import read_table
from crashcast.workspace import materialize, resolve_output_dir, ensure_min_partitions

__all__ = [
    "classify_report_text",
    "score_unreviewed_narratives",
    "classify_reports_multimodal",
    "fuse_report_features",
    "classify_photos",
    "generate_synthetic_photos",
    "pair_differences",
    "match_report_pairs",
]

PHOTO_SCHEDULE = TrainingSchedule(max_epochs=40, batch_size=32, learning_rate=2e-3)
GENERATOR_SCHEDULE = TrainingSchedule(
    max_epochs=150, batch_size=16, learning_rate=2e-3, momentum=0.5, averaging=0.9
)
# Scale standardized photo features down to roughly the magnitude of a term vector entry.
_PHOTO_WEIGHT = 0.125
_PREDICTION_EXPRS = ("probability", "int(probability > 0.5) AS predicted")


def _read_reports(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "accident_reports")


def _fit_and_score_binary(df: DataFrame, key: str, label_col: str) -> DataFrame:
    """Fit a binary logistic regression on the training split's ``features`` and score all rows."""
    # Replace MLlib's metadata for the hashed features, which would otherwise be serialized with every task.
    df = materialize(
        df.select(
            key,
            label_col,
            "split",
            col("features").alias("features", metadata={"named": False}),
        )
    )
    scored = with_probability(df, fit_logistic(df.filter("split = 'train'"), label_col))
    return scored.selectExpr(key, label_col, "split", *_PREDICTION_EXPRS)


def _fit_narrative_model(
    spark: SparkSession, tables: str, n_slots: int
) -> tuple[DataFrame, NarrativeModel]:
    narratives = (
        _read_reports(spark, tables)
        .filter("narrative IS NOT NULL")
        .select("report_id", "injury", "narrative")
    )
    df = with_holdout(narratives, ["report_id"], col("injury").isin(0, 1))
    return df, NarrativeModel.fit(df.filter("split = 'train'"), n_slots)


def classify_report_text(
    spark: SparkSession, tables: str, n_slots: int = NUM_HASH_FEATURES
) -> DataFrame:
    """Train an injury classifier on the text of labelled narratives and score all narratives."""
    df, model = _fit_narrative_model(spark, tables, n_slots)
    return model.score(df).selectExpr(
        "report_id", "injury", "split", *_PREDICTION_EXPRS
    )


def score_narratives(new_reports: DataFrame, model_path: str) -> DataFrame:
    """Score the ``narrative`` column with a saved model, adding ``probability`` and ``predicted``."""
    scored = NarrativeModel.load(new_reports.sparkSession, model_path).score(
        new_reports
    )
    return scored.selectExpr(*map(quoted, new_reports.columns), *_PREDICTION_EXPRS)


def score_unreviewed_narratives(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    n_slots: int = NUM_HASH_FEATURES,
) -> DataFrame:
    """Train an injury classifier on labelled narratives, save to ``model``, and reload it to score unlabelled ones."""
    (df, model), path = (
        _fit_narrative_model(spark, tables, n_slots),
        f"{resolve_output_dir(spark, output, 'narratives')}/model",
    )
    model.save(spark, path)
    unreviewed = model.score(df.filter("split = 'unlabelled'")).withColumnRenamed(
        "probability", "before_save"
    )
    return score_narratives(unreviewed, path).select(
        "report_id", "before_save", "probability", "predicted"
    )


def classify_reports_multimodal(
    spark: SparkSession, tables: str, n_slots: int = NUM_HASH_FEATURES
) -> DataFrame:
    """Train an injury classifier on combined token and photo features, and score reports with a valid photo vector."""
    valid_reports = reports.filter_valid_photo_vectors(_read_reports(spark, tables))
    photo_columns = {
        f"photo_{i}": col("photo_vector")[i] for i in range(PHOTO_VECTOR_DIM)
    }
    df = with_holdout(
        valid_reports, ["report_id"], col("injury").isin(0, 1)
    ).withColumns(photo_columns)
    scaled = Preprocessor.fit(
        df.filter("split = 'train'"), list(photo_columns)
    ).transform(df, ["report_id"])

    photo_vector = array_to_vector(
        transform("features", lambda value: value * _PHOTO_WEIGHT)
    )
    photo_with_size_hint = photo_vector.alias(
        "picture", metadata={"ml_attr": {"num_attrs": PHOTO_VECTOR_DIM}}
    )
    tokens = expr("coalesce(filter(token_ids, token -> token != 0), array())")
    projected = scaled.select(
        "report_id", "injury", "split", "token_ids", photo_with_size_hint
    )
    vectorized = with_term_vector(projected, tokens, "terms", n_slots)
    assembled = VectorAssembler(
        inputCols=["terms", "picture"], outputCol="features"
    ).transform(vectorized)
    return _fit_and_score_binary(assembled, "report_id", "injury")


def fuse_report_features(spark: SparkSession, tables: str) -> DataFrame:
    """Concatenate each report's mean token embedding and photo vector into one feature vector."""
    return reports.fuse_modalities(
        _read_reports(spark, tables), read_table(spark, tables, "embeddings")
    )


def classify_photos(
    spark: SparkSession, tables: str, schedule: TrainingSchedule = PHOTO_SCHEDULE
) -> DataFrame:
    """Train a road scene classifier on labelled photos and classify all valid photos."""
    photos = reports.filter_valid_photos(_read_reports(spark, tables))
    df = with_holdout(photos, ["report_id"], col("scene").between(0, N_SCENES - 1))
    stack = DenseLayerStack((reports.N_PHOTO_FEATURES, 64, N_SCENES))
    columns = {
        "x": map_vectors(reports.photo_features, "photo").cast("array<float>"),
        "y": col("scene"),
    }
    with Blocks.pack(df.filter("split = 'train'"), ["report_id"], columns) as blocks:
        network = stack.export(
            train(SupervisedObjective(stack, "classify"), blocks, schedule).params
        )
    probabilities = map_vectors(
        lambda pixels: network.probabilities(reports.photo_features(pixels)), "photo"
    )
    scored = df.select(
        "report_id", "scene", "split", probabilities.alias("probabilities")
    )
    return scored.withColumn("predicted", argmax_level("probabilities") - 1)


def generate_synthetic_photos(
    spark: SparkSession, tables: str, schedule: TrainingSchedule = GENERATOR_SCHEDULE
) -> DataFrame:
    """Train a conditional GAN and generate one synthetic ``photo`` of the same ``scene`` per labelled photo."""
    photos = reports.filter_valid_photos(_read_reports(spark, tables)).filter(
        col("scene").between(0, N_SCENES - 1)
    )
    gan = Adversarial.of(PHOTO_PIXELS, N_SCENES, hidden=128, noise_width=100)
    condition = one_hot("scene", N_SCENES).cast("array<float>")
    columns = {
        "x": expr(f"transform(photo, grey -> float(grey / {MAX_GREY}))"),
        "condition": condition,
    }
    with Blocks.pack(photos, ["report_id"], columns) as blocks:
        generator = gan.generator.export(train(gan, blocks, schedule).params)

    def generate_pixels(inputs: np.ndarray) -> np.ndarray:
        return np.rint(
            MAX_GREY
            * sigmoid(
                generator.scores(gan.seeds(*np.split(inputs, [gan.noise_width], 1)))
            )
        )

    inputs = concat(
        random_normal_array(["report_id"], gan.noise_width, SEED, "photo"), condition
    )
    photo = map_vectors(generate_pixels, inputs).cast("array<smallint>")
    return ensure_min_partitions(photos).select(
        col("report_id").alias("source_report_id"), "scene", photo.alias("photo")
    )


def _load_pair_differences(spark: SparkSession, tables: str) -> DataFrame:
    return reports.with_vector_differences(
        read_table(spark, tables, "report_pairs"), _read_reports(spark, tables)
    )


def pair_differences(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the element-wise absolute difference and L1 distance between each report pair's photo vectors."""
    distance = expr("aggregate(difference, 0D, (total, part) -> total + part)")
    return _load_pair_differences(spark, tables).select(
        "pair_id", "is_match", "difference", distance.alias("l1_distance")
    )


def match_report_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Train on labelled pairs to predict whether two reports show the same accident, and score all pairs.

    The split is keyed on the unordered pair of reports, so duplicate or swapped pairs cannot leak into the test set.
    """
    split_key = [least("report_a", "report_b"), greatest("report_a", "report_b")]
    pairs = materialize(_load_pair_differences(spark, tables))
    df = with_holdout(pairs, split_key, col("is_match").isin(0, 1), repeated_keys=True)
    return _fit_and_score_binary(
        df.withColumn("features", array_to_vector("difference")), "pair_id", "is_match"
    )
