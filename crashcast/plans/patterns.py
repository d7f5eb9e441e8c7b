"""Unsupervised learning jobs: hotspot clustering, anomaly detection, PCA and latent distributions."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr

from crashcast.functions.draws import random_normal_array
from crashcast.functions.sql import finite_or_null, number, quoted
from crashcast.functions.vectors import map_vectors
from crashcast.models.blocks import Blocks
from crashcast.models.clusters import fit_centroids, nearest_centroid
from crashcast.models.components import fit_pca_projections
from crashcast.models.generative import MAX_LOG_VARIANCE, Variational
from crashcast.models.network import sigmoid
from crashcast.models.objectives import DenseLayerStack, SupervisedObjective
from crashcast.models.training import TrainingSchedule, train
from crashcast.operators.preprocessing import ColumnStats, Preprocessor, measure
from crashcast.operators.reports import PHOTO_VECTOR_DIM, filter_valid_photo_vectors
from crashcast.schema import MEASURE_COLUMNS, SEED
from crashcast.sources.tables import read_table
from crashcast.workspace import ensure_min_partitions

__all__ = [
    "accident_hotspots",
    "accident_anomaly_scores",
    "learn_latent_distribution",
    "photo_vector_components",
]

ANOMALY_INPUTS = (
    "distance",
    "temperature",
    "wind_chill",
    "humidity",
    "pressure",
    "visibility",
    "wind_speed",
    "precipitation",
)
LATENT_DIM = 32
ENCODER_SCHEDULE = TrainingSchedule(max_epochs=30)


def accident_hotspots(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Cluster accident locations into hotspots, numbered from south to north."""
    accidents = read_table(spark, tables, "accidents")
    geolocated = accidents.filter(
        f"{finite_or_null('start_lat')} IS NOT NULL AND {finite_or_null('start_lng')} IS NOT NULL"
    )
    centroids = fit_centroids(geolocated, "start_lat", "start_lng", k)
    return geolocated.withColumn(
        "nearest", nearest_centroid("start_lat", "start_lng", centroids)
    ).selectExpr(
        "id",
        "nearest.cluster",
        "nearest.x AS centre_lat",
        "nearest.y AS centre_lng",
        "nearest.squared_distance",
    )


def _min_max_scale_sql(name: str, stats: ColumnStats) -> str:
    """Build SQL that imputes a column's missing values with its mean and min-max scales it to [0, 1]."""
    if stats.minimum == stats.maximum:
        return "0D"
    imputed = f"coalesce({finite_or_null(quoted(name))}, {number(stats.mean)})"
    return f"({imputed} - {number(stats.minimum)}) / {number(stats.maximum - stats.minimum)}"


def accident_anomaly_scores(
    spark: SparkSession, tables: str, schedule: TrainingSchedule = ENCODER_SCHEDULE
) -> DataFrame:
    """Compute each accident's anomaly score as the autoencoder reconstruction error of its measurements."""
    accidents = read_table(spark, tables, "accidents")
    n_features = len(ANOMALY_INPUTS)
    scaled_exprs = (
        _min_max_scale_sql(name, stats)
        for name, stats in measure(accidents, ANOMALY_INPUTS).items()
    )
    features_df = accidents.selectExpr(
        "id", f"array({', '.join(scaled_exprs)}) AS inputs"
    )
    layers = DenseLayerStack((n_features, 64, n_features))
    with Blocks.pack(
        features_df, ["id"], {"x": col("inputs").cast("array<float>")}
    ) as blocks:
        network = layers.export(
            train(SupervisedObjective(layers, "reconstruct"), blocks, schedule).params
        )
    squared_error_sql = " + ".join(
        f"pow(inputs[{i}] - reconstruction[{i}], 2)" for i in range(n_features)
    )
    reconstructed = features_df.withColumn(
        "reconstruction",
        map_vectors(lambda inputs: sigmoid(network.scores(inputs)), "inputs"),
    )
    return reconstructed.withColumn(
        "error", expr(f"({squared_error_sql}) / {n_features}")
    )


def learn_latent_distribution(
    spark: SparkSession, tables: str, schedule: TrainingSchedule = ENCODER_SCHEDULE
) -> DataFrame:
    """Train a variational autoencoder on the measurements, and sample a similar record for each accident.

    ``z_mean`` and ``z_log_var`` parameterize the accident's latent Gaussian, ``z`` is a reproducible sample from it,
    and the ``similar`` struct holds the measurements decoded from that sample, in their original units.
    """
    accidents = read_table(spark, tables, "accidents")
    preprocessor = Preprocessor.fit(accidents, MEASURE_COLUMNS)
    features_df = preprocessor.transform(accidents, ["id"]).select("id", "features")
    model = Variational.of(len(MEASURE_COLUMNS), hidden=64, latent=LATENT_DIM)
    with Blocks.pack(
        features_df, ["id"], {"x": col("features").cast("array<float>")}
    ) as blocks:
        params = train(model, blocks, schedule).params
    encoder = model.encoder.export(params)
    decoder = model.decoder.export(params)

    def encode_sample_decode(inputs: np.ndarray) -> np.ndarray:
        measurements, noise = np.split(inputs, [len(MEASURE_COLUMNS)], 1)
        mean, log_variance = np.split(encoder.scores(measurements), 2, 1)
        log_variance = log_variance.clip(-MAX_LOG_VARIANCE, MAX_LOG_VARIANCE)
        sample = mean + np.exp(log_variance / 2) * noise
        return np.hstack([mean, log_variance, sample, decoder.scores(sample)])

    inputs = concat("features", random_normal_array(["id"], LATENT_DIM, SEED, "latent"))
    latent_exprs = (
        f"slice(result, {i * LATENT_DIM + 1}, {LATENT_DIM}) AS {name}"
        for i, name in enumerate(("z_mean", "z_log_var", "z"))
    )
    decoded_exprs = (
        f"result[{i}] * {number(feature.scale)} + {number(feature.mean)} AS {quoted(feature.name)}"
        for i, feature in enumerate(preprocessor.features, 3 * LATENT_DIM)
    )
    results = ensure_min_partitions(features_df).withColumn(
        "result", map_vectors(encode_sample_decode, inputs)
    )
    return results.selectExpr(
        "id", *latent_exprs, f"struct({', '.join(decoded_exprs)}) AS similar"
    )


def photo_vector_components(spark: SparkSession, tables: str) -> DataFrame:
    """Project the reports' valid photo vectors onto their first two principal components."""
    reports = filter_valid_photo_vectors(read_table(spark, tables, "accident_reports"))
    pc1, pc2 = fit_pca_projections(reports, "photo_vector", PHOTO_VECTOR_DIM, 2)
    return reports.select("report_id", pc1.alias("pc1"), pc2.alias("pc2"))
