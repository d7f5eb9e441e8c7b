"""Feature extraction for witness reports: token embeddings, photo vectors, pixels and pairwise differences."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, posexplode

from crashcast.functions.vectors import array_from_template, is_finite_vector
from crashcast.operators.joins import lookup, estimate_vector_table_bytes

PHOTO_SIDE = 12
PHOTO_PIXELS = PHOTO_SIDE**2
MAX_GREY = 255
PHOTO_VECTOR_DIM = 16
EMBEDDING_DIM = 64
N_SCENES = 4

# 3x3 convolution filters for horizontal, vertical and both diagonal edges, and for local brightness.
_CONV_FILTERS = (
    np.array(
        [
            [[1, 1, 1], [0, 0, 0], [-1, -1, -1]],
            [[1, 0, -1], [1, 0, -1], [1, 0, -1]],
            [[0, 1, 1], [-1, 0, 1], [-1, -1, 0]],
            [[1, 1, 0], [1, 0, -1], [0, -1, -1]],
            [[1, 1, 1], [1, 1, 1], [1, 1, 1]],
        ]
    )
    / 6
)
_POOLED_SIDE = (PHOTO_SIDE - 2) // 2
N_PHOTO_FEATURES = len(_CONV_FILTERS) * _POOLED_SIDE**2


def filter_valid_photo_vectors(reports_df: DataFrame) -> DataFrame:
    """Keep reports whose photo vector is complete and finite."""
    return reports_df.filter(is_finite_vector("photo_vector", PHOTO_VECTOR_DIM))


def filter_valid_photos(reports_df: DataFrame) -> DataFrame:
    """Keep reports whose photo has the expected pixel count and only valid greyscale values."""
    return reports_df.filter(
        f"size(photo) = {PHOTO_PIXELS} AND forall(photo, grey -> grey BETWEEN 0 AND {MAX_GREY})"
    )


def photo_features(pixels: np.ndarray) -> np.ndarray:
    """Normalize each photo for exposure and return its absolute filter responses with 2x2 max pooling."""
    centred = pixels - pixels.mean(1, keepdims=True)
    images = (centred / (centred.std(1, keepdims=True) + 1)).reshape(
        -1, PHOTO_SIDE, PHOTO_SIDE
    )
    responses = np.abs(
        np.tensordot(
            sliding_window_view(images, (3, 3), (1, 2)), _CONV_FILTERS, ((3, 4), (1, 2))
        )
    )
    pooled = responses.reshape(
        -1, _POOLED_SIDE, 2, _POOLED_SIDE, 2, len(_CONV_FILTERS)
    ).max((2, 4))
    return pooled.reshape(len(pixels), N_PHOTO_FEATURES) - 1


def fuse_modalities(reports_df: DataFrame, embeddings_df: DataFrame) -> DataFrame:
    """Concatenate each report's mean token embedding and photo vector as ``features``.

    Only tokens with a valid embedding are averaged and counted in ``n_tokens``.
    """
    valid_df = filter_valid_photo_vectors(reports_df)
    tokens_df = valid_df.select(
        "report_id", posexplode("token_ids").alias("pos", "token")
    ).filter("token != 0")
    token_embeddings_df = lookup(
        tokens_df.withColumn("vec_id", col("token").cast("bigint")),
        embeddings_df.filter(is_finite_vector("embedding", EMBEDDING_DIM)),
        ["vec_id"],
        table_bytes=estimate_vector_table_bytes(embeddings_df.count(), EMBEDDING_DIM),
        row_key=["report_id", "pos"],
    )
    mean_embeddings_df = token_embeddings_df.groupBy("report_id").agg(
        count("*").cast("int").alias("n_tokens"),
        array_from_template(
            "sum(double(embedding[{i}])) / count(*)", EMBEDDING_DIM
        ).alias("mean"),
    )
    return valid_df.join(mean_embeddings_df, "report_id", "left").selectExpr(
        "report_id",
        "zeroifnull(n_tokens) AS n_tokens",
        f"concat(coalesce(mean, array_repeat(0D, {EMBEDDING_DIM})), photo_vector) AS features",
    )


def with_vector_differences(pairs_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Keep pairs where both reports have a valid photo vector, and add the vectors' absolute ``difference``."""
    vectors_df = filter_valid_photo_vectors(reports_df)
    table_bytes = estimate_vector_table_bytes(reports_df.count(), PHOTO_VECTOR_DIM)
    joined_df = pairs_df
    for side in ("a", "b"):
        lookup_df = vectors_df.selectExpr(
            f"report_id AS report_{side}", f"photo_vector AS vector_{side}"
        )
        joined_df = lookup(
            joined_df,
            lookup_df,
            [f"report_{side}"],
            table_bytes=table_bytes,
            row_key=["pair_id"],
            key_counts_from=pairs_df,
        )
    difference = array_from_template(
        "abs(vector_a[{i}] - vector_b[{i}])", PHOTO_VECTOR_DIM
    )
    return joined_df.select(*pairs_df.columns, difference.alias("difference"))
