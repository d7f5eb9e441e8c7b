"""Near-duplicate embedding detection using binary quantization of randomly rotated vectors (Gao and Long, 2024).

A vector's code is the sign bits of its rotated unit vector, and its correction factor is the cosine between the two.
Dividing a code's inner product with another vector by the factor gives an unbiased estimate of their cosine similarity,
and the factor also bounds the error. Only pairs whose upper bound reaches the threshold are verified exactly.

Candidates come from random-hyperplane LSH, with enough bands to reach the target recall. Buckets are first filtered
using only the quantized vectors; full vectors are joined in only for the remaining candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    struct,
    when,
    xxhash64,
)

from crashcast.llm.batches import (
    batch_builder,
    matrix_to_binary,
    binary_to_matrix,
    lists_to_matrix,
)
from crashcast.llm.corpus import id_to_rank, checkpoint_and_clean_shuffle
from crashcast.llm.links import (
    component_report,
    count_links,
    deduplicate_by_digest,
    linked_members,
    with_block_counts,
    with_components,
)
from crashcast.llm.words import mix64

CODE_COLUMNS = ("code", "factor", "coarse", "step")
CODE_SCHEMA = "node long, code binary, factor float, coarse binary, step float, buckets array<long>"
BUCKET_VECTORS = 512
BLOCK_VECTORS = 1024
VALUES_PER_BATCH = 1 << 20
ROUNDING_ERROR = 1e-4


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities between rows. Scaling by powers of two is exact and prevents overflow."""
    left, right = (
        np.ldexp(
            side.astype(np.float64), -np.frexp(np.abs(side).max(1, keepdims=True))[1]
        )
        for side in (left, right)
    )
    return (
        left @ right.T / np.sqrt(np.outer((left * left).sum(1), (right * right).sum(1)))
    )


def random_rotation(dim: int, seed: int) -> np.ndarray:
    """Sample an orthogonal matrix uniformly at random."""
    q, r = np.linalg.qr(np.random.default_rng([seed, dim]).normal(size=(dim, dim)))
    return q * np.sign(np.diag(r))


def quantize(vectors: np.ndarray, rotation: np.ndarray) -> dict[str, pa.Array]:
    """Quantize each rotated unit vector to a binary ``code`` with its ``factor``, and int8 ``coarse`` with its ``step``."""
    rotated = _l2_normalize(vectors) @ rotation
    steps = np.abs(rotated).max(1) / 127
    return {
        "code": matrix_to_binary(np.packbits(rotated > 0, axis=1)),
        "factor": pa.array(np.abs(rotated).sum(1) / math.sqrt(len(rotation))),
        "coarse": matrix_to_binary(np.rint(rotated / steps[:, None]).astype(np.int8)),
        "step": pa.array(steps),
    }


def estimate_cosines(
    quantized: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute unbiased cosine estimates from the ``left`` rows' binary codes and the ``right`` rows' int8 vectors."""
    coarse = binary_to_matrix(quantized["coarse"]).view(np.int8)
    dim = coarse.shape[1]
    signs = (
        np.unpackbits(
            binary_to_matrix(quantized["code"])[left], axis=1, count=dim
        ).astype(np.float32)
        * 2
        - 1
    )
    corrected = signs / (quantized["factor"].to_numpy()[left, None] * math.sqrt(dim))
    return corrected @ (coarse[right] * quantized["step"].to_numpy()[right, None]).T


@dataclass(frozen=True)
class CodeSearch:
    """Search for pairs with cosine similarity >= ``threshold``.

    A pair at the threshold shares a bucket with probability ``recall``, and more similar pairs do so more often. A pair
    is pruned only if its estimate is more than ``confidence`` standard errors below the threshold.
    """

    threshold: float = 0.95
    recall: float = 0.999
    confidence: float = 4.0
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("The threshold and the recall must be between 0 and 1")

    def bands(self, n_vectors: int, bucket_vectors: int) -> tuple[int, int]:
        """Return the number of LSH bands and bits per band for the target recall and approximate bucket size."""
        n_bits = max(1, math.ceil(math.log2(max(n_vectors, 1) / bucket_vectors)))
        p_collision = (1 - math.acos(self.threshold) / math.pi) ** n_bits
        return math.ceil(math.log(1 - self.recall, 1 - p_collision)), n_bits

    def encode(self, nodes: DataFrame, n_bands: int, n_bits: int) -> DataFrame:
        """Return each ``node`` with the ``quantize`` columns and its LSH ``buckets``, one per band."""
        build = batch_builder(CODE_SCHEMA)

        def assign_buckets(vectors: np.ndarray) -> pa.Array:
            rng = np.random.default_rng([self.seed, vectors.shape[1], 1])
            signs = (
                _l2_normalize(vectors)
                @ rng.normal(size=(vectors.shape[1], n_bands * n_bits))
                > 0
            )
            signatures = signs.reshape(-1, n_bands, n_bits) @ (
                1 << np.arange(n_bits, dtype=np.uint64)
            )
            keys = mix64(
                signatures + rng.integers(2**64, size=n_bands, dtype=np.uint64)
            )
            return pa.FixedSizeListArray.from_arrays(
                keys.view(np.int64).ravel(), n_bands
            )

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                dims = pc.list_value_length(batch["vector"]).to_numpy()
                for dim in np.unique(dims).tolist():
                    same_dim_rows = batch.filter(dims == dim)
                    rotation = random_rotation(dim, self.seed)
                    for chunk in pa.table(same_dim_rows).to_batches(
                        VALUES_PER_BATCH // dim + 1
                    ):
                        vectors = lists_to_matrix(chunk["vector"])
                        yield build(
                            {
                                "node": chunk["node"],
                                **quantize(vectors, rotation),
                                "buckets": assign_buckets(vectors),
                            }
                        )

        return nodes.select("node", "vector").mapInArrow(encode_partition, CODE_SCHEMA)

    def may_link(
        self, tile: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose upper confidence bound reaches the threshold."""
        factors = tile["factor"].to_numpy()[left]
        dim = len(tile["coarse"][0].as_py())
        # A code's error is orthogonal to its vector, so it scales with the sine of the pair's angle at the threshold.
        code_errors = (
            np.sqrt(
                (1 - self.threshold**2)
                * np.maximum(1 - factors**2, 0)
                / max(dim - 1, 1)
            )
            / factors
        )
        step_errors = tile["step"].to_numpy().max() / math.sqrt(12) / factors
        cutoffs = (
            self.threshold
            - self.confidence * (code_errors + step_errors)
            - ROUNDING_ERROR
        )
        return estimate_cosines(tile, left, right) >= cutoffs[:, None]

    def links(self, tile: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Verify ``may_link`` candidates by exact cosine. A pair counts only in the first band where it collides."""
        is_linked = self.may_link(tile, left, right)
        buckets = lists_to_matrix(tile["buckets"])
        for earlier_band in range(buckets[0].tolist().index(tile["group"][0].as_py())):
            is_linked &= (
                buckets[left, earlier_band, None] != buckets[right, earlier_band]
            )
        left_mask = is_linked.any(1)
        right_mask = is_linked.any(0)
        vectors = lists_to_matrix(tile["vector"])
        is_linked[np.ix_(left_mask, right_mask)] &= (
            cosine_similarities(vectors[left[left_mask]], vectors[right[right_mask]])
            >= self.threshold
        )
        return is_linked


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    search: CodeSearch = CodeSearch(),
    *,
    bucket_vectors: int = BUCKET_VECTORS,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Cluster (``vec_id``, ``embedding``) rows, returning ``n_links``, ``component_id`` (minimum id) and ``kept``.

    Cosine similarity uses double precision, and the threshold is inclusive. Vectors that are null, empty or zero, or
    contain a null or non-finite value, are never linked; nor are vectors of different dimensions. Duplicate rows link
    to each other, and null ids sort last. Empty input gives empty output, and other columns are ignored. Buckets of
    any size are compared in full, in blocks of about ``block_vectors``.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    digest = struct(
        *(xxhash64(lit(half), "embedding").alias(half) for half in ("low", "high"))
    )
    rows = embeddings.select(
        id_to_rank("vec_id").alias("rank"),
        when(is_valid, digest).alias("digest"),
        col("embedding").alias("vector"),
    )
    nodes = deduplicate_by_digest(rows)
    codes = checkpoint_and_clean_shuffle(
        search.encode(nodes, *search.bands(nodes.count(), bucket_vectors))
    )

    block_fraction = lit(1 / block_vectors)
    members = codes.select("node", *CODE_COLUMNS, explode("buckets").alias("group"))
    candidates = checkpoint_and_clean_shuffle(
        linked_members(with_block_counts(members, block_fraction), search.may_link)
    )
    candidate_vectors = (
        with_block_counts(candidates, block_fraction)
        .join(codes, "node")
        .join(nodes.drop("digest", "rank"), "node")
    )
    clustered = with_components(
        rows.drop("vector"), nodes, count_links(candidate_vectors, search.links)
    )
    return component_report(clustered, "vec_id", "component_id")
