"""Matrix factorization of ratings with alternating least squares (ALS), and top-N recommendations."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from crashcast.errors import ModelError
from crashcast.functions.draws import random_normal_array
from crashcast.functions.vectors import dot, to_matrix
from crashcast.models.alternating import Side
from crashcast.models.saved import resolve_model_dir, needed
from crashcast.operators.joins import lookup, estimate_vector_table_bytes
from crashcast.operators.ranking import top_n_per_group
from crashcast.schema import SEED
from crashcast.session import run_concurrently
from crashcast.sources import files
from crashcast.sources.store import new_version
from crashcast.workspace import materialize, create_local_dataframe

RATING_KEY = ("driver_id", "plan_id")
# Approximate number of plans whose factors are sent to the tasks at a time.
CATALOGUE_CHUNK_SIZE = 100_000
# Approximate number of scores a task holds in memory at a time.
_SCORES_PER_BLOCK = 1 << 20


def get_latest_ratings(ratings_df: DataFrame) -> DataFrame:
    """Return the latest valid rating per rater and plan, breaking ties by the highest rating."""
    latest_rating = F.max(struct("rated_at", "rating"))["rating"]
    return (
        ratings_df.filter("rating BETWEEN 1 AND 5")
        .groupBy(*RATING_KEY)
        .agg(latest_rating.alias("rating"))
    )


@dataclass(frozen=True)
class Factorization:
    """Latent ``factors`` for each rater and plan. Their dot product is the predicted rating."""

    raters: DataFrame
    plans: DataFrame
    n_raters: int
    n_plans: int
    rank: int

    @classmethod
    def fit(
        cls,
        ratings_df: DataFrame,
        rank: int = 50,
        iterations: int = 10,
        reg_param: float = 0.1,
        seed: int = SEED,
    ) -> "Factorization":
        """Fit the factors with ALS. ``ratings_df`` must have one row per rater and plan and is read several times."""
        by_rater, by_plan = run_concurrently(
            ratings_df.sparkSession,
            lambda: Side.of(ratings_df, *RATING_KEY),
            lambda: Side.of(ratings_df, *RATING_KEY[::-1]),
        )
        initial_factors = transform(
            random_normal_array(["id"], rank, seed, "factors"),
            lambda x: F.abs(x) / rank**0.5,
        )
        plans_df = materialize(
            by_plan.ratings.select("id")
            .distinct()
            .withColumn("factors", initial_factors)
        )
        with by_rater.alternating_with(by_plan) as by_rater, by_plan.alternating_with(
            by_rater
        ) as by_plan:
            for iterations_left in reversed(range(iterations)):
                raters_df = by_rater.solve(plans_df, by_plan.n_ids, rank, reg_param)
                # Only the final iteration's rater factors are read more than once, so only those are materialized.
                raters_df = raters_df if iterations_left else materialize(raters_df)
                plans_df = materialize(
                    by_plan.solve(raters_df, by_rater.n_ids, rank, reg_param)
                )
        factor_dfs = (
            df.selectExpr(f"id AS {key}", "factors")
            for df, key in zip((raters_df, plans_df), RATING_KEY)
        )
        return cls(*factor_dfs, by_rater.n_ids, by_plan.n_ids, rank)

    def save(self, path: str) -> None:
        """Save the factors, keyed by ID, as a new version under ``path``."""
        spark = self.raters.sparkSession
        with new_version(spark, path) as model_dir:
            self.raters.write.parquet(f"{model_dir}/raters")
            self.plans.write.parquet(f"{model_dir}/plans")
            metadata = {
                "n_raters": self.n_raters,
                "n_plans": self.n_plans,
                "rank": self.rank,
            }
            files.write_json(spark, f"{model_dir}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Factorization":
        """Load the latest complete version under ``path``."""
        model_dir = resolve_model_dir(spark, path)
        metadata = files.read_json(spark, needed(spark, model_dir, "model.json"))
        factor_dfs = {
            name: spark.read.schema(f"{key} bigint, factors array<double>").parquet(
                needed(spark, model_dir, name)
            )
            for name, key in zip(("raters", "plans"), RATING_KEY)
        }
        for name, df in factor_dfs.items():
            if df.count() != metadata[f"n_{name}"]:
                raise ModelError(
                    f"The saved model in {model_dir} lacks some of its {name}"
                )
        return cls(**factor_dfs, **metadata)

    def predict(self, pairs_df: DataFrame) -> DataFrame:
        """Add a ``predicted`` rating to each rater-plan pair; null if either has no factors."""
        joined_df = pairs_df
        for key, factors_df, n_rows in zip(
            RATING_KEY, (self.raters, self.plans), (self.n_raters, self.n_plans)
        ):
            joined_df = lookup(
                joined_df,
                factors_df.withColumnRenamed("factors", f"{key}_factors"),
                [key],
                table_bytes=estimate_vector_table_bytes(n_rows, self.rank),
                row_key=RATING_KEY,
                how="left",
                key_counts_from=pairs_df,
            )
        return joined_df.select(
            *pairs_df.columns,
            dot(*(f"{key}_factors" for key in RATING_KEY)).alias("predicted"),
        )

    def recommend(
        self, ratings_df: DataFrame, n: int, chunk_size: int = CATALOGUE_CHUNK_SIZE
    ) -> DataFrame:
        """Return the top ``n`` unrated plans for each rater, with ``rank`` and ``score``.

        Each task scores batches of raters against the plan factors and emits only the top ``n`` per rater. A
        catalogue too large to send to the tasks at once is processed in chunks, keeping a running top ``n``.
        """

        def recommend_from_chunk(chunk_id: int) -> DataFrame:
            in_chunk = pmod(xxhash64("plan_id"), lit(n_chunks)) == chunk_id
            rated_df = ratings_df.groupBy("driver_id").agg(
                collect_list(when(in_chunk, col("plan_id"))).alias("rated")
            )
            return _recommend_top_plans(
                self.raters.join(rated_df, "driver_id"), self.plans.filter(in_chunk), n
            )

        n_chunks = self.n_plans // chunk_size + 1
        top_n_df = recommend_from_chunk(0)
        for chunk_id in range(1, n_chunks):
            candidates_df = top_n_df.unionByName(recommend_from_chunk(chunk_id))
            top_n_df = materialize(
                top_n_per_group(
                    candidates_df, ["driver_id"], [desc("score"), "plan_id"], n
                )
            )
        return top_n_df


def _recommend_top_plans(
    raters_df: DataFrame, plans_df: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` unrated plans per rater. ``plans_df`` must be small enough to collect to the driver."""
    schema = "driver_id bigint, rank int, plan_id bigint, score double"
    catalogue = plans_df.toArrow().sort_by("plan_id")
    if not len(catalogue):
        return create_local_dataframe(raters_df.sparkSession, [], schema)
    plan_ids = catalogue["plan_id"].to_numpy()
    plan_factors = to_matrix(catalogue["factors"])
    n, tile_rows = min(n, len(plan_ids)), max(_SCORES_PER_BLOCK // len(plan_ids), 1)

    def select_top_n(tile: pa.RecordBatch) -> pa.RecordBatch:
        scores = to_matrix(tile["factors"]) @ plan_factors.T
        rated_ids = tile["rated"].flatten().to_numpy()
        rater_idx = np.arange(len(tile)).repeat(
            tile["rated"].value_lengths().to_numpy()
        )
        rated_plan_idx = np.searchsorted(plan_ids, rated_ids).clip(
            max=len(plan_ids) - 1
        )
        in_catalogue = plan_ids[rated_plan_idx] == rated_ids
        scores[rater_idx[in_catalogue], rated_plan_idx[in_catalogue]] = -np.inf

        row_idx, plan_idx = np.nonzero(
            (scores >= np.partition(scores, -n, 1)[:, [-n]]) & (scores > -np.inf)
        )
        plan_idx = plan_idx[np.lexsort((plan_idx, -scores[row_idx, plan_idx], row_idx))]
        rank = (np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx) + 1).astype(
            np.int32
        )
        columns = {
            "driver_id": tile["driver_id"].take(row_idx),
            "rank": rank,
            "plan_id": plan_ids[plan_idx],
        }
        return pa.record_batch({**columns, "score": scores[row_idx, plan_idx]}).filter(
            rank <= n
        )

    def recommend_for_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                select_top_n(batch[start : start + tile_rows])
                for start in range(0, len(batch), tile_rows)
            )

    return raters_df.mapInArrow(recommend_for_partition, schema)
