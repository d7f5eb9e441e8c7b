"""Insurance plan rating prediction and recommendations using matrix factorization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from crashcast.models.factors import RATING_KEY, Factorization, get_latest_ratings
from crashcast.operators.splits import with_holdout
from crashcast.sources.tables import read_table
from crashcast.workspace import materialize, resolve_output_dir

__all__ = ["predict_plan_ratings", "predict_later_ratings", "recommend_plans"]


def _load_latest_ratings(spark: SparkSession, tables: str) -> DataFrame:
    return materialize(get_latest_ratings(read_table(spark, tables, "plan_ratings")))


def predict_plan_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a matrix factorization model and predict ratings for both the training split and a 20% holdout."""
    ratings = with_holdout(_load_latest_ratings(spark, tables), RATING_KEY)
    return Factorization.fit(ratings.filter("split = 'train'")).predict(ratings)


def predict_ratings(pairs: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted`` to (driver, plan) pairs using a saved model; null if either has no latent factors."""
    return Factorization.load(pairs.sparkSession, model_path).predict(pairs)


def predict_later_ratings(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    cutoff: str = "2023-07-01",
) -> DataFrame:
    """Train on ratings before the cutoff, save to ``model``, and reload it to predict ratings from the cutoff on."""
    ratings = read_table(spark, tables, "plan_ratings")
    is_earlier = col("rated_at") < lit(cutoff).cast("timestamp_ntz")
    earlier, later = (
        materialize(get_latest_ratings(ratings.filter(cond)))
        for cond in (is_earlier, ~is_earlier)
    )
    model = Factorization.fit(earlier)
    path = f"{resolve_output_dir(spark, output, 'factors')}/model"
    model.save(path)

    later = later.join(
        earlier.withColumnRenamed("rating", "earlier"), list(RATING_KEY), "left"
    )
    pairs = materialize(
        later.select(*RATING_KEY, "rating", isnotnull("earlier").alias("rated_before"))
    )
    return predict_ratings(
        materialize(model.predict(pairs).withColumnRenamed("predicted", "before_save")),
        path,
    )


def recommend_plans(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """Return each driver's top ``n`` unrated plans by predicted rating."""
    ratings = _load_latest_ratings(spark, tables)
    return Factorization.fit(ratings).recommend(ratings, n)
