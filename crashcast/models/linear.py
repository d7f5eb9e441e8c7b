"""MLlib linear and logistic regression. Both fall back to a neutral constant prediction on empty training data."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from crashcast.functions.sql import array, number
from crashcast.functions.vectors import dot

NUM_HASH_FEATURES = 1 << 16


def fit_linear(
    train_df: DataFrame, features_col: str, label_col: str, reg_param: float = 1e-4
) -> Column:
    """Fit ridge regression on an array column and return the prediction expression for that column."""
    examples_df = train_df.select(
        array_to_vector(features_col).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    if examples_df.isEmpty():
        return lit(0.0)
    model = LinearRegression(solver="normal", regParam=reg_param).fit(examples_df)
    return (
        dot(features_col, expr(array(map(number, model.coefficients))))
        + model.intercept
    )


def fit_logistic(
    train_df: DataFrame, label_col: str, *, reg_param: float = 1e-3, max_iter: int = 30
) -> LogisticRegressionModel | None:
    """Fit logistic regression of a 0/1 label on the MLlib vector ``features``. Return ``None`` for empty input."""
    if train_df.isEmpty():
        return None
    # Declare both classes so the model stays binary even if the training data contains only one.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    estimator = LogisticRegression(
        regParam=reg_param, maxIter=max_iter, tol=1e-4, standardization=False
    )
    return estimator.fit(
        train_df.select(
            "features",
            col(label_col).cast("double").alias("label", metadata=label_metadata),
        )
    )


def with_probability(df: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add the positive-class ``probability`` from a ``fit_logistic`` model, or 0.5 if the model is ``None``."""
    if model is None:
        return df.withColumn("probability", lit(0.5))
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def with_term_vector(
    df: DataFrame, terms: Column, output_col: str, n_features: int = NUM_HASH_FEATURES
) -> DataFrame:
    """Add each row's L2-normalized binary term vector as ``output_col``.

    Terms are hashed into ``n_features`` buckets, so there is no vocabulary to fit, collect or broadcast, and no
    out-of-vocabulary terms. Increase ``n_features`` for larger vocabularies.
    """
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="_hashed", numFeatures=n_features, binary=True
    )
    hashed_df = hashing_tf.transform(df.withColumn("_terms", terms))
    normalized_df = (
        Normalizer(inputCol="_hashed", outputCol=output_col)
        .transform(hashed_df)
        .drop("_terms", "_hashed")
    )
    return normalized_df.withMetadata(
        output_col, {"ml_attr": {"num_attrs": n_features}}
    )
