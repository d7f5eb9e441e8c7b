"""Principal component analysis (PCA) of a vector column."""

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from crashcast.functions.sql import number
from crashcast.operators.preprocessing import measure


def fit_pca_projections(
    df: DataFrame, vector_col: str, n_features: int, k: int
) -> list[Column]:
    """Fit PCA and return expressions that project the mean-centred vector onto the top ``k`` components.

    Each component's sign is chosen so that its largest-magnitude loading is positive.
    """
    elements_df = df.selectExpr(
        *(f"{vector_col}[{i}] AS entry_{i}" for i in range(n_features))
    )
    column_stats = list(measure(elements_df, elements_df.columns).values())
    if not any(stats.deviation for stats in column_stats):
        return [lit(0.0)] * k
    centred_exprs = [
        f"({vector_col}[{i}] - {number(stats.mean)})"
        for i, stats in enumerate(column_stats)
    ]
    centred_df = df.select(
        array_to_vector(F.expr(f"array({', '.join(centred_exprs)})")).alias("centred")
    )
    components = (
        PCA(k=k, inputCol="centred", outputCol="projected")
        .fit(centred_df)
        .pc.toArray()
        .T
    )

    def build_projection(component: np.ndarray) -> Column:
        largest_loading = component[np.abs(component).round(12).argmax()]
        weights = map(number, component * np.sign(largest_loading))
        return F.expr(
            " + ".join(
                f"{expr} * {weight}" for expr, weight in zip(centred_exprs, weights)
            )
        )

    return [build_projection(component) for component in components]
