"""Feature ranking and selection based on random forest importances."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from crashcast.functions.sql import array
from crashcast.models.blocks import Blocks
from crashcast.models.checkpoints import Checkpoints
from crashcast.models.forest import ForestSettings, impurity_shares
from crashcast.models.trees import TreeEnsemble

Importances = Mapping[str, float]


def compute_forest_importances(
    df: DataFrame,
    feature_names: Sequence[str],
    n_rows: int,
    settings: ForestSettings = ForestSettings(),
    *,
    checkpoints: str | None = None,
) -> dict[str, float]:
    """Compute normalized impurity-based importances from a forest that predicts ``severity`` from ``features``.

    If a ``checkpoints`` path is given, the result is saved there and reused when the settings and data match.
    """
    if not n_rows:
        return dict.fromkeys(feature_names, 0.0)
    columns = {"x": col("features").cast("array<float>"), "y": col("severity")}
    with Blocks.pack(df, ["id"], columns, n_rows=n_rows, seed=settings.seed) as blocks:
        checkpoint_store = checkpoints and Checkpoints(
            df.sparkSession, checkpoints, repr(settings), blocks.checksums()
        )
        if checkpoint := checkpoint_store and checkpoint_store.load():
            importances = checkpoint[0]["shares"]
        else:
            importances = impurity_shares(blocks, settings)
            if checkpoint_store:
                checkpoint_store.save({"shares": importances})
    return dict(zip(feature_names, importances.tolist()))


def rank_features(importances: Importances) -> list[str]:
    """Sort feature names by descending importance, breaking ties by name."""
    return sorted(importances, key=lambda name: (-importances[name], name))


def select_top_features(importances: Importances, n: int) -> dict[str, float]:
    """Return the ``n`` most important features, in order of importance."""
    return {name: importances[name] for name in rank_features(importances)[:n]}


def select_features_above_mean(importances: Importances) -> dict[str, float]:
    """Return the features with at least mean importance, in their original order."""
    # Cap at the maximum, since floating-point rounding can push the mean of equal values above all of them.
    mean = min(
        math.fsum(importances.values()) / len(importances), max(importances.values())
    )
    return {
        name: importance
        for name, importance in importances.items()
        if importance >= mean
    }


def slice_features(
    feature_names: Sequence[str], selected_names: Iterable[str]
) -> Column:
    """Select ``selected_names``, in order, from the ``features`` vector whose entries are ``feature_names``."""
    return expr(
        array(f"features[{feature_names.index(name)}]" for name in selected_names)
    )


def build_tree_importance_rows(
    trees: TreeEnsemble, feature_names: Sequence[str], n_top: int = 5
) -> list[tuple]:
    """Return a (name, split count, importance, rank, top-N flag) tuple for each feature of the boosted trees."""
    importances = dict(
        zip(feature_names, trees.importances(len(feature_names)).tolist())
    )
    split_counts = dict(
        zip(feature_names, trees.split_counts(len(feature_names)).tolist())
    )
    ranked = enumerate(rank_features(importances), 1)
    return [
        (name, split_counts[name], importances[name], rank, rank <= n_top)
        for rank, name in ranked
    ]
