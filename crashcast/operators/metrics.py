"""Classification metrics per group.

Metrics are computed from scored rows: the group columns, the true ``severity`` and the ``probabilities`` array.
For a model whose ``classes`` differ from the default four, ``severity`` is the 1-based index of the true class.
Rows are pre-aggregated to counts within each task, so a skewed group costs no more to shuffle than any other.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    isnotnull,
    lit,
    posexplode,
    when,
)

from crashcast.functions.probabilities import (
    is_severity_probability_array,
    cross_entropy,
    argmax_level,
)
from crashcast.operators.cleaning import labelled
from crashcast.operators.ranking import with_running_total
from crashcast.schema import SEVERITIES
from crashcast.session import run_concurrently
from crashcast.workspace import materialize

# Maps each of the two ensemble models to its probability column.
ENSEMBLE_MEMBERS = {"network": "network", "trees": "trees"}
# Resolution of the histogram used for the AUC bounds, in buckets per unit of log-odds.
_BUCKETS_PER_LOGIT = 128
_MAX_LOGIT = 750.0


def unpivot_by_model(
    df: DataFrame,
    keep_cols: Sequence[str],
    models: Mapping[str, str] = ENSEMBLE_MEMBERS,
) -> DataFrame:
    """Unpivot to one row per input row and model, with ``keep_cols``, ``model`` and ``probabilities``."""
    probability_cols = (col(column).alias(model) for model, column in models.items())
    return df.select(*keep_cols, *probability_cols).unpivot(
        list(keep_cols), list(models), "model", "probabilities"
    )


def get_valid_scores(log_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot a prediction log by model, dropping unknown severities and invalid probability arrays."""
    return unpivot_by_model(labelled(log_df), [*keep_cols, "severity"]).filter(
        is_severity_probability_array("probabilities")
    )


def tally(
    scored_df: DataFrame, group_cols: Sequence[str], n_classes: int = len(SEVERITIES)
) -> DataFrame:
    """Aggregate each group into ``n_rows``, the total ``loss`` and the confusion matrix ``cells``.

    Rows with a null severity are not counted, but their group still appears in the output.
    """
    predictions_df = scored_df.select(
        *group_cols,
        "severity",
        argmax_level("probabilities").alias("predicted"),
        when(isnotnull("severity"), cross_entropy("probabilities", "severity")).alias(
            "loss"
        ),
    )
    counts_df = predictions_df.groupBy(*group_cols, "severity", "predicted").agg(
        count("severity").alias("n"), F.sum("loss").alias("loss")
    )
    levels = range(1, n_classes + 1)
    matrix_rows = (
        ", ".join(
            f"sum(IF(severity = {actual} AND predicted = {predicted}, n, 0))"
            for predicted in levels
        )
        for actual in levels
    )
    cells = expr(f"array({', '.join(f'array({row})' for row in matrix_rows)})")
    return counts_df.groupBy(*group_cols).agg(
        F.sum("n").alias("n_rows"), F.sum("loss").alias("loss"), cells.alias("cells")
    )


def build_confusion_matrix(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Explode each group's confusion matrix into one row per cell, including zero counts."""
    matrix_rows_df = counts_df.select(
        *group_cols, posexplode("cells").alias("true", "counts")
    )
    cells_df = matrix_rows_df.select(
        *group_cols, "true", posexplode("counts").alias("guess", "n_rows")
    )
    return cells_df.selectExpr(
        *group_cols, "`true` + 1 AS severity", "guess + 1 AS predicted", "n_rows"
    )


def _with_class_metrics(counts_df: DataFrame, classes: Sequence[int]) -> DataFrame:
    """Add ``accuracy`` and ``classes``, the metrics for each severity that occurs as a label or prediction."""

    def build_class_metrics_sql(i: int) -> str:
        true_positives = f"cells[{i}][{i}]"
        support = (
            "(" + " + ".join(f"cells[{i}][{j}]" for j in range(len(classes))) + ")"
        )
        n_predicted = (
            "(" + " + ".join(f"cells[{j}][{i}]" for j in range(len(classes))) + ")"
        )
        return f"""IF({support} + {n_predicted} = 0, NULL, struct(
            '{classes[i]}' AS entry,
            {true_positives} / greatest({n_predicted}, 1) AS precision,
            {true_positives} / greatest({support}, 1) AS recall,
            2 * {true_positives} / greatest({support} + {n_predicted}, 1) AS f1,
            {support} AS support))"""

    class_indices = range(len(classes))
    return counts_df.selectExpr(
        "*",
        f"try_divide({' + '.join(f'cells[{i}][{i}]' for i in class_indices)}, n_rows) AS accuracy",
        f"array_compact(array({', '.join(map(build_class_metrics_sql, class_indices))})) AS classes",
    )


def _weighted_average_sql(metric: str) -> str:
    return f"try_divide(aggregate(classes, 0D, (total, c) -> total + c.{metric} * c.support), n_rows)"


def _macro_average_sql(metric: str) -> str:
    return f"try_divide(aggregate(classes, 0D, (total, c) -> total + c.{metric}), size(classes))"


def summarize_metrics(
    counts_df: DataFrame, group_cols: Sequence[str], classes: Sequence[int] = SEVERITIES
) -> DataFrame:
    """Return ``n_rows``, ``accuracy``, ``log_loss`` and the support-weighted ``f1_weighted`` for each group."""
    return _with_class_metrics(counts_df, classes).selectExpr(
        *group_cols,
        "n_rows",
        "accuracy",
        "try_divide(loss, n_rows) AS log_loss",
        f"{_weighted_average_sql('f1')} AS f1_weighted",
    )


def build_classification_report(
    counts_df: DataFrame, group_cols: Sequence[str], classes: Sequence[int] = SEVERITIES
) -> DataFrame:
    """Return precision, recall, F1 and support per severity, then accuracy and the macro and weighted averages."""
    summary_builders = {
        "accuracy": lambda _: "accuracy",
        "macro avg": _macro_average_sql,
        "weighted avg": _weighted_average_sql,
    }
    entries = ", ".join(
        f"struct('{entry}' AS entry, {build_sql('precision')} AS precision, {build_sql('recall')} AS recall, "
        f"{build_sql('f1')} AS f1, n_rows AS support)"
        for entry, build_sql in summary_builders.items()
    )
    return _with_class_metrics(counts_df.filter("n_rows > 0"), classes).selectExpr(
        *group_cols, f"inline(concat(classes, array({entries})))"
    )


def _explode_one_vs_rest(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Explode each row into one per ``severity``, with its ``score`` and a ``positive`` flag for the true class."""
    exploded_df = scored_df.select(
        *group_cols, col("severity").alias("truth"), posexplode("probabilities")
    )
    return exploded_df.selectExpr(
        *group_cols,
        "pos + 1 AS severity",
        "col AS score",
        "truth = pos + 1 AS positive",
    )


def _class_count_aggs() -> list[Column]:
    return [
        count_if("positive").alias("positives"),
        count_if(~col("positive")).alias("negatives"),
    ]


def _auc_from_pair_counts(negatives_below_sql: str) -> Column:
    n_pairs_sql = "double(sum(positives)) * sum(negatives)"
    return expr(
        f"try_divide(sum(double(positives) * ({negatives_below_sql})), {n_pairs_sql})"
    )


def _class_total_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("positives", "negatives")]


def exact_auc(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact one-vs-rest ``auc`` per group and severity.

    The AUC is the fraction of positive-negative pairs that are ranked correctly, with ties counting half.
    It is derived from a running count over the distinct scores, which avoids generating the pairs.
    """
    class_keys = [*group_cols, "severity"]
    score_counts_df = (
        _explode_one_vs_rest(scored_df, group_cols)
        .groupBy(*class_keys, "score")
        .agg(*_class_count_aggs())
    )
    ranked_df = with_running_total(
        score_counts_df, class_keys, ["score"], col("negatives")
    )
    return ranked_df.groupBy(*class_keys).agg(
        *_class_total_aggs(),
        _auc_from_pair_counts("before + negatives / 2").alias("auc"),
    )


def mean_auc(
    auc_df: DataFrame, group_cols: Sequence[str], n_classes: int = len(SEVERITIES)
) -> DataFrame:
    """Return each group's macro-averaged AUC as ``roc_auc``, or null if any class AUC is null."""
    return auc_df.groupBy(*group_cols).agg(
        when(count("auc") == n_classes, avg("auc")).alias("roc_auc")
    )


def bounded_auc(
    scored_df: DataFrame, group_cols: Sequence[str], max_gap: float = 0.01
) -> DataFrame:
    """Approximate ``exact_auc`` with guaranteed bounds ``auc_low`` and ``auc_high`` from a fixed-size histogram.

    Buckets have equal width in log-odds to separate scores near 0 or 1. Only pairs within a bucket of unequal
    scores are uncertain. Falls back to the exact AUC if any bounds are more than ``max_gap`` apart.
    """
    class_keys = [*group_cols, "severity"]
    logit = expr(
        f"CASE WHEN score <= 0 THEN -{_MAX_LOGIT} WHEN score >= 1 THEN {_MAX_LOGIT} "
        "ELSE ln(score) - log1p(-score) END"
    )
    preceding_window = (
        Window.partitionBy(*class_keys)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bounds_df = materialize(
        _explode_one_vs_rest(scored_df, group_cols)
        .groupBy(*class_keys, floor(logit * _BUCKETS_PER_LOGIT).alias("bucket"))
        .agg(*_class_count_aggs(), (F.min("score") == F.max("score")).alias("tied"))
        .withColumn(
            "before", coalesce(F.sum("negatives").over(preceding_window), lit(0))
        )
        .groupBy(*class_keys)
        .agg(
            *_class_total_aggs(),
            _auc_from_pair_counts("before + IF(tied, negatives / 2, 0)").alias(
                "auc_low"
            ),
            _auc_from_pair_counts("before + IF(tied, negatives / 2, negatives)").alias(
                "auc_high"
            ),
        )
    )
    if bounds_df.filter(col("auc_high") - col("auc_low") > max_gap).isEmpty():
        return bounds_df
    return (
        exact_auc(scored_df, group_cols)
        .withColumn("auc_high", col("auc"))
        .withColumnRenamed("auc", "auc_low")
    )


def build_evaluation_report(
    scored_df: DataFrame, classes: Sequence[int] = SEVERITIES
) -> dict[str, dict]:
    """Collect summary metrics, mean AUC, classification report and confusion matrix into a dict per ``model``."""
    group_cols = ["model"]
    counts_df = materialize(tally(scored_df, group_cols, len(classes)))
    metric_dfs = (
        summarize_metrics(counts_df, [*group_cols, "cells"], classes).withColumnRenamed(
            "cells", "confusion_matrix"
        ),
        mean_auc(exact_auc(scored_df, group_cols), group_cols, len(classes)),
        build_classification_report(counts_df, group_cols, classes),
    )
    summaries, aucs, entries = run_concurrently(
        scored_df.sparkSession, *(df.collect for df in metric_dfs)
    )
    report = {row.model: {"classes": {}} for row in summaries}
    for values in (row.asDict() for row in summaries + aucs):
        report[values.pop("model")].update(values)
    for values in (row.asDict() for row in entries):
        report[values.pop("model")]["classes"][values.pop("entry")] = values
    return report
