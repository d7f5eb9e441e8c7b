"""Model evaluation jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count, expr, inline, struct

from crashcast.functions.probabilities import (
    is_severity_probability_array,
    cross_entropy,
    argmax_level,
)
from crashcast.functions.vectors import array_from_template
from crashcast.models.deployed import load_deployed
from crashcast.operators import metrics
from crashcast.operators.cleaning import labelled
from crashcast.operators.features import BASIC, ROBUST
from crashcast.schema import SEVERITIES
from crashcast.sources.store import save_table
from crashcast.sources.tables import read_table
from crashcast.workspace import (
    resolve_output_dir,
    create_local_dataframe,
    ensure_min_partitions,
)

__all__ = [
    "evaluate_models",
    "confusion_matrix",
    "classification_report",
    "class_auc",
    "approx_class_auc",
    "metrics_by_city",
    "tune_ensemble_weight",
    "backtest_saved_models",
]

_MODEL_KEY = ["model"]


def _read_valid_scores(
    spark: SparkSession, tables: str, *extra_columns: str
) -> DataFrame:
    return metrics.get_valid_scores(
        read_table(spark, tables, "model_scores"), *extra_columns
    )


def _aggregate_by_model(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the scores of each logged model, including models with no valid rows."""
    models = create_local_dataframe(
        spark, [(model,) for model in metrics.ENSEMBLE_MEMBERS], "model string"
    )
    return metrics.tally(
        _read_valid_scores(spark, tables).unionByName(models, allowMissingColumns=True),
        _MODEL_KEY,
    )


def _fill_missing_auc_rows(aucs: DataFrame) -> DataFrame:
    """Return an AUC row for each logged model and severity, including models with no valid rows."""
    model_classes = [
        (model, level) for model in metrics.ENSEMBLE_MEMBERS for level in SEVERITIES
    ]
    grid = create_local_dataframe(
        aucs.sparkSession, model_classes, "model string, severity int"
    )
    return grid.join(aucs, ["model", "severity"], "left").fillna(
        0, ["positives", "negatives"]
    )


def evaluate_models(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute accuracy, log loss, weighted F1 and mean AUC per logged model, and write them to ``metrics``."""
    summary = metrics.summarize_metrics(_aggregate_by_model(spark, tables), _MODEL_KEY)
    aucs = metrics.mean_auc(
        metrics.exact_auc(_read_valid_scores(spark, tables), _MODEL_KEY), _MODEL_KEY
    )
    return save_table(
        summary.join(aucs, _MODEL_KEY, "left"),
        f"{resolve_output_dir(spark, output, 'evaluation')}/metrics",
    )


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Count each logged model's predictions by true and predicted severity."""
    return metrics.build_confusion_matrix(
        _aggregate_by_model(spark, tables), _MODEL_KEY
    )


def classification_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report precision, recall, F1 and support per logged model and severity, with their averages."""
    return metrics.build_classification_report(
        metrics.tally(_read_valid_scores(spark, tables), _MODEL_KEY), _MODEL_KEY
    )


def class_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each logged model and severity."""
    return _fill_missing_auc_rows(
        metrics.exact_auc(_read_valid_scores(spark, tables), _MODEL_KEY)
    )


def approx_class_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate each AUC in a single scan without sorting, with guaranteed lower and upper bounds."""
    return _fill_missing_auc_rows(
        metrics.bounded_auc(_read_valid_scores(spark, tables), _MODEL_KEY)
    ).selectExpr(
        "model",
        "severity",
        "positives",
        "negatives",
        "(auc_low + auc_high) / 2 AS approx_auc",
        "auc_low",
        "auc_high",
    )


def metrics_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the logged models per state and city to find where they underperform."""
    group_keys = ["model", "state", "city"]
    return metrics.summarize_metrics(
        metrics.tally(_read_valid_scores(spark, tables, "state", "city"), group_keys),
        group_keys,
    )


def tune_ensemble_weight(spark: SparkSession, tables: str) -> DataFrame:
    """Grid search the network/trees ensemble weight in 10 percent steps, and flag the one with the lowest log loss."""
    scores = labelled(read_table(spark, tables, "model_scores"))
    blend_template = "network_percent / 100 * network[{i}] + (100 - network_percent) / 100 * trees[{i}]"
    results = (
        scores.filter(
            is_severity_probability_array("network")
            & is_severity_probability_array("trees")
        )
        .withColumn("network_percent", expr("explode(sequence(0, 100, 10))"))
        .withColumn("blended", array_from_template(blend_template, len(SEVERITIES)))
        .groupBy("network_percent")
        .agg(
            count("*").alias("n_rows"),
            avg((argmax_level("blended") == col("severity")).cast("double")).alias(
                "accuracy"
            ),
            avg(cross_entropy("blended", "severity")).alias("log_loss"),
        )
    )
    aggregated = results.agg(
        collect_list(struct("*")).alias("results"),
        F.min(struct("log_loss", "network_percent")).alias("best"),
    )
    is_best = col("network_percent") == col("best.network_percent")
    return (
        aggregated.select(inline("results"), "best")
        .withColumn("is_best", is_best)
        .drop("best")
    )


def backtest_saved_models(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest each deployed model against the recorded severities by year, in a single scan."""
    basic = load_deployed(spark, tables, BASIC)
    robust = load_deployed(spark, tables, ROBUST)
    accidents = ensure_min_partitions(
        labelled(read_table(spark, tables, "accidents")).filter(
            "start_time IS NOT NULL"
        )
    )
    scored = basic.predict(basic.prepare_accidents(accidents))
    scored = scored.select(*accidents.columns, col("probabilities").alias("basic"))
    scored = robust.predict(robust.prepare_accidents(scored))

    model_columns = {
        "basic": "basic",
        **metrics.ENSEMBLE_MEMBERS,
        "ensemble": "probabilities",
    }
    aggregated = metrics.tally(
        metrics.unpivot_by_model(scored, ["year", "severity"], model_columns),
        ["model", "year"],
    )
    majority_share = expr(
        "array_max(transform(cells, counts -> aggregate(counts, 0L, (a, b) -> a + b))) / n_rows"
    )
    summary = metrics.summarize_metrics(
        aggregated.withColumn("majority_share", majority_share),
        ["model", "year", "majority_share"],
    )
    return summary.select(
        "model", "year", "n_rows", "accuracy", "log_loss", "majority_share"
    )
