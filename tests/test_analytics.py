"""Tests for the regression, forecasting, report, pattern, recommendation and graph jobs."""

import math
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from crashcast.models.alternating import Side
from crashcast.models.clusters import fit_centroids
from crashcast.models.factors import Factorization, get_latest_ratings
from crashcast.operators.reports import photo_features
from crashcast.plans import (
    durations,
    forecasting,
    forecasting_sql,
    patterns,
    recommendations,
    reports,
    roads,
)
from crashcast.schema import MEASURE_COLUMNS
from crashcast.session import StrategyThreshold
from crashcast.sources.tables import read_table
from tests.support import (
    LARGE_SCALE_CONF,
    Tables,
    assert_distributions,
    assert_holdout_fraction,
    auc,
    relative_rmse,
    frame,
    to_matrix,
    settings,
)


def test_duration_model_beats_mean_baseline(spark, medium):
    result = frame(durations.predict_duration(spark, medium.path)).merge(
        medium.frame("accidents")
    )
    assert_holdout_fraction(result.split)
    np.testing.assert_allclose(
        np.exp(result.target),
        (result.end_time - result.start_time).dt.total_seconds() / 60,
    )
    assert relative_rmse(result, "target") <= 0.9


def test_duration_prediction_intervals_are_calibrated_and_widen_for_outliers(
    spark, medium
):
    result = frame(durations.duration_uncertainty(spark, medium.path)).merge(
        medium.frame("accidents")
    )
    test = result[result.split == "test"]
    is_outlier = result.distance > result.distance.quantile(0.99)
    assert relative_rmse(result, "target") <= 0.9
    assert (
        0.9
        <= ((test.target - test.predicted).abs() <= 1.96 * test.total_sd).mean()
        <= 0.99
    )
    assert (result.model_sd > 0).all() and (result.total_sd > result.model_sd).all()
    assert result.model_sd[is_outlier].mean() > result.model_sd[~is_outlier].mean()


def test_temperature_forecast_beats_last_value_baseline_on_latest_readings(
    spark, medium
):
    windows = medium.sql(forecasting_sql.WEATHER_WINDOWS).to_pandas()
    result = frame(forecasting.forecast_temperature(spark, medium.path)).merge(windows)
    assert len(result) == len(windows) and list(result.last_value) == [
        history[-1][0] for history in result.history
    ]
    for _, readings in result.sort_values(["weather_timestamp", "reading_id"]).groupby(
        "station_id"
    ):
        n_test = math.ceil(len(readings) / 5)
        assert (
            list(readings.split)
            == ["train"] * (len(readings) - n_test) + ["test"] * n_test
        )
    test = result[result.split == "test"]
    assert ((test.predicted - test.target) ** 2).mean() < (
        (test.last_value - test.target) ** 2
    ).mean()


def test_forecasts_accident_counts_for_next_week(spark, medium):
    result = frame(forecasting.forecast_weekly_accidents(spark, medium.path))
    weekly_splits = (
        result.drop_duplicates(["week_start", "split"]).sort_values("week_start").split
    )
    assert_holdout_fraction(weekly_splits)
    assert (
        list(weekly_splits) == sorted(weekly_splits, reverse=True)
        and list(weekly_splits).count("future") == 1
    )
    assert (result.n_accidents.isna() == (result.split == "future")).all() and (
        result.predicted >= 0
    ).all()
    assert relative_rmse(result, "n_accidents") < 1


@pytest.mark.parametrize(
    "job, label, least_auc",
    [
        (reports.classify_report_text, "injury", 0.7),
        (reports.classify_reports_multimodal, "injury", 0.75),
        (reports.match_report_pairs, "is_match", 0.85),
    ],
)
def test_binary_classifiers_meet_minimum_auc(spark, medium, job, label, least_auc):
    result = frame(job(spark, medium.path))
    test = result[result.split == "test"]
    assert ((result.split == "unlabelled") == ~result[label].isin([0, 1])).all()
    assert (result.predicted == (result.probability > 0.5)).all()
    assert auc(test[label], test.probability) >= least_auc


def test_pair_scores_are_symmetric_and_constant_for_self_pairs(spark, small, tmp_path):
    pairs = small.arrow("report_pairs")
    swapped_pairs = [
        {
            **pair,
            "pair_id": ~pair["pair_id"],
            "report_a": pair["report_b"],
            "report_b": pair["report_a"],
        }
        for pair in pairs.to_pylist()
    ]
    self_pairs = [
        {**p, "pair_id": 10**15 + p["pair_id"], "report_b": p["report_a"]}
        for p in pairs.to_pylist()
    ]
    tables = (
        Tables(tmp_path)
        .add("accident_reports", small.arrow("accident_reports"))
        .add("report_pairs", pairs)
    )
    tables.add(
        "report_pairs", pa.Table.from_pylist(swapped_pairs + self_pairs, pairs.schema)
    )
    result = frame(reports.match_report_pairs(spark, tables.path)).set_index("pair_id")
    swapped_ids = result.index[result.index < 0]
    np.testing.assert_array_equal(
        *(
            result.loc[ids, ["split", "probability"]]
            for ids in (swapped_ids, ~swapped_ids)
        )
    )
    assert (
        len(swapped_ids) > 20
        and result.probability[result.index >= 10**15].nunique() == 1
    )


def test_report_classifiers_ignore_case_whitespace_and_token_order(
    spark, awkward, tmp_path
):
    def reformat_report(report):
        narrative = report["narrative"]
        tokens = report["token_ids"] or []
        reformatted = narrative and narrative.upper().replace(" ", " \t ")
        return {
            **report,
            "report_id": ~report["report_id"],
            "narrative": reformatted,
            "token_ids": [0, None, *tokens[::-1]],
        }

    originals = awkward.arrow("accident_reports")
    copies = pa.Table.from_pylist(
        [*map(reformat_report, originals.to_pylist())], originals.schema
    )
    tables = (
        Tables(tmp_path)
        .add("accident_reports", originals)
        .add("accident_reports", copies)
    )
    for job in (reports.classify_report_text, reports.classify_reports_multimodal):
        probability = frame(job(spark, tables.path)).set_index("report_id").probability
        np.testing.assert_allclose(probability, probability[~probability.index])


def test_photo_classifier_predicts_scene_from_pixels(spark, medium):
    result = frame(reports.classify_photos(spark, medium.path))
    assert_holdout_fraction(result.split)
    assert_distributions(to_matrix(result.probabilities))
    assert (result.predicted == result.scene)[result.split == "test"].mean() >= 0.8


def test_synthetic_photos_are_novel_diverse_and_match_scene_label(spark, medium):
    synthetic = frame(reports.generate_synthetic_photos(spark, medium.path))
    real = (
        medium.frame("accident_reports")
        .set_index("report_id")
        .loc[synthetic.source_report_id]
    )
    synthetic_pixels = to_matrix(synthetic.photo)
    real_pixels = to_matrix(real.photo)
    assert 0 <= synthetic_pixels.min() and synthetic_pixels.max() <= 255
    assert abs(synthetic_pixels.mean() - real_pixels.mean()) < 10
    assert 0.5 < synthetic_pixels.std(0).mean() / real_pixels.std(0).mean() < 1.3
    assert (
        min(np.abs(real_pixels - photo).mean(1).min() for photo in synthetic_pixels) > 5
    )

    scene_centroids = (
        pd.DataFrame(photo_features(real_pixels))
        .groupby(real.scene.values)
        .mean()
        .values
    )
    nearest_scenes = (
        ((photo_features(synthetic_pixels)[:, None] - scene_centroids) ** 2)
        .sum(2)
        .argmin(1)
    )
    assert (nearest_scenes == synthetic.scene).mean() >= 0.8


def test_hotspot_clustering_converges(spark, medium):
    result = frame(patterns.accident_hotspots(spark, medium.path)).merge(
        medium.frame("accidents")
    )
    points = result[["start_lat", "start_lng"]]
    centroids = result.groupby("cluster")[["centre_lat", "centre_lng"]].first()
    squared_distances = ((points.values[:, None] - centroids.values) ** 2).sum(2)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.centre_lat.is_monotonic_increasing
    )
    assert (result.cluster == squared_distances.argmin(1)).all()
    np.testing.assert_allclose(result.squared_distance, squared_distances.min(1))
    np.testing.assert_allclose(
        points.groupby(result.cluster).mean(), centroids, atol=0.01
    )
    assert result.squared_distance.mean() <= 0.3 * points.var().sum()


@pytest.mark.parametrize("n_points", [1, 3, 6])
def test_cluster_count_never_exceeds_distinct_point_count(spark, n_points):
    points_df = spark.range(5000).selectExpr(
        f"double(IF(id < {n_points}, id, 0)) AS lat", "0D AS lng"
    )
    assert len(set(fit_centroids(points_df, "lat", "lng", 5))) == min(n_points, 5)


def test_outliers_have_high_reconstruction_error(spark, medium):
    result = frame(patterns.accident_anomaly_scores(spark, medium.path))
    inputs = to_matrix(result.inputs)
    assert (inputs.min(0) == 0).all() and (inputs.max(0) == 1).all()
    np.testing.assert_allclose(
        result.error, ((inputs - to_matrix(result.reconstruction)) ** 2).mean(1)
    )
    assert 0 < result.error.mean() <= inputs.var(0).mean() / 2
    outlier_index = (np.abs(inputs - inputs.mean(0)) / inputs.std(0)).max(1).argmax()
    assert result.error[outlier_index] > result.error.quantile(0.99)


def test_decoded_latent_samples_correlate_with_source_accidents(spark, medium):
    result = frame(patterns.learn_latent_distribution(spark, medium.path)).merge(
        medium.frame("accidents")
    )
    noise = (to_matrix(result.z) - to_matrix(result.z_mean)) / np.exp(
        to_matrix(result.z_log_var) / 2
    )
    assert noise.shape[1] == 32 and (noise.mean(), noise.std()) == pytest.approx(
        (0, 1), abs=0.02
    )
    assert to_matrix(result.z).std() == pytest.approx(1, abs=0.2)
    assert (
        pd.DataFrame(result.similar.tolist())
        .corrwith(result[MEASURE_COLUMNS])
        .between(0.8, 0.9999)
        .all()
    )


def test_principal_components_match_svd(spark, awkward):
    result = frame(patterns.photo_vector_components(spark, awkward.path)).merge(
        awkward.frame("accident_reports")
    )
    centred = to_matrix(result.photo_vector) - to_matrix(result.photo_vector).mean(0)
    components = [
        v * np.sign(v[np.abs(v).argmax()]) for v in np.linalg.svd(centred)[2][:2]
    ]
    np.testing.assert_allclose(
        result[["pc1", "pc2"]], centred @ np.array(components).T, atol=1e-9
    )


def test_predicts_holdout_ratings_regardless_of_hot_key_partitioning(spark, medium):
    result = frame(recommendations.predict_plan_ratings(spark, medium.path))
    train = result[result.split == "train"]
    assert_holdout_fraction(result.split)
    assert (
        result.predicted.notna()
        == (result.driver_id.isin(train.driver_id) & result.plan_id.isin(train.plan_id))
    ).all()
    assert relative_rmse(result, "rating") <= 0.9

    with settings(spark, LARGE_SCALE_CONF):
        large_scale_result = frame(
            recommendations.predict_plan_ratings(spark, medium.path)
        )
    predictions = (
        df.sort_values(["driver_id", "plan_id"]).predicted
        for df in (result, large_scale_result)
    )
    np.testing.assert_allclose(*predictions, atol=1e-8)


def test_hot_key_is_split_across_partitions_and_matches_least_squares_solution(spark):
    ratings_df = spark.range(6000).selectExpr(
        "id AS driver_id", "7L AS plan_id", "double(1 + id % 5) AS rating"
    )
    drivers_df = spark.range(6000).selectExpr(
        "id", "array(sin(id), id % 5 / 5) AS factors"
    )
    with settings(spark, {StrategyThreshold.ROWS_PER_TASK.key: "100"}):
        plan_side = Side.of(ratings_df, "plan_id", "driver_id")
        ((_, plan_factors),) = plan_side.solve(drivers_df, 6000, 2, 0.1).collect()
    assert (
        max(
            size
            for _, size in plan_side.ratings.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 3500
    )
    driver_factors = to_matrix(frame(drivers_df).factors)
    ratings = frame(ratings_df).rating
    np.testing.assert_allclose(
        plan_factors,
        np.linalg.solve(
            driver_factors.T @ driver_factors + 600 * np.eye(2),
            driver_factors.T @ ratings,
        ),
    )


def test_driver_factors_are_sent_once_for_all_popular_plans(spark):
    ratings_df = spark.range(8000).selectExpr(
        "id DIV 20 AS driver_id", "id % 20 AS plan_id", "1D + id % 7 / 2 AS rating"
    )
    drivers_df = spark.range(400).selectExpr(
        "id", "array(sin(id), id % 5 / 5, 1) AS factors"
    )
    with settings(
        spark, {**LARGE_SCALE_CONF, StrategyThreshold.ROWS_PER_TASK.key: "1000"}
    ):
        plan_side = Side.of(ratings_df, "plan_id", "driver_id")
        assert plan_side.needed(drivers_df, 400, 3).count() == 400
        plan_factors = dict(plan_side.solve(drivers_df, 400, 3, 0.1).collect())
    driver_factors = to_matrix(frame(drivers_df).factors)
    ratings = frame(ratings_df).rating.to_numpy().reshape(400, 20)
    expected = np.linalg.solve(
        driver_factors.T @ driver_factors + 40 * np.eye(3), driver_factors.T @ ratings
    )
    np.testing.assert_allclose(
        [plan_factors[plan_id] for plan_id in range(20)], expected.T
    )


def test_driver_factors_are_checkpointed_once(spark, monkeypatch):
    ratings_df = spark.range(600).selectExpr(
        "id DIV 3 AS driver_id", "id % 7 AS plan_id", "1D + id % 5 AS rating"
    )
    original_checkpoint = type(ratings_df).checkpoint
    row_counts = []

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        if "factors" in checkpointed_df.columns:
            row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(type(ratings_df), "checkpoint", checkpoint_spy)
    Factorization.fit(ratings_df, rank=2, iterations=3)
    assert row_counts.count(200) == 1


def test_als_iteration_shuffles_only_factors_once_per_side(spark, monkeypatch, capsys):
    ratings_df = spark.range(6000).selectExpr(
        "id DIV 3 AS driver_id", "id % 7 AS plan_id", "1D + id % 5 AS rating"
    )
    original_checkpoint = type(ratings_df).checkpoint
    shuffle_counts = []

    def checkpoint_spy(df):
        df.explain("formatted")
        if (query_plan := capsys.readouterr().out).count(
            ") FlatMapCoGroupsInArrow"
        ) == 2:
            uncached_plan = re.sub(
                r"(?m)^([ :]*)\+- InMemoryRelation.*\n(\1 .*\n)*",
                "",
                query_plan.partition("\n\n")[0],
            )
            shuffle_counts.append(uncached_plan.count("Exchange"))
        return original_checkpoint(df)

    monkeypatch.setattr(type(ratings_df), "checkpoint", checkpoint_spy)
    with settings(
        spark,
        {
            **LARGE_SCALE_CONF,
            StrategyThreshold.ROWS_PER_TASK.key: "6000",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        Factorization.fit(ratings_df, rank=2, iterations=3)
    assert shuffle_counts[-1] == 2


def test_factors_are_unchanged_when_drivers_and_plans_span_multiple_blocks(spark):
    ratings_df = spark.range(1600).selectExpr(
        "id DIV 40 AS driver_id", "id % 41 AS plan_id", "1D + id % 7 / 2 AS rating"
    )
    baseline_model = Factorization.fit(ratings_df, rank=2, iterations=2)
    with settings(spark, {StrategyThreshold.ROWS_PER_TASK.key: "39"}):
        partitioned_model = Factorization.fit(ratings_df, rank=2, iterations=2)
    for factor_dfs in (
        (baseline_model.raters, partitioned_model.raters),
        (baseline_model.plans, partitioned_model.plans),
    ):
        np.testing.assert_allclose(
            *([factors for _, factors in sorted(df.collect())] for df in factor_dfs)
        )


def test_recommended_plans_have_above_average_ratings(spark, medium):
    mean_ratings = (
        frame(get_latest_ratings(read_table(spark, medium.path, "plan_ratings")))
        .groupby("plan_id")
        .rating.mean()
    )
    assert (
        frame(recommendations.recommend_plans(spark, medium.path))
        .plan_id.map(mean_ratings)
        .mean()
        > mean_ratings.mean()
    )


def test_recommends_top_unrated_plans_regardless_of_catalogue_partitioning(
    spark, awkward
):
    ratings_df = get_latest_ratings(read_table(spark, awkward.path, "plan_ratings"))
    assert ratings_df.where(col("plan_id") == 2**40).first().rating == 3.0
    model = Factorization.fit(ratings_df, rank=4, iterations=3)
    rated_pairs = {row[:2] for row in ratings_df.collect()}
    driver_factors = dict(model.raters.collect())
    plan_factors = dict(model.plans.collect())
    assert {-(2**63), 2**63 - 1, 5, 5 + 2**32} <= set(driver_factors)
    expected = {
        driver_id: sorted(
            -np.dot(driver_vec, plan_vec)
            for plan_id, plan_vec in plan_factors.items()
            if (driver_id, plan_id) not in rated_pairs
        )[:10]
        for driver_id, driver_vec in driver_factors.items()
    }
    for partition_size in (10_000, 60):
        result = frame(model.recommend(ratings_df, 10, partition_size)).sort_values(
            ["driver_id", "rank"]
        )
        assert len(set(zip(result.driver_id, result.plan_id)) - rated_pairs) == len(
            result
        )
        np.testing.assert_allclose(
            -result.score,
            np.concatenate([expected[driver_id] for driver_id in sorted(expected)]),
        )


def test_graph_convolution_matches_dense_matrix_algebra(spark, tables):
    nodes = {
        node["node_id"]: node["features"]
        for node in tables.rows("road_nodes")
        if len(node["features"] or []) == 8
        and np.isfinite(np.array(node["features"], float)).all()
    }
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.eye(len(nodes))
    for a, b, weight in (link.values() for link in tables.rows("road_links")):
        if (
            a != b
            and a in node_index
            and b in node_index
            and 0 < (weight or 0) < math.inf
        ):
            adjacency[node_index[a], node_index[b]] = adjacency[
                node_index[b], node_index[a]
            ] = max(weight, adjacency[node_index[a], node_index[b]])
    adjacency /= np.sqrt(np.outer(adjacency.sum(0), adjacency.sum(0)))
    hidden_layer, output_layer = tables.model("graph")["layers"]
    hidden = np.maximum(
        adjacency @ np.array([*nodes.values()]) @ hidden_layer["weights"]
        + hidden_layer["bias"],
        0,
    )
    expected = (adjacency @ hidden @ output_layer["weights"] + output_layer["bias"])[
        :, 0
    ]
    scores = dict(roads.graph_convolution_scores(spark, tables.path).collect())
    assert scores == pytest.approx(dict(zip(nodes, expected)))


def test_predicts_junction_delay_from_neighbouring_nodes(spark, medium):
    result = frame(roads.predict_junction_delay(spark, medium.path))
    assert_holdout_fraction(result.split)
    assert (
        result.delay.isna() == (result.split == "unlabelled")
    ).all() and np.isfinite(result.predicted).all()
    assert relative_rmse(result, "delay") <= 0.7
