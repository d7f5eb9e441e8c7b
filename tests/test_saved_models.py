"""Tests for saving duration, narrative and rating models and loading them for inference in a later run."""

import numpy as np
import pytest

from crashcast.cli import main
from crashcast.errors import ModelError
from crashcast.plans import durations, ingest_sql, recommendations, reports
from crashcast.sources.tables import read_parquet
from tests.support import frame


def assert_each_part_is_required(predict_fn, df, model_path, artifacts):
    """Remove each model artifact in turn and expect a ModelError. List `artifacts` in reverse load order."""
    (version_dir,) = model_path.glob("v*")
    for artifact in (*artifacts, "_SUCCESS"):
        (version_dir / artifact).rename(version_dir / f"{artifact}.aside")
        with pytest.raises(
            ModelError,
            match=(
                "No complete model" if artifact == "_SUCCESS" else f"lacks {artifact}"
            ),
        ):
            predict_fn(df, str(model_path))


def test_saved_duration_model_scores_exported_records(spark, medium, tmp_path):
    scored = frame(
        durations.estimate_export_durations(spark, medium.path, str(tmp_path))
    )
    records = medium.sql(ingest_sql.TYPED_RECORDS).to_pandas()
    assert (
        len(scored := scored.merge(records)) == len(records)
        and np.isfinite(scored.predicted).all()
    )
    minutes = (scored.end_time - scored.start_time).dt.total_seconds() / 60
    np.testing.assert_allclose(scored.target, np.log(minutes.where(minutes > 0)))
    np.testing.assert_allclose(scored.predicted, scored.before_save, atol=1e-12)
    assert (scored.is_new != scored.id.isin(medium.frame("accidents").id)).all()
    unseen = scored[scored.is_new & scored.target.notna()]
    assert np.sqrt(
        ((unseen.predicted - unseen.target) ** 2).mean()
    ) <= 0.9 * unseen.target.std(ddof=0)

    accidents_path = f"{medium.path}/accidents.parquet"
    main(
        [
            "apply",
            accidents_path,
            str(tmp_path),
            "--kind",
            "durations",
            "--model",
            f"{tmp_path}/model",
        ]
    )
    assert read_parquet(spark, f"{tmp_path}/predictions").count() == len(
        medium.arrow("accidents")
    )
    accidents_df = read_parquet(spark, accidents_path)
    assert_each_part_is_required(
        durations.estimate_durations, accidents_df, tmp_path / "model", ["model.json"]
    )


def test_saved_injury_model_scores_unreviewed_narratives(spark, medium, tmp_path):
    scored = frame(
        reports.score_unreviewed_narratives(spark, medium.path, str(tmp_path))
    ).sort_values("report_id")
    expected = frame(
        reports.classify_report_text(spark, medium.path)
        .where("split = 'unlabelled'")
        .orderBy("report_id")
    )
    assert list(scored.report_id) == list(expected.report_id) and set(
        scored.predicted
    ) == {0, 1}
    np.testing.assert_allclose(scored.probability, scored.before_save, atol=1e-12)
    np.testing.assert_allclose(scored.probability, expected.probability, atol=1e-6)

    edge_cases_df = spark.sql(
        "VALUES ('never seen words'), (''), (NULL) AS new(narrative)"
    )
    assert all(
        0 < row.probability < 1
        for row in reports.score_narratives(
            edge_cases_df, f"{tmp_path}/model"
        ).collect()
    )
    assert_each_part_is_required(
        reports.score_narratives,
        edge_cases_df,
        tmp_path / "model",
        ["classifier/data", "model.json"],
    )


def test_saved_latent_factors_predict_later_ratings(spark, medium, tmp_path):
    scored = frame(
        recommendations.predict_later_ratings(spark, medium.path, str(tmp_path))
    )
    valid_ratings = (
        medium.frame("plan_ratings")
        .query("1 <= rating <= 5")
        .sort_values(["rated_at", "rating"])
    )
    time_splits = valid_ratings.groupby(valid_ratings.rated_at >= "2023-07-01")
    earlier, later = (
        split.groupby(["driver_id", "plan_id"]).rating.last()
        for _, split in time_splits
    )
    pairs = list(zip(scored.driver_id, scored.plan_id))
    assert dict(zip(pairs, scored.rating)) == later.to_dict() and list(
        scored.rated_before
    ) == [p in earlier for p in pairs]
    driver_ids, plan_ids = earlier.index.levels
    assert (
        scored.predicted.notna()
        == (scored.driver_id.isin(driver_ids) & scored.plan_id.isin(plan_ids))
    ).all()
    np.testing.assert_allclose(scored.predicted, scored.before_save, atol=1e-12)
    unseen = scored[scored.predicted.notna() & ~scored.rated_before]
    assert ((unseen.predicted - unseen.rating) ** 2).mean() <= 0.9**2 * (
        (earlier.mean() - unseen.rating) ** 2
    ).mean()

    pair_df = spark.sql("SELECT 1L AS driver_id, 1L AS plan_id")
    artifacts = ["plans", "raters", "model.json"]
    assert_each_part_is_required(
        recommendations.predict_ratings, pair_df, tmp_path / "model", artifacts
    )
