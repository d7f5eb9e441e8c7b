"""Tests for feature engineering, category dictionaries and scaling on small, hand-computed cases."""

import math
from datetime import datetime

import pytest

from crashcast.functions.calendar import calendar_features, minutes_between
from crashcast.operators.preprocessing import Preprocessor
from crashcast.plans import preparation, preparation_sql, profiling
from crashcast.sources.store import load_report
from crashcast.workspace import create_local_dataframe
from tests.support import assert_same_rows, frame


def test_calendar_features_at_boundary_values(spark):
    expected = {
        datetime(2023, 5, 3, 15, 30): (15, 2, 5, 2023, 0, 0, 0, 2, 0),
        datetime(2023, 1, 1, 5, 59, 59): (5, 6, 1, 2023, 1, 1, 0, 1, 1),
        datetime(2023, 1, 3, 6): (6, 1, 1, 2023, 0, 0, 0, 1, 0),
        datetime(2023, 7, 4, 9, 59, 59): (9, 1, 7, 2023, 0, 0, 1, 3, 1),
        datetime(2023, 7, 7, 20, 59, 59): (20, 4, 7, 2023, 0, 0, 0, 3, 0),
        datetime(2023, 12, 25, 21): (21, 0, 12, 2023, 0, 1, 0, 1, 1),
        datetime(2023, 9, 2, 16): (16, 5, 9, 2023, 1, 0, 1, 4, 0),
        None: (None, None, None, None, 0, 0, 0, 4, 0),
    }
    df = create_local_dataframe(
        spark, [(timestamp,) for timestamp in expected], "time timestamp_ntz"
    )
    assert {
        row[0]: row[1:] for row in df.withColumns(calendar_features("time")).collect()
    } == expected


def test_holidays_are_configurable(spark):
    df = create_local_dataframe(
        spark, [(datetime(2023, 5, 1),), (datetime(2023, 7, 4),)], "time timestamp_ntz"
    )
    assert df.select(calendar_features("time", [(5, 1)])["is_holiday"]).collect() == [
        (1,),
        (0,),
    ]


def test_duration_ignores_dst_transition(spark):
    rows = [(datetime(2023, 3, 12, 1, 30), datetime(2023, 3, 12, 3, 30, 30))]
    df = create_local_dataframe(spark, rows, "a timestamp_ntz, b timestamp_ntz")
    assert df.select(minutes_between("a", "b")).first()[0] == 120.5


@pytest.fixture(scope="module")
def fitted(spark):
    rows = [
        (1, 0.1, None, "b"),
        (2, 0.1, math.nan, "b"),
        (3, 0.1, math.inf, "B"),
        (None, 0.1, None, None),
    ]
    df = create_local_dataframe(
        spark, rows, "count int, constant double, missing double, `odd name` string"
    )
    return Preprocessor.fit(df, df.columns)


def test_fit_uses_population_stddev_of_imputed_column(fitted):
    assert [(feature.mean, feature.scale) for feature in fitted.features] == [
        (2.0, pytest.approx(math.sqrt(0.5))),
        (0.1, 1.0),
        (None, 1.0),
        (1.0, pytest.approx(math.sqrt(0.5))),
    ]
    assert fitted.dictionary.vocabularies["odd name"].categories == ["B", "b", "nan"]


@pytest.mark.parametrize(
    "options, raw_values",
    [
        ({}, [(2, 2), (2, 0)]),
        ({"missing": "zero"}, [(0, 0), (0, 0)]),
        ({"missing": "zero", "unseen": "most_frequent"}, [(0, 0), (0, 1)]),
    ],
)
def test_missing_values_and_unseen_categories_use_configured_fallbacks(
    spark, fitted, options, raw_values
):
    df = create_local_dataframe(
        spark, [(1, None), (2, "q")], "key int, `odd name` string"
    )
    preprocessor = fitted.select(["count", "odd name"])
    result = sorted(
        preprocessor.transform(df, ["key"], **options)
        .select("key", "features", "n_unseen")
        .collect()
    )
    unscaled = [
        tuple(
            round(x * f.scale + f.mean)
            for x, f in zip(row.features, preprocessor.features)
        )
        for row in result
    ]
    assert unscaled == raw_values
    assert [row.n_unseen for row in result] == [0, 1]


def test_preprocessor_save_load_round_trip(spark, fitted, tmp_path):
    fitted.save(str(tmp_path))
    loaded = Preprocessor.load(spark, str(tmp_path))
    assert (loaded.features, loaded.dictionary.vocabularies) == (
        fitted.features,
        fitted.dictionary.vocabularies,
    )
    assert_same_rows(loaded.dictionary.entries, fitted.dictionary.entries)


def test_saves_means_and_scales(spark, small, tmp_path):
    preparation.impute_measurements(spark, small.path, str(tmp_path))
    preparation.scale_measurements(spark, small.path, str(tmp_path))
    temperature = small.frame("accidents").temperature
    assert load_report(spark, f"{tmp_path}/means")["temperature"] == pytest.approx(
        temperature.mean()
    )
    expected_scale = temperature.fillna(temperature.mean()).std(ddof=0)
    assert load_report(spark, f"{tmp_path}/scaling")["temperature"][
        "scale"
    ] == pytest.approx(expected_scale)


def test_reports_feature_matrix_shape(spark, small, tmp_path):
    n_rows = preparation.robust_feature_matrix(spark, small.path, str(tmp_path)).count()
    expected_shape = {
        "rows_dropped": len(small.arrow("accidents")) - n_rows,
        "rows": n_rows,
        "features": 53,
    }
    assert load_report(spark, f"{tmp_path}/shape") == expected_shape


def test_approximate_category_counts_are_within_tolerance(spark, tables):
    exact = (
        tables.sql(preparation_sql.CATEGORY_DICTIONARIES)
        .to_pandas()
        .groupby("column_name")
        .size()
    )
    estimates = (
        frame(profiling.approx_category_counts(spark, tables.path))
        .set_index("column_name")
        .loc[exact.index]
    )
    assert ((estimates.approx_categories - exact).abs() <= 0.03 * exact).all()
    assert (
        estimates.n_nulls == tables.frame("accidents")[exact.index].isna().sum()
    ).all()
