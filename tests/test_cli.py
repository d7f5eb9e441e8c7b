"""End-to-end CLI tests, from raw CSV input to JSON predictions."""

import json

import pytest

from crashcast.cli import get_jobs, main
from crashcast.sources.tables import read_parquet


def read_predictions(output_dir):
    return [
        json.loads(line)
        for part_file in output_dir.glob("predictions/*/*.json")
        for line in part_file.open()
    ]


def test_cleans_csv_trains_model_and_scores_json_requests(spark, small, tmp_path):
    accidents = small.frame("accidents").astype({"severity": float})
    accidents.rename(columns={"wind_speed": "Wind_Speed(mph)", "id": "ID"}).to_csv(
        tmp_path / "raw.csv", index=False
    )
    (tmp_path / "requests").mkdir()
    (tmp_path / "requests" / "one.json").write_text(
        json.dumps({"temperature": 68}, indent=2)
    )
    (tmp_path / "requests" / "two.json").write_text(
        '[{"city": "Nowhere"}, {"datetime": "2023-05-03 15:30:00"}]'
    )

    main(["clean-headers", f"{tmp_path}/raw.csv", f"{tmp_path}/headers"])
    main(["train-basic", f"{tmp_path}/headers/cleaned", f"{tmp_path}/basic"])
    main(
        [
            "score",
            f"{tmp_path}/requests",
            f"{tmp_path}/scores",
            "--model",
            f"{tmp_path}/basic/model",
        ]
    )
    probability_sums = [
        sum(row["all_probabilities"].values())
        for row in read_predictions(tmp_path / "scores")
    ]
    assert probability_sums == pytest.approx([1, 1, 1])

    model_args = ["--model", f"{tmp_path}/basic/model"]
    main(
        [
            "score",
            f"{tmp_path}/requests",
            f"{tmp_path}/filled",
            *model_args,
            "--missing",
            "mean",
        ]
    )
    assert (
        max(row["confidence"] for row in read_predictions(tmp_path / "filled")) < 0.999
    )


def test_trains_on_minimal_schema_without_ids_and_scores_custom_features(
    spark, tmp_path
):
    spark.range(600).selectExpr(
        "id % 4 + 1 AS Severity",
        "'2023-05-03 15:30:00' AS Start_Time",
        "'2023-05-03T16:00:00.000000000' AS End_Time",
        "id % 4 + rand(1) / 2 AS Lanes_Shut",
        "DATE '2023-05-04' AS Filed_On",
    ).write.parquet(f"{tmp_path}/narrow")
    (tmp_path / "requests.json").write_text(
        '[{"lanes_shut": 0.2}, {"lanes_shut": 3.2}]'
    )

    main(["train-ensemble", f"{tmp_path}/narrow", f"{tmp_path}/ensemble"])
    main(
        [
            "score",
            f"{tmp_path}/requests.json",
            str(tmp_path),
            "--model",
            f"{tmp_path}/ensemble/model",
        ]
    )
    assert {
        row["pos"]: row["severity_level"] for row in read_predictions(tmp_path)
    } == {0: 1, 1: 4}


def test_deployed_model_scores_one_request_per_file_with_first_only(
    spark, small, tmp_path
):
    model_path = f"{small.path}/saved_models.parquet"
    main(
        [
            "score",
            f"{small.path}/request_files.parquet",
            str(tmp_path),
            "--model",
            model_path,
            "--first-only",
        ]
    )
    file_ids = [row["file_id"] for row in read_predictions(tmp_path)]
    assert len(file_ids) == len(set(file_ids)) > 0


def test_csv_model_with_custom_classes_scores_table(spark, tmp_path):
    lines = (
        f"{i % 2}.0,2023-05-03,2023-05-03 15:30,{i % 2 == 0},{i % 7}"
        for i in range(600)
    )
    (tmp_path / "plain.csv").write_text(
        "\n".join(["severity,start_time,end_time,bump,zipcode", *lines])
    )
    spark.range(2).selectExpr("id", "int(id) AS bump").write.parquet(
        f"{tmp_path}/table"
    )

    main(
        [
            "train-csv",
            f"{tmp_path}/plain.csv",
            f"{tmp_path}/plain",
            "--own-classes",
            "--test-share",
            "0.3",
        ]
    )
    main(
        [
            "score-table",
            f"{tmp_path}/table",
            str(tmp_path),
            "--model",
            f"{tmp_path}/plain/model",
            "--missing",
            "mean",
        ]
    )
    assert (
        read_parquet(spark, f"{tmp_path}/plain/predictions")
        .filter("split = 'test'")
        .count()
        == 180
    )
    assert dict(
        read_parquet(spark, f"{tmp_path}/predictions")
        .select("id", "severity_level")
        .collect()
    ) == {0: 1, 1: 0}


def test_missing_model_exits_with_clear_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="No complete model"):
        main(["score", str(tmp_path), str(tmp_path), "--model", f"{tmp_path}/nowhere"])


def test_lists_all_jobs_and_runs_job_by_name(spark, small, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_jobs()
    )
    main(["run", "class_balance", small.path, str(tmp_path)])
    assert read_parquet(spark, f"{tmp_path}/result").count() == 4
