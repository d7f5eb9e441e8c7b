"""Tests for CSV and JSON parsing, stored tables and ingest job outputs."""

import csv
import json
import random
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit

from crashcast.operators.deduplication import keep_latest
from crashcast.plans import ingest, ingest_sql
from crashcast.schema import ACCIDENT_COLUMNS
from crashcast.sources import exports
from crashcast.sources.request_files import parse_request_files, filter_requests
from crashcast.sources.store import StoredTable, load_report
from crashcast.sources.tables import read_table
from crashcast.workspace import get_shared_dir, create_local_dataframe
from tests import brute_force
from tests.support import Tables, assert_same_rows, settings


def corrupt_texts(texts, alphabet, n_samples):
    """Yield synthetic fuzz inputs by randomly inserting, replacing or deleting a few characters in `texts`."""
    rng = random.Random(0)
    for _ in range(n_samples):
        text = rng.choice(texts)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        yield text


def test_fuzzed_csv_parsing_matches_reference_sql(spark, small, tmp_path):
    originals = [
        row["line"] for row in small.rows("accident_lines") if len(row["line"]) < 500
    ]
    rows = [
        (1, i, datetime(2024, 1, 1), line)
        for i, line in enumerate(corrupt_texts(originals, '",\n\\ .e-T0', 3000), 1)
    ]
    lines_df = create_local_dataframe(
        spark,
        rows,
        "file_id bigint, line_no bigint, received_at timestamp_ntz, line string",
    )
    tables = Tables(tmp_path).add("accident_lines", lines_df.toArrow())
    accepted_df, rejected_df = exports.parse_exports(lines_df)
    assert_same_rows(
        accepted_df.drop("received_at"), tables.sql(ingest_sql.TYPED_RECORDS)
    )
    assert_same_rows(rejected_df, tables.sql(ingest_sql.REJECTED_LINES))


def test_request_file_parsing_matches_strict_json_parser(spark, tables, tmp_path):
    files = tables.rows("request_files")
    assert_same_rows(
        ingest.read_request_files(spark, tables.path, str(tmp_path)),
        brute_force.extract_file_requests(files),
    )
    invalid_df = (
        StoredTable(spark, f"{tmp_path}/rejected")
        .read()
        .filter("reason = 'invalid_file'")
    )
    assert dict(invalid_df.select("file_id", "content").collect()) == {
        file["file_id"]: file["content"]
        for file in files
        if brute_force.parse_json_elements(file["content"]) is None
    }


def test_fuzzed_json_parsing_matches_strict_json_parser(spark):
    request = {
        "hour": 15,
        "city": 'a"\\b',
        "humidity": 0.5,
        "roundabout": True,
        "extra": {"day": [1, None]},
    }
    originals = [
        json.dumps(request),
        json.dumps([request, "x", {"day": 1}]),
        '[{"day":1}]',
        '{"side":""}',
    ]
    files = [
        {"file_id": i, "content": text}
        for i, text in enumerate(corrupt_texts(originals, '"\\{}[],: 0.-\t', 4000))
    ]
    files_df = create_local_dataframe(
        spark,
        [tuple(file.values()) for file in files],
        "file_id bigint, content string",
    )
    assert_same_rows(
        filter_requests(parse_request_files(files_df)),
        brute_force.extract_file_requests(files),
    )


def test_first_only_keeps_first_object_per_file(spark):
    files_df = create_local_dataframe(
        spark,
        [(1, '[5, {"hour": 1}, {"hour": 2}]'), (2, "[]")],
        "file_id bigint, content string",
    )
    requests_df = filter_requests(parse_request_files(files_df), first_only=True)
    assert requests_df.select("file_id", "pos", "hour").collect() == [(1, 1, 1)]


def test_files_are_stored_with_normalized_headers_or_quarantined(
    spark, awkward, tmp_path
):
    ingest.clean_export_headers(spark, awkward.path, str(tmp_path))
    cleaned = (
        StoredTable(spark, f"{tmp_path}/cleaned")
        .read()
        .filter("file_id < 10")
        .toArrow()
        .sort_by("line_no")
    )
    original = sorted(
        (row["line_no"], row["line"])
        for row in awkward.rows("accident_lines")
        if row["file_id"] == 1
    )
    assert (
        list(zip(*cleaned.select(["line_no", "line"]).to_pydict().values())) == original
    )
    quarantined_df = (
        StoredTable(spark, f"{tmp_path}/held_back").read().filter("file_id < 10")
    )
    assert {row.file_id for row in quarantined_df.collect()} == {2, 3, 5}
    headers = (
        StoredTable(spark, f"{tmp_path}/cleaned").read().filter("line_no = 0").collect()
    )
    assert all(row.line.startswith("id,severity,start") for row in headers)


@pytest.mark.parametrize(
    "job", [ingest.ingest_accident_csv, ingest.merge_accident_exports]
)
def test_ingest_is_idempotent(spark, small, tmp_path, job):
    first_result = job(spark, small.path, str(tmp_path)).toArrow()
    assert_same_rows(job(spark, small.path, str(tmp_path)), first_result)
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/quarantine").read(),
        small.sql(ingest_sql.REJECTED_LINES),
    )


def test_reports_loaded_table_shape(spark, small, tmp_path):
    ingest.load_cached_accidents(spark, small.path, str(tmp_path))
    expected_shape = {
        "rows": len(small.arrow("accidents")),
        "columns": len(ACCIDENT_COLUMNS),
    }
    assert load_report(spark, f"{tmp_path}/loaded") == expected_shape


def test_failed_overwrite_leaves_previous_version_readable(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped halfway"):
        table.replace(
            spark.range(8).filter(
                expr("assert_true(id < 7, 'stopped halfway') IS NULL")
            )
        )
    assert table.read().count() == 2
    assert table.replace(spark.range(5)).count() == table.read().count() == 5


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        table.append(spark.range(3), batch_id)
    assert table.read().count() == 6


def test_upsert_compaction_preserves_table_contents(spark, tmp_path):
    table = StoredTable(
        spark,
        str(tmp_path),
        merge=lambda df: keep_latest(df, ["id"], ["age"]),
        max_batches=2,
    )
    for batch_id, age in enumerate([5, 9, 7, 1]):
        table.append(
            spark.range(batch_id, batch_id + 2).withColumn("age", lit(age)), batch_id
        )
    assert dict(table.read().collect()) == {0: 5, 1: 9, 2: 9, 3: 7, 4: 1}
    assert len(table.superseded()) == 3


def test_upsert_replaces_existing_rows_for_all_readers(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), max_batches=4)
    expected = {}
    for ids, value in [
        (range(4), 5),
        (range(2, 6), 9),
        (range(3, 5), None),
        (range(0), 0),
        (range(4, 7), 1),
    ]:
        updates_df = spark.range(ids.start, ids.stop).withColumn(
            "value", lit(value).cast("int")
        )
        expected |= dict.fromkeys(ids, value)
        for actual_df in (
            table.put(updates_df, "id"),
            StoredTable(spark, str(tmp_path)).read(),
        ):
            assert sorted(map(tuple, actual_df.collect())) == sorted(expected.items())
    assert len(table.superseded()) == 5


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped halfway"):
        table.put(
            spark.range(8).filter(
                expr("assert_true(id < 7, 'stopped halfway') IS NULL")
            ),
            "id",
        )
    assert table.read().count() == 2
    assert table.put(spark.range(8), "id").count() == 8


def test_merge_writes_only_changed_accidents(spark, small, tmp_path):
    merged_df = ingest.merge_accident_exports(spark, small.path, str(tmp_path))
    written_df = spark.read.parquet(str(max((tmp_path / "accidents").iterdir())))
    assert_same_rows(written_df, merged_df.filter("outcome != 'kept'"))


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
