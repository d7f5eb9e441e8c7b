"""Tests for each stage of the corpus pipeline. All injected texts are synthetic."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from crashcast.sources.store import StoredTable
from tests.llm.samples import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_toxicity import add_toxic_words
from tests.support import Tables


def corpus(spark, data_dir, rows, toxic_by_id):
    docs = (
        documents(spark, rows)
        .selectExpr("*", "bigint(length(text)) AS n_chars")
        .toArrow()
    )
    labels = pa.table(
        {
            "doc_id": pa.array(list(toxic_by_id), pa.int64()),
            "toxic": pa.array(toxic_by_id.values(), pa.int32()),
        }
    )
    return Tables(data_dir).add("documents", docs).add("labels", labels)


@pytest.mark.parametrize("stage", ["substring_dedup", "best_fit_packing"])
def test_full_jvm_gc_runs_before_memory_intensive_python_stage(spark, stage):
    java = spark._jvm.java
    java_list = java.util.ArrayList()
    weak_ref = java.lang.ref.WeakReference(java_list)
    # Surviving a full GC promotes the list to the old generation, where a minor GC cannot reclaim it.
    java.lang.System.gc()
    java_list._detach()
    dict(corpus_pipeline.STAGES)[stage](
        spark, documents(spark, [(1, "a few words")]), ""
    )
    assert weak_ref.get() is None


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [generate_text(rng, 150) for _ in range(300)]
    rows = [
        (i, text if i % 4 else add_toxic_words(rng, text))
        for i, text in enumerate(texts)
    ]
    rows += [
        (501, texts[1].replace("w", "W")),
        (502, apply_random_edits(rng, texts[2], 1)),
    ]
    rows += [(503, f"own start\n{texts[3][:900]}\nown end")]
    tables = corpus(
        spark,
        data_dir,
        rows + make_edge_case_rows(),
        {i: int(i % 4 == 0) for i in range(300)},
    )
    corpus_pipeline.run(spark, tables.path, f"{data_dir}/out")
    stage_outputs = [
        StoredTable(spark, f"{data_dir}/out/{name}").read().toArrow()
        for name, _ in corpus_pipeline.STAGES
    ]
    return [table.to_pylist() for table in (tables.arrow("documents"), *stage_outputs)]


def get_dropped_ids(before, after):
    dropped_rows = list(before)
    for row in after:
        dropped_rows.remove(row)
    return sorted((row["doc_id"] for row in dropped_rows), key=str)


def test_filters_drop_expected_rows_and_leave_others_unchanged(outputs):
    assert get_dropped_ids(*outputs[0:2]) == sorted(range(0, 300, 4), key=str)
    assert get_dropped_ids(*outputs[1:3]) == [1, 9001, 9007, None, None]
    assert get_dropped_ids(*outputs[2:4]) == [502]


def test_substring_dedup_removes_only_repeated_passage(outputs):
    (changed,) = (row for row in outputs[4] if row not in outputs[3])
    assert len(outputs[4]) == len(outputs[3]) and list(changed) == list(outputs[0][0])
    assert changed["text"].startswith("own start\n") and changed["text"].endswith(
        "own end"
    )
    assert (
        changed["n_chars"] == len(changed["text"]) < 40
        and changed["row"] == "row of 503"
    )


def test_packs_all_remaining_documents(outputs):
    packed_ids = [row["doc_id"] for row in outputs[5] if row["piece"] == 0]
    assert sorted(packed_ids, key=str) == sorted(
        (row["doc_id"] for row in outputs[4]), key=str
    )


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus(spark, tmp_path, [], {}).path).isEmpty()
