"""Tests for the toxicity classifier. The "toxic" terms are synthetic nonsense words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from crashcast.llm.recurrent import ForwardPass, initial_weights
from crashcast.llm.toxicity import Training, drop_toxic, fit_toxicity, toxicity_scores
from crashcast.workspace import create_local_dataframe
from tests.llm.samples import documents, sort_rows, make_edge_case_rows, generate_text


def add_toxic_words(rng, text, suffixes=("ak", "im", "ol", "ur", "es")):
    words = text.split()
    for _ in range(3):
        words.insert(rng.randrange(len(words) + 1), f"zorgl{rng.choice(suffixes)}")
    return " ".join(words)


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randrange(5, 300)) for _ in range(500)]
    rows = [
        (i, text if i % 4 else add_toxic_words(rng, text))
        for i, text in enumerate(texts)
    ]
    label_rows = [(i, int(i % 4 == 0)) for i in range(500)] + [
        (0, 1),
        (9001, 0),
        (9002, None),
        (None, 1),
    ]
    return fit_toxicity(
        documents(spark, rows + make_edge_case_rows()), labels(spark, label_rows)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: weight + 0.1 * rng.normal(size=weight.shape)
        for name, weight in initial_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(6, 3, 5))
    logit_grads = rng.normal(size=5)
    weight_grads, input_grads = ForwardPass(weights, inputs).gradients(logit_grads)

    def loss(name, delta):
        perturbed = {
            key: values + (delta if key == name else 0)
            for key, values in {**weights, "x": inputs}.items()
        }
        return ForwardPass(perturbed, perturbed["x"]).logits @ logit_grads

    for name, gradient in {**weight_grads, "x": input_grads}.items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name


def test_generalizes_to_unseen_texts_and_word_forms(model):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, rng.randrange(5, 300)) for _ in range(200)]
    assert (model.probabilities(pa.array(clean_texts)) < 0.7).mean() >= 0.99
    assert (
        model.probabilities(
            pa.array([add_toxic_words(rng, text).upper() for text in clean_texts])
        )
        >= 0.7
    ).mean() >= 0.97
    assert (
        model.probabilities(
            pa.array([add_toxic_words(rng, text, ["yx"]) for text in clean_texts])
        )
        >= 0.7
    ).mean() >= 0.8


def test_detects_toxic_passage_anywhere_in_long_text(model):
    rng = random.Random(2)
    words = generate_text(rng, 30_000).split()
    passage = add_toxic_words(rng, generate_text(rng, 20))
    texts = [
        " ".join([*words[:offset], passage, *words[offset:]])
        for offset in (0, 12_280, 30_000)
    ]
    assert (
        model.probabilities(pa.array(texts)).min()
        >= 0.7
        > model.probabilities(pa.array([" ".join(words)]))[0]
    )


def test_edge_case_rows_are_scored_and_preserved(spark, model):
    docs_df = documents(
        spark,
        [*make_edge_case_rows(), (1, add_toxic_words(random.Random(3), "some words"))],
    )
    scores = toxicity_scores(docs_df, model).collect()
    assert len(scores) == len(make_edge_case_rows()) + 1 and all(
        0 <= score <= 1 for _, score in scores
    )
    non_toxic_rows = [row for row in docs_df.collect() if row.doc_id != 1]
    assert sort_rows(drop_toxic(docs_df, model, 0.7).collect()) == sort_rows(
        non_toxic_rows
    )
    assert toxicity_scores(documents(spark, []), model).isEmpty()


def test_falls_back_to_class_prior_when_sample_lacks_a_class(spark):
    docs_df = documents(spark, [(1, "short"), (2, "brief"), (3, "too long " * 9)])
    label_rows = [(1, 0), (2, 0), (3, 1)]
    for rows, prior in ((label_rows, 2 / 5), ([], 1 / 2)):
        fitted_model = fit_toxicity(
            docs_df, labels(spark, rows), Training(sample_bytes=20)
        )
        assert [
            score for _, score in toxicity_scores(docs_df, fitted_model).collect()
        ] == pytest.approx([prior] * 3)
