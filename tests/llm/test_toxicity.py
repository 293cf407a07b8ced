"""Tests for the toxicity classifier chain, using synthetic texts with nonsense words in place of abusive terms."""

import random

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import toxicity
from riskframe.llm.linear import fit_logistic, sample_labelled_documents, sigmoid
from riskframe.llm.toxicity import drop_toxic, fit_chain, score_toxicity
from riskframe.runtime import create_local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    make_edited_text,
    generate_words,
    add_clashing_columns,
)
from tests.support import rows

INSULTS = ["grobnik", "zarf", "snurgle"]
THREATS = ["vaporize", "blorp"]
ORDINARY = generate_words(0, 300)
LABEL_SCHEMA = "doc_id long, insult int, threat int, severe int"
CATEGORIES = ["insult", "threat", "severe"]


def example(seed):
    """Generate a text and its labels; ``severe`` is set when both ``insult`` and ``threat`` are."""
    rng = random.Random(seed)
    has_insult = rng.random() < 0.3
    has_threat = rng.random() < 0.3
    words = (
        rng.choices(ORDINARY, k=40)
        + rng.sample(INSULTS, has_insult)
        + rng.sample(THREATS, has_threat)
    )
    return " ".join(rng.sample(words, len(words))), (
        int(has_insult),
        int(has_threat),
        int(has_insult and has_threat),
    )


EXAMPLES = [example(seed) for seed in range(900)]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [text for text, _ in EXAMPLES])


@pytest.fixture(scope="module")
def chain(spark, docs):
    labels = create_local_table(
        spark,
        [(n, *labels) for n, (_, labels) in enumerate(EXAMPLES[:600])],
        LABEL_SCHEMA,
    )
    return fit_chain(docs, labels, CATEGORIES)


def test_predicts_all_categories_for_held_out_documents(docs, chain):
    scored_rows = rows(
        score_toxicity(docs.filter("doc_id >= 600"), chain),
        "doc_id",
        "toxic",
        *chain.columns,
    )
    predictions = [
        (toxic, *(int(p >= 0.5) for p in probabilities))
        for _, toxic, *probabilities in scored_rows
    ]
    assert predictions == [(any(labels), *labels) for _, labels in EXAMPLES[600:]]


def test_later_classifiers_use_earlier_probabilities_as_features(chain):
    assert [
        len(classifier.model.weights) - len(classifier.terms)
        for classifier in chain.links
    ] == [0, 1, 2]
    assert min(chain.links[-1].model.weights[-2:]) > max(
        chain.links[-1].model.weights[:-2]
    )


def test_classifiers_are_trained_on_out_of_fold_probabilities(spark, monkeypatch):
    rng = random.Random(1)
    vocabulary = generate_words(1, 20_000)
    texts = [" ".join(rng.sample(vocabulary, 800)) for _ in range(150)]
    random_labels = np.array([rng.random() < 0.3 for _ in texts])
    labels = create_local_table(
        spark,
        [(n, int(label), 1 - int(label), 0) for n, label in enumerate(random_labels)],
        LABEL_SCHEMA,
    )
    captured_probs = []
    original_design = toxicity._design
    monkeypatch.setattr(
        toxicity,
        "_design",
        lambda *args: captured_probs.extend(args[-1]) or original_design(*args),
    )
    fitted_chain = fit_chain(documents(spark, texts), labels, CATEGORIES[:2])
    in_sample_probs = fitted_chain.probabilities(pa.array(texts)).field(0).to_numpy()
    assert (
        np.corrcoef(in_sample_probs, random_labels)[0, 1]
        > 0.7
        > 0.25
        > np.corrcoef(captured_probs[0], random_labels)[0, 1]
    )


def test_edge_case_texts_are_non_toxic_and_trailing_toxic_word_is_detected(
    spark, chain
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_edited_text(generate_words(2, 100_000, "xyz")) + ",GROBNIK!",
    ]
    edge_case_df = add_clashing_columns(documents(spark, texts), "toxic")
    assert rows(score_toxicity(edge_case_df, chain).filter("toxic"), "doc_id") == [
        (len(texts) - 1,)
    ]
    assert drop_toxic(edge_case_df, chain, rejecting=["threat"]).count() == len(texts)
    non_toxic_df = drop_toxic(edge_case_df, chain)
    assert (
        non_toxic_df.columns == edge_case_df.columns
        and non_toxic_df.count() == len(texts) - 1
    )
    assert_clashing_columns_preserved(score_toxicity(edge_case_df, chain))
    assert rows(score_toxicity(documents(spark, []), chain)) == []


def test_keeps_all_documents_when_trained_without_labels(spark, docs):
    untrained_chain = fit_chain(
        docs, create_local_table(spark, [], LABEL_SCHEMA), CATEGORIES
    )
    assert drop_toxic(docs, untrained_chain).count() == len(EXAMPLES)


def test_sampling_respects_limit_and_handles_conflicting_or_invalid_labels(spark):
    docs_df = create_local_table(
        spark,
        [(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "d")],
        "doc_id long, text string",
    )
    records = [
        (1, 1, 0, None),
        (1, 1, 1, None),
        (2, 0, None, 7),
        (3, None, None, None),
        (9, 1, 1, 1),
        (None, 1, 1, 1),
    ]
    labels = create_local_table(spark, records, LABEL_SCHEMA)
    assert rows(sample_labelled_documents(docs_df, labels, CATEGORIES, 5)) == [
        (1, "a", [1, -1, -1]),
        (2, None, [0, -1, -1]),
    ]
    assert sample_labelled_documents(docs_df, labels, CATEGORIES, 1).count() == 1


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(50_000, 3))
    labels = rng.random(len(features)) < sigmoid(features @ [2.0, -1.0, 0.0] - 0.5)
    model = fit_logistic(features, labels, np.ones(len(labels)), ridge=0.1)
    assert [*model.weights, model.bias] == pytest.approx(
        [2.0, -1.0, 0.0, -0.5], abs=0.05
    )
