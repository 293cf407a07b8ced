"""Tests for quality classifier co-training on synthetic high- and low-quality documents."""

import random

import numpy as np
import pytest

from riskframe.llm.quality import co_train, score_quality
from riskframe.runtime import create_local_table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    generate_words,
    add_clashing_columns,
)
from tests.support import rows

LABEL_SCHEMA = "doc_id long, quality int"
LABELLED, PAGES = 240, 1_500
WORDS = generate_words(0, 500)


def make_document(doc_id):
    """Build a document row. Every third document is spam, always from the same source.

    Labelled spam contains uppercase words; half of the unlabelled spam contains words with digits instead.
    """
    words = random.Random(doc_id).choices(WORDS, k=80)
    if doc_id % 3:
        return doc_id, " ".join(words), "en", "news", 500
    spam_words = (
        f"{word[1:]}7" if doc_id >= LABELLED and doc_id % 2 else word.upper()
        for word in words[:20]
    )
    return doc_id, " ".join([*spam_words, *words[20:]]), "en", "farm", 500


@pytest.fixture(scope="module")
def docs(spark):
    return create_local_table(spark, map(make_document, range(PAGES)), DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return create_local_table(
        spark, [(n, int(n % 3 > 0)) for n in range(LABELLED)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return co_train(docs, labels, rounds=2, per_round=300)


def score_unlabelled_docs(docs, model, column):
    ids, scores = np.array(
        rows(
            score_quality(docs.filter(f"doc_id >= {LABELLED}"), model), "doc_id", column
        )
    ).T
    return scores, ids % 3 > 0


def test_content_view_learns_unseen_spam_pattern_from_metadata_pseudo_labels(
    docs, labels, model
):
    def compute_accuracy(trained_model):
        scores, is_good = score_unlabelled_docs(docs, trained_model, "content_score")
        return np.mean((scores >= 0.5) == is_good)

    assert (
        compute_accuracy(co_train(docs, labels, rounds=0))
        < 0.9
        < 0.99
        < compute_accuracy(model)
    )
    assert min(model.pseudo_labels.values()) > 0


def test_combined_score_has_low_mean_squared_error(docs, model):
    scores, is_good = score_unlabelled_docs(docs, model, "quality_score")
    assert np.mean((scores - is_good) ** 2) < 0.01


def test_edge_case_rows_get_valid_probabilities(spark, model):
    records = [
        (None, text, None, None, None)
        for text in [*EDGE_CASE_TEXTS, "long text. " * 200_000]
    ]
    records += [(1, "x", "", "", -5), make_document(1), make_document(1)]
    scored_df = score_quality(
        add_clashing_columns(
            create_local_table(spark, records, DOCUMENT_SCHEMA), "content", "keep"
        ),
        model,
    )
    scores = rows(scored_df, "quality_score", "content_score", "metadata_score")
    assert len(scores) == len(records) and all(
        0 <= score <= 1 for row in scores for score in row
    )
    assert rows(scored_df.filter("source = 'news'"), "keep") == [(True,), (True,)]
    assert_clashing_columns_preserved(scored_df)
    assert (
        rows(score_quality(create_local_table(spark, [], DOCUMENT_SCHEMA), model)) == []
    )


@pytest.mark.parametrize(
    "known", [[], [(1, None), (None, 0)], [(1, 1), (1, 1), (2, 1)]]
)
def test_keeps_all_documents_when_trained_without_negative_examples(spark, known):
    docs_df = create_local_table(
        spark,
        [
            make_document(1),
            make_document(2),
            make_document(2),
            make_document(4),
            (None, None, None, None, None),
        ],
        DOCUMENT_SCHEMA,
    )
    assert (
        rows(
            score_quality(
                docs_df,
                co_train(docs_df, create_local_table(spark, known, LABEL_SCHEMA)),
            ),
            "keep",
        )
        == [(True,)] * 5
    )
