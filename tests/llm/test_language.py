"""Tests for span-level language identification, using synthetic languages."""

from itertools import pairwise, product

import numpy as np
import pytest

from riskframe.llm.language import fit_language_model, identify_languages, viterbi
from riskframe.llm.ragged import Ragged
from riskframe.runtime import create_local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    generate_words,
    add_clashing_columns,
)
from tests.support import rows

ALPHABETS = {"aa": "aeiklmnop", "bb": "aeurstvwé", "cc": "абвгдежз"}
LABELLED_TEXT_SCHEMA = "lang string, text string"


def generate_text(lang, num_words, seed=0):
    return " ".join(generate_words(seed, num_words, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def model(spark):
    records = [
        (lang, generate_text(lang, 200, seed))
        for seed, lang in enumerate(["aa", "aa", "bb", "cc"] * 10, 1)
    ]
    return fit_language_model(
        create_local_table(
            spark,
            [*records, (None, "text"), ("aa", None), ("dd", "1 2")],
            LABELLED_TEXT_SCHEMA,
        )
    )


def test_viterbi_finds_optimal_label_sequence():
    rng, penalty = np.random.default_rng(0), 1.5
    scores = rng.normal(size=(20, 3)) * 2
    lengths = rng.integers(0, 7, 40)
    sequences = Ragged.of_lengths(rng.integers(0, 20, lengths.sum()), lengths)
    paths = Ragged(viterbi(scores, sequences, penalty), sequences.offsets)

    def score_path(row, labels):
        return scores[sequences.row(row), list(labels)].sum() - penalty * sum(
            a != b for a, b in pairwise(labels)
        )

    for row, length in enumerate(lengths):
        best_score = max(
            score_path(row, labels) for labels in product(range(3), repeat=length)
        )
        assert score_path(row, paths.row(row)) == pytest.approx(best_score)


def test_splits_mixed_language_text_into_spans(spark, model):
    parts = [
        ("aa", generate_text("aa", 10)),
        ("bb", generate_text("bb", 30).upper()),
        ("cc", generate_text("cc", 1)),
        ("aa", generate_text("aa", 8)),
    ]
    text = "🙂 İ, " + " -- ".join(part for _, part in parts)
    result = identify_languages(documents(spark, [text]), model).first()
    spans = [(span.lang, text[span.start : span.end]) for span in result.spans]
    assert spans == [("aa", "İ, " + parts[0][1]), *parts[1:]]
    assert result.lang_pred == "bb" and 0.5 < result.score < 0.7


def test_switch_penalty_suppresses_single_word_span(spark, model):
    docs = documents(
        spark,
        [f"{generate_text('aa', 5)} {generate_text('bb', 1)} {generate_text('aa', 5)}"],
    )
    assert [
        len(identify_languages(docs, model, penalty).first().spans)
        for penalty in (8.0, 0.5)
    ] == [1, 3]


def test_handles_edge_case_and_long_texts(spark, model):
    long_text = generate_text("aa", 20_000) + " " + generate_text("bb", 30_000)
    texts = [
        None,
        "",
        "12 ... \u0301",
        "日本語",
        "ѣ",
        long_text,
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    result_df = identify_languages(
        add_clashing_columns(documents(spark, texts), "score"), model
    )
    results = rows(result_df, "doc_id", "lang_pred", "score")
    assert [lang for _, lang, _ in results[:7]] == [
        "und",
        "und",
        "und",
        "aa",
        "cc",
        "bb",
        "bb",
    ]
    assert [score for *_, score in results[:5]] == pytest.approx([0, 0, 0, 1 / 3, 1])
    assert len(results) == len(texts) and all(0 <= score <= 1 for *_, score in results)
    assert_clashing_columns_preserved(result_df)
    assert rows(identify_languages(documents(spark, []), model)) == []


def test_predicts_undetermined_without_training_data(spark):
    untrained_model = fit_language_model(
        create_local_table(spark, [], LABELLED_TEXT_SCHEMA)
    )
    assert (
        rows(
            identify_languages(documents(spark, ["some words", None]), untrained_model),
            "lang_pred",
        )
        == [("und",)] * 2
    )
