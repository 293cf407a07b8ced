"""Tests for the pipeline from raw documents to token IDs, using a synthetic corpus."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from riskframe.llm.queries import TRAINING_TOKENIZER
from riskframe.runtime import create_local_table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_clashing_columns_preserved,
    make_edited_text,
    generate_words,
    add_clashing_columns,
)
from tests.support import rows

STORY = generate_words(1, 200)
ITEM = generate_words(2, 20)
FOOTER = "All rights are reserved by the makers of this page, 2025."
CASES = {
    0: f"{make_edited_text(STORY)}\n{FOOTER}",
    1: f"{make_edited_text(generate_words(3, 50))} grobnik\n{make_edited_text(generate_words(4, 20))}",
    2: f"{make_edited_text(generate_words(4, 20))}\n{FOOTER.replace('5', '6')}",
    3: f"{make_edited_text(STORY)}\n{FOOTER}",
    4: "\n".join(
        make_edited_text(STORY[start : start + 20]) for start in range(0, 200, 20)
    ),
    5: f"{make_edited_text(generate_words(5, 40))} {make_edited_text(ITEM, 9)}",
    6: None,
    7: "",
    8: make_edited_text(generate_words(6, 60_000)),
}


@pytest.fixture
def data_dir(spark, tmp_path):
    def write_tables(records, labels):
        docs = create_local_table(
            spark, [(n, text, None, None, None) for n, text in records], DOCUMENT_SCHEMA
        )
        tables = {
            "documents": add_clashing_columns(
                docs, "toxic", "kept", "n_lines", "contaminated"
            ),
            "labels": create_local_table(
                spark, labels, "doc_id long, quality int, toxic int"
            ),
            "benchmark": create_local_table(
                spark, [(0, make_edited_text(ITEM))], "item_id long, text string"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables


def test_each_stage_removes_expected_documents(
    spark, data_dir, library_tokenizer, monkeypatch, root
):
    rng = random.Random(0)
    vocabulary = generate_words(7, 200)
    training_texts = {
        n: make_edited_text(rng.choices(vocabulary, k=30)) + " grobnik" * (n % 4 == 0)
        for n in range(100, 220)
    }
    input_dir = data_dir(
        [*CASES.items(), (0, CASES[0]), *training_texts.items()],
        [(n, 1, int(n % 4 == 0)) for n in training_texts],
    )
    monkeypatch.setattr(corpus_pipeline, "workspace", lambda *_: root)
    encoded_df = corpus_pipeline.run(spark, input_dir)

    stage_outputs = {
        name: spark.read.parquet(f"{root}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert {
        name: [n for (n,) in rows(docs.filter("doc_id < 100"), "doc_id")]
        for name, docs in stage_outputs.items()
    } == {
        "toxicity": [0, 0, 2, 3, 4, 5, 6, 7, 8],
        "line_dedup": [0, 0, 2, 4, 5, 6, 7, 8],
        "near_dedup": [0, 2, 5, 6, 7, 8],
        "decontamination": [0, 2, 6, 7, 8],
    }
    assert all(
        docs.dtypes == spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
        for docs in stage_outputs.values()
    )

    tokenizer = library_tokenizer(TRAINING_TOKENIZER)
    expected_texts = (
        {n: CASES[n] for n in (0, 6, 7, 8)}
        | {2: make_edited_text(generate_words(4, 20))}
        | {n: training_texts[n] for n in training_texts if n % 4}
    )
    assert rows(encoded_df, "doc_id", "n_chars", "token_ids", "round_trip") == [
        (n, None if text is None else len(text), tokenizer.encode(text or "").ids, True)
        for n, text in sorted(expected_texts.items())
    ]
    assert_clashing_columns_preserved(encoded_df)


def test_failed_run_resumes_after_last_completed_stage(
    spark, tiny_tables, small_tables, monkeypatch, root
):
    calls = []

    def drop_odd(spark, docs, data_dir):
        calls.append("drop_odd")
        return docs.filter("doc_id % 2 = 0")

    def fail_once(spark, docs, data_dir):
        calls.append("fail_once")
        return (
            docs
            if calls.count("fail_once") > 1
            else docs.withColumn("text", F.raise_error("stop").cast("string"))
        )

    def read_even_ids(input_dir):
        return rows(
            spark.read.parquet(f"{input_dir}/documents.parquet").filter(
                "doc_id % 2 = 0"
            ),
            "doc_id",
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("drop_odd", drop_odd), ("fail_once", fail_once)]
    )
    with pytest.raises(PySparkException):
        corpus_pipeline.run(spark, tiny_tables, root)
    for _ in range(2):
        assert rows(
            corpus_pipeline.run(spark, tiny_tables, root), "doc_id"
        ) == read_even_ids(tiny_tables)
        assert calls == ["drop_odd", "fail_once", "fail_once"]
    assert rows(
        corpus_pipeline.run(spark, small_tables, root), "doc_id"
    ) == read_even_ids(small_tables)


def test_empty_corpus_passes_through_all_stages(spark, data_dir):
    assert (
        rows(corpus_pipeline.run(spark, data_dir([], [])), "doc_id", "token_ids") == []
    )
