"""Tests for the corpus queries, using the sample tables."""

import hashlib
import re
import struct
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskframe.llm import queries, queries_sql
from riskframe.llm.tables import read_corpus_table
from tests.support import rows


def read_column_by_id(data_dir, table_name, column):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        sorted(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
    )


@pytest.fixture(scope="module")
def texts(small_tables):
    return read_column_by_id(small_tables, "documents", "text")


@pytest.fixture(scope="module")
def with_held_out_labels(spark, large_tables, tmp_path_factory):
    """Return a data directory with a quarter of the labels held out, and a DataFrame of the held-out labels."""
    data_dir = tmp_path_factory.mktemp("held-out")
    labels = read_corpus_table(spark, large_tables, "labels")
    (data_dir / "documents.parquet").symlink_to(f"{large_tables}/documents.parquet")
    labels.filter("doc_id % 4 > 0").write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir), labels.filter("doc_id % 4 = 0").toDF(
        "doc_id", "is_good", "is_toxic"
    )


def test_token_counts_match_reference_tokenizer(
    spark, small_tables, texts, library_tokenizer
):
    encodings = library_tokenizer(queries.COUNTING_TOKENIZER).encode_batch(
        [*texts.values()], add_special_tokens=False
    )
    expected = [
        (n, len(texts[n].encode()), len(tokens), len(tokens) > 2048)
        for n, tokens in zip(texts, encodings)
    ]
    assert rows(queries.document_token_counts(spark, small_tables)) == expected


def test_token_digests_match_reference_tokenizer(
    spark, small_tables, texts, library_tokenizer
):
    tokenizer = library_tokenizer(queries.TRAINING_TOKENIZER)

    def compute_digests(ids):
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = [
        (n, *compute_digests(tokenizer.encode(text, add_special_tokens=False).ids))
        for n, text in texts.items()
    ]
    assert rows(queries.token_round_trip(spark, small_tables)) == expected


def test_near_duplicates_match_reference_sql(spark, small_tables):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{small_tables}/documents.parquet")
        )
        expected = sorted(
            connection.sql(queries_sql.NEAR_DUPLICATE_COMPONENTS).fetchall()
        )
    assert rows(queries.near_duplicate_documents(spark, small_tables)) == expected


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, small_tables, texts
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(item)
        for item in read_column_by_id(small_tables, "benchmark", "text").values()
    ]
    contaminated_ids = [
        (n,)
        for n, text in texts.items()
        if any(map(normalize(text).__contains__, items))
    ]
    assert (
        contaminated_ids
        == rows(
            queries.benchmark_contamination(spark, small_tables).filter("contaminated"),
            "doc_id",
        )
        != []
    )


def test_removes_duplicate_lines(spark, small_tables, texts):
    results = rows(
        queries.documents_without_repeated_lines(spark, small_tables), "doc_id", "text"
    )
    output_lines = [line for _, text in results for line in text.split("\n") if line]
    input_lines = {line for text in texts.values() for line in text.split("\n")}
    assert [n for n, _ in results] == list(texts) and len(input_lines) >= len(
        set(output_lines)
    ) == len(output_lines) > 0.9 * len(input_lines)


def test_toxicity_on_held_out_labels(spark, with_held_out_labels):
    data_dir, held_out_df = with_held_out_labels
    predictions_df = queries.document_toxicity(spark, data_dir).join(
        held_out_df, "doc_id"
    )
    predictions, labels = np.array(rows(predictions_df, "toxic", "is_toxic")).T
    assert (
        predictions[labels == 1].mean() >= 0.85
        and predictions[labels == 0].mean() <= 0.005
    )


def test_quality_on_held_out_labels(spark, with_held_out_labels):
    data_dir, held_out_df = with_held_out_labels
    results = rows(
        queries.document_quality(spark, data_dir).join(held_out_df, "doc_id"),
        "keep",
        "is_good",
    )
    assert np.mean([prediction == label for prediction, label in results]) >= 0.98


def test_language_detection_on_held_out_documents(spark, small_tables):
    labels = read_column_by_id(small_tables, "documents", "lang")
    predictions = rows(
        queries.document_languages(spark, small_tables).filter(F.col("held_out")),
        "doc_id",
        "lang_pred",
    )
    assert [n for n, _ in predictions] == [
        n for n in labels if zlib.crc32(str(n).encode()) % 5 == 0
    ]
    assert np.mean([labels[n] == lang for n, lang in predictions]) >= 0.98


def test_nearest_embeddings_recall(spark, large_tables):
    vectors = read_column_by_id(large_tables, "embeddings", "embedding")
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (query, n)
        for query, row in zip(ids, scores)
        if query % 20 == 0
        for n in ids[np.argsort(-row)[:20]]
    }
    actual = rows(queries.nearest_embeddings(spark, large_tables), "query_id", "vec_id")
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.95 * len(expected)
