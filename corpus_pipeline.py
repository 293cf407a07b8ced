"""Corpus pipeline: toxicity filtering, line and near-duplicate deduplication, decontamination and tokenization.

Every stage takes a session, the documents and the data directory. All but the last preserve the input columns.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.bpe import BytePairCodec, round_trip_documents
from riskframe.llm.decontamination import drop_contaminated
from riskframe.llm.line_dedup import drop_duplicate_lines
from riskframe.llm.near_duplicates import drop_near_duplicates
from riskframe.llm.queries import (
    REJECTED_CATEGORIES,
    TRAINING_TOKENIZER,
    toxicity_chain,
)
from riskframe.llm.tables import read_corpus_table
from riskframe.llm.toxicity import drop_toxic
from riskframe.runtime import workspace
from riskframe.sources import files


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a classifier chain trained on the labelled data. Null and empty texts are kept."""
    return drop_toxic(docs, toxicity_chain(spark, sf_dir), REJECTED_CATEGORIES)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and recompute ``n_chars``. Documents left blank are dropped."""
    return drop_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and all documents without words."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text). Null counts as empty."""
    encoded = round_trip_documents(docs, BytePairCodec(spark, TRAINING_TOKENIZER))
    return encoded.withColumn(
        "round_trip", F.col("decoded_text") == F.coalesce("text", F.lit(""))
    ).drop("decoded_text")


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result under ``folder``.

    ``folder`` defaults to a new directory in the shared workspace. Pass the ``folder`` of an interrupted run
    to resume after its last completed stage; partial output is ignored. Inputs are identified by
    path only, so data modified in place requires a new ``folder``.
    """
    folder = folder or workspace(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    input_path = sf_dir
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        checkpoint = files.read_document(spark, f"{path}.json")
        if checkpoint is None or checkpoint["input"] != input_path:
            output_path = (
                f"{path}-{uuid.uuid4().hex}" if files.exists(spark, path) else path
            )
            stage(spark, docs, sf_dir).write.parquet(output_path)
            checkpoint = {"input": input_path, "output": output_path}
            files.write_document(spark, f"{path}.json", checkpoint)
        input_path = checkpoint["output"]
        docs = spark.read.parquet(input_path)
    return docs
