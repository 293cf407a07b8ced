"""Corpus input tables, each stored in the data directory as ``<name>.parquet`` (a file or directory of part files)."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the following tables, including any additional columns.

    - ``documents``: doc_id, text, lang, source, n_chars
    - ``labels``: doc_id, quality and toxic (each 0 or 1), for a subset of the documents
    - ``benchmark``: item_id, text
    - ``pages``: page_id, url, html
    - ``embeddings``: vec_id, embedding
    """
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
