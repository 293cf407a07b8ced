"""Helpers for multi-step pipelines: materialized intermediate tables, lookup joins and result columns."""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from riskframe.functions.columns import quote_identifier
from riskframe.llm.sieve import MAX_BLOOM_FILTER_KEYS, build_bloom_filter
from riskframe.operators.joins import join_lookup, estimate_table_bytes
from riskframe.runtime import materialize

DOCUMENT_KEY = ("doc_id", "text_hash")
BROADCAST_BYTES = 16 * 1024 * 1024
_MIN_TASK_BYTES = 1024 * 1024
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Stored:
    """A flat table materialized in shared storage to survive executor loss, with its row count and size in bytes."""

    table: DataFrame
    rows: int
    size: int

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size <= BROADCAST_BYTES

    def lookup(
        self, rows: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to this table, using a broadcast join if it is small or a shuffle join with salted hot keys."""
        return join_lookup(rows, self.table, on, how, self.is_small)

    def sifted_lookup(
        self, rows: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Run ``lookup`` on a corpus with few matches, using a Bloom filter so that only candidates are shuffled."""
        if self.is_small or self.rows > MAX_BLOOM_FILTER_KEYS:
            return self.lookup(rows, on, how)
        candidates, unmatched = build_bloom_filter(self.table, on, self.rows).split(
            rows
        )
        joined = self.lookup(materialize(candidates), on, how)
        return (
            joined
            if how in ("inner", "left_semi")
            else joined.unionByName(unmatched, allowMissingColumns=True)
        )

    def select(self, *columns: Column | str) -> "Stored":
        """Select and optionally rename columns. The recorded size remains an upper bound."""
        return Stored(self.table.select(*columns), self.rows, self.size)


def store(df: DataFrame, folder: str | None = None) -> Stored:
    """Materialize ``df``, clean up its shuffle files, and record its row count and size.

    The result is checkpointed, or written as Parquet under ``folder`` if given. Long iterative joins need Parquet:
    a checkpoint inherits the plan's size estimate, whose digit count doubles with every self-join.
    """
    spark = df.sparkSession
    observation = Observation()
    df = df.observe(
        observation, F.count("*").alias("rows"), estimate_table_bytes(df).alias("size")
    )
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        if folder is None:
            table = materialize(df.select("*"))
        else:
            path = f"{folder}/{uuid.uuid4().hex}"
            df.write.parquet(path)
            table = spark.read.schema(df.schema).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    row_count = observation.get["rows"]
    size_bytes = observation.get["size"]
    return Stored(
        table.coalesce(size_bytes // _MIN_TASK_BYTES + 2), row_count, size_bytes
    )


def hash_sample(rows: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct rows in hash order. The result is deterministic regardless of partitioning."""
    columns = [F.col(quote_identifier(name)) for name in rows.columns]
    return rows.distinct().orderBy(F.xxhash64(*columns), *columns).limit(size)


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a struct as columns. The struct is evaluated once per row, regardless of downstream filters."""
    passthrough_columns = _exclude_names(
        rows.columns, rows.select(record).schema[0].dataType.names
    )
    return rows.select(
        *map(quote_identifier, passthrough_columns), F.inline(F.array(record))
    )


def wrap_rows(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with the added temporary columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Apply ``wrap_rows`` and add ``DOCUMENT_KEY``, which distinguishes texts even with null or duplicate ids."""
    return wrap_rows(docs, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text"))


def unwrap_rows(wrapped: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the columns nested by ``wrap_rows`` and add result columns, replacing inputs with the same name."""
    input_names = wrapped.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in input_names}
    columns |= {name: column.alias(name) for name, column in result_columns.items()}
    return wrapped.select(*columns.values())


def _exclude_names(names: Iterable[str], excluded: Sequence[str]) -> list[str]:
    return [name for name in names if name.lower() not in excluded]
