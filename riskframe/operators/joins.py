"""Skew-aware joins for large tables in which one key may account for a large share of the rows."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from riskframe.functions.columns import quote_identifier, total
from riskframe.runtime import get_cluster_parallelism, materialize

BROADCAST_BYTES = 64 * 1024 * 1024
_FIELD_BYTES = 16
_SAMPLE_FRACTION = 0.01
_HOT_KEY_MIN_ROWS = 2_000
_MAX_HOT_KEYS = 1_000
_MAX_PUSHDOWN_KEYS = 200


def estimate_table_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating in-memory size in bytes. Arrays and structs are assumed to hold numbers."""
    return total(F.expr(" + ".join(["0L", *map(_estimate_field_bytes, df.schema)])))


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_BYTES) -> bool:
    """Scan a flat table to estimate its size and return whether it is small enough to broadcast."""
    return df.agg(estimate_table_bytes(df)).first()[0] <= limit_bytes


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    small: bool | None = None,
) -> DataFrame:
    """Join ``df`` to a flat lookup table with about one row per key, using null-safe equality.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Unless ``small`` supplies the result of
    ``fits_broadcast``, the lookup is scanned to estimate its size, so it should be cheap or materialized.
    A small lookup is broadcast, which avoids shuffling ``df``. A larger one uses a shuffle join, and the
    hot keys of ``df`` are salted.
    """
    lookup_keys = [f"_lookup_{name}" for name in join_keys]
    small = fits_broadcast(lookup_df) if small is None else small
    lookup_df = lookup_df.withColumnsRenamed(dict(zip(join_keys, lookup_keys)))
    condition = reduce(
        operator.and_,
        (
            F.col(left).eqNullSafe(F.col(right))
            for left, right in zip(join_keys, lookup_keys)
        ),
    )
    if small:
        return df.join(F.broadcast(lookup_df), condition, how).drop(*lookup_keys)

    hot_key_hashes = _find_hot_key_hashes(df, join_keys)
    if not hot_key_hashes:
        return df.join(lookup_df, condition, how).drop(*lookup_keys)

    # Salt by input partition ID: unlike a row hash it spreads out exact duplicates,
    # and unlike a random number it is stable across task retries.
    num_salts = get_cluster_parallelism(df.sparkSession)
    row_salt = F.when(
        F.xxhash64(*join_keys).isin(hot_key_hashes), F.spark_partition_id() % num_salts
    ).otherwise(0)
    max_salt = F.when(
        F.xxhash64(*lookup_keys).isin(hot_key_hashes), num_salts - 1
    ).otherwise(0)
    salted_lookup_df = lookup_df.withColumn(
        "_lookup_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return (
        df.withColumn("_salt", row_salt)
        .join(
            salted_lookup_df, condition & (F.col("_salt") == F.col("_lookup_salt")), how
        )
        .drop("_salt", "_lookup_salt", *lookup_keys)
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose key appears in ``keys_df``, which has a single numeric or string column.

    Small key sets are pushed down as an IN predicate and larger ones as a min/max range, so the scan
    can skip data when the table is sorted by the key.
    """
    (key_name,) = keys_df.columns
    key = F.col(key_name)
    key_values = [value for (value,) in keys_df.take(_MAX_PUSHDOWN_KEYS + 1)]
    if len(key_values) <= _MAX_PUSHDOWN_KEYS:
        return df.filter(
            key.isin(list(set(key_values) - {None}))
            | key.isNull() & (None in key_values)
        )
    in_key_range = key.between(*keys_df.agg(F.min(key), F.max(key)).first())
    return join_lookup(
        df.filter(in_key_range | key.isNull()), keys_df, [key_name], "left_semi"
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key, assuming that rows with the same key are exact duplicates.

    Duplicate keys are detected from the key column alone, and only their rows are shuffled. If there are
    too many to broadcast, shuffling all rows once is cheaper.
    """
    dup_keys_df = materialize(
        df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    if not fits_broadcast(dup_keys_df):
        return df.distinct()
    unique_df, duplicates_df = (
        join_lookup(df, dup_keys_df, [key], how, small=True)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(duplicates_df.distinct())


def _find_hot_key_hashes(df: DataFrame, join_keys: Sequence[str]) -> list[int]:
    """Return the hashes of the most frequent keys. Sampling is safe, as they affect the plan but not the result."""
    sample_df = df.select(F.xxhash64(*join_keys).alias("key")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    hot_keys_df = (
        sample_df.groupBy("key")
        .count()
        .filter(F.col("count") >= _HOT_KEY_MIN_ROWS * _SAMPLE_FRACTION)
    )
    return [
        row.key
        for row in hot_keys_df.orderBy(F.desc("count"), "key").take(_MAX_HOT_KEYS)
    ]


def _estimate_field_bytes(field: StructField) -> str:
    if isinstance(field.dataType, StringType | BinaryType):
        return f"{_FIELD_BYTES} + greatest(octet_length({quote_identifier(field.name)}), 0)"
    if isinstance(field.dataType, ArrayType):
        return (
            f"{_FIELD_BYTES} + 8L * greatest(size({quote_identifier(field.name)}), 0)"
        )
    return str(
        _FIELD_BYTES
        * (len(field.dataType) if isinstance(field.dataType, StructType) else 1)
    )
