"""Silver and Gold tables: merge-on-read Parquet directories that support full overwrites and upserts.

An upsert writes only the changed rows to a new directory under ``_changes``, and readers resolve the latest
rows for each key. Existing files are never rewritten, so interrupted upserts are safe and readers never block.
Columns prefixed with an underscore are internal metadata. Each table supports only one writer at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.operators.frames import union_parts
from riskframe.operators.joins import fits_broadcast, join_lookup
from riskframe.sources import files

_NUMBER, _REMOVED = "_change", "_removed"


def read_layer(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    bookkeeping: bool = False,
) -> DataFrame:
    """Read the table at ``path`` with all committed changes applied. Non-Parquet files are ignored."""
    base_dir, change_dirs, key_cols = _resolve_snapshot(spark, path)
    df = _read_parquet_folders(spark, [base_dir], schema)
    if change_dirs:
        changes_df = _read_parquet_folders(
            spark,
            change_dirs,
            StructType([*df.schema]).add(_NUMBER, "integer").add(_REMOVED, "boolean"),
        )
        latest_versions_df = changes_df.groupBy(*key_cols).agg(
            F.max(_NUMBER).alias(_NUMBER)
        )
        can_broadcast = fits_broadcast(changes_df.select(*key_cols, _NUMBER))
        upserts_df = join_lookup(
            changes_df.filter(~F.col(_REMOVED)),
            latest_versions_df,
            [*key_cols, _NUMBER],
            "left_semi",
            can_broadcast,
        )
        df = join_lookup(
            df, latest_versions_df, key_cols, "left_anti", can_broadcast
        ).unionByName(upserts_df.drop(_NUMBER, _REMOVED))
    return (
        df
        if bookkeeping
        else df.drop(*(name for name in df.columns if name.startswith("_")))
    )


def write_layer(df: DataFrame, path: str, sort_by: str | None = None) -> DataFrame:
    """Overwrite the table at ``path``, including its change log, and read it back.

    ``sort_by`` sorts each file by that column, so that selective key lookups can skip most of the data.
    """
    (df.sortWithinPartitions(sort_by) if sort_by else df).write.mode(
        "overwrite"
    ).parquet(path)
    files.write_document(df.sparkSession, f"{path}/_columns.json", dict(df.dtypes))
    return read_layer(df.sparkSession, path, df.schema)


def has_layer(spark: SparkSession, path: str) -> bool:
    """Return whether a fully written table exists at ``path``."""
    return any(
        files.exists(spark, f"{path}/{marker}")
        for marker in ("_columns.json", "_SUCCESS")
    )


def upsert_layer(
    df: DataFrame,
    path: str,
    key_cols: Sequence[str],
    delete_keys_df: DataFrame | None = None,
    name: str = "update",
) -> None:
    """Upsert ``df``, replacing existing rows with matching keys and inserting the rest. Key matching is null-safe.

    ``delete_keys_df`` lists additional keys to delete. The upsert is idempotent and reads no existing rows.
    Callers that derive ``df`` from existing rows should pass a ``name`` and check ``has_update`` first.
    """
    spark = df.sparkSession
    if not files.list_names(spark, path):
        write_layer(df.limit(0), path)
    target_dtypes = files.read_document(spark, f"{path}/_columns.json") or dict(
        _read_parquet_folders(spark, [path], None).dtypes
    )
    if schema_diff := target_dtypes.items() ^ set(df.dtypes):
        raise ValueError(
            f"the new rows and {path} differ in the columns {sorted(schema_diff)}"
        )

    tombstone_dfs = (
        []
        if delete_keys_df is None
        else [delete_keys_df.select(*key_cols, F.lit(True).alias(_REMOVED))]
    )
    _commit_change(
        union_parts(df.withColumn(_REMOVED, F.lit(False)), *tombstone_dfs),
        path,
        name,
        key_cols,
    )


def has_update(spark: SparkSession, path: str, name: str) -> bool:
    """Return whether an update with this name has been committed."""
    matching_dirs = (
        change_dir
        for change_dir in _list_change_dirs(spark, path)
        if change_dir.endswith(f"-{name}")
    )
    return any(
        files.read_document(spark, f"{change_dir}/_change.json")
        for change_dir in matching_dirs
    )


def compact_layer(spark: SparkSession, path: str) -> None:
    """Compact the table and its changes into a new base snapshot, sorted by key, for subsequent reads."""
    _, change_dirs, key_cols = _resolve_snapshot(spark, path)
    if change_dirs:
        _commit_change(
            read_layer(spark, path, bookkeeping=True).repartitionByRange(*key_cols),
            path,
            "whole",
            key_cols,
            whole=True,
        )


def _commit_change(
    df: DataFrame, path: str, name: str, key_cols: Sequence[str], whole: bool = False
) -> None:
    """Write ``df`` to a new change directory. ``_change.json`` is written last as the commit marker."""
    existing_dirs = files.list_names(df.sparkSession, f"{path}/_changes")
    version = int(existing_dirs[-1].partition("-")[0]) + 1 if existing_dirs else 0
    change_dir = f"{path}/_changes/{version:09d}-{name}"
    (df if whole else df.withColumn(_NUMBER, F.lit(version))).sortWithinPartitions(
        *key_cols
    ).write.parquet(change_dir)
    files.write_document(
        df.sparkSession,
        f"{change_dir}/_change.json",
        {"key": list(key_cols), "whole": whole},
    )


def _resolve_snapshot(
    spark: SparkSession, path: str
) -> tuple[str, list[str], list[str]]:
    """Return the latest base snapshot directory, the change directories committed since, and their key columns."""
    change_dirs, key_cols = [], []
    for change_dir in reversed(_list_change_dirs(spark, path)):
        if commit := files.read_document(spark, f"{change_dir}/_change.json"):
            if commit["whole"]:
                return change_dir, change_dirs, key_cols
            if change_dirs and commit["key"] != key_cols:
                raise ValueError(
                    f"{path} was updated by both {commit['key']} and {key_cols}"
                )
            change_dirs = [*change_dirs, change_dir]
            key_cols = commit["key"]
    return path, change_dirs, key_cols


def _list_change_dirs(spark: SparkSession, path: str) -> list[str]:
    return [
        f"{path}/_changes/{name}"
        for name in files.list_names(spark, f"{path}/_changes")
    ]


def _read_parquet_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str | None
) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths, pathGlobFilter="*.parquet")
