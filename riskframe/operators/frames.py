"""General DataFrame utilities that are not specific to credit data."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from riskframe.runtime import get_cluster_parallelism, create_local_table

SKETCH_TASK_BYTES = 2**30


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric and boolean columns, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | BooleanType)
        and field.name not in exclude
    ]


def categorical_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns, in schema order. All string columns are treated as categorical."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType) and field.name not in exclude
    ]


def table_shape(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Return one row with ``row_count`` and ``column_count``. Pass a known ``row_count`` to avoid another scan."""
    if row_count is not None:
        schema = "row_count bigint NOT NULL, column_count int NOT NULL"
        return create_local_table(
            df.sparkSession, [(row_count, len(df.columns))], schema
        )
    return df.agg(
        F.count("*").alias("row_count"), F.lit(len(df.columns)).alias("column_count")
    )


def union_parts(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_name(source_col: str, **named_dfs: DataFrame) -> DataFrame:
    """Union DataFrames, prepending a ``source_col`` column with the name of each row's source."""
    return union_parts(
        *(
            df.select(F.lit(name).alias(source_col), "*")
            for name, df in named_dfs.items()
        )
    )


def head_rows(df: DataFrame, n: int, order_by: str) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with a zero-based ``row_no``. Each task keeps only its top ``n``."""
    other_cols = [name for name in df.columns if name != order_by]
    head_df = (
        df.orderBy(order_by)
        .limit(n)
        .agg(
            F.sort_array(F.collect_list(F.struct(order_by, *other_cols))).alias("rows")
        )
    )
    return head_df.select(F.posexplode("rows").alias("row_no", "row")).select(
        "row_no", "row.*"
    )


def coalesce_for_sketching(
    df: DataFrame, bytes_per_task: int = SKETCH_TASK_BYTES
) -> DataFrame:
    """Coalesce ``df`` into partitions that read up to ``bytes_per_task`` each, without a shuffle.

    Every task sends a full sketch per group to that group's single reducer, so partitions should be large.
    Their size is still capped to keep task retries cheap and to use all available cores.
    """
    return df.coalesce(
        max(
            get_cluster_parallelism(df.sparkSession),
            estimate_read_tasks(df, bytes_per_task),
        )
    )


def estimate_read_tasks(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the number of tasks needed to read the sources of ``df`` with at most ``bytes_per_task`` each."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    source_bytes = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return min(source_bytes // bytes_per_task + 1, 2**31 - 1)


def with_columns_evaluated_once(df: DataFrame, **expressions: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    With ``withColumn``, predicate pushdown moves a later filter below the projection and duplicates the expression.
    Filters on the output of a generator are not pushed down.
    """
    return df.select(
        "*",
        F.inline(
            F.array(
                F.struct(*(column.alias(name) for name, column in expressions.items()))
            )
        ),
    )
