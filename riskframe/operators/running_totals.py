"""Cumulative sums within groups that may each be far too large for one task.

A window partitioned by the group would sort each group in a single task. Instead, the rows are
range-partitioned into slices of similar size. Each slice is summed independently, so the per-group
window only processes one total per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.runtime import materialize

SLICE_COL = "_slice"


def slice_by_range(
    df: DataFrame, group_cols: Sequence[str], order: Column | str
) -> DataFrame:
    """Range-partition ``df`` and add a slice ID that increases with ``order`` within each group; ties share a slice.

    Partition boundaries are sampled and could change on recomputation, so the result is materialized.
    """
    return materialize(
        df.repartitionByRange(*group_cols, order).withColumn(
            SLICE_COL, F.spark_partition_id()
        )
    )


def add_running_totals(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order: Column | str,
    measures: Sequence[str],
) -> DataFrame:
    """Add two running totals and a group total for each measure to the output of ``slice_by_range``.

    ``<measure>_before`` sums the rows that sort strictly earlier, ``<measure>_through`` also includes the
    current row and its ties, and ``<measure>_total`` sums the whole group.
    """
    sliced_df = sliced_df.withColumn("_cell", F.struct(SLICE_COL, *group_cols))
    group_window = Window.partitionBy(*(f"_cell.{name}" for name in group_cols))
    offset_window = group_window.orderBy(f"_cell.{SLICE_COL}")
    slice_window = Window.partitionBy("_cell").orderBy(order)
    ties_window = slice_window.rangeBetween(Window.currentRow, Window.currentRow)

    offsets_df = (
        sliced_df.groupBy("_cell")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "_cell",
            *(
                (F.sum(name).over(offset_window) - F.col(name)).alias(f"{name}_offset")
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )
    inclusive_sums = {
        f"{name}_through": F.col(f"{name}_offset") + F.sum(name).over(slice_window)
        for name in measures
    }
    exclusive_sums = {
        f"{name}_before": F.col(f"{name}_through") - F.sum(name).over(ties_window)
        for name in measures
    }
    return (
        sliced_df.join(offsets_df, "_cell")
        .withColumns(inclusive_sums)
        .withColumns(exclusive_sums)
        .drop("_cell", *(f"{name}_offset" for name in measures))
    )


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order: Column | str
) -> DataFrame:
    """Add ``row_no``, a zero-based rank: the number of rows in the group that sort strictly earlier."""
    totals_df = add_running_totals(
        slice_by_range(df.withColumn("rows", F.lit(1)), group_cols, order),
        group_cols,
        order,
        ["rows"],
    )
    return totals_df.select(*df.columns, F.col("rows_before").alias("row_no"))
