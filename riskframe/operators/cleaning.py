"""Clean raw applications: drop low-signal columns, flag missing scores and impute missing values."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import quote_identifier
from riskframe.operators.frames import coalesce_for_sketching
from riskframe.operators.order_statistics import get_values_at_ranks
from riskframe.policy import CATEGORY_FILLS, FLAGGED_SCORES, LOW_SIGNAL_COLUMNS

FillValues = Mapping[str, float | None]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark sorts NaN above all numbers and propagates it through sums."""
    return df.selectExpr(
        *(
            (
                f"nanvl({quote_identifier(name)}, NULL) AS {quote_identifier(name)}"
                if data_type in ("double", "float")
                else quote_identifier(name)
            )
            for name, data_type in df.dtypes
        )
    )


def drop_low_signal(
    df: DataFrame, columns: Iterable[str] = LOW_SIGNAL_COLUMNS
) -> DataFrame:
    """Drop the given columns if they exist."""
    return df.drop(*columns)


def flag_missing(df: DataFrame, columns: Iterable[str] = FLAGGED_SCORES) -> DataFrame:
    """Add a 0/1 ``<column>_missing`` indicator for each column. Must run before imputation."""
    return df.withColumns(
        {f"{name}_missing": F.col(name).isNull().cast("int") for name in columns}
    )


def column_medians(
    df: DataFrame, columns: Sequence[str] = FLAGGED_SCORES, relative_error: float = 0.0
) -> FillValues:
    """Return each column's median without interpolation, ignoring null and NaN, or None if it has no values.

    Defaults to the exact lower median. A nonzero ``relative_error`` (in rank) approximates it in a single scan.
    """
    numeric_df = nan_to_null(
        df.select(*(F.col(name).cast("double") for name in columns))
    )
    if relative_error:
        accuracy = math.ceil(2 / relative_error)
        approx_medians = (
            F.percentile_approx(name, 0.5, accuracy).alias(name) for name in columns
        )
        return coalesce_for_sketching(numeric_df).agg(*approx_medians).first().asDict()
    medians = get_values_at_ranks(
        numeric_df.unpivot([], list(columns), "series", "value"),
        lambda counts: {name: [(count + 1) // 2] for name, count in counts.items()},
    )
    return {name: medians[name][0] if name in medians else None for name in columns}


def impute_median(
    df: DataFrame, medians: FillValues | Mapping[str, Column]
) -> DataFrame:
    """Fill each column's nulls with its fitted median, if available."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(median)) for name, median in medians.items()}
    )


def fill_categories(
    df: DataFrame, defaults: Mapping[str, str] = CATEGORY_FILLS
) -> DataFrame:
    """Fill nulls in categorical columns with ``defaults``, skipping columns that do not exist."""
    return df.withColumns(
        {
            name: F.coalesce(name, F.lit(defaults[name]))
            for name in df.columns
            if name in defaults
        }
    )


def clean_applications(raw_df: DataFrame, medians: FillValues) -> DataFrame:
    """Build the Silver applications table. Cleaning is stateless, so ``raw_df`` may be a streaming DataFrame."""
    return fill_categories(
        impute_median(flag_missing(nan_to_null(drop_low_signal(raw_df))), medians)
    )


def fill_value_aggregates(columns: Sequence[str] = FLAGGED_SCORES) -> list[Column]:
    """Return aggregates that recover each column's imputed value, or null if nothing was imputed."""
    return [
        F.max(F.when(F.col(f"{name}_missing") == 1, F.col(name))).alias(name)
        for name in columns
    ]


def recover_applied_medians(
    clean_df: DataFrame,
    columns: Sequence[str] = FLAGGED_SCORES,
    observed_fills: Sequence[FillValues] = (),
) -> FillValues:
    """Recover the medians used to impute a Silver or Gold table, so later applications are cleaned consistently.

    To skip a scan, pass ``observed_fills``: the ``fill_value_aggregates`` results for subsets that cover the table.
    """
    partial_results = observed_fills or [
        clean_df.agg(*fill_value_aggregates(columns)).first()
    ]
    medians = {
        name: _null_safe_max(result[name] for result in partial_results)
        for name in columns
    }
    unimputed_cols = [name for name, median in medians.items() if median is None]
    return medians | (
        column_medians(clean_df, unimputed_cols) if unimputed_cols else {}
    )


def _null_safe_max(values: Iterable[float | None]) -> float | None:
    """Return the maximum with Spark semantics: ignore nulls and order NaN above all numbers."""
    return max(
        set(values) - {None}, key=lambda value: (math.isnan(value), value), default=None
    )
