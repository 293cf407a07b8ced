"""Small helpers for naming columns and building expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier. Feature names can contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def constant(values: Iterable, data_type: str) -> Column:
    """Build an array literal, passing all values to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(list(values))), data_type)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal."""
    return constant(values, "array<string>")


def column_array(names: Iterable[str], data_type: str) -> Column:
    """Combine the named columns into an array, casting each to ``data_type``."""
    elements = ", ".join(
        f"cast({quote_identifier(name)} AS {data_type})" for name in names
    )
    return F.expr(f"array({elements})").cast(f"array<{data_type}>")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(column: Column | str) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def population_stddev(column: Column | str) -> Column:
    """Return the aggregate population standard deviation, exactly 0 for a constant column.

    Merging partial moments can give a constant column a standard deviation of 1e-17, which would turn
    any later fluctuation into a huge z-score.
    """
    return F.when(F.min(column) == F.max(column), 0.0).otherwise(F.stddev_pop(column))
