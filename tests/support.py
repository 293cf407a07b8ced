"""Helpers for building small inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from riskframe.runtime import create_local_table
from riskframe.schemas import TABLES, to_ddl


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string and set its time zone to UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def table(
    spark: SparkSession, name: str, records: Iterable[dict | Sequence]
) -> DataFrame:
    """Create a DataFrame with the named table's schema from tuples or dicts. Missing dict keys become nulls."""
    schema = TABLES[name]
    full_rows = [
        (
            [record.get(column) for column in schema]
            if isinstance(record, dict)
            else record
        )
        for record in records
    ]
    return create_local_table(spark, full_rows, to_ddl(schema))


def make_capture_line(
    data: str | None,
    event_id: str | None = None,
    time: str | None = None,
    output: str = "0.25",
) -> str:
    """Build one JSON line of an endpoint data capture file."""
    capture = {"endpointInput": {"data": data}, "endpointOutput": {"data": output}}
    return json.dumps(
        {
            "captureData": capture,
            "eventMetadata": {"eventId": event_id, "inferenceTime": time},
        }
    )


def evaluate(
    spark: SparkSession, expression: Column, values: Sequence, data_type: str = "string"
) -> list:
    """Evaluate an expression with each value as column ``x`` and return the results in input order."""
    input_df = create_local_table(
        spark, enumerate(values), f"n int, x {data_type}"
    ).repartition(1)
    return [result for _, result in rows(input_df.select("n", expression))]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def sql_rows(statement: str, data_dir: str) -> list[tuple]:
    """Return the result of ``run_sql`` as sorted tuples, in the same format as ``rows``."""
    return _sorted_rows(run_sql(statement, data_dir))


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows match in any order, tolerating floating-point error caused by summation order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the statement's result in DuckDB."""
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert _columns(actual) == _columns(expected)
    assert_same_rows(_sorted_rows(actual), _sorted_rows(expected))


@contextmanager
def override_spark_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def unreadable(folder: str) -> Iterator[None]:
    """Temporarily zero out the existing Parquet files under ``folder`` so that reading any of them fails."""
    original_contents = {
        path: path.read_bytes() for path in Path(folder).rglob("*.parquet")
    }
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def list_parquet_files(folder: str) -> set[tuple[Path, int]]:
    """Return the path and modification time of each Parquet file under ``folder``."""
    return {(path, path.stat().st_mtime_ns) for path in Path(folder).rglob("*.parquet")}


def _columns(result: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in result.schema]


def _sorted_rows(result: pa.Table) -> list[tuple]:
    columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in result.columns
    )
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    def to_comparable(value):
        if isinstance(value, float):
            return float(f"{value:.7g}")
        return str(value) if isinstance(value, list | dict) else value

    return tuple((value is None, to_comparable(value)) for value in row)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
