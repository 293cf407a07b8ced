"""Spark session setup, shared directory access, and size-checked helpers for collecting results to the driver."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
MAX_SMALL_TABLE_ROWS = 100_000
_ARROW_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_ARROW_BATCH_BYTES = 7_000_000


class TooLargeError(ValueError):
    """Raised when a table that must fit on a single machine exceeds its size limit."""


def build_session(
    app_name: str = "riskframe",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Resource sizing is left to the cluster; these settings do not affect results."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # The JVM does not JIT-compile larger methods, so very wide stages run faster without whole-stage codegen.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # Artifact isolation would give each streaming query its own Python workers and codegen cache.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_CONF_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="riskframe-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Each batch is held both off-heap and in Python, and Spark's default allows up to 64 MB per batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF_KEY, _MAX_ARROW_BATCH_BYTES)


def get_cluster_parallelism(spark: SparkSession) -> int:
    """Return a task count high enough to use the whole cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def collect_small(
    df: DataFrame, description: str, max_rows: int = MAX_SMALL_TABLE_ROWS
) -> list[Row]:
    """Collect ``df``. Raises ``TooLargeError`` above ``max_rows`` instead of truncating or running out of memory."""
    rows = df.limit(max_rows + 1).collect()
    _check_size(len(rows), description, max_rows)
    return rows


def collect_small_arrow(
    df: DataFrame, description: str, max_rows: int = MAX_SMALL_TABLE_ROWS
) -> pa.Table:
    """Collect ``df`` as an Arrow table, with the same size check as ``collect_small``."""
    table = df.limit(max_rows + 1).toArrow()
    _check_size(table.num_rows, description, max_rows)
    return table


def to_local_table(
    df: DataFrame, description: str, max_rows: int = MAX_SMALL_TABLE_ROWS
) -> DataFrame:
    """Convert ``df`` to an in-memory table of at most ``max_rows`` rows, cheap to reuse and safe to broadcast."""
    return df.sparkSession.createDataFrame(
        collect_small_arrow(df, description, max_rows), df.schema
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create an in-memory table of settings or fitted values. Uses Arrow so that scans need no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _check_size(row_count: int, description: str, max_rows: int) -> None:
    if row_count > max_rows:
        raise TooLargeError(f"expected at most {max_rows:,} {description}")
