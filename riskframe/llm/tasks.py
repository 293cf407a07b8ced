"""Helpers for running vectorised Python in Spark tasks on size-bounded slices."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from riskframe.runtime import limit_arrow_batch_size, workspace

SLICE_BYTES = 2 * 1024 * 1024
_ROW_BYTES = 128


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Prepare a session for Python tasks by limiting the Arrow batch size and shipping this package to executors."""
    limit_arrow_batch_size(spark)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it through shared storage so that executors can import it."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    path = spark._jvm.org.apache.hadoop.fs.Path(
        f"{workspace(spark, package_dir.name)}.zip"
    )
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    with closing(fs.create(path)) as stream:
        stream.write(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(fs.makeQualified(path).toString())


def sanitize_text(text: Column | str = "text") -> Column:
    """Prepare text for Python tasks by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def make_text_udf(
    spark: SparkSession,
    batch_func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap a batch function that returns one value per text in an Arrow UDF over sanitized text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts, slice_bytes):
                yield batch_func(texts[row_slice])
                release_memory()

    prepare_workers(spark)
    text_udf = F.arrow_udf(process_batches, result_type)
    return lambda text: text_udf(sanitize_text(text))


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused and would otherwise retain each operator's peak memory."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split all rows into consecutive slices with a total size of about ``limit``, plus at most one oversized row."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    return (
        slice(*bounds) for bounds in pairwise(run_offsets(starts // limit).tolist())
    )


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split texts into ``bounded_slices`` by byte size."""
    return bounded_slices(pc.binary_length(texts).to_numpy() + _ROW_BYTES, limit)


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the total number of keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``min_rows`` rows. The final batch may be smaller."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= min_rows:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans two batches. Group sizes must be bounded."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        pending = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from pending
