"""Helpers for small files and directory listings on any Hadoop-compatible file system."""

import hashlib
import json
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

_MAX_CONCURRENT_RENAMES = 32


def _resolve_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (status.getPath().getName() for status in statuses)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def compute_listing_digest(spark: SparkSession, path: str) -> str:
    """Hash the path, size and modification time of a file, or of all files under a directory."""

    def get_fingerprint(status: Any) -> tuple:
        uri = status.getPath().toString()
        return (
            uri,
            (
                compute_listing_digest(spark, uri)
                if status.isDirectory()
                else status.getLen()
            ),
            status.getModificationTime(),
        )

    fs, hadoop_path = _resolve_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return hashlib.sha256(
        json.dumps(sorted(map(get_fingerprint, statuses))).encode()
    ).hexdigest()


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename_all(spark: SparkSession, folder: str, new_names: Mapping[str, str]) -> None:
    """Rename files in ``folder`` concurrently, since object stores copy on rename. Target names must not exist."""

    def rename(name: str) -> None:
        fs, source_path = _resolve_path(spark, f"{folder}/{name}")
        if not fs.rename(
            source_path, _resolve_path(spark, f"{folder}/{new_names[name]}")[1]
        ):
            raise OSError(f"could not rename {folder}/{name} to {new_names[name]}")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, new_names))


def write_document(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document as a single file at exactly ``path``."""
    content = json.dumps(document, indent=1, ensure_ascii=False).encode()
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_document(spark: SparkSession, path: str) -> Any | None:
    """Read a small JSON document. Returns None if it is missing or malformed, e.g. after an interrupted write."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        content = stream.readAllBytes()
    try:
        return json.loads(content)
    except ValueError:
        return None


@contextmanager
def staging_directory(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique staging directory and delete it on success. On failure it is kept for recovery."""
    staging_dir = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    yield staging_dir
    fs.delete(hadoop_path, True)
