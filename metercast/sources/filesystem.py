"""Small-file I/O and directory listings on the Hadoop file system that Spark is configured for."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession


def generate_unique_name() -> str:
    """Return a name that is unique across runs and sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which includes the scheme and is valid from any working directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute, percent-encoded URI, for libraries that require one."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. Raise `FileExistsError` rather than overwrite an existing file."""
    fs, target_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{target_path.getParent().toString()}/_draft-{generate_unique_name()}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    create_file(spark, path, json.dumps(content, indent=1, default=str).encode())


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a subfolder of `parent` that is deleted on application exit. `parent` itself is kept."""
    path = f"{parent}/{prefix}-{generate_unique_name()}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def folder_for_block(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new subfolder of `parent` that is deleted on context exit. `parent` itself is kept."""
    path = f"{parent}/block-{generate_unique_name()}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
