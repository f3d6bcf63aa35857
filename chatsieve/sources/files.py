"""Path and small-file utilities for Hadoop-compatible file systems (HDFS, object stores, local)."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Raise a clear ``FileNotFoundError`` for a missing input before any Spark job starts."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{what} not found: {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.getFileStatus(hadoop_path).isFile()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    filesystem, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?,\\]", r"\\\g<0>", path)


def list_data_files(
    spark: SparkSession, path: str, at_most: int
) -> list[tuple[str, int]]:
    """Return (name, size) for up to ``at_most`` data files. The listing stops early on large tables."""
    filesystem, hadoop_path = _resolve(spark, path)
    file_iterator = filesystem.listFiles(hadoop_path, True)
    data_files: list[tuple[str, int]] = []
    while len(data_files) < at_most and file_iterator.hasNext():
        status = file_iterator.next()
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            data_files.append((name, status.getLen()))
    return data_files


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return path


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    return read_bytes(spark, path).decode()


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    write_text(spark, path, json.dumps(content, ensure_ascii=False, indent=2) + "\n")


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    return json.loads(read_text(spark, path))
