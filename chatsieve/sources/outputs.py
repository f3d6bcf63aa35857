"""Save and load job outputs.

A job writes tables with fixed names under its output folder, and a rerun overwrites only those. Its
manifest is marked incomplete before the first write and complete after the last, so an interrupted
run is never mistaken for a finished one, even if tables from an earlier run still exist.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chatsieve.sources import files

# RFC 4180 quoting. Leading and trailing whitespace and embedded line breaks are preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}

# Quoted line breaks make a CSV file unsplittable for most readers, so cap the records per file.
_CSV_RECORDS_PER_FILE = 1_000_000

_OUTDATED_MARKER = "_OUTDATED"


def _check_replaceable(spark: SparkSession, path: str) -> None:
    """Refuse to overwrite a path that holds unrelated files rather than a previously written table."""
    if files.exists(spark, path):
        for name, _ in files.list_data_files(spark, path, at_most=20):
            if not name.startswith("part-"):
                raise FileExistsError(
                    f"Not replacing {path}: '{name}' in it is no part of a table"
                )


def save_table(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write a Parquet table and read it back. Compression defaults to the session's codec."""
    _check_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a folder of UTF-8 CSV files with headers and read it back."""
    _check_replaceable(df.sparkSession, path)
    writer = df.write.mode("overwrite").option(
        "maxRecordsPerFile", _CSV_RECORDS_PER_FILE
    )
    writer.options(**_CSV_OPTIONS).csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files written by ``save_csv``. Empty strings are read as nulls."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path, schema)


def check_no_path_overlap(
    spark: SparkSession, input_path: str, folder: str, *tables: str
) -> None:
    """Raise ``ValueError`` if the input path is inside a table that the job is about to overwrite."""
    qualified_input = files.qualify_path(spark, input_path) + "/"
    for table in tables:
        if qualified_input.startswith(
            files.qualify_path(spark, files.join(folder, table)) + "/"
        ):
            raise ValueError(
                f"The input {input_path} would be replaced by the output '{table}'"
            )


def mark_outdated(spark: SparkSession, path: str) -> None:
    """Invalidate a table until it is rewritten, without deleting its files."""
    if is_complete(spark, path):
        files.write_text(
            spark,
            files.join(path, _OUTDATED_MARKER),
            "A later run replaced the input of this table.\n",
        )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file, or a fully written table that is not outdated."""
    if files.exists(spark, files.join(path, "_SUCCESS")):
        return not files.exists(spark, files.join(path, _OUTDATED_MARKER))
    return files.exists(spark, path) and files.is_file(spark, path)


def load_table(
    spark: SparkSession, path: str, description: str, schema: str | None = None
) -> DataFrame:
    """Read a saved Parquet table, raising ``FileNotFoundError`` if it is missing, outdated or incomplete."""
    if not is_complete(spark, path):
        state = (
            "outdated"
            if files.exists(spark, files.join(path, _OUTDATED_MARKER))
            else "not found"
        )
        raise FileNotFoundError(f"{description} {state}: {path}")
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


@contextmanager
def manifest(spark: SparkSession, path: str) -> Iterator[dict[str, Any]]:
    """Track completion of a job's writes. Metadata added to the yielded dict is saved on success."""
    files.write_json(spark, path, {"complete": False})
    metadata: dict[str, Any] = {}
    yield metadata
    files.write_json(spark, path, {"complete": True, **metadata})


def read_manifest(spark: SparkSession, path: str, description: str) -> dict[str, Any]:
    """Return the metadata recorded by a completed job."""
    files.require_path(spark, path, description)
    try:
        metadata = files.read_json(spark, path)
    except ValueError:
        metadata = {}
    if not metadata.pop("complete", False):
        raise FileNotFoundError(f"{description} only partly written: {path}")
    return metadata
