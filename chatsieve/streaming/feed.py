"""Streaming sources and shared startup logic for streaming jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chatsieve.sources import files
from chatsieve.sources.tables import MESSAGE_SCHEMA

# State store defaults, applied only where the session does not set its own values.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_settings_lock = threading.Lock()

UPLOADS_PER_BATCH = 10_000
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

# By default Spark ignores files a week older than the newest one, and a copied file may keep its old mtime.
_MAX_FILE_AGE = "36500d"


def read_feed(
    spark: SparkSession,
    path: str,
    schema: str = MESSAGE_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a folder of Parquet files, or a single Parquet file, as a stream.

    A backlog is processed in micro-batches sized to the cluster, unless ``files_per_batch`` is given.
    """
    files.require_path(spark, path, "Feed")
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so pass a single file as a glob.
        folder, _, name = files.qualify_path(spark, path).rpartition("/")
        path = files.join(folder, f"{{{files.escape_glob(name)}}}")
    if files_per_batch:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    else:
        rate_limit = {
            "maxBytesPerTrigger": _BATCH_BYTES_PER_CORE
            * spark.sparkContext.defaultParallelism
        }
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge=_MAX_FILE_AGE, **rate_limit)
        .parquet(path)
    )


def stream_file_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``path`` of each new file in a folder, at most ``UPLOADS_PER_BATCH`` per micro-batch."""
    files.require_path(spark, folder, "Upload folder")
    return (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=UPLOADS_PER_BATCH,
            maxFileAge=_MAX_FILE_AGE,
        )
        .load(folder)
        .select("path")
    )


def deduplicate_by_id(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by id over the lifetime of the stream.

    Streaming deduplication has no map-side step, so each Arrow batch is deduplicated first.
    This keeps a burst of redeliveries of one id from overloading its state partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["id"].to_numpy(), return_index=True)[1])

    return messages.mapInArrow(deduplicate_batches, messages.schema).dropDuplicates(
        ["id"]
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB defaults. A query copies the session config when it starts."""
    with _settings_lock:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_SETTINGS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a reader for each of its output tables."""

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    tables: dict[str, Callable[[], DataFrame]]

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query, or resume from the checkpoint in the job's folder. ``trigger`` is passed to Spark."""
        writer = self.writer.option(
            "checkpointLocation", files.join(self.folder, "checkpoint")
        )
        with _use_rocksdb_state_store(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> StreamJob:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()
        return self

    def table(self, name: str) -> DataFrame:
        """Return the current contents of the named output table."""
        return self.tables[name]()
