"""Parquet tables written incrementally in numbered batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from chatsieve.frames import create_local_dataframe
from chatsieve.sources import files
from chatsieve.sources.outputs import is_complete, mark_outdated, save_table

_BATCH_PREFIX = "batch="
_SNAPSHOT_PREFIX = "_snapshots/through="
_LAST_BATCH_FILE = "_last_batch"


@dataclass(frozen=True)
class BatchedTable:
    """A table with one folder per batch. Writes are idempotent: rewriting a batch overwrites it.

    With ``merge``, a function that reduces rows to one per key, writes are merge-on-read upserts:
    a batch holds only the keys it changes, so write cost scales with the batch size rather than
    the table size. The merged rows are periodically compacted into a snapshot, which bounds the
    cost of a read and allows older folders to be archived.
    Batches are looked up by ID, starting from a bookmark, to avoid listing the folder.
    """

    spark: SparkSession
    folder: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    batches_per_snapshot: int = 32

    def _path(self, prefix: str, batch_id: int | str) -> str:
        return files.join(self.folder, f"{prefix}{batch_id}")

    def _has(self, prefix: str, batch_id: int) -> bool:
        return is_complete(self.spark, self._path(prefix, batch_id))

    def _bookmark(self) -> int:
        """Return a recently committed batch ID, listing the folder only if the bookmark is missing or corrupt."""
        try:
            return files.read_json(
                self.spark, files.join(self.folder, _LAST_BATCH_FILE)
            )["batch"]
        except (ValueError, Py4JJavaError):
            markers = files.glob(
                self.spark,
                files.join(
                    files.escape_glob(self.folder), f"{_BATCH_PREFIX}*", "_SUCCESS"
                ),
            )
            return max(
                (
                    int(path.split("/")[-2].removeprefix(_BATCH_PREFIX))
                    for path in markers
                ),
                default=-1,
            )

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        batch_id = self._bookmark()
        while self._has(_BATCH_PREFIX, batch_id + 1):
            batch_id += 1
        return batch_id

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch. All earlier batches must already be final."""
        is_snapshot_due = (
            self.merge and batch_id and batch_id % self.batches_per_snapshot == 0
        )
        if is_snapshot_due and not self._has(_SNAPSHOT_PREFIX, batch_id - 1):
            save_table(
                self.read(batch_id - 1), self._path(_SNAPSHOT_PREFIX, batch_id - 1)
            )
        save_table(df, self._path(_BATCH_PREFIX, batch_id))
        files.write_json(
            self.spark, files.join(self.folder, _LAST_BATCH_FILE), {"batch": batch_id}
        )

    def withdraw(self, batch_id: int) -> None:
        """Mark a batch as outdated, if it was written, so that reads skip it."""
        mark_outdated(self.spark, self._path(_BATCH_PREFIX, batch_id))

    def _newest_first(self, through: int | None) -> range:
        return range(self.last_batch() if through is None else through, -1, -1)

    def read(self, through: int | None = None) -> DataFrame:
        """Read the table as of batch ``through``, which defaults to the latest batch."""
        paths = []
        for batch_id in self._newest_first(through):
            if self.merge and self._has(_SNAPSHOT_PREFIX, batch_id):
                paths.append(self._path(_SNAPSHOT_PREFIX, batch_id))
                break
            if self._has(_BATCH_PREFIX, batch_id):
                paths.append(self._path(_BATCH_PREFIX, batch_id))
        df = self._scan(paths)
        return self.merge(df) if self.merge and len(paths) > 1 else df

    def read_newest(self, through: int | None = None) -> DataFrame:
        """Read only the latest batch, for tables where each batch is a full refresh."""
        paths = (
            self._path(_BATCH_PREFIX, n)
            for n in self._newest_first(through)
            if self._has(_BATCH_PREFIX, n)
        )
        return self._scan(list(islice(paths, 1)))
