"""Durable checkpoints of pipeline stages, so that a failed run can resume in a new application.

Each stage attempt writes to its own directory, and the stage's manifest points to the attempt that
succeeded. Tables are never overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from chatsieve.sources import files
from chatsieve.sources.outputs import manifest, read_manifest


@dataclass(frozen=True)
class SavedStage:
    """A completed stage, with its input table at ``source`` and its Parquet output at ``path``."""

    name: str
    source: str
    path: str
    n_rows: int


def load_or_compute_stage(
    spark: SparkSession,
    checkpoint_dir: str,
    name: str,
    source: str,
    compute: Callable[[], DataFrame],
) -> SavedStage:
    """Load the stage from ``checkpoint_dir`` if an earlier run completed it; otherwise compute and save it."""
    manifest_path = files.join(checkpoint_dir, f"{name}.json")
    try:
        metadata = read_manifest(spark, manifest_path, f"Stage '{name}'")
    except FileNotFoundError:
        metadata = None
    if metadata is None:
        attempt_paths = (
            files.qualify_path(spark, files.join(checkpoint_dir, name, f"attempt-{n}"))
            for n in count(1)
        )
        path = next(path for path in attempt_paths if not files.exists(spark, path))
        with manifest(spark, manifest_path) as metadata:
            compute().write.parquet(path)
            metadata.update(
                source=source, path=path, n_rows=spark.read.parquet(path).count()
            )
    if metadata["source"] != source:
        raise FileExistsError(
            f"Stage '{name}' in {checkpoint_dir} was made from {metadata['source']}, not from {source}"
        )
    return SavedStage(name, **metadata)
