"""Shared storage for intermediate results, so that they survive executor loss.

On a cluster, ``spark.checkpoint.dir`` must point to a shared folder. Only a local session may omit
the setting, in which case it uses a temporary folder that is deleted when the process exits.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.frames import quote_column
from chatsieve.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 128 * 1024 * 1024

_setup_lock = threading.Lock()


def _temporary_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    folder = tempfile.mkdtemp(prefix="chatsieve-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory in the shared folder, setting it if needed."""
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        current_dir = sc.getCheckpointDir() or ""
        if configured_dir and not current_dir.startswith(
            files.qualify_path(spark, configured_dir) + "/"
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            sc.setCheckpointDir(_temporary_folder(spark))
        return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared storage, for outputs that can be deleted when the application exits."""
    return files.make_temporary_folder(spark, shared_folder(spark), prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, for results that are read repeatedly."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, *partition_by: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize a DataFrame as Parquet. Unlike ``checkpoint``, this allows column and partition pruning."""
    spark = df.sparkSession
    path = files.join(new_folder(spark, "stage"), "rows")
    df.write.options(**(options or {})).partitionBy(*partition_by).parquet(path)
    return (
        spark.read.schema(df.schema)
        .parquet(path)
        .select(*map(quote_column, df.columns))
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint a join input and broadcast it if it fits in ``max_bytes``; otherwise leave it to a shuffle join."""
    checkpointed_df = checkpoint(df)
    n_bytes = (
        checkpointed_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    return F.broadcast(checkpointed_df) if n_bytes <= max_bytes else checkpointed_df
