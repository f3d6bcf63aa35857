"""DataFrame and query plan utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def quote_column(name: str) -> str:
    """Backtick-quote a column name so that special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def with_columns_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    Catalyst pushes a predicate below ``withColumn`` by duplicating the column's expression for
    every reference. Predicates on generator output cannot be pushed down, so the columns are
    produced by a single-row ``inline``, which still supports whole-stage code generation.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [
        frame[quote_column(name)] for name in frame.columns if name not in columns
    ]
    return frame.select(*passthrough_cols, F.inline(F.array(struct_col)))


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small config or model table as Arrow, raising if it exceeds ``max_rows``."""
    table = frame.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"{description} has more than {max_rows:,} rows")
    return table


def create_local_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which gives the planner accurate size statistics."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
