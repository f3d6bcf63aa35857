"""Row numbering, top-N selection and sampling that never send an unbounded number of rows to one task."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from chatsieve.functions.scalars import constant_array
from chatsieve.sources import files, scratch

SortOrder = Sequence[Column | str]

# Above this N, top-N uses a global sort instead of merging per-partition results in one task.
MAX_MERGED_LIST = 100_000
# Maximum number of rows a task reads when merging per-partition top-N results.
MAX_MERGED_ROWS = 2_000_000

# Scores within this tolerance are tied, since floating-point sums vary with summation order.
TIE_TOLERANCE = 1e-9

# monotonically_increasing_id stores the row index within a partition in its lower bits.
_ROW_BITS = 33
# Upper bound on shuffle partitions, so a histogram with this many bins gives exact per-partition counts.
_MAX_PARTITIONS = (1 << 31) - 1


def number_rows(
    frame: DataFrame,
    order: SortOrder,
    name: str,
    start: int = 0,
    skip: Column | None = None,
) -> DataFrame:
    """Assign consecutive row numbers in the given order.

    Rows are globally sorted and checkpointed, so their positions stay stable if an executor is
    lost. Each partition is then offset by the total row count of the preceding partitions. Those
    counts are observed while writing the checkpoint, and the upstream shuffle files are cleaned up.

    Rows matching ``skip`` must sort first. They are assigned numbers below ``start``.
    """
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    observation = Observation()
    metrics = (
        F.histogram_numeric(partition_id, F.lit(_MAX_PARTITIONS)).alias("sizes"),
        F.count_if(F.lit(False) if skip is None else skip).alias("skipped"),
    )
    sorted_df = (
        frame.orderBy(*order)
        .withColumn(name, F.monotonically_increasing_id())
        .observe(observation, *metrics)
    )
    checkpointed = scratch.checkpoint(sorted_df)
    sorted_df.rdd.cleanShuffleDependencies(blocking=True)
    partition_sizes = {
        int(index): int(size) for index, size in observation.get["sizes"] or []
    }
    start -= observation.get["skipped"]
    offsets = accumulate(
        (partition_sizes.get(p, 0) for p in range(max(partition_sizes, default=0))),
        initial=start,
    )
    offset = F.get(constant_array(list(offsets), "bigint"), partition_id)
    return checkpointed.withColumn(name, offset + F.col(name) % (1 << _ROW_BITS))


def parse_size_bytes(setting: str) -> int:
    """Parse a size setting such as ``128m``, ``1GB`` or ``4096`` into bytes."""
    number, unit = re.match(r"(\d+)([kmgtp]?)", setting.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def estimate_scan_partitions(frame: DataFrame) -> int:
    """Estimate a DataFrame's scan partition count by extrapolating from the size of its first input file."""
    spark = frame.sparkSession
    paths = frame.inputFiles()
    if not paths:
        return 0
    split_bytes = parse_size_bytes(spark.conf.get("spark.sql.files.maxPartitionBytes"))
    file_bytes = sum(
        size for _, size in files.list_data_files(spark, unquote(paths[0]), at_most=1)
    )
    return len(paths) * math.ceil(file_bytes / split_bytes)


def _prune_top_candidates(
    frame: DataFrame, n: int, order: SortOrder, num_partitions: int
) -> DataFrame:
    """Merge per-partition top-N results in stages when there are too many rows for a single task."""
    num_partitions = max(
        num_partitions, int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    while num_partitions * n > MAX_MERGED_ROWS:
        num_partitions = math.ceil(num_partitions * n / MAX_MERGED_ROWS)
        in_partition_top_n = F.monotonically_increasing_id() % (1 << _ROW_BITS) < n
        frame = (
            frame.sortWithinPartitions(*order)
            .filter(in_partition_top_n)
            .repartition(num_partitions)
        )
    return frame


def get_top_rows(
    frame: DataFrame,
    n: int,
    order: SortOrder,
    name: str = "rank",
    num_partitions: int = 0,
) -> DataFrame:
    """Return the first ``n`` rows in the given order, numbered from 1.

    Pass the partition count as ``num_partitions`` if ``frame`` is not the output of a shuffle.
    """
    if n > MAX_MERGED_LIST:
        return number_rows(frame, order, name, start=1).filter(F.col(name) <= n)
    top_rows = (
        _prune_top_candidates(frame, n, order, num_partitions).orderBy(*order).limit(n)
    )
    return top_rows.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def get_top_per_group(
    frame: DataFrame, n: int, groups: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their ``rank``.

    Spark applies limits of up to 1000 within each partition before the shuffle, so even a heavily
    skewed group shuffles at most ``n`` rows per input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return frame.withColumn("rank", rank).filter(F.col("rank") <= n)


def get_top_scores(
    frame: DataFrame,
    n: int,
    score_col: str,
    tie_breaker: str,
    groups: Sequence[str] = (),
    relative: bool = False,
) -> DataFrame:
    """Return the ``n`` highest-scoring rows per group, treating near-equal floating-point scores as ties.

    Each candidate row is ranked by the highest top-N score within the tolerance of its own score,
    so tied rows are ordered by ``tie_breaker`` alone. ``frame`` is read twice.
    """
    if groups:
        top_rows = get_top_per_group(
            frame.select(*groups, score_col), n, groups, [F.desc(score_col)]
        )
    else:
        top_rows = frame.orderBy(F.desc(score_col), tie_breaker).limit(n)
    group_key = F.struct(*groups) if groups else F.lit(0)
    top_scores_by_group = (
        top_rows.groupBy(group_key.alias("group"))
        .agg(F.sort_array(F.collect_list(score_col), asc=False).alias("leaders"))
        .agg(F.map_from_entries(F.collect_list(F.struct("group", "leaders"))))
    )
    top_scores = F.try_element_at(top_scores_by_group.scalar(), group_key)
    upper_bound = F.col(score_col) + TIE_TOLERANCE * (
        F.abs(score_col) if relative else F.lit(1.0)
    )
    candidates = (
        frame.withColumn("_leaders", top_scores)
        .filter(upper_bound >= F.array_min("_leaders"))
        .withColumn(
            "_level",
            F.get(F.filter("_leaders", lambda top_score: top_score <= upper_bound), 0),
        )
        .drop("_leaders")
    )
    order = [F.desc("_level"), tie_breaker]
    ranked = (
        get_top_per_group(candidates, n, groups, order)
        if groups
        else get_top_rows(candidates, n, order)
    )
    return ranked.drop("_level")


def uniform(key: Column | str, seed: int) -> Column:
    """Return a deterministic pseudo-random number in (0, 1] for each key, stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + 1) / float(1 << 53)


def sample_rows(
    frame: DataFrame, sample_size: int, key: str, n_rows: int, seed: int
) -> DataFrame:
    """Sample exactly min(sample_size, n_rows) rows without replacement, numbered from 1 in ``draw``.

    The rows with the lowest random values are selected. Rows more than twelve standard deviations
    above the expected cutoff are filtered out within their partitions, before any merge.
    """
    threshold = (sample_size + 12 * math.sqrt(sample_size) + 100) / max(n_rows, 1)
    candidates = frame.withColumn("_ticket", uniform(key, seed)).filter(
        F.col("_ticket") <= threshold
    )
    return get_top_rows(candidates, sample_size, ["_ticket", key], "draw").drop(
        "_ticket"
    )
