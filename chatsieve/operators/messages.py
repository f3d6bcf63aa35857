"""Preprocessing steps for a table of messages (id, text, ...), shared by most jobs."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.frames import with_columns_once, quote_column
from chatsieve.functions import text
from chatsieve.operators.ranking import estimate_scan_partitions, get_top_rows
from chatsieve.sources import scratch
from chatsieve.sources.exports import POSITION_COLUMNS

# A batch's ids are grouped into 2^12 buckets, then merged into at most MAX_ID_RANGES ranges.
_ID_BUCKET_BITS = 12
MAX_ID_RANGES = 32


def copies(messages: DataFrame) -> Column:
    """Return the number of messages each row represents: the ``copies`` column if present, else 1."""
    return F.col("copies") if "copies" in messages.columns else F.lit(1).cast("bigint")


def get_file_position_columns(messages: DataFrame) -> list[str]:
    """Return the columns that hold a message's source CSV file and position; empty for other inputs."""
    return (
        list(POSITION_COLUMNS) if set(POSITION_COLUMNS) <= set(messages.columns) else []
    )


def get_arrival_order(messages: DataFrame) -> list[Column | str]:
    """Return the sort keys for arrival order: id, then file position, as CSV ids may be null or duplicated."""
    position_columns = get_file_position_columns(messages)
    return [F.isnull("id"), "id", *position_columns] if position_columns else ["id"]


def deduplicate_queries(messages: DataFrame) -> DataFrame:
    """Deduplicate redelivered queries by id and text. CSV rows with a null id are all kept."""
    null_id_keys = [
        F.when(F.isnull("id"), F.col(name))
        for name in get_file_position_columns(messages)
    ]
    return messages.select("id", "text", *null_id_keys).distinct().select("id", "text")


def deduplicate_texts(messages: DataFrame) -> DataFrame:
    """Deduplicate by raw text, keeping the row with the lowest id and the number of ``copies``.

    Chat logs contain many repeated phrases. Counting them first, with a partial aggregate in every
    task, means that each is cleaned and matched once and that no downstream step sees a hot key.
    """
    other_columns = [
        name for name in messages.columns if name not in ("id", "text", "copies")
    ]
    deduped_df = messages.groupBy("text").agg(
        F.min("id").alias("id"),
        *(F.min_by(quote_column(name), "id").alias(name) for name in other_columns),
        F.sum(copies(messages)).alias("copies"),
    )
    return deduped_df.select(
        "id", *(quote_column(name) for name in deduped_df.columns if name != "id")
    )


def limit_by_id(messages: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` rows with the lowest ids, for trial runs of a job."""
    return get_top_rows(
        messages,
        n,
        get_arrival_order(messages),
        "_place",
        estimate_scan_partitions(messages),
    ).drop("_place")


def compute_id_ranges(
    batch: DataFrame, id_bounds: tuple[int, int] | None = None
) -> list[tuple[int, int]]:
    """Return up to ``MAX_ID_RANGES`` ranges that cover all ids in a batch and exclude the largest gaps.

    Passing the minimum and maximum id as ``id_bounds`` saves a pass over the batch.
    """
    min_id, max_id = id_bounds or batch.agg(F.min("id"), F.max("id")).first()
    if min_id is None:
        return []
    bucket = F.shiftright(
        "id", max((max_id - min_id).bit_length() - _ID_BUCKET_BITS, 0)
    )
    bucket_bounds = (
        batch.filter(F.isnotnull("id")).groupBy(bucket).agg(F.min("id"), F.max("id"))
    )
    _, lows, highs = zip(*sorted(bucket_bounds.collect()))
    indices_by_gap = sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])
    starts = [0, *sorted(indices_by_gap[: MAX_ID_RANGES - 1])]
    return [
        (lows[start], highs[stop - 1])
        for start, stop in zip(starts, [*starts[1:], len(lows)])
    ]


def find_existing_ids(
    batch: DataFrame, existing_df: DataFrame, id_bounds: tuple[int, int] | None = None
) -> DataFrame:
    """Return the distinct batch ids found in ``existing_df``. For ``id_bounds`` see ``compute_id_ranges``.

    The scan skips existing ids outside the batch's ranges. Unless the batch is large, the rest are
    matched with a broadcast join, so the shuffle does not grow with the history.
    """
    in_range = reduce(
        or_,
        (
            F.col("id").between(*bounds)
            for bounds in compute_id_ranges(batch, id_bounds)
        ),
        F.lit(False),
    )
    batch_ids = scratch.broadcast_if_small(batch.select("id").distinct())
    return (
        existing_df.filter(in_range)
        .select("id")
        .join(batch_ids, "id", "left_semi")
        .distinct()
    )


def filter_new_messages(batch: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Deduplicate the batch by id and drop messages whose id is already in ``existing_df``."""
    existing_ids = find_existing_ids(batch, existing_df).withColumn(
        "_known", F.lit(True)
    )
    # An anti join could be pushed below the deduplication, which would shuffle every duplicate of a hot id.
    flagged_df = batch.dropDuplicates(["id"]).join(existing_ids, "id", "left")
    return flagged_df.filter(F.isnull("_known")).drop("_known")


def with_phrase(messages: DataFrame) -> DataFrame:
    """Add the ``phrase`` column if it is missing."""
    return (
        messages
        if "phrase" in messages.columns
        else with_columns_once(messages, phrase=text.phrase("text"))
    )


def with_cleaned(messages: DataFrame) -> DataFrame:
    """Add the ``cleaned`` column if it is missing."""
    if "cleaned" in messages.columns:
        return messages
    phrase_col = "phrase" if "phrase" in messages.columns else text.phrase("text")
    return with_columns_once(messages, cleaned=text.replace_non_word_chars(phrase_col))


def with_text_forms(messages: DataFrame) -> DataFrame:
    """Add every normalised form of the text, and its length in characters and words."""
    return with_cleaned(with_phrase(messages)).withColumns(
        {
            "words": text.words("cleaned"),
            "n_chars": text.char_count("text"),
            "n_words": text.word_count("text"),
        }
    )
