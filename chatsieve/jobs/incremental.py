"""Incremental stores that ingest new batches of messages without reprocessing the history.

Each store tracks the ids it has seen and writes a batch's ids last, which commits the batch. Loads
are therefore idempotent: an interrupted run can be retried, and a repeated run finds no new ids and
changes nothing. A store supports one writer at a time.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chatsieve.frames import run_concurrently
from chatsieve.functions.rules import RuleSet
from chatsieve.functions.scalars import utc_day
from chatsieve.operators import relevance, triage
from chatsieve.operators.messages import find_existing_ids, filter_new_messages
from chatsieve.sources import exports, files, scratch
from chatsieve.sources.batches import BatchedTable
from chatsieve.sources.exports import (
    EXTRAS_COLUMNS,
    EXTRAS_SCHEMA,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
)
from chatsieve.sources.tables import MESSAGE_SCHEMA

ANNOTATED_SCHEMA = (
    f"{MESSAGE_SCHEMA}, cleaned string, is_relevant boolean, removal_reason string"
)

_HISTORY_BATCH_ID = 0
_OUTCOMES = ("rejected", "known_id", "removed", "duplicate", "kept")


class _IncrementalStore(ABC):
    """Tables initialised from a historical load (batch 0) and extended with batches of new messages."""

    def __init__(self, spark: SparkSession, folder: str, rules: RuleSet) -> None:
        self.spark = spark
        self.folder = folder
        self.rules = rules
        self._seen = self._table("seen_ids", "id bigint")

    def _table(
        self, name: str, schema: str, merge: Callable | None = None
    ) -> BatchedTable:
        return BatchedTable(self.spark, files.join(self.folder, name), schema, merge)

    def _last_batch(self) -> int:
        if (last_batch_id := self._seen.last_batch()) < _HISTORY_BATCH_ID:
            raise FileNotFoundError(f"No history has been loaded into {self.folder}")
        return last_batch_id

    @abstractmethod
    def _write(self, batch_id: int, messages: DataFrame) -> DataFrame:
        """Write a batch to the tables and return its messages, from the staged copy if there is one."""

    def _commit(self, batch_id: int, messages: DataFrame) -> None:
        self._seen.write(
            batch_id,
            messages.select("id").dropna().distinct().sortWithinPartitions("id"),
        )

    def _take(self, batch_id: int, messages: DataFrame) -> None:
        self._commit(batch_id, self._write(batch_id, messages))

    def load_history(self, log: DataFrame) -> bool:
        """Initialise the tables from a message log. Returns False, and does nothing, if they already exist."""
        is_new = self._seen.last_batch() < _HISTORY_BATCH_ID
        if is_new:
            self._take(_HISTORY_BATCH_ID, log.select("id", "text", "datetime"))
        return is_new

    def add(self, batch: DataFrame) -> int:
        """Ingest the batch's previously unseen messages and return their count."""
        last_batch_id = self._last_batch()
        new_messages = scratch.checkpoint(
            filter_new_messages(
                batch.select("id", "text", "datetime"), self._seen.read(last_batch_id)
            )
        )
        if n_new := new_messages.count():
            self._take(last_batch_id + 1, new_messages)
        return n_new


def _merge_kept(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("cleaned")
        .agg(
            F.min_by(
                F.struct("id", "text", "datetime", *POSITION_COLUMNS, *EXTRAS_COLUMNS),
                "first_batch",
            ).alias("first"),
            F.sum("copies").alias("copies"),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        )
        .select("cleaned", "first.*", "copies", "first_batch", "last_batch")
    )


def _find_first_new_records(
    records: DataFrame, key: str, existing_keys: DataFrame
) -> DataFrame:
    """Return the position of the first record for each value of ``key`` that is not in ``existing_keys``."""
    first_positions = records.groupBy(key).agg(
        F.min(F.struct(*POSITION_COLUMNS)).alias("first")
    )
    flagged = first_positions.join(
        existing_keys.withColumn("taken", F.lit(True)), key, "left"
    )
    return flagged.filter(F.isnull("taken")).select(
        "first.*", F.lit(True).alias(f"brings_{key}")
    )


def _stage_records(parsed: DataFrame, *partition_by: str) -> tuple[DataFrame, dict]:
    """Stage parsed records, collecting the row count and the file name and id ranges during the write."""
    observation = Observation()
    observed = parsed.observe(
        observation,
        F.count("*").alias("n_records"),
        F.min("file_name").alias("first_name"),
        F.max("file_name").alias("last_name"),
        F.min("id").alias("lowest_id"),
        F.max("id").alias("highest_id"),
    )
    return scratch.materialize(observed, *partition_by), observation.get


class MessageStore(_IncrementalStore):
    """The kept and removed tables of preprocessing. Duplicates of a stored text increment its ``copies``.

    Rows ingested from CSV files also carry their position and the source file's extra columns.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: RuleSet) -> None:
        super().__init__(spark, folder, rules)
        source_schema = f"{POSITION_SCHEMA}, {EXTRAS_SCHEMA}"
        kept_schema = f"cleaned string, {MESSAGE_SCHEMA}, {source_schema}, copies bigint, first_batch int, last_batch int"
        outcomes_schema = f"{POSITION_SCHEMA}, id bigint, outcome string, cleaned string, {EXTRAS_SCHEMA}, digest bigint"
        self._kept = self._table("kept", kept_schema, _merge_kept)
        self._removed = self._table("removed", f"{ANNOTATED_SCHEMA}, {source_schema}")
        self._outcomes = self._table("outcomes", outcomes_schema)
        self._quarantine = self._table("quarantine", exports.QUARANTINE_SCHEMA)

    def _write_annotated(
        self, batch_id: int, annotated: DataFrame, order: tuple[str, ...] = ()
    ) -> None:
        kept = relevance.get_kept_rows(annotated, order).drop(
            "is_relevant", "removal_reason"
        )
        with_batch_ids = kept.withColumns(
            {"first_batch": F.lit(batch_id), "last_batch": F.lit(batch_id)}
        )
        run_concurrently(
            self.spark,
            lambda: self._kept.write(batch_id, with_batch_ids),
            lambda: self._removed.write(
                batch_id, relevance.get_removed_rows(annotated)
            ),
        )

    def _write(self, batch_id: int, messages: DataFrame) -> DataFrame:
        annotated = scratch.materialize(
            relevance.annotate_relevance(messages, self.rules), "is_relevant"
        )
        self._write_annotated(batch_id, annotated)
        # An interrupted CSV load may have left data under this batch id.
        self._outcomes.withdraw(batch_id)
        self._quarantine.withdraw(batch_id)
        return annotated

    def _unmerged(
        self, records: DataFrame, last_batch_id: int
    ) -> tuple[DataFrame, dict]:
        """Stage the records that have no outcome yet. Changed content under a known file name counts as new."""
        content = F.to_json(
            F.struct("id", "text", F.unix_micros("datetime"), *EXTRAS_COLUMNS, "fields")
        )
        parsed = exports.parse_records(records).withColumn(
            "digest", F.xxhash64(content)
        )
        staged, metrics = _stage_records(parsed, "rejected")
        candidates = self._outcomes.read(last_batch_id).filter(
            F.col("file_name").between(metrics["first_name"], metrics["last_name"])
        )
        if candidates.isEmpty():
            return staged, metrics
        file_names = scratch.broadcast_if_small(staged.select("file_name").distinct())
        processed = candidates.join(file_names, "file_name", "left_semi")
        if processed.isEmpty():
            return staged, metrics
        return _stage_records(
            staged.join(processed, [*POSITION_COLUMNS, "digest"], "left_anti")
        )

    def _judged(
        self, records: DataFrame, id_range: tuple[int, int], last_batch_id: int
    ) -> DataFrame:
        """Annotate relevance and flag records as ``is_new`` unless the store or an earlier record has their id.

        The first record per id is found by aggregation and joined back by position, which avoids skew on hot ids.
        """
        first_per_id = _find_first_new_records(
            records,
            "id",
            find_existing_ids(records, self._seen.read(last_batch_id), id_range),
        )
        flagged = records.join(first_per_id, list(POSITION_COLUMNS), "left")
        is_new = F.isnull("id") | F.isnotnull("brings_id")
        return relevance.annotate_relevance(
            flagged.withColumn("is_new", is_new).drop("brings_id"), self.rules
        )

    def _with_outcomes(self, annotated: DataFrame, batch_id: int) -> DataFrame:
        """Add ``outcome``, taking each text's first record from the batch just written to the kept table."""
        first_per_text = self._kept.read_newest(batch_id)
        texts = scratch.broadcast_if_small(first_per_text.select("cleaned"))
        existing_texts = (
            self._kept.read(batch_id - 1)
            .select("cleaned")
            .join(texts, "cleaned", "left_semi")
        )
        inserted = first_per_text.join(existing_texts, "cleaned", "left_anti").select(
            *POSITION_COLUMNS, F.lit(True).alias("brings_text")
        )
        outcome = (
            F.when(~F.col("is_new"), "known_id")
            .when(~F.col("is_relevant"), "removed")
            .when(F.isnull("brings_text"), "duplicate")
            .otherwise("kept")
        )
        return annotated.join(inserted, list(POSITION_COLUMNS), "left").select(
            *annotated.columns, outcome.alias("outcome")
        )

    def _write_outcomes(
        self, batch_id: int, annotated: DataFrame, rejected: DataFrame
    ) -> dict[str, int]:
        """Write each record's outcome and return the counts per outcome, collected during the write."""
        records = self._with_outcomes(annotated, batch_id).unionByName(
            rejected.withColumn("outcome", F.lit("rejected")), allowMissingColumns=True
        )
        is_stored = F.col("outcome").isin("kept", "removed")
        observation = Observation()
        content_columns = (
            F.when(is_stored, F.col(name)).alias(name)
            for name in ("cleaned", *EXTRAS_COLUMNS)
        )
        rows = records.select(
            *POSITION_COLUMNS, "id", "outcome", *content_columns, "digest"
        )
        count_exprs = (
            F.count_if(F.col("outcome") == name).alias(name) for name in _OUTCOMES
        )
        self._outcomes.write(batch_id, rows.observe(observation, *count_exprs))
        return {name: n for name, n in sorted(observation.get.items()) if n}

    def add_records(self, records: DataFrame) -> dict[str, int]:
        """Ingest CSV records in file order and return the record count per outcome (see ``outcomes``).

        Previously ingested records are skipped, so a load can safely be rerun at any time.
        """
        last_batch_id = self._last_batch()
        unprocessed, metrics = self._unmerged(records, last_batch_id)
        if not metrics["n_records"]:
            return {}
        annotated = scratch.materialize(
            self._judged(
                exports.accepted(unprocessed),
                (metrics["lowest_id"], metrics["highest_id"]),
                last_batch_id,
            )
        )
        new_records = annotated.filter("is_new").drop("is_new", "digest")
        run_concurrently(
            self.spark,
            lambda: self._write_annotated(
                last_batch_id + 1, new_records, POSITION_COLUMNS
            ),
            lambda: self._quarantine.write(
                last_batch_id + 1, exports.rejected(unprocessed)
            ),
        )
        counts = self._write_outcomes(
            last_batch_id + 1, annotated, unprocessed.filter("rejected")
        )
        self._commit(last_batch_id + 1, new_records)
        return counts

    def add_folder(self, input_folder: str) -> dict[str, int]:
        """Read a CSV file or a folder of CSV files and ingest it with ``add_records``."""
        return self.add_records(exports.read_folder(self.spark, input_folder))

    def outcomes(self) -> DataFrame:
        """Return each CSV record's outcome: 'rejected', 'known_id', 'removed', 'duplicate' or 'kept'."""
        return self._outcomes.read(self._seen.last_batch()).drop("digest")

    def quarantined(self) -> DataFrame:
        return self._quarantine.read(self._seen.last_batch())

    def kept(self, since: int = _HISTORY_BATCH_ID) -> DataFrame:
        """Return the kept table, with ``action`` showing how each row changed after batch ``since``."""
        action = (
            F.when(F.col("first_batch") > since, "inserted")
            .when(F.col("last_batch") > since, "updated")
            .otherwise("unchanged")
        )
        rows = self._kept.read(self._seen.last_batch())
        return rows.withColumn("action", action).drop("first_batch", "last_batch")

    def removed(self) -> DataFrame:
        return self._removed.read(self._seen.last_batch())


def _merge_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day", "query_type").agg(
        F.sum("n_queries").alias("n_queries"), F.sum("n_added").alias("n_added")
    )


class DailyTriageStore(_IncrementalStore):
    """Distinct query counts per UTC day and query type. A batch writes only the days it has messages for."""

    def __init__(self, spark: SparkSession, folder: str, rules: RuleSet) -> None:
        super().__init__(spark, folder, rules)
        schema = "day date, query_type string, n_queries bigint, n_added bigint"
        self._counts = self._table("daily_counts", schema, _merge_counts)

    def _write(self, batch_id: int, messages: DataFrame) -> DataFrame:
        counts = (
            triage.with_type(messages, self.rules)
            .groupBy(utc_day("datetime").alias("day"), "query_type")
            .agg(F.count_distinct("id").alias("n_queries"))
        )
        n_added = (
            F.lit(0).cast("bigint")
            if batch_id == _HISTORY_BATCH_ID
            else F.col("n_queries")
        )
        self._counts.write(batch_id, counts.withColumn("n_added", n_added))
        return messages

    def counts(self, catalogue: DataFrame) -> DataFrame:
        """Return the daily counts with current priorities. ``n_added`` excludes the historical load."""
        rows = triage.with_catalogue(
            self._counts.read(self._seen.last_batch()), catalogue
        )
        return rows.select("day", "query_type", "priority", "n_queries", "n_added")
