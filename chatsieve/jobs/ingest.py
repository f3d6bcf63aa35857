"""Ingest uploaded CSV exports into one typed table, quarantining malformed records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chatsieve.frames import run_concurrently
from chatsieve.sources import exports, files, scratch
from chatsieve.sources.logs import QUARANTINE, quarantine
from chatsieve.sources.outputs import check_no_path_overlap, manifest, save_table

MESSAGES = "messages"


@dataclass(frozen=True)
class IngestResult:
    accepted: DataFrame
    quarantined: DataFrame


def ingest_records(records: DataFrame, output_folder: str) -> IngestResult:
    """Parse CSV records and save the ``messages`` and ``quarantine`` tables under ``output_folder``."""
    spark = records.sparkSession
    with manifest(spark, files.join(output_folder, "ingest.json")):
        parsed = scratch.materialize(exports.parse_records(records), "rejected")
        tables = run_concurrently(
            spark,
            lambda: save_table(
                exports.accepted(parsed), files.join(output_folder, MESSAGES)
            ),
            lambda: quarantine(parsed, output_folder),
        )
    return IngestResult(*tables)


def ingest_folder(
    spark: SparkSession, input_folder: str, output_folder: str
) -> IngestResult:
    """Ingest every CSV file in an upload folder."""
    check_no_path_overlap(spark, input_folder, output_folder, MESSAGES, QUARANTINE)
    return ingest_records(exports.read_folder(spark, input_folder), output_folder)
