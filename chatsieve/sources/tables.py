"""Schemas and Parquet readers for the input tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.frames import collect_bounded
from chatsieve.functions.rules import RuleSet
from chatsieve.sources import files

# IDs increase in arrival order, and rows with the same ID are exact duplicates.
MESSAGE_SCHEMA = "id bigint, text string, datetime timestamp"

SCHEMAS = {
    "query_log": MESSAGE_SCHEMA,
    "incoming_queries": MESSAGE_SCHEMA,
    "log_exports": "file_name string, content string",
    "rule_terms": "rule_set string, kind string, term string",
    "stop_words": "word string",
    "query_types": "query_type string, type_name string, description string, priority string",
    "answer_templates": "query_type string, response string, alternatives array<string>",
    "model_features": "feature_index bigint, feature_name string, idf double",
    "model_centres": "cluster_id bigint, feature_index bigint, weight double",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}

# Word lists are compiled into patterns sent to every task. This limit caps them at several megabytes.
MAX_LIST_TERMS = 1_000_000

_SPLIT_BYTES = 128 * 1024 * 1024


def resolve_text_column(columns: Sequence[str]) -> str:
    """Return the message column: 'text', falling back to the second column and then the first."""
    return "text" if "text" in columns else columns[:2][-1]


def repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    """Repartition a freshly read Parquet table across all cores if it has too few file splits.

    Text processing costs far more than the scan, so a cheap shuffle pays off for a few small files.
    Large tables are returned unchanged.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    data_files = files.list_data_files(spark, path, at_most=parallelism // 2 + 1)
    if 2 * sum(1 + size // _SPLIT_BYTES for _, size in data_files) > parallelism:
        return df
    return df.repartition(parallelism, "_metadata.row_index")


def _collect_distinct_entries(terms_df: DataFrame, description: str) -> list[dict]:
    return collect_bounded(
        terms_df.coalesce(1).distinct(), MAX_LIST_TERMS, description
    ).to_pylist()


def load_rule_set(rule_terms_df: DataFrame, name: str) -> RuleSet:
    """Load the named rule set from a table of (rule_set, kind, term)."""
    rows = _collect_distinct_entries(
        rule_terms_df.filter(F.col("rule_set") == name), f"Rule set '{name}'"
    )
    kinds = [field.name for field in fields(RuleSet)]
    return RuleSet(
        *(
            frozenset(row["term"] for row in rows if row["kind"] == kind)
            for kind in kinds
        )
    )


def load_stop_words(stop_words_df: DataFrame) -> frozenset[str]:
    """Collect the distinct words from a stop-word table."""
    return frozenset(
        row["word"]
        for row in _collect_distinct_entries(stop_words_df, "The stop-word list")
    )


@dataclass(frozen=True)
class Tables:
    """Reader for a folder that stores each table in ``SCHEMAS`` as a file or folder named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return files.join(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        files.require_path(self.spark, self.path(name), f"Table '{name}'")
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def read_spread(self, name: str) -> DataFrame:
        """Read a table with enough partitions for expensive per-row processing; see ``repartition_if_needed``."""
        return repartition_if_needed(self.read(name), self.path(name))

    def rules(self, name: str) -> RuleSet:
        return load_rule_set(self.read("rule_terms"), name)

    def stop_words(self) -> frozenset[str]:
        return load_stop_words(self.read("stop_words"))
