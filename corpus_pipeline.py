"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the documents returned by the previous stage, and the folder
of the input tables. All but the last return documents with their schema unchanged.

``python corpus_pipeline.py TABLES OUTPUT`` saves the sequences and the output of every filter. When
rerun after a failure, it resumes from the first incomplete stage.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chatsieve.llm import decontamination, exact_dedup, language, queries, simhash
from chatsieve.llm.saved_stages import SavedStage, load_or_compute_stage
from chatsieve.session import build_session
from chatsieve.sources import files
from chatsieve.sources.scratch import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters, or whose letters are mostly unknown to the language model."""
    return language.fit_language_model(docs).keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates using SimHash, keeping the first document of each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontamination.ContaminationDetector().drop_contaminated(
        docs, queries.read_benchmark(spark, sf_dir)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return queries.packing_layout(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir))
    return docs


def build(spark: SparkSession, sf_dir: str, output: str) -> list[SavedStage]:
    """Save the result of each filter, then the ``sequences`` with their token ids, under ``output``.

    Stages completed by an earlier run are reused, so use a new output folder if the input tables change.
    """
    stages = [
        *STAGES[:-1],
        ("sequences", lambda _spark, docs, _dir: queries.training_sequences(docs)),
    ]
    docs, source, saved_stages = (
        queries.read_documents(spark, sf_dir),
        files.qualify_path(spark, sf_dir),
        [],
    )
    for name, stage_fn in stages:
        saved_stages.append(
            load_or_compute_stage(
                spark, output, name, source, partial(stage_fn, spark, docs, sf_dir)
            )
        )
        docs, source = spark.read.parquet(saved_stages[-1].path), saved_stages[-1].path
    return saved_stages


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Build the corpus and print the row count and output path of each stage."""
    parser = argparse.ArgumentParser(
        description="Filter documents and pack them into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder, or that of a run to resume")
    args = parser.parse_args(argv)
    for stage in build(spark or build_session(), args.tables, args.output):
        print(f"{stage.name:<16}{stage.n_rows:>16,}  {stage.path}")


if __name__ == "__main__":
    main()
