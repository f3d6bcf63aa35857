"""Predefined corpus queries, each taking a SparkSession and a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm import (
    decontamination,
    exact_dedup,
    language,
    packing,
    pii,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
)
from chatsieve.llm.corpus import text_or_empty
from chatsieve.llm.token_counts import count_tokens
from chatsieve.sources import files, scratch
from chatsieve.sources.tables import Tables

N_SHARDS = 40
COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"

SECRET_CONFIG_KEY = "spark.chatsieve.pseudonym.secret"
# For demo use only: anyone can reverse pseudonyms generated with this secret.
PUBLIC_DEMO_SECRET = "chatsieve-trial"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read_spread("documents")


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    path = Tables(spark, data_dir).path(name)
    files.require_path(spark, path, f"Table '{name}'")
    return spark.read.schema(schema).parquet(path)


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "benchmark", "item_id long, text string")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "labels", "doc_id long, toxic int")


def held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout set excluded from classifier training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the local ``$TOKENIZER_DIR``."""
    if not tokenizer_dir and not os.environ.get("TOKENIZER_DIR"):
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return files.join(
        tokenizer_dir or "file:" + os.path.abspath(os.environ["TOKENIZER_DIR"]), name
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of three-word shingles and its group at Hamming distance 2."""
    duplicate_groups = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return duplicate_groups.withColumn(
        "fingerprint", F.format_string("%016x", "fingerprint")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical copy after exact deduplication, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, allowing edits to at most 20% of an item's words."""
    return decontamination.ContaminationDetector().find(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 40 shuffled shards with balanced row counts and return metadata for each written row."""
    path = files.join(scratch.new_folder(spark, "shards"), "documents")
    return sharding.write_shards(
        read_documents(spark, data_dir), path, N_SHARDS
    ).select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and SentencePiece token counts, flagging those over 4096 tokens."""
    return count_tokens(
        read_documents(spark, data_dir), tokenizer_file(COUNTING_TOKENIZER)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, training on labels outside the holdout set."""
    labels = read_labels(spark, data_dir).filter(~held_out())
    scored = toxicity.score_toxicity(read_documents(spark, data_dir), labels)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "language"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in earlier documents; return word counts and a hash of the remaining text."""
    deduped = substring_dedup.remove_repeated_passages(read_documents(spark, data_dir))
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's dominant language and score, training on documents outside the holdout set."""
    docs = read_documents(spark, data_dir)
    predictions = language.fit_language_model(docs.filter(~held_out())).identify(docs)
    return predictions.select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise PII in each document using the secret configured under ``SECRET_CONFIG_KEY``."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, PUBLIC_DEMO_SECRET)
    pseudonymised = pii.pseudonymise(
        read_documents(spark, data_dir).select("doc_id", "text"), secret
    )
    return pseudonymised.selectExpr(
        "doc_id", "text", "size(pseudonyms) AS n_replaced", "pseudonyms.kind AS kinds"
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's position in the packed 2048-token sequences, with a checksum of its token ids."""
    chunks = packing.chunk_documents(
        docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build the sequences described by ``packing_layout``, each with its token ids and document ids."""
    chunks = packing.chunk_documents(
        docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    )
    return packing.assemble_sequences(packing.pack_chunks(chunks))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_layout`` of all documents."""
    return packing_layout(read_documents(spark, data_dir))
