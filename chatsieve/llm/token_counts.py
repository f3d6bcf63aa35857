"""Exact token counts in a single scan, without materializing tokens or shuffling."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.corpus import map_text_blocks, broadcast_model, text_or_empty
from chatsieve.llm.transducer import CountingTransducer
from chatsieve.sources import files

TOKEN_LIMIT = 4096


def count_tokens(
    docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each row.

    Counts match the SentencePiece model at ``model_path``, excluding BOS and EOS tokens. Strings
    such as ``<s>`` are treated as plain text. Null and empty texts have zero tokens.
    """
    spark = docs.sparkSession
    files.require_path(spark, model_path, "Tokenizer")
    get_transducer = broadcast_model(
        spark, CountingTransducer.from_model(files.read_bytes(spark, model_path))
    )
    n_tokens = map_text_blocks(
        lambda texts: pa.array(get_transducer().count(texts.to_pylist())), "long"
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    token_counts = docs.select(
        "doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens")
    )
    return token_counts.withColumn("over_limit", F.col("n_tokens") > limit)
