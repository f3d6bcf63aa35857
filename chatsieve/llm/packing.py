"""Pack tokenised documents into as few training sequences as possible.

Chunks of equal length are interchangeable, so bin packing is planned once for the whole corpus from
the length histogram, which has at most ``capacity`` entries. A range sort then numbers the chunks
by length, and each row number maps to one slot in the plan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.bin_packing import BinGroup, pack_histogram
from chatsieve.llm.corpus import decodable_text, broadcast_model, unique_column_name
from chatsieve.llm.token_ids import Encoder
from chatsieve.llm.words import counts_to_offsets, concat_ranges
from chatsieve.operators.ranking import number_rows
from chatsieve.sources import files
from chatsieve.sources.scratch import materialize

CAPACITY = 2048


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenise documents into chunks with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds little-endian 32-bit token ids. ``eos_id`` is appended to every document, so a null
    or empty text yields a chunk of length 1. Only documents longer than ``capacity`` are split: the
    first chunk holds the remainder and the rest are full.
    """
    spark = docs.sparkSession
    files.require_path(spark, tokenizer_path, "Tokenizer")
    get_encoder = broadcast_model(
        spark, Encoder(files.read_text(spark, tokenizer_path))
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids, offsets in get_encoder().encode(batch["text"]):
                n_tokens = np.diff(offsets) + 1
                n_chunks = -(-n_tokens // capacity)
                text_idx = np.repeat(np.arange(len(n_tokens)), n_chunks)
                chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
                stop = n_tokens[text_idx] - capacity * (
                    n_chunks[text_idx] - 1 - chunk_idx
                )
                length = np.minimum(stop, capacity)
                buffers = (4 * counts_to_offsets(length)).astype(np.int32), np.insert(
                    ids, offsets[1:], eos_id
                ).astype("<u4")
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(text_idx),
                        "piece": chunk_idx.astype(np.int32),
                        "start": stop - length,
                        "length": length,
                        "ids": pa.Array.from_buffers(
                            pa.binary(),
                            len(chunk_idx),
                            [None, *map(pa.py_buffer, buffers)],
                        ),
                    }
                )

    texts = docs.select(F.col("doc_id").cast("long"), decodable_text().alias("text"))
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _build_slot_ranges(plan: list[BinGroup]) -> np.ndarray:
    """Return slot ranges sorted by length. Array rows: length, first sequence, offset, copies, first slot."""
    slot_ranges, first_sequence = [], 0
    for bin_group in plan:
        offset = 0
        for length, copies in bin_group.content:
            slot_ranges.append(
                (length, first_sequence, offset, copies, copies * bin_group.count)
            )
            offset += length * copies
        first_sequence += bin_group.count
    table = np.array(sorted(slot_ranges), np.int64).reshape(-1, 5).T.copy()
    table[-1] = counts_to_offsets(table[-1])[:-1]
    return table


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both zero-based and gapless, to ``(doc_id, piece, length)`` rows.

    Chunk combinations that provably dominate all alternatives are assigned first, and the rest are
    packed with best-fit decreasing. Chunks of equal length are assigned slots in ``doc_id``, ``piece``
    order; duplicate rows and rows with a null id each get their own slot. Other columns pass through
    one sort, so drop any that are not needed.
    """
    chunks = chunks.drop("sequence_id", "offset")
    slot_col = unique_column_name(chunks, "place")
    chunks = materialize(chunks.withColumn(slot_col, F.monotonically_increasing_id()))
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in chunks.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count:,} pieces do not have 1 to {capacity} tokens")
        histogram[length] = count
    get_slot_ranges = broadcast_model(
        chunks.sparkSession, _build_slot_ranges(pack_histogram(histogram, capacity))
    )

    def look_up_slots(row_numbers: pa.Array) -> pa.Array:
        range_idx = (
            np.searchsorted(get_slot_ranges()[-1], row_numbers.to_numpy(), side="right")
            - 1
        )
        length, first_sequence, offset, copies, first_slot = get_slot_ranges()[
            :, range_idx
        ]
        sequence_idx, copy_idx = np.divmod(row_numbers.to_numpy() - first_slot, copies)
        columns = [first_sequence + sequence_idx, offset + copy_idx * length]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    numbered = number_rows(chunks, ["length", "doc_id", "piece", slot_col], slot_col)
    assignment = F.arrow_udf(look_up_slots, "struct<sequence_id: long, offset: long>")(
        slot_col
    )
    return (
        numbered.withColumn(slot_col, assignment)
        .select("*", f"{slot_col}.*")
        .drop(slot_col)
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Group packed chunks by ``sequence_id``, concatenating ``ids`` and collecting ``doc_ids`` and ``lengths``."""
    members = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("members")
    ids = F.aggregate(
        "members.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(members)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.length").alias("lengths"),
        )
    )
