import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from chatsieve.llm import queries, sharding
from tests.llm.corpora import EDGE_CASE_ROWS, read_texts, row_counts


def _assert_balanced_and_contiguous(assignments, n_shards):
    per_shard, remainder = divmod(len(assignments), n_shards)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in range(n_shards)
        for slot in range(per_shard + (shard < remainder))
    ]


def test_shard_manifest_matches_generated_documents(spark, small_dir):
    rows = queries.shuffled_shards(spark, small_dir).collect()
    encoded = [(doc_id, text.encode()) for doc_id, text in read_texts(small_dir)]
    assert sorted(row[:4] for row in rows) == [
        (i, len(text) + 16, zlib.crc32(text), "rows") for i, text in encoded
    ]
    _assert_balanced_and_contiguous(
        [(row.shard, row.slot) for row in rows], queries.N_SHARDS
    )


def test_edge_case_rows_round_trip_in_slot_order(odd_docs, tmp_path):
    written = sharding.write_shards(odd_docs, str(tmp_path / "shards"), 7)
    assert sorted(written.columns) == sorted(odd_docs.columns)
    assert row_counts(written, "doc_id", "text", "bucket", "`a.b`") == Counter(
        (*row, "bucket", "a.b") for row in EDGE_CASE_ROWS
    )
    _assert_balanced_and_contiguous(written.select("shard", "slot").collect(), 7)
    for shard_dir in tmp_path.glob("shards/shard=*"):
        slots_by_file = [
            pq.ParquetFile(file).read(["slot"])["slot"]
            for file in sorted(shard_dir.glob("*.parquet"))
        ]
        assert np.array_equal(
            np.concatenate(slots_by_file), range(sum(map(len, slots_by_file)))
        )


def test_plan_has_single_shuffle(odd_docs, plan_of):
    assert plan_of(sharding.shuffle_into_shards(odd_docs, 7)).count("Exchange") == 1


def test_order_is_random_and_depends_on_seed_not_partitioning(spark):
    def get_shuffled_ids(seed, n_partitions):
        docs = spark.range(5000, numPartitions=n_partitions).selectExpr(
            "id AS doc_id", "'same' AS text"
        )
        shuffled = (
            sharding.shuffle_into_shards(docs, 1, seed)
            .select("slot", "doc_id")
            .collect()
        )
        return np.array(sorted(shuffled))[:, 1]

    baseline = get_shuffled_ids(0, 1)
    assert np.array_equal(baseline, get_shuffled_ids(0, 5))
    assert (
        abs(
            np.corrcoef([baseline, np.arange(5000), get_shuffled_ids(-1, 1)])[0, 1:]
        ).max()
        < 0.05
    )
    assert np.mean(np.diff(baseline) > 0) == pytest.approx(0.5, abs=0.02)


def test_handles_empty_input_and_rejects_existing_path(no_docs, tmp_path):
    assert sharding.write_shards(no_docs, str(tmp_path / "shards"), 3).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        sharding.write_shards(no_docs, str(tmp_path), 3)
