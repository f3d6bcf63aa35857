"""Tests for the storage layout of vector tables. All messages are synthetic."""

from itertools import groupby

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chatsieve.frames import create_local_dataframe
from chatsieve.jobs import vectorize
from chatsieve.operators import vectorizer
from chatsieve.plans import matrix
from chatsieve.sources.tables import MESSAGE_SCHEMA
from tests import datasets


@pytest.fixture(scope="module")
def texts():
    """Return texts from 60 templates, each repeated with order numbers too rare to become features."""
    rng = np.random.default_rng(0)
    templates = [" ".join(f"word{i}" for i in rng.choice(90, 5)) for _ in range(60)]
    return [f"{templates[number % 60]} {100_000 + number}" for number in range(1800)]


def test_identical_projections_are_contiguous_per_source_and_partition(
    spark, tmp_path, texts
):
    messages = datasets.make_messages(texts)
    input_dir = datasets.write(
        tmp_path,
        {
            **datasets.EDGE_CASE_TABLES,
            "query_log": messages,
            "incoming_queries": messages,
        },
    )
    rows = (
        matrix.svd_project_new(spark, input_dir)
        .select("source", F.spark_partition_id(), "reduced")
        .collect()
    )
    group_keys = [
        (source, partition, tuple(np.round(reduced, 9)))
        for source, partition, reduced in rows
    ]
    assert len(group_keys) == 2 * len(texts)
    assert len(list(groupby(group_keys))) == len(set(group_keys))


def test_large_tables_use_lossless_zstd_compression(spark, tmp_path, texts):
    messages_df = create_local_dataframe(
        spark, datasets.make_messages(texts), MESSAGE_SCHEMA
    )
    saved = vectorize.vectorize(messages_df, str(tmp_path), text_column="text")
    stored_df = vectorize.reduce_vectors(saved, 8)
    for table in ("metadata", "sparse", "svd_8/vectors"):
        footers = [
            pq.read_metadata(path)
            for path in (tmp_path / "tfidf" / table).glob("part-*")
        ]
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}
    computed_df = saved.reducer(8).transform(saved.matrix.rows)
    actual, expected = (
        [row.reduced for row in df.orderBy("id").collect()]
        for df in (stored_df, computed_df)
    )
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-15)


def test_dense_vectors_are_flat_arrays_readable_by_pyarrow_and_duckdb(
    spark, tmp_path, texts, monkeypatch
):
    monkeypatch.setattr(vectorizer, "DENSE_CELLS_AT_ONCE", 2000)
    df = create_local_dataframe(
        spark,
        list(enumerate([*texts[:150], "nothing known"])),
        "id bigint, cleaned string",
    )
    saved = vectorize.vectorize(df, str(tmp_path), dense=True)
    expected = np.zeros((151, saved.width))
    for row in saved.matrix.rows.collect():
        expected[row.id, row.vector.indices] = row.vector["values"]
    paths = [str(path) for path in (tmp_path / "tfidf" / "dense").glob("part-*")]
    assert {pq.read_metadata(path).schema.column(2).path for path in paths} == {
        "vector.array"
    }
    assert [
        row.vector for row in saved.dense.orderBy("id").collect()
    ] == expected.tolist()
    assert pq.read_table(paths).sort_by("id")["vector"].to_pylist() == expected.tolist()
    assert [
        row[2] for row in duckdb.read_parquet(paths).order("id").fetchall()
    ] == expected.tolist()
    assert spark.conf.get("spark.sql.parquet.writeLegacyFormat") == "false"
