from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chatsieve.frames import create_local_dataframe
from chatsieve.jobs.incremental import DailyTriageStore, MessageStore
from chatsieve.operators.messages import (
    MAX_ID_RANGES,
    compute_id_ranges,
    filter_new_messages,
)
from chatsieve.plans import preprocessing_sql, triage_sql
from chatsieve.sources import exports
from chatsieve.sources.batches import BatchedTable
from chatsieve.sources.tables import MESSAGE_SCHEMA, Tables
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.datasets import RULES, START


def _interrupt_before_id_write(monkeypatch, action):
    original_write = BatchedTable.write

    def failing_write(table, batch_id, df):
        if table.folder.endswith("seen_ids"):
            raise InterruptedError
        original_write(table, batch_id, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchedTable, "write", failing_write)
        action()


def _ingest_with_failure_and_replay(store, tables, monkeypatch):
    history_df = tables.read("query_log")
    batch_df = tables.read("incoming_queries")
    assert store.load_history(history_df)
    _interrupt_before_id_write(monkeypatch, lambda: store.add(batch_df))
    assert store.add(batch_df) == 51
    assert store.add(batch_df) == 0
    assert not store.load_history(history_df)


def test_message_merge_is_idempotent(spark, odd_dir, tmp_path, monkeypatch):
    store = MessageStore(spark, str(tmp_path), RULES)
    _ingest_with_failure_and_replay(store, Tables(spark, odd_dir), monkeypatch)
    kept_df = store.kept().drop(*exports.POSITION_COLUMNS, *exports.EXTRAS_COLUMNS)
    assert_matches_sql(kept_df, preprocessing_sql.MERGE_NEW_QUERIES, odd_dir)
    n_relevant = sum(row.copies for row in store.kept().collect())
    assert (
        n_relevant + store.removed().count()
        == Tables(spark, odd_dir).read("query_log").count() + 51
    )


def test_daily_counts_upsert_is_idempotent(spark, odd_dir, tmp_path, monkeypatch):
    store = DailyTriageStore(spark, str(tmp_path), RULES)
    tables = Tables(spark, odd_dir)
    _ingest_with_failure_and_replay(store, tables, monkeypatch)
    assert_matches_sql(
        store.counts(tables.read("query_types")),
        triage_sql.DAILY_TRIAGE_UPSERT,
        odd_dir,
    )


def test_days_without_new_messages_are_not_rewritten(spark, odd_dir, tmp_path):
    store = DailyTriageStore(spark, str(tmp_path), RULES)
    store.load_history(Tables(spark, odd_dir).read("query_log"))
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in Path(tmp_path).rglob("*.parquet")
    }
    store.add(
        create_local_dataframe(spark, [(1, "где коробка", START)], MESSAGE_SCHEMA)
    )
    assert mtimes_before == {path: path.stat().st_mtime_ns for path in mtimes_before}
    written_df = spark.read.parquet(f"{tmp_path}/daily_counts/batch=1")
    assert collect_sorted_rows(written_df) == [
        (date(2024, 3, 1), "delivery_related", 1, 1)
    ]


def test_adding_batch_without_history_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No history"):
        MessageStore(spark, str(tmp_path), RULES).add(
            create_local_dataframe(spark, [], MESSAGE_SCHEMA)
        )


def test_file_loads_preserve_extra_columns_and_tolerate_failure_and_replay(
    spark, tmp_path, monkeypatch
):
    def load_file(name, *lines):
        uploads_df = create_local_dataframe(
            spark, [(name, "\n".join(lines))], "file_name string, content string"
        )
        return store.add_records(exports.split_files(uploads_df))

    store = MessageStore(spark, str(tmp_path), RULES)
    store.load_history(
        create_local_dataframe(spark, [(1, "коробка", START)], MESSAGE_SCHEMA)
    )
    first_upload = (
        "a.csv",
        "id,channel,text",
        "1,web,жду",
        "9,app,Жду",
        "5,app,жду",
        "9,,x",
        ",NA,да",
        "7,a,b,c",
    )
    _interrupt_before_id_write(monkeypatch, lambda: load_file(*first_upload))
    assert (
        store.add(
            create_local_dataframe(spark, [(2, "коробка", START)], MESSAGE_SCHEMA)
        )
        == 1
    )
    assert store.outcomes().isEmpty() and store.quarantined().isEmpty()

    assert load_file(*first_upload) == {
        "duplicate": 1,
        "kept": 1,
        "known_id": 2,
        "rejected": 1,
        "removed": 1,
    }
    assert load_file(*first_upload) == {}
    assert load_file("a.csv", "id,text", "5,коробка", ",коробка") == {
        "duplicate": 1,
        "known_id": 1,
    }
    assert collect_sorted_rows(
        store.kept().select("id", "text", "copies", *exports.EXTRAS_COLUMNS)
    ) == [
        (1, "коробка", 3, None, None),
        (9, "Жду", 2, ("channel",), ("app",)),
    ]
    assert collect_sorted_rows(
        store.removed().select("record_no", *exports.EXTRAS_COLUMNS)
    ) == [(5, ("channel",), (None,))]
    assert collect_sorted_rows(store.quarantined()) == [
        ("a.csv", 6, ("7", "a", "b", "c"))
    ]


def _make_records_df(spark, *uploads):
    rows = [(name, "\n".join(lines)) for name, *lines in uploads]
    return exports.split_files(
        create_local_dataframe(spark, rows, "file_name string, content string")
    )


def _with_read_counter(df):
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    count_read_udf = F.udf(
        lambda: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()
    return df.filter(count_read_udf()), rows_read


def test_history_and_each_load_are_scanned_once(spark, tmp_path):
    # The messages are synthetic test data.
    store = MessageStore(spark, str(tmp_path), RULES)
    history_df, rows_read = _with_read_counter(
        create_local_dataframe(
            spark, [(1, "коробка", START), (2, "да", START)], MESSAGE_SCHEMA
        )
    )
    assert (store.load_history(history_df), rows_read.value) == (True, 2)
    for expected in ({"kept": 1, "known_id": 1}, {}):
        records_df, rows_read = _with_read_counter(
            _make_records_df(spark, ("a.csv", "id,text", "2,жду", "3,жду"))
        )
        assert (store.add_records(records_df), rows_read.value) == (expected, 3)


def test_edge_case_and_overlapping_loads_account_for_every_record(spark, tmp_path):
    def load_files(*uploads):
        return store.add_records(_make_records_df(spark, *uploads))

    # The files, including the malformed records, are synthetic test data.
    store = MessageStore(spark, str(tmp_path), RULES)
    store.load_history(create_local_dataframe(spark, [], MESSAGE_SCHEMA))
    assert load_files() == load_files(("empty.csv",), ("header.csv", "id,text")) == {}
    assert load_files(("m.csv", "id,text", "1,a,b")) == {"rejected": 1}
    duplicate_file = ("a.csv", "id,text", "1,жду", "1,коробка", "2,")
    no_id_file = ("z.csv", "text", "жду", "NULL")
    assert load_files(duplicate_file, duplicate_file, no_id_file) == {
        "duplicate": 1,
        "kept": 2,
        "known_id": 2,
        "removed": 3,
    }
    assert load_files(duplicate_file, (*no_id_file, "коробка", "Коробка", "жду")) == {
        "duplicate": 2,
        "kept": 1,
    }
    assert collect_sorted_rows(
        store.kept().select(*exports.POSITION_COLUMNS, "id", "cleaned", "copies")
    ) == [
        ("a.csv", 1, 1, "жду", 4),
        ("z.csv", 3, None, "коробка", 2),
    ]
    assert (
        store.outcomes().count(),
        store.removed().count(),
        store.quarantined().count(),
    ) == (12, 3, 1)


def test_one_replayed_old_id_does_not_widen_the_scan(spark, tmp_path, plan_of):
    spark.range(100_000).write.parquet(str(tmp_path / "known"))
    batch_df = spark.range(99_999, 100_003).union(spark.range(7, 8))
    new_df = filter_new_messages(batch_df, spark.read.parquet(str(tmp_path / "known")))
    assert "Or(And(GreaterThanOrEqual(id,7),LessThanOrEqual(id,7))" in plan_of(new_df)
    assert collect_sorted_rows(new_df) == [(100_000,), (100_001,), (100_002,)]


def test_sparse_ids_are_covered_within_range_limit(spark):
    ids = [-(2**63), 2**63 - 1, *(n**9 for n in range(120))]
    ranges = compute_id_ranges(
        create_local_dataframe(spark, [(n,) for n in [*ids, None]], "id bigint")
    )
    assert len(ranges) == MAX_ID_RANGES and all(
        any(low <= n <= high for low, high in ranges) for n in ids
    )
