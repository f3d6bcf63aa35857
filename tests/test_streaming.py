"""Tests that streaming results are unaffected by arrival order, batch boundaries, restarts and replays."""

import random

import pyarrow.parquet as pq
import pytest

from chatsieve.plans import inputs, streams_sql
from chatsieve.sources.tables import Tables
from chatsieve.streaming import intake, monitoring, serving
from chatsieve.streaming.feed import read_feed
from tests import datasets
from tests.compare import assert_matches_sql
from tests.datasets import RULES, STOP_WORDS

JOBS = {
    "answers": (serving.answer_queries, streams_sql.STREAM_ANSWER_QUERIES),
    "predictions": (serving.predict_clusters, streams_sql.STREAM_PREDICT_CLUSTER),
    "kept": (intake.preprocess, streams_sql.STREAM_PREPROCESS),
    "hourly_counts": (monitoring.track_hourly_types, streams_sql.STREAM_HOURLY_TYPES),
    "top_ngrams": (monitoring.top_ngrams, streams_sql.STREAM_TOP_NGRAMS),
}

ARGUMENTS = {
    "answers": lambda tables: [inputs.load_playbook(tables)],
    "predictions": lambda tables: [inputs.load_deployed_model(tables)],
    "kept": lambda tables: [RULES],
    "hourly_counts": lambda tables: [RULES, tables.read("query_types")],
    "top_ngrams": lambda tables: [STOP_WORDS],
}


def _delete_commit(job_dir, batch_id):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        (job_dir / "checkpoint" / "commits" / name).unlink()


@pytest.mark.parametrize("table", JOBS)
def test_feed_jobs_resume_with_exactly_once_results(spark, odd_dir, tmp_path, table):
    build_job, sql = JOBS[table]
    job_args = ARGUMENTS[table](Tables(spark, odd_dir))
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    input_dir.mkdir()
    rows = random.Random(table).sample(datasets.FEED, len(datasets.FEED))

    def write_input_and_run(*parts):
        for part in parts:
            pq.write_table(
                datasets.arrow_table("incoming_queries", rows[part::3]),
                input_dir / f"{part}.parquet",
            )
        return build_job(
            read_feed(spark, str(input_dir), files_per_batch=1), *job_args, str(job_dir)
        ).catch_up()

    assert not write_input_and_run(0, 1).table(table).isEmpty()
    _delete_commit(job_dir, 1)
    job = write_input_and_run(2)
    assert_matches_sql(job.table(table), sql, odd_dir)
    if table == "kept":
        n_relevant = sum(row.copies for row in job.table("kept").collect())
        assert n_relevant + job.table("removed").count() == len(rows)


def test_each_upload_is_ingested_exactly_once(spark, odd_dir, tmp_path):
    file_names = list(datasets.EXPORTS)

    def write_input_and_run(new_files):
        input_dir = datasets.write_uploads(tmp_path / "inbox", new_files)
        return intake.watch_uploads(
            spark, input_dir, RULES, str(tmp_path / "job")
        ).catch_up()

    assert write_input_and_run(file_names[:2]).table("messages").isEmpty()
    write_input_and_run(file_names[2:5])
    _delete_commit(tmp_path / "job", 1)
    job = write_input_and_run(file_names[5:])
    messages_df = job.table("messages").drop("cleaned", "extra_names", "extra_values")
    assert_matches_sql(messages_df, streams_sql.STREAM_INGEST_EXPORTS, odd_dir)
    assert job.table("quarantine").count() == 3


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, odd_dir, tmp_path
):
    conf_before = spark.conf.getAll
    feed_df = read_feed(spark, f"{odd_dir}/incoming_queries.parquet")
    query = monitoring.top_ngrams(feed_df, STOP_WORDS, str(tmp_path)).start(
        availableNow=True
    )
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.getAll == conf_before
