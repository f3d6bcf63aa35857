import csv
import gzip
import io
import random
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chatsieve.frames import collect_bounded, create_local_dataframe
from chatsieve.plans import preprocessing_sql
from chatsieve.sources import exports, files, scratch
from chatsieve.sources.batches import BatchedTable
from chatsieve.sources.outputs import manifest, read_manifest, save_csv
from chatsieve.sources.tables import resolve_text_column
from tests import datasets
from tests.compare import assert_matches_sql, collect_sorted_rows


@pytest.mark.parametrize("whole_file_bytes", [exports.MAX_WHOLE_FILE_BYTES, 100, 0])
def test_whole_file_and_split_reads_match(spark, odd_dir, tmp_path, whole_file_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "40")
    records_df = exports.read_folder(
        session, datasets.write_uploads(tmp_path / "up loads"), whole_file_bytes
    )
    parsed_df = exports.parse_records(records_df).drop(
        "fields", *exports.EXTRAS_COLUMNS
    )
    assert_matches_sql(parsed_df, preprocessing_sql.INGEST_EXPORTS, odd_dir)


def test_parser_round_trips_stdlib_csv_output(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices('яa ,"\n\r\\#', k=rng.randint(1, 12))) for _ in range(500)
    ]
    texts.append('"",\n' * 100_000)
    content = io.StringIO()
    csv.writer(content).writerows([("id", "text"), *enumerate(texts)])
    uploads_df = create_local_dataframe(
        spark, [("a.csv", content.getvalue())], "file_name string, content string"
    )
    parsed_df = exports.parse_records(exports.split_files(uploads_df))
    assert collect_sorted_rows(parsed_df.select("id", "text")) == list(enumerate(texts))


def test_same_named_files_are_distinguished_by_relative_path(spark, tmp_path):
    for day in ("mon", "tue"):
        (tmp_path / day).mkdir()
        (tmp_path / day / "log.csv").write_text(f"text\n{day}\n")
    parsed_df = exports.parse_records(exports.read_folder(spark, str(tmp_path)))
    assert collect_sorted_rows(parsed_df.select("file_name", "text")) == [
        ("mon/log.csv", "mon"),
        ("tue/log.csv", "tue"),
    ]


def test_saved_csv_round_trips_through_spark_and_stdlib_readers(spark, tmp_path):
    texts = [*datasets.TEXTS, '"', '""', "\r", "\n", "\\", "a\0b"]
    rows = [(text, n) for n, text in enumerate(texts) if text]
    saved_df = save_csv(
        create_local_dataframe(spark, rows, "text string, id int"),
        str(tmp_path / "out"),
    )
    assert collect_sorted_rows(saved_df) == sorted(rows)
    records = [
        (record["text"], int(record["id"]))
        for part_file in tmp_path.glob("out/*.csv")
        for record in csv.DictReader(
            io.StringIO(part_file.read_bytes().decode(), newline="")
        )
    ]
    assert sorted(records) == sorted(rows)


@pytest.mark.parametrize(
    ("columns", "expected"),
    [(["a", "b", "text"], "text"), (["id", "message", "c"], "message"), (["q"], "q")],
)
def test_resolve_text_column(columns, expected):
    assert resolve_text_column(columns) == expected


@pytest.mark.parametrize("whole_file_bytes", [exports.MAX_WHOLE_FILE_BYTES, 0])
def test_malformed_quotes_and_gzip_are_handled_regardless_of_file_size(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(exports, "MAX_RECORD_LINES", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "12")
    # The first two files have intentionally malformed quoting.
    (tmp_path / "stray.csv").write_text('id,text\n1,a\n2,5" box\n\n3,c\r\n')
    (tmp_path / "two strays.csv").write_text('id,text\n1,"a\n2,b\n3,c\n4,d"\n')
    (tmp_path / "sound.csv").write_bytes(b'id,text\n1,"a\n\nb"\n2,c\r')
    (tmp_path / "zipped.csv.gz").write_bytes(gzip.compress(b'id,text\n1,"a\nb"\n'))
    parsed_df = exports.parse_records(
        exports.read_folder(session, str(tmp_path), whole_file_bytes)
    )
    assert collect_sorted_rows(
        parsed_df.select("file_name", "record_no", "text", "fields")
    ) == [
        ("sound.csv", 1, "a\n\nb", None),
        ("sound.csv", 2, "c", None),
        *(
            ("stray.csv", n, None, (str(n), text))
            for n, text in enumerate(["a", '5" box', "c"], 1)
        ),
        *(
            ("two strays.csv", n, None, (str(n), text))
            for n, text in enumerate(['"a', "b", "c", 'd"'], 1)
        ),
        ("zipped.csv.gz", 1, "a\nb", None),
    ]


@pytest.mark.parametrize("read", [exports.read_folder])
def test_missing_input_error_includes_path(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read(spark, str(tmp_path / "nowhere"))


def test_interrupted_rerun_invalidates_manifest(spark, tmp_path):
    path = str(tmp_path / "job.json")
    with manifest(spark, path) as metadata:
        metadata["n"] = 1
    assert read_manifest(spark, path, "Job") == {"n": 1}
    with pytest.raises(InterruptedError), manifest(spark, path):
        raise InterruptedError
    with pytest.raises(FileNotFoundError, match="partly"):
        read_manifest(spark, path, "Job")


def test_batched_table_upserts_and_reads_from_latest_snapshot(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    schema = "key string, n bigint"
    table = BatchedTable(
        spark, str(tmp_path), schema, sum_by_key, batches_per_snapshot=2
    )
    assert (table.last_batch(), collect_sorted_rows(table.read())) == (-1, [])
    for batch_id in (0, 1, 2, 2, 3):
        table.write(
            batch_id,
            create_local_dataframe(
                spark, [("all", 1), (f"only {batch_id}", 1)], schema
            ),
        )
    assert collect_sorted_rows(table.read(1)) == [
        ("all", 2),
        ("only 0", 1),
        ("only 1", 1),
    ]
    assert collect_sorted_rows(table.read()) == [
        ("all", 4),
        *((f"only {n}", 1) for n in range(4)),
    ]
    scanned_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert scanned_dirs == {"through=1", "batch=2", "batch=3"}


def test_latest_batch_lookup_cost_is_independent_of_batch_count(
    spark, tmp_path, monkeypatch
):
    for batch_id in range(200):
        (tmp_path / f"batch={batch_id}").mkdir()
        (tmp_path / f"batch={batch_id}" / "_SUCCESS").touch()
    table = BatchedTable(spark, str(tmp_path), "id bigint")
    assert table.last_batch() == 199
    table.write(200, spark.range(1))
    exists_spy = mock.Mock(wraps=files.exists)
    monkeypatch.setattr(files, "exists", exists_spy)
    monkeypatch.delattr(files, "glob")
    assert (
        collect_sorted_rows(table.read_newest())
        == collect_sorted_rows(table.read_newest(200))
        == [(0,)]
    )
    assert exists_spy.call_count < 10


def test_collect_bounded_rejects_table_over_row_limit(spark):
    assert collect_bounded(spark.range(5), 5, "List").num_rows == 5
    with pytest.raises(ValueError, match="more than 5 rows"):
        collect_bounded(spark.range(6), 5, "List")


def test_scratch_folders_are_under_configured_checkpoint_dir(spark):
    assert scratch.new_folder(spark, "x").startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
