"""Tests for job outputs, rerun behaviour and handling of invalid input."""

import shutil
from pathlib import Path

import pytest

from chatsieve.frames import create_local_dataframe
from chatsieve.jobs import explore, ingest, matrix_report, vectorize
from chatsieve.operators.vectorizer import VocabularyLimits
from chatsieve.sources.outputs import is_complete, read_csv
from chatsieve.sources.tables import MESSAGE_SCHEMA, Tables
from tests import datasets
from tests.compare import collect_sorted_rows
from tests.datasets import STOP_WORDS


def _make_messages_df(spark, *texts):
    return create_local_dataframe(spark, datasets.make_messages(texts), MESSAGE_SCHEMA)


def _file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@pytest.fixture(scope="module")
def vector_folder(spark, odd_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("vectors"))
    vectorize.vectorize(
        Tables(spark, odd_dir).read("query_log").distinct(),
        output_dir,
        text_column="text",
    )
    return output_dir


def test_ingestion_quarantines_records_with_their_fields(spark, tmp_path):
    result = ingest.ingest_folder(
        spark, datasets.write_uploads(tmp_path / "in"), str(tmp_path / "out")
    )
    assert collect_sorted_rows(result.quarantined) == [
        ("plain+%41.csv", 4, ("4", "слишком", "много, полей", "2023-11-01 10:00:00")),
        ("plain+%41.csv", 11, ("", "", "", "")),
        ("вопросы.csv", 4, ("где", " коробка")),
    ]


def test_exploration_report_lists_topics_largest_first(spark, odd_dir, tmp_path):
    explore.explore_log(
        spark, f"{odd_dir}/query_log.parquet", STOP_WORDS, str(tmp_path)
    )
    lines = (tmp_path / explore.REPORT).read_text().splitlines()
    sizes = [int(line.split()[2]) for line in lines if line.startswith("  Topic")]
    assert len(sizes) == 3 and sizes == sorted(sizes, reverse=True)


def test_exploration_warns_and_continues_when_no_model_can_be_fitted(
    spark, tmp_path, caplog
):
    metrics_df = explore.explore_messages(
        _make_messages_df(spark, "где коробка", None), STOP_WORDS, str(tmp_path)
    )
    assert "no topics" in caplog.text and "no key terms" in caplog.text
    assert ("bigram", "где коробка", 1, 1.0, 100.0) in collect_sorted_rows(metrics_df)


def test_exploration_continues_when_fit_fails_on_executors(
    spark, tmp_path, caplog, monkeypatch
):
    monkeypatch.setattr(
        explore.topics,
        "topics_by_size",
        lambda _: spark.range(1).selectExpr("1 / id AS rank"),
    )
    metrics_df = explore.explore_messages(
        _make_messages_df(spark, "где коробка"), STOP_WORDS, str(tmp_path)
    )
    assert "no topics: [DIVIDE_BY_ZERO]" in caplog.text and not metrics_df.isEmpty()


def test_vectorize_rejects_invalid_arguments_before_writing(spark, tmp_path):
    messages_df = _make_messages_df(spark, "где коробка")
    with pytest.raises(ValueError, match="Unknown method 'word2vec'"):
        vectorize.vectorize(messages_df, str(tmp_path), "word2vec")
    with pytest.raises(ValueError, match="Column 'cleaned' not found"):
        vectorize.vectorize(messages_df, str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_rerun_overwrites_only_outputs_of_same_method(spark, tmp_path, caplog):
    messages_df = _make_messages_df(spark, "aa bb", None, "aa cc", "x", "dd bb", None)
    output_dir = str(tmp_path)
    first_run = vectorize.vectorize(
        messages_df,
        output_dir,
        "count",
        text_column="text",
        dense=True,
        with_preview=True,
    )
    assert (first_run.n_rows, first_run.width, first_run.n_null_texts) == (3, 2, 2)
    assert "Dropped 2 rows" in caplog.text
    assert collect_sorted_rows(first_run.dense) == [
        (0, 0, (1, 1)),
        (6, 1, (1, 0)),
        (12, 2, (0, 1)),
    ]
    assert read_csv(spark, first_run.path(vectorize.PREVIEW)).columns == [
        "feature_0",
        "feature_1",
        "id",
        "text",
    ]

    hash_run = vectorize.vectorize(
        messages_df,
        output_dir,
        "hash",
        text_column="text",
        limits=VocabularyLimits(10_001),
        dense=True,
    )
    hash_mtimes = _file_mtimes(hash_run.folder)
    rerun = vectorize.vectorize(
        messages_df, output_dir, "count", text_column="text", sample_size=3
    )
    assert (rerun.n_rows, rerun.matrix.rows.count(), rerun.metadata.count()) == (
        2,
        2,
        2,
    )
    assert _file_mtimes(hash_run.folder) == hash_mtimes
    for saved in (hash_run, rerun):
        with pytest.raises(FileNotFoundError, match="no dense vectors"):
            saved.dense.count()


def test_missing_and_unsupported_vector_files_raise(spark, odd_dir, tmp_path):
    (tmp_path / "vectors.npz").write_text("made-up bytes that are not Parquet")
    with pytest.raises(FileNotFoundError, match="tfidf vectors not found"):
        vectorize.SavedVectors.open(spark, str(tmp_path))
    for path in (tmp_path / "vectors.npz", f"{odd_dir}/query_log.parquet"):
        with pytest.raises(ValueError, match="Unsupported vector file"):
            vectorize.read_vector_file(spark, str(path))


def test_reducer_requires_matching_vectorizer(spark, vector_folder, tmp_path):
    output_dir = shutil.copytree(vector_folder, str(tmp_path / "vectors"))
    saved = vectorize.SavedVectors.open(spark, output_dir)
    with pytest.raises(ValueError, match="Unknown reduction method"):
        vectorize.reduce_vectors(saved, method="umap")
    assert len(vectorize.reduce_vectors(saved, 4).first().reduced) == 4
    assert saved.reducer(4).directions.shape == (4, saved.width)
    refitted = vectorize.vectorize(
        _make_messages_df(spark, "aa bb", "aa cc", "ddd"),
        output_dir,
        text_column="text",
    )
    with pytest.raises(ValueError, match="another vectoriser"):
        refitted.reducer(4)


def test_refit_with_different_idfs_invalidates_stale_outputs(spark, tmp_path):
    texts = ["aa bb", "aa cc", "bb cc", "ddd"]
    output_dir = str(tmp_path)
    first_run = vectorize.vectorize(
        _make_messages_df(spark, *texts),
        output_dir,
        text_column="text",
        dense=True,
        with_preview=True,
    )
    vectorize.reduce_vectors(first_run, 2)
    feature_names = first_run.vectorizer.names(range(9))
    rerun = vectorize.vectorize(
        _make_messages_df(spark, *texts, "eee", "fff", "ggg"),
        output_dir,
        text_column="text",
    )
    assert rerun.vectorizer.names(range(9)) == feature_names
    assert not any(
        is_complete(spark, rerun.path(name))
        for name in (vectorize.DENSE, vectorize.PREVIEW)
    )
    with pytest.raises(FileNotFoundError, match="outdated"):
        rerun.reduced(2)
    with pytest.raises(ValueError, match="another vectoriser"):
        rerun.reducer(2)
    vectorize.reduce_vectors(rerun, 2)
    assert rerun.reduced(2).count() == 7


def test_pca_scatter_plot_respects_sample_size(spark, vector_folder, tmp_path):
    matrix_report.write_matrix_report(spark, vector_folder, str(tmp_path), pca_sample=9)
    assert (
        spark.read.parquet(str(tmp_path / "vectors_tfidf" / "pca_points")).count() == 9
    )
