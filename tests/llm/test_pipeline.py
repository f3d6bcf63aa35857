import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from chatsieve.llm.queries import PACKING_TOKENIZER
from chatsieve.llm.saved_stages import load_or_compute_stage
from chatsieve.sources.scratch import materialize
from tests import datasets
from tests.llm.corpora import generate_text, row_counts

_BENCHMARK_ITEM = generate_text(30, 0)


def _write_tables(directory, texts):
    pq.write_table(
        pa.table({"item_id": [0], "text": [_BENCHMARK_ITEM]}),
        directory / "benchmark.parquet",
    )
    return datasets.write(
        directory,
        {"documents": [(doc_id, text, "aa", None, None) for doc_id, text in texts]},
    )


def test_each_stage_drops_only_its_target_rows(spark, tmp_path):
    clean = [(n, generate_text(3000 if n == 1 else 80, n)) for n in range(1, 40)] + [
        (None, generate_text(80, 99))
    ]
    dropped_by_stage = {
        "language_id": [(100, None), (101, ""), (102, "12 34 !")],
        "exact_dedup": [(103, clean[5][1].replace(" ", "", 3)), clean[6]],
        "near_dedup": [(104, clean[0][1] + " more"), (105, clean[7][1].upper())],
        "decontamination": [
            (
                106,
                f"{generate_text(80, 106)} {_BENCHMARK_ITEM.title()}, {generate_text(80, 107)}",
            )
        ],
    }
    expected = clean + [row for rows in dropped_by_stage.values() for row in rows]
    input_dir = _write_tables(tmp_path, expected)
    docs = original = spark.read.parquet(f"{input_dir}/documents.parquet")
    *filters, (_, pack) = corpus_pipeline.STAGES
    assert [name for name, _ in filters] == list(dropped_by_stage)
    for name, apply_filter in filters:
        docs = materialize(apply_filter(spark, docs, input_dir))
        for row in dropped_by_stage[name]:
            expected.remove(row)
        assert docs.dtypes == original.dtypes
        assert sorted(
            row_counts(docs, "doc_id", "text").elements(), key=repr
        ) == sorted(expected, key=repr)
    assert {row.doc_id for row in pack(spark, docs, input_dir).collect()} == {
        doc_id for doc_id, _ in clean
    }


def test_output_is_empty_when_all_documents_are_filtered_out(spark, tmp_path):
    packed = corpus_pipeline.run(
        spark, _write_tables(tmp_path, [(1, None), (2, "123")])
    )
    assert packed.collect() == [] and "sequence_id" in packed.columns


def test_failed_run_resumes_and_packs_retained_documents(
    spark, tmp_path, monkeypatch, capsys
):
    clean = {
        1: generate_text(3000, 1),
        2: generate_text(80, 2),
        3: generate_text(80, 3),
    }
    dropped = {4: None, 5: clean[2], 6: clean[3].upper(), 7: _BENCHMARK_ITEM}
    argv = [
        _write_tables(tmp_path, (clean | dropped).items()),
        str(tmp_path / "corpus"),
    ]
    original_stages = corpus_pipeline.STAGES
    failing_stages = [
        (name, lambda _, docs, __: docs.filter(F.raise_error("stopped").isNull()))
        for name, _ in original_stages
    ]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", original_stages[:2] + failing_stages[2:]
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        corpus_pipeline.main(argv, spark)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", failing_stages[:2] + original_stages[2:]
    )
    corpus_pipeline.main(argv, spark)

    _, n_rows, paths = zip(*map(str.split, capsys.readouterr().out.splitlines()))
    assert n_rows[:4] == ("6", "5", "4", "3")
    actual, expected = [], []
    for row in spark.read.parquet(paths[-1]).collect():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)[:-1])
        actual += [
            (doc_id, chunk.tolist()) for doc_id, chunk in zip(row.doc_ids, chunks)
        ]
        assert sum(row.lengths) <= 2048
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER)
    )
    for doc_id, text in clean.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, ids[max(end - 2048, 0) : end]) for end in range(len(ids), 0, -2048)
        ]
    assert sorted(actual) == sorted(expected)


def test_rejects_saved_stage_built_from_different_input(spark, tmp_path):
    saved = load_or_compute_stage(
        spark, str(tmp_path), "numbers", "first", lambda: spark.range(0)
    )
    assert saved.n_rows == 0
    assert (
        load_or_compute_stage(
            spark, str(tmp_path), "numbers", "first", lambda: spark.range(5)
        )
        == saved
    )
    with pytest.raises(FileExistsError, match="made from first"):
        load_or_compute_stage(
            spark, str(tmp_path), "numbers", "second", lambda: spark.range(5)
        )
