import random
from collections import Counter
from pathlib import Path

import pytest

from chatsieve.llm import queries, queries_sql
from chatsieve.llm.substring_dedup import remove_repeated_passages
from tests.compare import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, split_words


def _expected_removals(rows, window):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    rows, min_doc_ids = [(doc_id, split_words(text)) for doc_id, text in rows], {}
    for doc_id, words in sorted(
        (row for row in rows if row[0] is not None), reverse=True
    ):
        min_doc_ids.update((ngram, doc_id) for _, ngram in enumerate_ngrams(words))
    for doc_id, words in rows:
        starts = [
            start
            for start, ngram in enumerate_ngrams(words)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = frozenset(
            start + offset for start in starts for offset in range(window)
        )
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(
            removed_positions
        ), deduped_text, removed_positions


def _actual_removals(result):
    for *fields, spans in result.collect():
        yield *fields, frozenset(
            start + offset for start, n_words in spans for offset in range(n_words)
        )


def test_generated_documents_match_sql(spark, medium_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, medium_dir),
        queries_sql.REPEATED_PASSAGES,
        medium_dir,
    )


def test_edge_case_rows_match_brute_force(odd_docs):
    assert Counter(_actual_removals(remove_repeated_passages(odd_docs))) == Counter(
        _expected_removals(EDGE_CASE_ROWS, 13)
    )


@pytest.mark.parametrize(("window", "max_fan_out"), [(1, 4096), (9, 7)])
def test_handles_dense_overlaps_and_skew_at_high_and_low_fan_out(
    spark, window, max_fan_out
):
    rng = random.Random(window)

    def make_filler():
        return " ".join(rng.choices("abc", k=rng.randint(0, 60)))

    rows = [
        (n, f"{make_filler()} {generate_text(100, 0) * (n % 3 == 0)} {make_filler()}")
        for n in rng.sample(range(-300, 300), 300)
    ]
    result = remove_repeated_passages(
        documents(spark, rows, partitions=8), window, max_fan_out
    )
    assert Counter(_actual_removals(result)) == Counter(
        _expected_removals(rows, window)
    )


def test_texts_are_shuffled_once(spark, small_dir, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    plan = plan_of(
        remove_repeated_passages(session.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_hash_shuffle_files_are_deleted_before_text_shuffle(spark, medium_dir):
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    result = remove_repeated_passages(
        spark.read.parquet(f"{medium_dir}/documents.parquet")
    )
    n_bytes = sum(
        path.stat().st_size
        for path in list_shuffle_files() - files_before
        if path.exists()
    )
    # The hashes alone would take eight bytes per word.
    assert n_bytes < result.groupBy().sum("n_words").first()[0]


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
