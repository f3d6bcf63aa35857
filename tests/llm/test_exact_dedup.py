import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chatsieve.llm import exact_dedup, queries, queries_sql
from chatsieve.llm.bloom import MAX_FILTER_BYTES, build_duplicate_filter
from tests.compare import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_ROWS, nulls_last_key, split_words, row_counts


def group_duplicates(rows):
    """Group rows by digest, with the row to retain first in each group."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), nulls_last_key(row[0]))
    ):
        groups[
            hashlib.sha256("".join(split_words(row[1])).encode()).hexdigest()
        ].append(row)
    return groups


def test_generated_documents_match_sql(spark, medium_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, medium_dir),
        queries_sql.EXACT_DUPLICATES,
        medium_dir,
    )


@pytest.mark.parametrize("filter_bytes", [MAX_FILTER_BYTES, 1])
def test_edge_cases_match_brute_force_regardless_of_filter_size(odd_docs, filter_bytes):
    assert row_counts(
        exact_dedup.find_exact_duplicates(odd_docs, filter_bytes)
    ) == Counter(
        (doc_id, group[0][0], len(group), rank == 0, digest)
        for digest, group in group_duplicates(EDGE_CASE_ROWS).items()
        for rank, (doc_id, _) in enumerate(group)
    )


def test_keeps_one_row_per_group_and_shuffles_only_candidates(odd_docs, plan_of):
    deduped = exact_dedup.drop_exact_duplicates(odd_docs)
    assert deduped.dtypes == odd_docs.dtypes
    assert row_counts(deduped, "doc_id", "text") == Counter(
        group[0] for group in group_duplicates(EDGE_CASE_ROWS).values()
    )
    bypass_plan, candidate_plan = plan_of(deduped).split("Exchange")
    assert (
        "FileScan" in bypass_plan
        and "partial_min_by" in candidate_plan
        and "may_repeat" in candidate_plan
    )


@pytest.mark.parametrize("filter_bytes", [MAX_FILTER_BYTES, 60_000 // 8])
def test_filter_flags_all_duplicates_with_few_false_positives_even_at_one_bit_per_row(
    spark, filter_bytes
):
    values = spark.range(60_000, numPartitions=4).select(
        (F.col("id") % 59_000).alias("value")
    )
    is_candidate = build_duplicate_filter(
        values.select(F.xxhash64("value")), filter_bytes
    )(F.xxhash64("value"))
    match_counts = row_counts(values.filter(is_candidate), F.col("value") < 1000)
    assert match_counts[(True,)] == 2000 and match_counts[(False,)] < 0.01 * 58_000


def test_empty_input_returns_no_rows(no_docs):
    assert exact_dedup.find_exact_duplicates(no_docs).collect() == []
