import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from chatsieve.llm.bloom import MAX_FILTER_BYTES, build_membership_filter
from chatsieve.llm.corpus import skew_left_join, map_text_blocks, with_row_key
from chatsieve.llm.removal import anti_join_keys
from tests.llm.corpora import EDGE_CASE_ROWS, row_counts


@pytest.fixture
def session(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_session.conf.set("spark.sql.adaptive.enabled", "false")
    return new_session


def test_skew_join_spreads_hot_key_across_partitions(session):
    df = session.range(9000, numPartitions=6).select(
        F.expr("if(id % 3 = 0, -1, id)").alias("key")
    )
    joined = skew_left_join(
        df, df.filter("key != 1").groupBy("key").count(), ["key"], "count"
    )
    assert row_counts(joined, "count") == {(3000,): 3000, (1,): 5999, (None,): 1}
    assert max(row_counts(joined, F.spark_partition_id(), "count").values()) < 1000


@pytest.mark.parametrize(("max_broadcast", "is_broadcast"), [(10, True), (9, False)])
def test_anti_join_broadcasts_keys_only_within_threshold(
    session, plan_of, max_broadcast, is_broadcast
):
    result = anti_join_keys(session.range(25), session.range(10), max_broadcast)
    assert ("BroadcastHashJoin" in plan_of(result), result.count()) == (
        is_broadcast,
        15,
    )


def test_membership_filter_has_no_false_negatives_and_few_false_positives(spark):
    might_contain = build_membership_filter(
        spark.range(0, 100_000, 5).select(F.xxhash64("id"))
    )(F.xxhash64("id"))
    match_counts = row_counts(
        spark.range(100_000).filter(might_contain), F.col("id") % 5 == 0
    )
    assert match_counts[(True,)] == 20_000 and match_counts[(False,)] < 0.05 * 80_000


@pytest.mark.parametrize("filter_bytes", [MAX_FILTER_BYTES, 1])
def test_bloom_anti_join_is_exact_and_shuffles_only_candidates(
    session, plan_of, filter_bytes
):
    df = session.range(9000).selectExpr("int(nullif(id, 1)) AS id")
    result = anti_join_keys(
        df, session.range(0, 9000, 3), max_broadcast=0, max_filter_bytes=filter_bytes
    )
    bypass_plan, _ = plan_of(result).split("SortMergeJoin")
    assert "may_be_listed" in bypass_plan and "Exchange" not in bypass_plan
    assert row_counts(result) == {
        (None if n == 1 else n,): 1 for n in range(9000) if n % 3
    }


def test_broadcast_and_bloom_anti_joins_agree_on_edge_cases(odd_docs):
    keyed, key = with_row_key(odd_docs)
    keys_to_remove = keyed.filter(F.col(key) % 2 == 0).select(key)
    for max_broadcast in (len(EDGE_CASE_ROWS), 0):
        result = anti_join_keys(keyed, keys_to_remove, max_broadcast)
        assert result.drop(key).dtypes == odd_docs.dtypes
        assert row_counts(result, key, "doc_id", "text") == row_counts(
            keyed.filter(F.col(key) % 2 == 1), key, "doc_id", "text"
        )


def test_row_keys_are_unique_for_duplicate_rows_and_null_ids(odd_docs):
    keyed, key = with_row_key(odd_docs)
    assert keyed.columns == [*odd_docs.columns, key]
    assert len(row_counts(keyed, key)) == len(EDGE_CASE_ROWS)


def test_map_text_blocks_sanitizes_nulls_and_invalid_utf8(spark):
    # The first text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT explode(array(string(x'41FF42'), NULL)) AS text")
    assert row_counts(docs, map_text_blocks(pc.utf8_lower, "string")) == {
        ("a\N{REPLACEMENT CHARACTER}b",): 1,
        ("",): 1,
    }
