from collections import Counter

import numpy as np
import pytest

from chatsieve.frames import create_local_dataframe
from chatsieve.functions.vectors import VECTOR_TYPE
from chatsieve.operators import topics
from chatsieve.operators.passes import sum_over_batches
from chatsieve.plans import exploration
from tests import brute
from tests.compare import collect_sorted_rows, run_sql


def _assert_good_clustering(points, labels, k, min_reduction_ratio):
    assert set(labels) <= set(range(k))
    assert len(set(labels)) == min(k, len(np.unique(points.round(9), axis=0)))
    assert brute.inertia_reduction(
        points, labels
    ) >= min_reduction_ratio * brute.best_inertia_reduction(points, k)


def _sparse_rows(spark, points, weights=None):
    rows = [
        ({"indices": np.flatnonzero(point), "values": point[point != 0]}, weight)
        for point, weight in zip(np.array(points, float), weights or [1] * len(points))
    ]
    return create_local_dataframe(spark, rows, f"vector {VECTOR_TYPE}, copies bigint")


def test_topic_clusters_count_duplicate_texts(spark, data_dir):
    raw_texts = run_sql("SELECT text FROM query_log", data_dir)["text"].to_pylist()
    texts = [text for text in map(brute.clean, raw_texts) if len(text) > 2]
    tfidf = brute.Tfidf.fit(texts, limit=50, max_share=1.0)
    rows = collect_sorted_rows(exploration.topic_clusters(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == Counter(texts)

    topic_by_text = {row[0]: row[2] - 1 for row in rows}
    points = tfidf.transform(texts)
    labels = np.array([topic_by_text[text] for text in texts])
    _assert_good_clustering(points, labels, topics.choose_topic_count(len(texts)), 0.9)
    assert brute.misassigned_fraction(points, labels) <= 0.01
    for topic, size, percentage, keywords in {row[2:] for row in rows}:
        members = points[labels == topic - 1]
        assert (size, percentage) == (
            len(members),
            pytest.approx(100 * len(members) / len(texts)),
        )
        brute.assert_top_keywords(keywords, members.mean(axis=0), tfidf.names)


def test_topic_summary_matches_labelled_texts(spark, odd_dir):
    summary = collect_sorted_rows(exploration.topics_by_size(spark, odd_dir))
    labelled = collect_sorted_rows(exploration.topic_clusters(spark, odd_dir))
    assert [row[0] for row in summary] == [1, 2, 3]
    assert [row[1:] for row in summary] == sorted(
        {row[2:] for row in labelled}, key=lambda row: -row[1]
    )


@pytest.mark.parametrize(
    ("n_texts", "expected"), [(51, 3), (799, 3), (800, 4), (10**9, 10)]
)
def test_topic_count(n_texts, expected):
    assert topics.choose_topic_count(n_texts) == expected


def test_partial_sums_are_tree_aggregated(spark):
    def compute_partial_sums(batch, factor):
        return [np.array([factor * batch["id"].to_numpy().sum(), batch.num_rows])]

    [total] = sum_over_batches(
        spark.range(7, numPartitions=9), compute_partial_sums, 10, fan_in=2
    )
    assert total.tolist() == [210, 7]
    assert sum_over_batches(spark.range(0), compute_partial_sums, 10) is None


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (exploration.topic_clusters, 0),
        (exploration.topics_by_size, 0),
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query, n_rows):
    assert len(query(spark, empty_dir).collect()) == n_rows


@pytest.mark.parametrize(
    ("query", "label"),
    [
        (exploration.topic_clusters, "topic"),
    ],
)
def test_texts_without_features_form_one_cluster(spark, featureless_dir, query, label):
    assert (
        len({row[label] for row in query(spark, featureless_dir).collect()} - {None})
        == 1
    )
