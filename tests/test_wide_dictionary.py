"""Test that a dictionary too large to broadcast gives the same results as a small one."""

from dataclasses import replace

import pytest

from chatsieve.jobs import vectorize
from chatsieve.operators.vectorizer import MAX_BROADCAST_FEATURES
from chatsieve.plans import scoring, streams, vectors
from tests import datasets
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    unused = [(10_000 + n, f"unused{n}", 1.0) for n in range(MAX_BROADCAST_FEATURES)]
    tables = {
        **datasets.EDGE_CASE_TABLES,
        "model_features": datasets.EDGE_CASE_TABLES["model_features"] + unused,
    }
    return datasets.write(tmp_path_factory.mktemp("wide"), tables)


@pytest.mark.parametrize(
    "query",
    [
        scoring.cluster_profile,
        scoring.cluster_result_cards,
        scoring.vocabulary_coverage,
        streams.stream_predict_cluster,
        vectors.transform_new_texts,
    ],
)
def test_unused_features_do_not_affect_query_results(spark, odd_dir, wide_dir, query):
    assert_same_rows(
        collect_sorted_rows(query(spark, wide_dir)),
        collect_sorted_rows(query(spark, odd_dir)),
    )
