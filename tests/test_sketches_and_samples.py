from collections import Counter

import numpy as np
import pytest

from chatsieve.plans import exploration, exploration_sql, matrix, preprocessing_sql
from tests import brute
from tests.compare import collect_sorted_rows, run_sql


def _assert_near_rank(values, percentile, estimate):
    quantile, n = percentile / 100, len(values)
    assert np.sum(values < estimate - 1e-9) <= (quantile + 0.001) * n + 1
    assert np.sum(values <= estimate + 1e-9) >= (quantile - 0.001) * n - 1


def test_approx_length_quartiles_are_within_rank_error(spark, data_dir):
    exact = run_sql(preprocessing_sql.CLEAN_TEXT, data_dir)
    rows = collect_sorted_rows(exploration.approx_text_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (m, p) for m in ("n_chars", "n_words") for p in (25, 50, 75)
    ]
    for measure, percentile, estimate in rows:
        assert estimate in exact[measure].to_numpy()
        _assert_near_rank(exact[measure].to_numpy(), percentile, estimate)


def test_approx_weight_quartiles_are_within_rank_error(spark, data_dir):
    weights = brute.documents(data_dir).matrix
    rows = collect_sorted_rows(matrix.approx_weight_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (p, np.count_nonzero(weights)) for p in (25, 50, 75)
    ]
    for percentile, _, estimate in rows:
        _assert_near_rank(weights[weights != 0], percentile, estimate)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    text_forms = run_sql(preprocessing_sql.CLEAN_TEXT, data_dir).to_pydict()
    terms = {
        term for text in text_forms["cleaned"] for term in brute.extract_terms(text)
    }
    exact = {
        "phrases": len(set(text_forms["phrase"])),
        "cleaned": len(set(text_forms["cleaned"])),
        "kept_texts": run_sql(preprocessing_sql.DEDUP_CLEANED, data_dir).num_rows,
        "tokens": sum(" " not in term for term in terms),
        "pairs": sum(" " in term for term in terms),
    }
    assert dict(
        collect_sorted_rows(exploration.approx_distinct_counts(spark, data_dir))
    ) == pytest.approx(exact, 0.05)


def test_approx_frequent_ngrams_are_within_error_bounds(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            run_sql(exploration_sql.NGRAM_FREQUENCY, data_dir)
        )
    }
    totals = Counter()
    for (n, _), occurrences in exact.items():
        totals[n] += occurrences
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            exploration.approx_frequent_ngrams(spark, data_dir)
        )
    }
    assert {
        key for key, count in exact.items() if count >= 0.002 * totals[key[0]]
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact[key] >= 0.001 * totals[key[0]] >= abs(estimate - exact[key])


def test_sketches_and_samples_handle_empty_log(spark, empty_dir):
    assert [
        row.estimate
        for row in exploration.approx_distinct_counts(spark, empty_dir).collect()
    ] == [0] * 5
    for query in (
        exploration.approx_text_quantiles,
        exploration.approx_frequent_ngrams,
        matrix.approx_weight_quantiles,
        matrix.sample_documents,
        matrix.matrix_sample,
    ):
        assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("size", [40, 5000])
def test_sampled_documents_are_distinct_and_match_reference(spark, data_dir, size):
    docs = brute.documents(data_dir)
    rows = collect_sorted_rows(matrix.sample_documents(spark, data_dir, size))
    assert len(rows) == len(set(rows)) == min(size, len(docs.ids))
    assert set(rows) <= set(
        zip(docs.ids, docs.texts, np.count_nonzero(docs.matrix, axis=1))
    )


def test_matrix_sample_is_complete_and_matches_reference_weights(spark, data_dir):
    docs = brute.documents(data_dir)
    rows = collect_sorted_rows(matrix.matrix_sample(spark, data_dir))
    assert [row[:2] for row in rows] == [(r, c) for r in range(100) for c in range(100)]
    doc_indices = np.searchsorted(docs.ids, [row[2] for row in rows[::100]])
    features = np.array([row[3] for row in rows[:100]])
    assert [row[2:4] for row in rows] == [
        (docs.ids[i], f) for i in doc_indices for f in features
    ]
    np.testing.assert_allclose(
        [row[4] for row in rows], docs.matrix[np.ix_(doc_indices, features)].ravel()
    )
    for sample, population_size in zip((doc_indices, features), docs.matrix.shape):
        assert len(set(sample)) == 100
        assert 25 <= np.sum(sample < population_size / 2) <= 75
