import numpy as np
import pytest

from chatsieve.operators import decomposition
from chatsieve.plans import matrix
from tests import brute
from tests.compare import collect_sorted_rows
from tests.datasets import sparse_matrix


def _squared_singular_values(points):
    gram = points @ points.T if len(points) < points.shape[1] else points.T @ points
    return np.pad(np.maximum(np.linalg.eigvalsh(gram)[::-1], 0), (0, 100))


def _variances(points):
    return _squared_singular_values(points - points.mean(axis=0)) / (len(points) - 1)


def _assert_preserves_top_component_energy(points, reduced):
    exact = _squared_singular_values(points)
    energy = (reduced**2).sum(axis=0)
    assert reduced.shape == (len(points), 100)
    np.testing.assert_allclose(energy[:10], exact[:10], rtol=0.01)
    assert energy.sum() >= 0.97 * exact[:100].sum()
    assert np.all(
        np.linalg.norm(reduced, axis=1) <= np.linalg.norm(points, axis=1) + 1e-9
    )


def test_components_are_the_leading_singular_vectors(spark, data_dir):
    docs = brute.documents(data_dir)
    component_ids, singular_values, components, top_terms = zip(
        *collect_sorted_rows(matrix.svd_components(spark, data_dir))
    )
    components = np.array(components)
    assert list(component_ids) == list(range(1, 101))
    assert list(singular_values) == sorted(singular_values, reverse=True)
    np.testing.assert_allclose(components @ components.T, np.eye(100), atol=1e-6)
    np.testing.assert_allclose(
        singular_values, np.linalg.norm(docs.matrix @ components.T, axis=0), atol=1e-6
    )
    np.testing.assert_allclose(
        singular_values,
        np.sqrt(_squared_singular_values(docs.matrix)[:100]),
        0.05,
        1e-6,
    )
    for component, terms in zip(components, top_terms):
        brute.assert_top_keywords(terms, abs(component), docs.tfidf.names)


def test_reduced_vectors_preserve_top_component_energy(spark, data_dir):
    docs = brute.documents(data_dir)
    ids, reduced = zip(
        *collect_sorted_rows(matrix.vectorize_reduce_svd(spark, data_dir))
    )
    assert list(ids) == docs.ids
    _assert_preserves_top_component_energy(docs.matrix, np.array(reduced))


def test_documents_and_queries_use_same_linear_projection(spark, data_dir):
    docs = brute.documents(data_dir)
    feed = brute.read_feed(data_dir)
    rows = collect_sorted_rows(matrix.svd_project_new(spark, data_dir))
    assert [row[:2] for row in rows] == [("document", i) for i in docs.ids] + [
        ("feed", i) for i, _ in feed
    ]
    reduced = np.array([row[2] for row in rows])
    _assert_preserves_top_component_energy(docs.matrix, reduced[: len(docs.ids)])
    points = np.vstack([docs.matrix, docs.tfidf.transform([text for _, text in feed])])
    np.testing.assert_allclose(
        points @ np.linalg.lstsq(points, reduced)[0], reduced, atol=1e-8
    )


def test_explained_variance(spark, data_dir):
    exact = _variances(brute.documents(data_dir).matrix)
    component_ids, variances, ratios, cumulative = zip(
        *collect_sorted_rows(matrix.pca_variance(spark, data_dir))
    )
    assert list(component_ids) == list(range(1, 51))
    assert list(variances) == sorted(variances, reverse=True)
    np.testing.assert_allclose(variances, exact[:50], rtol=0.05)
    np.testing.assert_allclose(ratios, np.array(variances) / exact.sum())
    np.testing.assert_allclose(cumulative, np.cumsum(ratios))


def test_principal_coordinates_are_centred_and_uncorrelated(spark, data_dir):
    docs = brute.documents(data_dir)
    rows = collect_sorted_rows(matrix.pca_points(spark, data_dir))
    assert [row[0] for row in rows] == docs.ids
    points = np.array([row[1:] for row in rows])
    np.testing.assert_allclose(points.mean(axis=0), 0, atol=1e-6)
    np.testing.assert_allclose(
        points.var(axis=0, ddof=1), _variances(docs.matrix)[:3], rtol=0.01
    )
    np.testing.assert_allclose(np.corrcoef(points.T), np.eye(3), atol=0.01)


def test_low_rank_matrix_yields_orthonormal_components(spark):
    points = np.zeros((3, 900))
    points[0, 5], points[1, 7], points[2, 7] = 1, 2, 2
    model = decomposition.fit_svd(sparse_matrix(spark, points), 20)
    np.testing.assert_allclose(
        model.directions @ model.directions.T, np.eye(20), atol=1e-9
    )
    np.testing.assert_allclose(model.singular_values, [8**0.5, 1] + [0] * 18, atol=1e-6)


def test_pca_converges_on_flat_spectrum(spark):
    points = (np.random.default_rng(0).random((3000, 600)) < 0.02).astype(float)
    model = decomposition.fit_pca(sparse_matrix(spark, points), 3)
    np.testing.assert_allclose(model.variances, _variances(points)[:3], rtol=0.005)


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(decomposition, "MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="not converged"):
        decomposition.fit_svd(sparse_matrix(spark, np.diag(np.arange(500.0))), 3)


def test_components_beyond_matrix_rank_are_null(spark):
    vectors = sparse_matrix(spark, np.array([[1.0, 0], [0, 1], [0, 0]]))
    rows = decomposition.fit_pca(vectors, 3).points(vectors.rows).collect()
    assert all(row.pc2 is not None and row.pc3 is None for row in rows)


def test_identical_vectors_have_no_principal_components(spark):
    vectors = sparse_matrix(spark, np.tile([0.6, 0.8], (7, 1)))
    assert decomposition.fit_pca(vectors).variance_table(spark).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        matrix.svd_components,
        matrix.vectorize_reduce_svd,
        matrix.svd_project_new,
        matrix.pca_variance,
    ],
)
def test_input_without_features_returns_no_rows(spark, featureless_dir, query):
    assert query(spark, featureless_dir).collect() == []


def test_pca_points_are_null_for_zero_variance_input(spark, featureless_dir, empty_dir):
    assert [
        row[1:]
        for row in collect_sorted_rows(matrix.pca_points(spark, featureless_dir))
    ] == [(None,) * 3] * 3
    assert matrix.pca_points(spark, empty_dir).collect() == []
