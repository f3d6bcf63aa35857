"""Brute-force reference implementations of the numerical algorithms, using dense matrices."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import cache

import numpy as np

from chatsieve.plans import inputs_sql
from tests.compare import collect_sorted_rows, run_sql


def clean(text):
    return re.sub(r"\W+", " ", (text or "").lower().strip())


def extract_terms(cleaned):
    tokens = [word for word in cleaned.split(" ") if len(word) > 1]
    return tokens + [f"{left} {right}" for left, right in zip(tokens, tokens[1:])]


def normalize_rows(matrix):
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


@dataclass
class Tfidf:
    names: list[str]
    idf: np.ndarray

    @classmethod
    def fit(cls, texts, limit=5000, max_share=0.95):
        term_counts = Counter(term for text in texts for term in extract_terms(text))
        doc_freqs = Counter(term for text in texts for term in set(extract_terms(text)))
        eligible = [
            term for term, n in doc_freqs.items() if 2 <= n <= max_share * len(texts)
        ]
        names = sorted(
            sorted(eligible, key=lambda term: (-term_counts[term], term))[:limit]
        )
        return cls(
            names,
            np.log([(1 + len(texts)) / (1 + doc_freqs[name]) for name in names]) + 1,
        )

    def transform(self, texts):
        vocabulary = {name: index for index, name in enumerate(self.names)}
        counts = np.zeros((len(texts), len(vocabulary)))
        for row, text in enumerate(texts):
            for term in extract_terms(text):
                if term in vocabulary:
                    counts[row, vocabulary[term]] += 1
        return normalize_rows(counts * self.idf)


@dataclass
class Documents:
    ids: list[int]
    texts: list[str]
    tfidf: Tfidf
    matrix: np.ndarray


@cache
def documents(data_dir):
    """Load and vectorize the documents in ``data_dir`` that pass preprocessing, ordered by id."""
    sql = inputs_sql.build_query(
        *inputs_sql.DOCUMENT_CTES, "SELECT id, cleaned FROM docs"
    )
    rows = collect_sorted_rows(run_sql(sql, data_dir))
    texts = [text for _, text in rows]
    tfidf = Tfidf.fit(texts)
    return Documents(
        [row_id for row_id, _ in rows], texts, tfidf, tfidf.transform(texts)
    )


def read_feed(data_dir):
    """Return (id, cleaned) for each distinct incoming query, ordered by id."""
    rows = collect_sorted_rows(
        run_sql("SELECT DISTINCT id, text FROM incoming_queries", data_dir)
    )
    return [(row_id, clean(text)) for row_id, text in rows]


def murmur3(text):
    data, mask, state = text.encode(), 0xFFFFFFFF, 0

    def rotate_left(value, bits):
        return (value << bits | value >> 32 - bits) & mask

    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 & mask, 15)
            * 0x1B873593
            & mask
        )
        if len(block) == 4:
            state = rotate_left(state, 13) * 5 + 0xE6546B64 & mask
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & mask
    return state - (state >> 31 << 32)


def hash_vectorize(texts, n_buckets=5000):
    sums = np.zeros((len(texts), n_buckets))
    for row, text in enumerate(texts):
        for term_hash in map(murmur3, extract_terms(text)):
            sums[row, abs(term_hash) % n_buckets] += -1 if term_hash < 0 else 1
    return normalize_rows(sums)


def sq_distances(points, centres):
    sq_norm_sums = np.einsum("ij,ij->i", points, points)[:, None] + (centres**2).sum(
        axis=1
    )
    return np.maximum(sq_norm_sums - 2 * (points @ centres.T), 0)


def assign_clusters(points, centres):
    distances = sq_distances(points, centres)
    return (distances <= distances.min(axis=1, keepdims=True) + 1e-9).argmax(axis=1)


def cluster_means(points, labels, fallback):
    membership = (labels == np.arange(len(fallback))[:, None]).astype(float)
    sizes = membership.sum(axis=1, keepdims=True)
    return np.where(sizes > 0, membership @ points / np.maximum(sizes, 1), fallback)


def observed_cluster_means(points, labels):
    """Return the means of the non-empty clusters and each point's index into those means."""
    cluster_ids, indices = np.unique(labels, return_inverse=True)
    return (
        cluster_means(points, indices, np.zeros((len(cluster_ids), points.shape[1]))),
        indices,
    )


def inertia(points, labels):
    means, indices = observed_cluster_means(points, labels)
    return sq_distances(points, means)[np.arange(len(points)), indices].sum()


def inertia_reduction(points, labels):
    """Return the reduction in inertia relative to a single cluster."""
    return inertia(points, np.zeros(len(points))) - inertia(points, labels)


def misassigned_fraction(points, labels):
    """Return the fraction of points that are closer to another cluster's mean than to their own."""
    means, indices = observed_cluster_means(points, labels)
    distances = sq_distances(points, means)
    return np.mean(
        distances[np.arange(len(points)), indices] > distances.min(axis=1) + 1e-9
    )


def best_inertia_reduction(points, k, n_runs=10):
    """Return the largest inertia reduction over several converged k-means++ runs."""
    rng, reductions = np.random.default_rng(0), []
    for _ in range(n_runs):
        centres = points[[rng.integers(len(points))]]
        while (
            len(centres) < k
            and (weights := sq_distances(points, centres).min(axis=1)).max() > 1e-9
        ):
            centres = np.vstack(
                [centres, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        labels = None
        while not np.array_equal(labels, labels := assign_clusters(points, centres)):
            centres = cluster_means(points, labels, centres)
        reductions.append(inertia_reduction(points, labels))
    return max(reductions)


def confidences(points, centres, labels):
    return (
        np.einsum("ij,ij->i", normalize_rows(points), normalize_rows(centres)[labels])
        + 1
    ) / 2


def assert_top_keywords(keywords, weights, feature_names):
    """Assert that the keywords are the top five features by descending weight, with ties in any order."""
    keyword_weights = [weights[feature_names.index(keyword)] for keyword in keywords]
    assert len(set(keywords)) == len(keywords)
    np.testing.assert_allclose(keyword_weights, np.sort(weights)[::-1][:5], atol=1e-9)
