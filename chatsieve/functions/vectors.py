"""Row-wise vector operations implemented as Arrow UDFs.

A sparse vector is a struct of ascending ``indices`` and their ``values``. Built-in expressions have
no constant-time lookup, so the SQL equivalent needs an explode, a join and a shuffle. These UDFs
avoid all three, support streaming, and share one Python worker round trip when nested. They are
parameterised by models whose size depends on the vocabulary rather than on the data volume.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from chatsieve.functions.blocks import DenseBlock, SparseBlock, as_block
from chatsieve.functions.murmur import murmur3
from chatsieve.functions.text import MIN_TOKEN_CHARS

VECTOR_TYPE = "struct<indices: array<bigint>, values: array<double>>"

# Squared distances within this tolerance are ties, which resolve to the first centre.
DISTANCE_TOLERANCE = 1e-9

# Terms use far more memory than the source text, so tokenise about this many bytes at a time.
MAX_SLICE_BYTES = 512 * 1024

# Hash only a token's prefix when bucketing, to bound the cost of very long tokens.
_HASHED_CHARS = 32
_BIGRAM_HASH_MULTIPLIER = 1_000_003


def text_slices(texts: pa.Array) -> list[slice]:
    """Split a batch into slices of bounded byte size, without splitting any individual text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = (np.flatnonzero(np.diff(end_offsets // MAX_SLICE_BYTES)) + 1).tolist()
    return list(map(slice, [0, *boundaries], [*boundaries, len(texts)]))


def _with_slicing(
    vectorise: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    @wraps(vectorise)
    def wrapper(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [vectorise(batch[text_slice]) for text_slice in text_slices(batch)]
        )

    return wrapper


def _tokenize(cleaned_texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    words = pc.split_pattern(cleaned_texts, " ")
    is_token = pc.greater_equal(pc.utf8_length(words.flatten()), MIN_TOKEN_CHARS)
    rows = pc.list_parent_indices(words).filter(is_token).to_numpy().astype(np.int64)
    return rows, words.flatten().filter(is_token)


def _extract_terms(cleaned_texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return (row indices, terms) for all unigrams and bigrams in a batch of cleaned texts.

    Tokenising in the worker is cheaper than transferring an array of terms for every text.
    """
    rows, tokens = _tokenize(cleaned_texts)
    is_same_row = rows[:-1] == rows[1:]
    bigrams = pc.binary_join_element_wise(
        tokens[:-1], tokens[1:], pa.scalar(" ", tokens.type)
    )
    return np.append(rows, rows[1:][is_same_row]), pa.concat_arrays(
        [tokens, bigrams.filter(is_same_row)]
    )


def _hash_to_buckets(tokens: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the unigrams and of the bigrams."""
    encoded = tokens.dictionary_encode()
    hashes = murmur3(pc.utf8_slice_codeunits(encoded.dictionary, 0, _HASHED_CHARS))[
        encoded.indices.to_numpy()
    ]
    return (
        hashes % n_buckets,
        (hashes[:-1] * _BIGRAM_HASH_MULTIPLIER + hashes[1:]) % n_buckets,
    )


def _extract_terms_in_buckets(
    cleaned_texts: pa.Array, bucket_mask: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Like ``_extract_terms``, but only for the selected buckets. Other bigrams are never built."""
    rows, tokens = _tokenize(cleaned_texts)
    unigram_buckets, bigram_buckets = _hash_to_buckets(tokens, len(bucket_mask))
    unigram_idx = np.flatnonzero(bucket_mask[unigram_buckets])
    bigram_idx = np.flatnonzero(bucket_mask[bigram_buckets] & (rows[:-1] == rows[1:]))
    bigrams = pc.binary_join_element_wise(
        tokens.take(bigram_idx),
        tokens.take(bigram_idx + 1),
        pa.scalar(" ", tokens.type),
    )
    return np.append(rows[unigram_idx], rows[bigram_idx]), pa.concat_arrays(
        [tokens.take(unigram_idx), bigrams]
    )


def update_bucket_counts(
    bucket_counts: np.ndarray, cleaned_texts: pa.Array, copies: np.ndarray
) -> None:
    """Add term occurrences to ``bucket_counts`` in place, weighting each text by ``copies``."""
    rows, tokens = _tokenize(cleaned_texts)
    unigram_buckets, bigram_buckets = _hash_to_buckets(tokens, len(bucket_counts))
    np.add.at(bucket_counts, unigram_buckets, copies[rows])
    np.add.at(bucket_counts, bigram_buckets, copies[rows[1:]] * (rows[:-1] == rows[1:]))


def count_terms(
    cleaned_texts: pa.Array, copies: np.ndarray, bucket_mask: np.ndarray | None = None
) -> pa.RecordBatch:
    """Compute ``doc_count`` and ``total_count`` per ``term``, weighting each text by ``copies``."""
    rows, terms = (
        _extract_terms(cleaned_texts)
        if bucket_mask is None
        else _extract_terms_in_buckets(cleaned_texts, bucket_mask)
    )
    encoded = terms.dictionary_encode()
    packed_keys = np.sort(encoded.indices.to_numpy().astype(np.int64) << 32 | rows)
    term_ids = packed_keys >> 32
    weights = copies[packed_keys & 0xFFFFFFFF]
    is_first = np.diff(packed_keys, prepend=-1) != 0
    doc_counts, total_counts = np.zeros((2, len(encoded.dictionary)), np.int64)
    np.add.at(doc_counts, term_ids, weights * is_first)
    np.add.at(total_counts, term_ids, weights)
    return pa.record_batch(
        {
            "term": encoded.dictionary,
            "doc_count": doc_counts,
            "total_count": total_counts,
        }
    )


def compute_term_weights(
    cleaned_text: Column | str, vocabulary: pa.Table, tfidf: bool
) -> Column:
    """Vectorise in-vocabulary terms as counts, or as L2-normalised TF-IDF if ``tfidf`` is set.

    ``vocabulary`` must have feature_index, feature_name and idf, and be sorted by feature_index.
    """
    feature_names = vocabulary["feature_name"].combine_chunks()
    feature_indices = vocabulary["feature_index"].to_numpy()
    weights = vocabulary["idf"].to_numpy() if tfidf else np.ones(len(feature_names))

    @F.arrow_udf(VECTOR_TYPE)
    @_with_slicing
    def term_weights_udf(batch: pa.Array) -> pa.Array:
        rows, terms = _extract_terms(batch)
        positions = pc.index_in(terms, value_set=feature_names).fill_null(-1).to_numpy()
        in_vocab = positions >= 0
        block = SparseBlock.from_entries(
            len(batch),
            len(feature_names),
            rows[in_vocab],
            positions[in_vocab],
            weights[positions[in_vocab]],
        )
        block = SparseBlock(block.offsets, feature_indices[block.indices], block.values)
        return (block.to_unit_length() if tfidf else block).to_arrow()

    return term_weights_udf(cleaned_text)


def hash_terms(cleaned_text: Column | str, n_buckets: int) -> Column:
    """Build an L2-normalised vector using signed feature hashing. Colliding terms may cancel out."""

    @F.arrow_udf(VECTOR_TYPE)
    @_with_slicing
    def hash_terms_udf(batch: pa.Array) -> pa.Array:
        rows, terms = _extract_terms(batch)
        hashes = murmur3(terms)
        signs = np.where(hashes < 0, -1.0, 1.0)
        block = SparseBlock.from_entries(
            len(batch), n_buckets, rows, np.abs(hashes) % n_buckets, signs
        )
        return block.to_unit_length().to_arrow()

    return hash_terms_udf(cleaned_text)


def to_dense(vector_column: str, n_features: int) -> Column:
    """Convert a sparse vector column to a dense array of length ``n_features``.

    Uses built-in expressions because a full batch of dense rows would strain Python worker memory.
    """
    indices = F.col(f"{vector_column}.indices")
    values = F.col(f"{vector_column}.values")

    def zeros_between(prev_index: Column, index: Column | int) -> Column:
        return F.array_repeat(
            F.lit(0.0), (index - F.coalesce(prev_index, F.lit(-1)) - 1).cast("int")
        )

    segments = F.transform(
        indices,
        lambda index, i: F.array_append(
            zeros_between(F.get(indices, i - 1), index), values[i]
        ),
    )
    return F.concat(
        F.flatten(segments), zeros_between(F.array_max(indices), n_features)
    )


def project(
    vector: Column | str, components: np.ndarray, offset: np.ndarray | float = 0.0
) -> Column:
    """Compute the dot product of a vector with each row of ``components``, minus ``offset``."""

    @F.arrow_udf("array<double>")
    def project_udf(batch: pa.Array) -> pa.Array:
        return DenseBlock(as_block(batch).dot(components.T) - offset).to_arrow()

    return project_udf(vector)


def assign_to_centres(
    sq_norms: np.ndarray, dots: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest centre and squared distance, using precomputed dot products."""
    # Use one row per centre so that reductions run over long contiguous rows, not many short ones.
    partial_distances = np.multiply(dots.T, -2.0, order="C")
    partial_distances += (centres**2).sum(axis=1, keepdims=True)
    labels = (
        partial_distances <= partial_distances.min(axis=0) + DISTANCE_TOLERANCE
    ).argmax(axis=0)
    return labels, np.maximum(
        sq_norms + partial_distances[labels, np.arange(len(labels))], 0.0
    )


def nearest_centre(
    vector: Column | str,
    cluster_ids: np.ndarray,
    features: np.ndarray,
    centres: np.ndarray,
) -> Column:
    """Return the nearest centre as struct<cluster_id, sq_distance, cosine>.

    ``centres`` has a row for each of the sorted ``cluster_ids`` and a column for each of the sorted
    ``features``; all other coordinates are 0. Cosine similarity is 0 if either vector is zero.
    """

    @F.arrow_udf("struct<cluster_id: bigint, sq_distance: double, cosine: double>")
    def nearest_centre_udf(batch: pa.Array) -> pa.Array:
        block = as_block(batch)
        sq_norms = block.sq_norms()
        dots = block.on_features(features).dot(centres.T)
        labels, sq_distances = assign_to_centres(sq_norms, dots, centres)
        norm_products = np.sqrt(sq_norms) * np.linalg.norm(centres, axis=1)[labels]
        cosines = dots[np.arange(len(block)), labels] / np.where(
            norm_products > 0, norm_products, 1.0
        )
        return pa.StructArray.from_arrays(
            [cluster_ids[labels], sq_distances, cosines],
            ["cluster_id", "sq_distance", "cosine"],
        )

    return nearest_centre_udf(vector)
