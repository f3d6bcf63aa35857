"""Convert cleaned texts to sparse vectors: term statistics, vocabulary, and TF-IDF, count or hash weights."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from chatsieve.frames import with_columns_once, collect_bounded, run_concurrently
from chatsieve.functions import text, vectors
from chatsieve.functions.blocks import DenseBlock, as_block
from chatsieve.functions.scalars import constant_array
from chatsieve.operators.joins import salted_left_join
from chatsieve.operators.messages import copies, with_cleaned
from chatsieve.operators.passes import sum_over_batches
from chatsieve.operators.ranking import get_top_rows
from chatsieve.sources import scratch

METHODS = ("tfidf", "count", "hash")

# Vocabularies up to this size are broadcast. Larger ones use a shuffle join.
MAX_BROADCAST_FEATURES = 100_000
# Approximate number of values per output batch of dense vectors (2 MB).
DENSE_CELLS_AT_ONCE = 1 << 18

# Above this mean text size, an extra scan is cheap relative to processing the terms.
LONG_TEXT_BYTES = 256
# For long texts: hash buckets per feature, and how many of the heaviest get exact term counts.
BUCKETS_PER_FEATURE = 64
COUNTED_BUCKETS_PER_FEATURE = 4
MAX_TERM_BUCKETS = 1 << 21


@dataclass(frozen=True)
class VocabularyLimits:
    """Feature selection thresholds. For hashing, ``max_features`` is the number of buckets."""

    max_features: int = 5000
    min_documents: int = 2
    max_document_share: float = 0.95

    def __post_init__(self) -> None:
        if self.max_features < 1 or not 0 < self.max_document_share <= 1:
            raise ValueError(
                f"Need at least one feature and a share above 0 and up to 1: {self}"
            )


def check_method(method: str) -> None:
    if method not in METHODS:
        raise ValueError(
            f"Unknown method '{method}'; choose one of {', '.join(METHODS)}"
        )


def count_documents(documents: DataFrame) -> int:
    """Count documents, including duplicates recorded in ``copies``."""
    return documents.agg(F.sum(copies(documents))).first()[0] or 0


def explode_terms(documents: DataFrame) -> DataFrame:
    """Explode each ``cleaned`` text into one row per ``term`` occurrence."""
    return (
        with_columns_once(documents, _tokens=text.tokens("cleaned"))
        .select(*documents.columns, F.inline(text.sliding_windows("_tokens", 2)))
        .select(
            *documents.columns,
            F.explode(F.array(*text.window_ngrams("w1", "w2"))).alias("term"),
        )
        .filter(F.isnotnull("term"))
    )


def _select_texts_and_copies(documents: DataFrame) -> DataFrame:
    return documents.select(
        "cleaned", F.zeroifnull(copies(documents)).cast("bigint").alias("copies")
    )


def find_heavy_buckets(
    documents: DataFrame, n_buckets: int, at_most: int
) -> tuple[np.ndarray, int]:
    """Return a mask of the heaviest hash buckets and an upper bound on the count of any term outside them."""

    def sum_bucket_counts(batch: pa.RecordBatch, zeros: np.ndarray) -> list[np.ndarray]:
        totals = zeros.copy()
        for row_slice in vectors.text_slices(batch["cleaned"]):
            vectors.update_bucket_counts(
                totals,
                batch["cleaned"][row_slice],
                batch["copies"][row_slice].to_numpy(),
            )
        return [totals]

    zeros = np.zeros(n_buckets, np.int64)
    [totals] = sum_over_batches(
        _select_texts_and_copies(documents), sum_bucket_counts, zeros
    ) or [zeros]
    threshold = int(np.sort(totals)[-at_most - 1])
    return totals > threshold, threshold


def term_counts(documents: DataFrame, buckets: np.ndarray | None = None) -> DataFrame:
    """Compute the document frequency and total count of each term in the ``cleaned`` texts.

    Each batch slice is pre-aggregated, so the final aggregation gets a row per term, not per occurrence.
    If ``buckets`` (a mask from ``find_heavy_buckets``) is given, terms in other buckets are skipped.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in vectors.text_slices(batch["cleaned"]):
                yield vectors.count_terms(
                    batch["cleaned"][row_slice],
                    batch["copies"][row_slice].to_numpy(),
                    buckets,
                )

    return (
        _select_texts_and_copies(documents)
        .mapInArrow(
            count_partition, "term string, doc_count bigint, total_count bigint"
        )
        .groupBy("term")
        .agg(
            F.sum("doc_count").alias("doc_count"),
            F.sum("total_count").alias("total_count"),
        )
    )


def with_term_status(
    counts: DataFrame, n_documents: int, limits: VocabularyLimits = VocabularyLimits()
) -> DataFrame:
    """Mark each term 'too_rare', 'too_common' or 'eligible'."""
    status = (
        F.when(F.col("doc_count") < limits.min_documents, "too_rare")
        .when(
            F.col("doc_count") > limits.max_document_share * n_documents, "too_common"
        )
        .otherwise("eligible")
    )
    return counts.withColumn("status", status)


def select_features(
    counts: DataFrame, n_documents: int, limits: VocabularyLimits = VocabularyLimits()
) -> DataFrame:
    """Build the vocabulary from the most frequent eligible terms, indexed in code point order, with IDF."""
    eligible = with_term_status(counts, n_documents, limits).filter(
        "status = 'eligible'"
    )
    top_terms = get_top_rows(
        eligible, limits.max_features, [F.desc("total_count"), "term"]
    )
    return get_top_rows(top_terms, limits.max_features, ["term"]).select(
        (F.col("rank") - 1).cast("bigint").alias("feature_index"),
        F.col("term").alias("feature_name"),
        "doc_count",
        (F.ln((1 + n_documents) / (1 + F.col("doc_count"))) + 1).alias("idf"),
    )


def entries(df: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode the ``vector`` column into one (feature_index, weight) row per non-zero entry."""
    zipped_entries = F.arrays_zip(
        F.col("vector.indices").alias("feature_index"),
        F.col("vector.values").alias("weight"),
    )
    return df.select(*keep_cols, F.inline(zipped_entries))


def to_dense_rows(df: DataFrame, width: int) -> DataFrame:
    """Convert ``vector`` to a dense array of length ``width`` and make it the last column."""
    rows_per_chunk = max(DENSE_CELLS_AT_ONCE // max(width, 1), 1)

    def densify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, rows_per_chunk):
                chunk = batch.slice(offset, rows_per_chunk)
                dense = as_block(chunk["vector"]).dense(
                    np.arange(chunk.num_rows), width
                )
                yield chunk.drop_columns("vector").append_column(
                    "vector", DenseBlock(dense).to_arrow()
                )

    vector_field = StructField("vector", ArrayType(DoubleType(), containsNull=False))
    return df.mapInArrow(
        densify_partition, StructType([*df.drop("vector").schema, vector_field])
    )


@dataclass(frozen=True)
class Vectorizer:
    """A fitted vectorizer.

    ``dictionary`` is the vocabulary (feature_index, feature_name, idf), or None for hashing.
    ``lookup`` is its in-memory copy, present only if it is small enough to broadcast.
    """

    method: str
    width: int
    dictionary: DataFrame | None = None
    lookup: pa.Table | None = None

    @classmethod
    def from_dictionary(
        cls,
        dictionary: DataFrame,
        method: str = "tfidf",
        max_broadcast: int = MAX_BROADCAST_FEATURES,
    ) -> Vectorizer:
        head = dictionary.limit(max_broadcast + 1).toArrow()
        if head.num_rows > max_broadcast:
            checkpointed = scratch.checkpoint(dictionary)
            return cls(method, checkpointed.count(), checkpointed)
        lookup = head.sort_by("feature_index")
        return cls(
            method,
            lookup.num_rows,
            dictionary.sparkSession.createDataFrame(lookup),
            lookup,
        )

    def indices(self, at_most: int) -> np.ndarray:
        """Return all feature indices. ``at_most`` bounds the collect if the vocabulary is not in memory."""
        table = self.lookup
        if table is None:
            table = collect_bounded(
                self.dictionary.select("feature_index"), at_most, "The dictionary"
            )
        return table["feature_index"].to_numpy()

    def names(self, indices: Iterable[int]) -> dict[int, str]:
        """Look up names for a small set of feature indices in a vocabulary of any size. Empty for hashing."""
        if self.dictionary is None:
            return {}
        requested = pa.table(
            {"feature_index": np.unique(np.fromiter(indices, np.int64))}
        )
        if self.lookup is None:
            requested_df = F.broadcast(
                self.dictionary.sparkSession.createDataFrame(requested)
            )
            matched = self.dictionary.join(requested_df, "feature_index").toArrow()
        else:
            matched = self.lookup.join(requested, "feature_index", join_type="inner")
        return dict(
            zip(
                matched["feature_index"].to_pylist(),
                matched["feature_name"].to_pylist(),
            )
        )

    def join_features(self, df: DataFrame, key: str, *columns: str) -> DataFrame:
        """Left-join vocabulary columns, broadcasting a small vocabulary and otherwise salting skewed keys."""
        features = self.dictionary.select(key, *columns)
        if self.lookup is None:
            return salted_left_join(df, features, key)
        return df.join(F.broadcast(features), key, "left")

    def with_names(self, df: DataFrame) -> DataFrame:
        """Add the ``feature_name`` of each row's ``feature_index``."""
        return self.join_features(df, "feature_index", "feature_name")

    def spelled_out(self, df: DataFrame, key: str) -> DataFrame:
        """Replace each row's ``vector`` with ``feature_indices``, ``feature_names`` and ``weights``.

        ``key`` must be unique per row: it is the grouping key after joining a large vocabulary.
        """
        other_cols = df.drop("vector").columns
        if self.lookup is None:
            features = F.sort_array(
                F.collect_list(F.struct("feature_index", "feature_name"))
            )
            names_by_key = (
                self.with_names(entries(df, key))
                .groupBy(key)
                .agg(features["feature_name"].alias("_names"))
            )
            df = df.join(names_by_key, key, "left")
            names = F.coalesce("_names", F.array())
        else:
            # Fitted feature indices are contiguous, so they can be used as array positions.
            all_names = constant_array(
                self.lookup["feature_name"].to_pylist(), "string"
            )
            names = F.transform(
                "vector.indices", lambda index: F.get(all_names, index.cast("int"))
            )
        return df.select(
            *other_cols,
            F.col("vector.indices").alias("feature_indices"),
            names.alias("feature_names"),
            F.col("vector.values").alias("weights"),
        )

    def transform(self, texts: DataFrame, output_col: str = "vector") -> DataFrame:
        """Add a vector column computed from ``cleaned``, falling back to ``text``. Vectors may be empty."""
        texts = with_cleaned(texts)
        if self.method == "hash":
            return texts.withColumn(
                output_col, vectors.hash_terms("cleaned", self.width)
            )
        if self.lookup is None:
            return self._transform_by_join(texts, output_col)
        return texts.withColumn(
            output_col,
            vectors.compute_term_weights(
                "cleaned", self.lookup, self.method == "tfidf"
            ),
        )

    def _transform_by_join(self, texts: DataFrame, output_col: str) -> DataFrame:
        """Compute the same vectors as the broadcast path using shuffle joins, salting skewed terms and texts."""
        is_tfidf = self.method == "tfidf"
        entry = F.when(
            F.isnotnull("feature_index"), F.struct("feature_index", "weight")
        )
        keyed_texts = texts.withColumn("_text", F.sha2("cleaned", 256))
        distinct_texts = scratch.materialize(
            keyed_texts.select("_text", "cleaned").distinct()
        )
        terms = explode_terms(distinct_texts).select(
            "_text", F.col("term").alias("feature_name")
        )
        by_text = (
            self.join_features(terms, "feature_name", "feature_index", "idf")
            .groupBy("_text", "feature_index")
            .agg(F.sum("idf" if is_tfidf else F.lit(1.0)).alias("weight"))
            .groupBy("_text")
            .agg(
                F.sort_array(F.collect_list(entry)).alias("cells"),
                (F.sqrt(F.sum(F.pow("weight", 2))) if is_tfidf else F.lit(1.0)).alias(
                    "length"
                ),
            )
        )
        vector = F.struct(
            F.coalesce("cells.feature_index", F.array()).alias("indices"),
            F.transform(
                F.coalesce("cells.weight", F.array()), lambda w: w / F.col("length")
            ).alias("values"),
        )
        return (
            salted_left_join(keyed_texts, by_text, "_text")
            .withColumn(output_col, vector)
            .drop(*by_text.columns)
        )


@dataclass(frozen=True)
class FeatureMatrix:
    """A document-feature matrix. ``rows`` has one ``vector`` per document, including zero vectors."""

    rows: DataFrame
    n_rows: int
    width: int

    def checkpoint(self, *columns: str) -> FeatureMatrix:
        """Checkpoint the matrix for reuse, keeping ``vector`` and the given columns."""
        rows = scratch.checkpoint(self.rows.select(*columns, "vector"))
        return FeatureMatrix(rows, self.n_rows, self.width)


@dataclass(frozen=True)
class Corpus:
    """Materialized documents and their count, reusable across fits.

    ``has_long_texts`` is a performance hint and does not affect the fitted result.
    """

    documents: DataFrame
    size: int
    counts: DataFrame | None = None
    has_long_texts: bool = False

    @classmethod
    def of(cls, texts: DataFrame) -> Corpus:
        """Build a corpus from rows whose ``cleaned`` text is long enough, weighted by ``copies`` if present."""
        documents = scratch.checkpoint(texts.filter(text.is_long_enough("cleaned")))
        return cls(documents, count_documents(documents))

    def with_term_counts(self) -> Corpus:
        """Return the corpus with checkpointed term counts, so multiple fits can reuse them."""
        return Corpus(
            self.documents, self.size, scratch.checkpoint(term_counts(self.documents))
        )

    def fit(
        self, method: str = "tfidf", limits: VocabularyLimits = VocabularyLimits()
    ) -> Vectorizer:
        """Fit a vectorizer on the ``cleaned`` column."""
        check_method(method)
        if method == "hash":
            return Vectorizer(method, limits.max_features)
        if self.has_long_texts and (
            fitted := self._fit_on_frequent_terms(method, limits)
        ):
            return fitted
        counts = term_counts(self.documents) if self.counts is None else self.counts
        return Vectorizer.from_dictionary(
            select_features(counts, self.size, limits), method
        )

    def _fit_on_frequent_terms(
        self, method: str, limits: VocabularyLimits
    ) -> Vectorizer | None:
        """Fit without shuffling the long tail of rare terms. Return None if a pruned term could be a feature.

        A term's count is bounded by its bucket total, so all terms above the threshold are counted.
        If they fill the vocabulary, or all others are below ``min_documents``, the result matches a full count.
        """
        n_buckets, n_heavy = (
            limits.max_features * n
            for n in (BUCKETS_PER_FEATURE, COUNTED_BUCKETS_PER_FEATURE)
        )
        if n_buckets > MAX_TERM_BUCKETS:
            return None
        bucket_mask, threshold = find_heavy_buckets(self.documents, n_buckets, n_heavy)
        counts = term_counts(self.documents, bucket_mask).filter(
            F.col("total_count") > threshold
        )
        fitted = Vectorizer.from_dictionary(
            select_features(counts, self.size, limits), method
        )
        return (
            fitted
            if fitted.width == limits.max_features or threshold < limits.min_documents
            else None
        )

    def matrix(self, vectorizer: Vectorizer) -> FeatureMatrix:
        """Vectorize the documents into a feature matrix."""
        rows = vectorizer.transform(self.documents).select(
            *self.documents.columns, "vector"
        )
        return FeatureMatrix(rows, self.size, vectorizer.width)


def fit_baseline_and_updated(
    existing: Corpus, added: Corpus, limits: VocabularyLimits = VocabularyLimits()
) -> tuple[Vectorizer, Vectorizer]:
    """Fit vectorizers on a corpus before and after adding documents, tokenizing each text only once."""
    baseline = existing.with_term_counts()
    counts = (
        baseline.counts.unionByName(term_counts(added.documents))
        .groupBy("term")
        .agg(
            F.sum("doc_count").alias("doc_count"),
            F.sum("total_count").alias("total_count"),
        )
    )
    updated = Corpus(
        existing.documents.unionByName(added.documents),
        existing.size + added.size,
        counts,
    )
    baseline_vectorizer, updated_vectorizer = run_concurrently(
        counts.sparkSession,
        lambda: baseline.fit(limits=limits),
        lambda: updated.fit(limits=limits),
    )
    return baseline_vectorizer, updated_vectorizer


def diff_dictionaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Label each feature as added, dropped or kept between two fits, with its old and new index and IDF."""

    def prefix_columns(dictionary: DataFrame, prefix: str) -> DataFrame:
        return dictionary.selectExpr(
            "feature_name", f"feature_index {prefix}_index", f"idf {prefix}_idf"
        )

    status = (
        F.when(F.isnull("old_index"), "added")
        .when(F.isnull("new_index"), "dropped")
        .otherwise("kept")
    )
    return (
        prefix_columns(old, "old")
        .join(prefix_columns(new, "new"), "feature_name", "full")
        .select(
            "feature_name",
            status.alias("status"),
            "old_index",
            "new_index",
            "old_idf",
            "new_idf",
        )
    )
