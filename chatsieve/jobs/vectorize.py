"""Fit a vectoriser on a text column and save the outputs that downstream jobs need.

Each method has its own folder, which only a rerun of that method overwrites::

    <method>/vectors.json     the matrix shape
    <method>/vectorizer/      settings and feature dictionary
    <method>/sparse/          id, vector_index, vector (indices and values)
    <method>/metadata/        the input rows with vector_index and vector_file
    <method>/dense/           optional: id, vector_index, vector (all coordinates)
    <method>/preview/         optional: the first features of a narrow matrix as CSV
    <method>/svd_<k>/         optional: reducer and reduced vectors
    <method>/quarantine/      for raw CSV input: the malformed records

A rerun marks any tables it does not rewrite as outdated, and the loaders reject them.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chatsieve.frames import with_columns_once, quote_column, run_concurrently
from chatsieve.functions import text
from chatsieve.functions.vectors import to_dense
from chatsieve.jobs import models
from chatsieve.operators import decomposition
from chatsieve.operators.messages import get_arrival_order, limit_by_id
from chatsieve.operators.ranking import number_rows
from chatsieve.operators.vectorizer import (
    LONG_TEXT_BYTES,
    METHODS,
    Corpus,
    VocabularyLimits,
    FeatureMatrix,
    Vectorizer,
    check_method,
    to_dense_rows,
)
from chatsieve.session import clone_session
from chatsieve.sources import exports, files, scratch
from chatsieve.sources.logs import QUARANTINE, accept_records
from chatsieve.sources.outputs import (
    check_no_path_overlap,
    load_table,
    manifest,
    mark_outdated,
    read_manifest,
    save_csv,
    save_table,
)

log = logging.getLogger(__name__)

MANIFEST = "vectors.json"
VECTORIZER = "vectorizer"
SPARSE = "sparse"
METADATA = "metadata"
DENSE = "dense"
PREVIEW = "preview"

MAX_DENSE_FEATURES = 10_000
MAX_PREVIEW_WIDTH = 1000
PREVIEW_FEATURES = 100
REDUCTION_METHODS = ("svd",)
COMPRESSION = "zstd"

# Parquet's legacy two-level lists avoid wrapping every element in a group, which is slow to write.
_LEGACY_PARQUET_CONF = {"spark.sql.parquet.writeLegacyFormat": "true"}
_VECTOR_TYPES = ("struct<indices:array<bigint>,values:array<double>>", "array<double>")


def read_vector_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved table of sparse or dense vectors."""
    try:
        df = load_table(spark, path, "Vector file")
    except (PySparkException, Py4JJavaError) as error:
        raise ValueError(
            f"Unsupported vector file, expected Parquet: {path}"
        ) from error
    if dict(df.dtypes).get("vector") not in _VECTOR_TYPES:
        raise ValueError(f"Unsupported vector file, expected a column 'vector': {path}")
    return df


@dataclass(frozen=True)
class SavedVectors:
    """One method's saved outputs. Each is loaded lazily and raises a clear error if missing."""

    spark: SparkSession
    folder: str
    method: str
    n_rows: int
    width: int
    text_column: str
    n_null_texts: int
    has_dense: bool

    @classmethod
    def open(
        cls, spark: SparkSession, vector_folder: str, method: str = "tfidf"
    ) -> SavedVectors:
        check_method(method)
        folder = files.join(vector_folder, method)
        manifest_data = read_manifest(
            spark, files.join(folder, MANIFEST), f"Saved {method} vectors"
        )
        return cls(spark, folder, method, **manifest_data)

    def path(self, *parts: str) -> str:
        return files.join(self.folder, *parts)

    @cached_property
    def vectorizer(self) -> Vectorizer:
        return models.load_vectorizer(self.spark, self.path(VECTORIZER))

    @cached_property
    def matrix(self) -> FeatureMatrix:
        return FeatureMatrix(
            read_vector_file(self.spark, self.path(SPARSE)), self.n_rows, self.width
        )

    @cached_property
    def metadata(self) -> DataFrame:
        return load_table(self.spark, self.path(METADATA), "Vector metadata")

    @cached_property
    def dense(self) -> DataFrame:
        if not self.has_dense:
            raise FileNotFoundError(
                f"The last run saved no dense vectors in {self.folder}"
            )
        return read_vector_file(self.spark, self.path(DENSE))

    def texts(self) -> DataFrame:
        """Return each document's id, vector_index and input text, aliased as ``cleaned``."""
        cleaned = F.col(quote_column(self.text_column)).cast("string")
        return self.metadata.select("id", "vector_index", cleaned.alias("cleaned"))

    def reduced(self, components: int = decomposition.SVD_COMPONENTS) -> DataFrame:
        return load_table(
            self.spark, self.path(f"svd_{components}", "vectors"), "Reduced vectors"
        )

    def reducer(
        self, components: int = decomposition.SVD_COMPONENTS
    ) -> decomposition.SvdReducer:
        return models.load_reducer(
            self.spark, self.vectorizer, self.path(f"svd_{components}", "reducer")
        )


def _require_columns(df: DataFrame, *columns: str) -> None:
    for column in columns:
        if column not in df.columns:
            raise ValueError(
                f"Column '{column}' not found; the input has {', '.join(df.columns)}"
            )


def save_metadata(
    df: DataFrame,
    text_column: str,
    vector_folder: str,
    method: str,
    order: Sequence[str] = (),
) -> tuple[Corpus, int]:
    """Save the rows whose text is long enough to vectorise, indexed by ``order`` (default: arrival order).

    Returns the saved corpus and the number of null texts. All counts are collected during the write.
    """
    source_text = F.col(quote_column(text_column)).cast("string")
    flagged = df.withColumn(
        "_usable", text.is_long_enough(text.null_to_empty(source_text))
    )
    is_usable = F.col("_usable")
    observation = Observation()
    metric_exprs = (
        F.count_if(is_usable).alias("usable"),
        F.count_if(source_text.isNull()).alias("null"),
        F.zeroifnull(F.sum(F.when(is_usable, F.octet_length(source_text)))).alias(
            "bytes"
        ),
    )
    first_key, *other_keys = (
        F.col(key) if isinstance(key, str) else key
        for key in order or get_arrival_order(df)
    )
    # Unusable rows sort first. They get no index but can be counted without recomputing the input.
    # Sorting is only fast when the leading key has high cardinality, so the flag comes second.
    indexed = (
        number_rows(
            flagged,
            [F.when(is_usable, first_key), is_usable, *other_keys],
            "vector_index",
            skip=~is_usable,
        )
        .observe(observation, *metric_exprs)
        .filter(is_usable)
        .drop("_usable")
        .withColumn("vector_file", F.lit(files.join(method, SPARSE)))
    )
    saved = save_table(
        indexed, files.join(vector_folder, method, METADATA), COMPRESSION
    )
    if n_null := observation.get["null"]:
        log.warning("Dropped %d rows whose '%s' is null", n_null, text_column)
    n_usable = observation.get["usable"]
    return (
        Corpus(
            saved,
            n_usable,
            has_long_texts=observation.get["bytes"] > n_usable * LONG_TEXT_BYTES,
        ),
        n_null,
    )


def _invalidate_derived_tables(spark: SparkSession, folder: str) -> None:
    for path in files.glob(
        spark,
        files.join(files.escape_glob(folder), f"{{{DENSE},{PREVIEW},svd_*/vectors}}"),
    ):
        mark_outdated(spark, path)


def preview(matrix: FeatureMatrix, n_features: int = PREVIEW_FEATURES) -> DataFrame:
    """Return a spreadsheet preview: the first ``n_features`` features as columns, then the id and text."""
    columns = [
        f"dense[{index}] AS feature_{index}"
        for index in range(min(n_features, matrix.width))
    ]
    rows = with_columns_once(matrix.rows, dense=to_dense("vector", matrix.width))
    return rows.selectExpr(*columns, "id", "cleaned AS text")


def _check_width_limit(output: str, width: int, limit: int) -> bool:
    if width > limit:
        log.warning(
            "No %s is saved: %d features are more than %d", output, width, limit
        )
    return width <= limit


def _save_vectors(
    matrix: FeatureMatrix, folder: str, dense: bool, with_preview: bool
) -> bool:
    """Save the sparse vectors and any other requested formats. Returns whether dense vectors were saved."""
    sparse = save_table(
        matrix.rows.drop("cleaned"), files.join(folder, SPARSE), COMPRESSION
    )
    if with_preview and _check_width_limit("preview", matrix.width, MAX_PREVIEW_WIDTH):
        save_csv(preview(matrix), files.join(folder, PREVIEW))
    has_dense = dense and _check_width_limit(
        "dense table", matrix.width, MAX_DENSE_FEATURES
    )
    if has_dense:
        rows = read_vector_file(
            clone_session(sparse.sparkSession, _LEGACY_PARQUET_CONF),
            files.join(folder, SPARSE),
        )
        save_table(to_dense_rows(rows, matrix.width), files.join(folder, DENSE))
    return has_dense


def vectorize(
    df: DataFrame,
    vector_folder: str,
    method: str = "tfidf",
    *,
    text_column: str = "cleaned",
    order: Sequence[str] = (),
    limits: VocabularyLimits = VocabularyLimits(),
    sample_size: int | None = None,
    dense: bool = False,
    with_preview: bool = False,
) -> SavedVectors:
    """Vectorise a text column of a DataFrame with an ``id``. Columns other than 'cleaned' are treated as raw text.

    ``sample_size`` first limits the input to its lowest ids, which is useful for trying out settings.
    """
    check_method(method)
    _require_columns(df, "id", text_column)
    spark = df.sparkSession
    folder = files.join(vector_folder, method)
    df = df if sample_size is None else limit_by_id(df, sample_size)
    source_text = F.col(quote_column(text_column)).cast("string")
    cleaned = source_text if text_column == "cleaned" else text.clean_text(source_text)
    with manifest(spark, files.join(folder, MANIFEST)) as manifest_data:
        _invalidate_derived_tables(spark, folder)
        source_corpus, n_null = save_metadata(
            df, text_column, vector_folder, method, order
        )
        documents = source_corpus.documents.select(
            "id", "vector_index", cleaned.alias("cleaned")
        )
        if (
            source_corpus.has_long_texts
            and text_column != "cleaned"
            and method != "hash"
        ):
            # Checkpoint so that fitting and transforming do not each repeat the text cleaning.
            documents = scratch.checkpoint(documents)
        corpus = replace(source_corpus, documents=documents)
        vectorizer = corpus.fit(method, limits)
        manifest_data["has_dense"], _ = run_concurrently(
            spark,
            lambda: _save_vectors(
                corpus.matrix(vectorizer), folder, dense, with_preview
            ),
            lambda: models.save_vectorizer(
                spark, vectorizer, files.join(folder, VECTORIZER)
            ),
        )
        manifest_data.update(
            n_rows=corpus.size,
            width=vectorizer.width,
            text_column=text_column,
            n_null_texts=n_null,
        )
    return SavedVectors.open(spark, vector_folder, method)


def vectorize_records(
    records: DataFrame, vector_folder: str, method: str = "tfidf", **options
) -> SavedVectors:
    """Vectorise the raw texts of CSV records in file order, passing ``options`` to ``vectorize``.

    Texts that are null markers are dropped, malformed records are quarantined, and the metadata
    retains every source column.
    """
    check_method(method)
    accepted = accept_records(records, files.join(vector_folder, method))
    return vectorize(
        accepted,
        vector_folder,
        method,
        text_column="text",
        order=exports.POSITION_COLUMNS,
        **options,
    )


def vectorize_exports(
    spark: SparkSession,
    input_folder: str,
    vector_folder: str,
    text_column: str | None = None,
    **options,
) -> SavedVectors:
    """Run ``vectorize_records`` on a CSV file or folder. If given, ``text_column`` must exist in every file."""
    check_no_path_overlap(
        spark,
        input_folder,
        vector_folder,
        *(files.join(method, QUARANTINE) for method in METHODS),
    )
    records = exports.read_folder(spark, input_folder, text_column=text_column)
    if text_column is not None:
        exports.require_text_column(records, text_column)
    return vectorize_records(records, vector_folder, **options)


def reduce_vectors(
    saved: SavedVectors,
    components: int = decomposition.SVD_COMPONENTS,
    method: str = "svd",
) -> DataFrame | None:
    """Fit and save a reducer, then save and return the (id, vector_index, reduced) rows.

    Returns None if there is nothing to reduce.
    """
    if method not in REDUCTION_METHODS:
        raise ValueError(
            f"Unknown reduction method '{method}'; choose {', '.join(REDUCTION_METHODS)}"
        )
    reducer = decomposition.fit_svd(saved.matrix, components)
    if reducer is None:
        log.warning(
            "Nothing to reduce: %d features, %d components", saved.width, components
        )
        return None
    folder = saved.path(f"{method}_{components}")
    reduced = reducer.transform(
        decomposition.colocate_equal_vectors(saved.matrix.rows)
    ).drop("vector")
    _, rows = run_concurrently(
        saved.spark,
        lambda: models.save_reducer(
            saved.spark, reducer, saved.vectorizer, files.join(folder, "reducer")
        ),
        lambda: save_table(reduced, files.join(folder, "vectors"), COMPRESSION),
    )
    return rows
