"""A cluster model, represented by its centres in feature space."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.frames import with_columns_once, collect_bounded
from chatsieve.functions import vectors
from chatsieve.operators.vectorizer import Vectorizer

TOP_KEYWORDS = 5

# Maximum number of cells in the centre matrix, which is sent to every task (128 MB).
MAX_CENTRE_CELLS = 16_000_000


def check_model_size(n_centres: int, width: int) -> None:
    if n_centres * width > MAX_CENTRE_CELLS:
        raise ValueError(
            f"{n_centres:,} centres of {width:,} features are too many for one task"
        )


@dataclass(frozen=True)
class ClusterCentres:
    """Cluster centres. ``weights`` has a row per cluster id and a column per feature index, both ascending."""

    cluster_ids: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def numbered(cls, weights: np.ndarray) -> ClusterCentres:
        """Create centres with sequential cluster ids and feature indices starting at 0."""
        return cls(np.arange(weights.shape[0]), np.arange(weights.shape[1]), weights)

    @classmethod
    def from_frame(
        cls, df: DataFrame, cluster_ids: Iterable[int] = ()
    ) -> ClusterCentres:
        """Build centres from (cluster_id, feature_index, weight) rows. Extra ``cluster_ids`` get all-zero centres."""
        weights_df = df.select("cluster_id", "feature_index", "weight")
        table = collect_bounded(weights_df, MAX_CENTRE_CELLS, "The cluster model")
        clusters, indices, values = (column.to_numpy() for column in table.columns)
        ids = np.union1d(clusters, np.fromiter(cluster_ids, np.int64))
        features = np.unique(indices)
        if not len(ids):
            raise ValueError("The cluster model has no centres")
        check_model_size(len(ids), len(features))
        weights = np.zeros((len(ids), len(features)))
        weights[np.searchsorted(ids, clusters), np.searchsorted(features, indices)] = (
            values
        )
        return cls(ids, features, weights)

    def to_frame(self, spark: SparkSession, **cluster_columns: np.ndarray) -> DataFrame:
        """Return one row per non-zero weight. ``cluster_columns`` adds columns with one value per cluster."""
        rows, columns = np.nonzero(self.weights)
        table = {
            "cluster_id": self.cluster_ids[rows],
            "feature_index": self.features[columns],
            "weight": self.weights[rows, columns],
            **{name: values[rows] for name, values in cluster_columns.items()},
        }
        return spark.createDataFrame(pa.table(table))

    def widened(self, vectorizer: Vectorizer) -> ClusterCentres:
        """Return the centres padded with zero columns for the vectoriser's remaining features."""
        all_features = np.union1d(self.features, vectorizer.indices(MAX_CENTRE_CELLS))
        check_model_size(len(self.cluster_ids), len(all_features))
        weights = np.zeros((len(self.cluster_ids), len(all_features)))
        weights[:, np.searchsorted(all_features, self.features)] = self.weights
        return ClusterCentres(self.cluster_ids, all_features, weights)

    def keywords(
        self, vectorizer: Vectorizer, skip_zeros: bool = False
    ) -> list[list[str]]:
        """Return the names of each centre's highest-weighted features, breaking ties by lowest index."""
        named_columns = np.flatnonzero(
            np.isin(self.features, vectorizer.indices(MAX_CENTRE_CELLS))
        )
        top_features = []
        for centre in self.weights:
            top_columns = named_columns[
                np.argsort(-centre[named_columns], kind="stable")[:TOP_KEYWORDS]
            ]
            top_features.append(
                [self.features[i] for i in top_columns if centre[i] or not skip_zeros]
            )
        names = vectorizer.names(index for indices in top_features for index in indices)
        return [[names[index] for index in indices] for indices in top_features]

    def assign(self, df: DataFrame, vector_col: str = "vector") -> DataFrame:
        """Add the nearest centre's ``cluster_id``, ``sq_distance`` and ``cosine`` without a shuffle."""
        nearest = vectors.nearest_centre(
            vector_col, self.cluster_ids, self.features, self.weights
        )
        output_columns = {
            name: F.col(f"_nearest.{name}")
            for name in ("cluster_id", "sq_distance", "cosine")
        }
        return with_columns_once(
            df.withColumn("_nearest", nearest), **output_columns
        ).drop("_nearest")
