"""Save and load vectorisers and reducers. Each is stored as a folder with a manifest and a small table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from chatsieve.operators.decomposition import SvdReducer, describe_reducer
from chatsieve.operators.vectorizer import Vectorizer
from chatsieve.sources import files
from chatsieve.sources.outputs import load_table, manifest, read_manifest, save_table
from chatsieve.sources.tables import SCHEMAS

MANIFEST = "model.json"
DICTIONARY = "dictionary"
COMPONENTS = "components"


def _hash_feature_space(vectorizer: Vectorizer) -> str:
    """Hash the feature indices, names and IDF weights. A reducer is only valid for its own feature space."""
    hash_expr = F.bit_xor(F.xxhash64("feature_index", "feature_name", "idf"))
    dictionary_hash = (
        None
        if vectorizer.dictionary is None
        else vectorizer.dictionary.agg(hash_expr).first()[0]
    )
    return f"{vectorizer.method}/{vectorizer.width}/{dictionary_hash}"


def save_vectorizer(spark: SparkSession, vectorizer: Vectorizer, folder: str) -> None:
    with manifest(spark, files.join(folder, MANIFEST)) as manifest_data:
        manifest_data.update(method=vectorizer.method, width=vectorizer.width)
        if (dictionary := vectorizer.dictionary) is not None:
            table = dictionary if vectorizer.lookup is None else dictionary.coalesce(1)
            save_table(table, files.join(folder, DICTIONARY))


def load_vectorizer(spark: SparkSession, folder: str) -> Vectorizer:
    manifest_data = read_manifest(
        spark, files.join(folder, MANIFEST), "Saved vectoriser"
    )
    if manifest_data["method"] == "hash":
        return Vectorizer("hash", manifest_data["width"])
    path = files.join(folder, DICTIONARY)
    dictionary = load_table(
        spark, path, "Feature dictionary", SCHEMAS["model_features"]
    )
    return Vectorizer.from_dictionary(dictionary, manifest_data["method"])


def save_reducer(
    spark: SparkSession, reducer: SvdReducer, vectorizer: Vectorizer, folder: str
) -> None:
    with manifest(spark, files.join(folder, MANIFEST)) as manifest_data:
        manifest_data.update(
            components=len(reducer.directions),
            feature_space=_hash_feature_space(vectorizer),
        )
        components = describe_reducer(spark, reducer, vectorizer)
        save_table(components.coalesce(1), files.join(folder, COMPONENTS))


def load_reducer(
    spark: SparkSession, vectorizer: Vectorizer, folder: str
) -> SvdReducer:
    manifest_data = read_manifest(spark, files.join(folder, MANIFEST), "Saved reducer")
    if manifest_data["feature_space"] != _hash_feature_space(vectorizer):
        raise ValueError(f"The reducer in {folder} was fitted with another vectoriser")
    schema = "component int, singular_value double, direction array<double>"
    components = load_table(
        spark, files.join(folder, COMPONENTS), "Saved reducer", schema
    )
    table = components.limit(manifest_data["components"]).toArrow().sort_by("component")
    return SvdReducer(
        table["singular_value"].to_numpy(), np.stack(table["direction"].to_numpy())
    )
