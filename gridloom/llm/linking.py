"""Cluster verified pairs into connected components without enumerating all pairs in a cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from gridloom.graph.components import weak_components
from gridloom.llm.tables import CountedTable, attach, store, store_with_count


def spanning_edges(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return edges from each label to the minimum label of its connected component in a tile."""
    unique_labels, inverse = np.unique(labels, return_inverse=True)
    left = inverse[left]
    right = inverse[right]
    roots = np.arange(len(unique_labels))
    while (roots[left] != roots[right]).any():
        min_roots = np.minimum(roots[left], roots[right])
        np.minimum.at(roots, left, min_roots)
        np.minimum.at(roots, right, min_roots)
        roots = roots[roots]
    return np.stack([unique_labels, unique_labels[roots]])[
        :, unique_labels != unique_labels[roots]
    ]


def min_connected_labels(edges: DataFrame) -> CountedTable:
    """Map each ``label`` in the ``(i, j)`` edges to the ``lowest`` label in its component."""
    components = weak_components(store(edges))
    return store_with_count(
        components.select("vertex_id", "component_id").toDF("label", "lowest")
    )


def relabel(rows: DataFrame, label_mapping: CountedTable) -> DataFrame:
    """Replace each row's ``label`` with its component label from ``min_connected_labels``."""
    joined = attach(rows, label_mapping, ["label"], "left")
    return joined.withColumn("label", coalesce("lowest", "label")).drop("lowest")
