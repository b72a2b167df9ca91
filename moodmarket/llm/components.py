"""Connected components for graphs with 64-bit node IDs, computed in memory within a task or across the cluster."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmarket.llm.frames import skew_join_groups, materialize


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets and return the updated union-find roots. A set's root is its smallest element."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def label_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the edges (`a`, `b`) with a `label`, the representative node of its connected component.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each node is labeled with the lowest-hash node among
    itself and its neighbors, and nodes with the same label are merged. Reseeding the hash in each iteration shrinks
    any graph, including long chains, by a constant factor in expectation. Every iteration is materialized, and
    high-degree nodes use a broadcast join.
    """
    edges = materialize(edges.select("a", "b"))
    label_mappings = []
    for seed in count():
        candidates = edges.select(F.stack(F.lit(4), *"abbaaabb").alias("node", "label"))
        min_hash_label = F.min_by("label", F.xxhash64(F.lit(seed), "label")).alias(
            "label"
        )
        mapping = materialize(
            candidates.groupBy("node").agg(min_hash_label, F.count("*").alias("degree"))
        )
        label_mappings.append(mapping)
        relabeled = _relabel_endpoint(
            _relabel_endpoint(edges, "a", mapping), "b", mapping
        ).filter("a != b")
        edges = materialize(
            relabeled.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
        if edges.isEmpty():
            break
    labels = label_mappings.pop().select("node", "label")
    for mapping in reversed(label_mappings):
        final_labels = labels.toDF("label", "final")
        labels = mapping.join(final_labels, "label", "left").select(
            "node", F.coalesce("final", "label").alias("label")
        )
    return labels


def _relabel_endpoint(edges: DataFrame, endpoint: str, mapping: DataFrame) -> DataFrame:
    labeled = skew_join_groups(
        edges.withColumnRenamed(endpoint, "node"), mapping, "node", "degree"
    )
    return labeled.withColumnRenamed("label", endpoint).select("a", "b")
