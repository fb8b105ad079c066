"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.columns import sort_merge_join
from marketlake.session import freeze

EDGE_SCHEMA = "node long, other long"


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node, given (``node``, ``other``) edges.

    The smallest node of each component is omitted from the result. Large-star and small-star steps
    (Kiveris et al., 2014) alternate until the graph is a star forest, which takes a logarithmic number of
    iterations in practice. Each step is a min aggregation and a join, so no task has to collect all edges of a node.
    """
    oriented = pairs.filter(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("parent"),
    )
    edges = freeze(oriented.distinct(), "links")
    while not _is_star_forest(edges):
        edges = freeze(_small_star(_large_star(edges)), "links")
    return edges.withColumnRenamed("parent", "component")


def merge_component_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> None:
    """Merge edges in place into task-local ``labels``, which map each index to the smallest index in its component."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return sort_merge_join(edges, grandparents, "parent", "left").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that minimum."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = sort_merge_join(edges, _min_parents(edges), "node")
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("links")
    )
    return (
        degrees.agg(
            F.count_if((F.col("is_child") == 1) & (F.col("links") > 1))
        ).first()[0]
        == 0
    )
