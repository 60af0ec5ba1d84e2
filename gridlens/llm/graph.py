"""Connected components of a graph that no single machine can hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node of `edges` (a, b); a component is named by its smallest node.

    Each round links the larger neighbours of every node to its smallest
    neighbour, then does the same for the smaller ones, until only stars are
    left.  Rounds grow with the logarithm of the number of nodes, and a node
    with very many links costs one aggregated minimum and a join that adaptive
    execution can split.  Edges that are null at either end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = edges.where("a <> b").select(high, low).distinct().checkpoint()
    before = None
    while (now := _mark(links)) != before:
        before = now
        both = links.union(links.select("b", "a")).toDF("n", "near")
        least = both.groupBy("n").agg(F.min("near").alias("m")).select("n", F.least("n", "m").alias("m"))
        large = both.where("near > n").join(least, "n").select(F.col("near").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = small.union(least).distinct().checkpoint()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )


def smallest_ids(links: DataFrame, items: DataFrame) -> DataFrame:
    """(key, component_id) of every linked item: the smallest first_id that links (a, b) between keys reach.

    `items` (key, first_id) may hold several keys with one first_id.
    """
    whole = connected_components(links).toDF("key", "component").join(items.select("key", "first_id"), "key")
    names = whole.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return whole.join(names, "component").select("key", "component_id")


def _mark(links: DataFrame) -> tuple:
    """The number of links and a checksum of them, to see whether a round changed any."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the components that the links a[i]-b[i] connect.

    `label` holds the smallest position of each position's component.  Inside
    a task this keeps a forest instead of all links.
    """
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = label[label]
            if (up == label).all():
                break
            label = up
