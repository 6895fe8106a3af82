"""Connected components of a graph given as pairs of integers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect what the pairs ``a[i], b[i]`` connect: each node with the
    smallest of its component."""
    nodes, number = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = number[:len(a)], number[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for ends in (a, b, label[a], label[b]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    linked = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[linked], nodes[label[linked]]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a, b``.

    Alternates two steps that replace a node's links by links to its smallest neighbour, until
    every component is a star. Each round is written to the checkpoint folder; only its number
    of links and a checksum come back to the driver.
    """
    def smallest_neighbour(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("node").agg(F.min("other").alias("least"))

    stars = (links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
             .distinct().checkpoint())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        # Larger neighbours move to the smallest of the node and its neighbours.
        both = stars.union(stars.select("other", "node"))
        large = (both.join(smallest_neighbour(both), "node").where("other > node")
                 .select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct())
        # Then a node and its smaller neighbours move to the smallest of them.
        joined = large.join(smallest_neighbour(large), "node")
        stars = (joined.where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
                 .union(joined.select("node", F.col("least").alias("other"))).distinct().checkpoint())
    roots = stars.select(F.col("other").alias("node")).distinct()
    return (stars.select("node", F.col("other").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
