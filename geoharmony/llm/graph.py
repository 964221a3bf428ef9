"""Connected components of link tables, within one task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoharmony.session import materialize


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of linked rows; ``labels`` holds each row's group, the smallest row in it."""
    while True:
        left, right = labels[a], labels[b]
        apart = left != right
        if not apart.any():
            return labels
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (columns ``a`` and ``b``, longs) to the smallest node it reaches.

    Returns ``node`` and ``root``, one row per linked node, roots included.
    Each round first ties every node's larger neighbours to its smallest one,
    then does the same with its smaller neighbours; the number of rounds grows
    with the logarithm of the size. Links live in the checkpoint folder
    between rounds. Self-links and repeated links change nothing.
    """
    edges = materialize(star_edges(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))))
    state = None
    while (now := edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first()) != state:
        state = now
        both = edges.union(edges.select("root", "node")).toDF("node", "near")
        lowest = both.groupBy("node").agg(F.min("near").alias("low"))
        larger = both.join(lowest, "node").where("near > node").select(F.col("near").alias("node"), F.least("node", "low").alias("root"))
        larger = star_edges(larger)
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        tied = larger.join(lowest, "node").select(F.explode(F.array(F.struct("node", F.col("low").alias("root")), F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("edge"))
        edges = materialize(star_edges(tied.select("edge.*")))
    return edges.union(edges.select("root", "root").distinct())


def star_edges(edges: DataFrame) -> DataFrame:
    """Distinct edges without self-links."""
    return edges.where("node != root").distinct()
