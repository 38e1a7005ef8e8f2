"""Connected components of a distributed edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curio.session import checkpointed


def smallest_members(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..count-1 joined by the given edges: each one's smallest reachable node."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[left], label[right])
        following = label.copy()
        np.minimum.at(following, label[left], low)
        np.minimum.at(following, label[right], low)
        following = following[following]
        if np.array_equal(following, label):
            return label
        label = following


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (left, right), where component
    is the smallest node reachable.

    Alternates two rewirings that keep components: every node hangs its larger
    neighbours on its smallest one, then its smaller ones. They end in stars
    around the smallest nodes after about as many passes as the logarithm of the
    component size. A node's neighbours are only reduced to their minimum, never
    gathered, so a hub needs no large task.
    """
    edges = edges.where("left <> right").select(
        F.greatest("left", "right").alias("high"), F.least("left", "right").alias("low")
    )
    edges, before = checkpointed(edges.distinct()), None
    while True:
        around = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = around.groupBy("high").agg(F.min("low").alias("near")).select(
            F.col("high").alias("node"), F.least("high", "near").alias("smallest")
        )
        hung = (
            edges.join(smallest, edges.low == smallest.node)
            .select("high", F.col("smallest").alias("low"))
            .distinct()
        )
        smallest = hung.groupBy("high").agg(F.min("low").alias("smallest"))
        joined = hung.join(smallest.withColumnRenamed("high", "node"), F.col("high") == F.col("node"))
        rewired = joined.select(
            F.explode(
                F.array(
                    F.struct("high", F.col("smallest").alias("low")),
                    F.struct(F.col("low").alias("high"), F.col("smallest").alias("low")),
                )
            ).alias("edge")
        ).select("edge.*")
        edges = checkpointed(rewired.where("high <> low").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(edges.select("low", "low").distinct())
