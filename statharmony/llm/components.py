"""Connected components of links, within a task and over a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statharmony.llm.batches import written


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest node that each of the nodes 0 to n - 1 reaches."""
    smallest = np.arange(n)
    while True:
        a, b = smallest[left], smallest[right]
        open_ = a != b
        if not open_.any():
            return smallest
        left, right, a, b = left[open_], right[open_], a[open_], b[open_]
        np.minimum.at(smallest, np.maximum(a, b), np.minimum(a, b))
        while (smallest[smallest] != smallest).any():
            smallest = smallest[smallest]


def linked_to_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """One step: every node links its neighbours (the larger ones if
    ``upward``, else the smaller ones and itself) to the smallest of them."""
    if upward:
        near = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = near.join(smallest, "a")
    out = moved.filter(F.col("b") > F.col("a")) if upward else moved
    out = out.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not upward:
        out = out.union(smallest.select("a", F.col("low").alias("b")))
    return out.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for all nodes
    of ``links`` (a, b). Alternating steps shrink every component to a star;
    each round is a written table, and only its two totals reach the driver."""
    links = written(links.select("a", "b").filter("a <> b").distinct(), "links")
    before = None
    while True:
        total = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == before or not total[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = total
        links = written(linked_to_smallest(linked_to_smallest(links, upward=True), upward=False), "links")
