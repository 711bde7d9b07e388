"""Connected components of an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statstar.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: (node, component).

    ``edges`` holds pairs (a, b) of longs, in any direction and order; repeats
    and loops are fine, nulls are not.  Every round points each node and its
    neighbours to the smallest of them, first over larger neighbours and then
    over smaller ones, so distances shrink by a factor and a few rounds suffice.
    Rounds are cut by checkpoints.  Nodes in no proper edge do not appear.
    """
    shared_dir(edges.sparkSession)  # names the checkpoint folder
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    links, last = links.distinct().checkpoint(), None
    while True:
        links = _point_to_smallest(_point_to_smallest(links, larger=True), larger=False).checkpoint()
        # The links stop changing once each node points straight to its component.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return links.selectExpr("a AS node", "b AS component").union(links.selectExpr("b", "b").distinct())
        last = state


def _point_to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the not larger) neighbours of each node to its smallest one."""
    both = links.union(links.selectExpr("b", "a")) if larger else links
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = both.join(smallest, "a")
    if larger:
        moved = joined.where("b > a").selectExpr("b AS a", "low AS b")
    else:
        moved = joined.selectExpr("b AS a", "low AS b").union(smallest.selectExpr("a", "low"))
    return moved.where("a > b").distinct()


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after uniting the classes of each pair a[i], b[i]; the smaller label stays.

    ``labels[i]`` is the first member of the class of item i.
    """
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        if (low == high).all():
            return labels
        np.minimum.at(labels, high, low)
        while (labels[labels] != labels).any():
            labels = labels[labels]
