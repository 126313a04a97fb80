"""Connected components of a link table, and splitting of large groups into comparable blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest id it reaches, for every node of the links (``a``, ``b``).

    Alternates the two star steps: each node sends its larger neighbours to its smallest one, then
    its smaller neighbours. Links turn into stars in a number of rounds that grows with the logarithm
    of the longest path. Each round ends in the shared checkpoint folder.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    edges, stamp = edges.checkpoint(), None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = small.unionAll(lowest.withColumnRenamed("low", "b")).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == stamp:
            break
        stamp = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)


def tiled(members: DataFrame, key: str, item: Column, block: int) -> DataFrame:
    """Members of the groups of two and more, dealt into tiles in which every pair of a group meets once.

    A group of up to ``block`` members is one tile. A larger one is cut into blocks, and each pair of
    blocks is a tile of its own (``low``, ``high``), so no task holds more than two blocks. ``side``
    is 0 for rows of the tile's lower block and 1 for the other: in a tile of two blocks only pairs
    of different sides are new.
    """
    sizes = members.groupBy(key).count().filter("count > 1")
    rows = (members.join(sizes, key).withColumn("blocks", F.ceil(F.col("count") / block).cast("int"))
            .withColumn("own", F.pmod(F.xxhash64(item), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (rows.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .withColumn("side", (F.col("own") > F.col("low")).cast("int")).drop("count", "blocks", "own", "other"))


def smallest_reached(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest node that it reaches over the pairs (``i``, ``j``)."""
    root = np.arange(size)
    while len(i):
        a, b = root[i], root[j]
        low = np.minimum(a, b)
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        open_ = root[i] != root[j]
        i, j = i[open_], j[open_]
    while (root[root] != root).any():
        root = root[root]
    return root
