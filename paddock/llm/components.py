"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import checkpoint_root


def _to_lowest(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours, and itself, to its smallest one.

    ``links`` has a < b. Only minima are gathered per node, so a node with
    very many links never collects them.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.join(lowest, "a").where("b > a").select(F.col("low").alias("a"), "b") \
        .where("a < b").distinct()


def _down(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("b").agg(F.min("a").alias("low"))
    moved = links.join(lowest, "b").where("a > low").select(F.col("low").alias("a"), F.col("a").alias("b"))
    return moved.union(lowest.select(F.col("low").alias("a"), "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node and root, its component's smallest node, for every node of a link.

    ``links`` has two long columns, a and b. Links to oneself and null ends
    count for nothing. Each round is written to the checkpoint folder; the
    number of rounds grows with the logarithm of a component's size.
    """
    checkpoint_root(links.sparkSession)
    now = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")) \
        .distinct().checkpoint()
    total = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    before, state = None, now.agg(total).first()[0]
    while state != before and state[0]:
        now = _down(_to_lowest(now)).checkpoint()
        before, state = state, now.agg(total).first()[0]
    roots = now.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    return now.select(F.col("b").alias("node"), F.col("a").alias("root")).union(roots)
