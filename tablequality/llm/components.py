"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablequality.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) can reach.

    Alternates two steps that only ever replace an edge by one to a smaller
    node: larger neighbours of a node move to its smallest neighbour, then
    smaller neighbours do.  What remains is one star per component, after a
    number of passes that grows with the logarithm of the longest path.  Each
    pass is written to the checkpoint folder, and only a count and a checksum
    reach the driver.  Neighbourhoods are reduced with ``min`` and joined, never
    collected, so a node may have any number of edges.

    Returns ``node`` and ``component`` for every node that is not the smallest
    of its component.  Null nodes and loops are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    stars = (
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    )
    mark = _mark(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        stars = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smallest = stars.groupBy("a").agg(F.min("b").alias("least"))
        joined = stars.join(smallest, "a")
        moved = joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = moved.unionByName(smallest.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        before, mark = mark, _mark(stars)
        if mark == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
