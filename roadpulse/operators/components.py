"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, root`` for every id that appears in ``edges``; ``root`` is the smallest id it is connected with.

    Every round hangs the larger neighbours of each node on its smallest neighbour, then the node itself
    and its smaller neighbours too. This keeps components whole and turns each into a star in a number of
    rounds that grows with the logarithm of its longest path, so long chains are no problem. The smallest
    neighbour comes from an aggregation that is combined map-side, so a node with very many edges is
    not gathered in one task. A round ends with ``checkpoint()``: a lost executor costs one round.
    """
    links = (
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
        .checkpoint()
    )
    before, now = None, _fingerprint(links)
    while now != before:
        both = links.union(links.select(F.col("root"), F.col("node")))
        smallest = both.groupBy(F.col("node").alias("centre")).agg(F.min("root").alias("low"))
        larger = (
            both.join(smallest, F.col("node") == F.col("centre"))
            .where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.least("low", "centre").alias("root"))
            .distinct()
        )
        lowest = larger.groupBy(F.col("node").alias("centre")).agg(F.min("root").alias("low"))
        links = (
            larger.join(lowest, F.col("node") == F.col("centre"))
            .select(F.explode(F.array("centre", "root")).alias("node"), F.col("low").alias("root"))
            .where(F.col("node") != F.col("root"))
            .distinct()
            .checkpoint()
        )
        before, now = now, _fingerprint(links)
    roots = links.select(F.col("root").alias("node")).distinct()
    return links.union(roots.select("node", F.col("node").alias("root")))
