"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import run_folder

#: Up to so many links are joined on the driver, which takes a few megabytes and no rounds.
SMALL = 200_000


def _joined(links: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """(node, smallest node of its component) for every node."""
    above: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = above[up]
            node = up
        return node

    for a, b in links:
        a, b = root(a), root(b)
        above[max(a, b)] = min(a, b)
    return [(node, root(node)) for node in list(above)]


def connected_components(links: DataFrame, small: int = SMALL) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is its smallest node.

    Each round hangs the neighbours of a node on the smallest of them, first those
    larger than the node, then the others. Minima are aggregated before the
    shuffle, and no neighbour list is ever gathered. Rounds end when no link moves.
    At most ``small`` links are joined on the driver instead.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")

    def stored(edges: DataFrame, name: str) -> DataFrame:
        edges.where("a != b").distinct().write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "0")
    before, turn = state(edges), 0
    if before[0] <= small:
        return spark.createDataFrame(_joined([(r["a"], r["b"]) for r in edges.collect()]), "node long, component long")
    while before[0]:
        turn += 1
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large, f"{turn}-large")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", "low"))
        edges = stored(small, f"{turn}-small")
        after = state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
