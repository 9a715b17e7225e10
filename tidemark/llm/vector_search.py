"""Nearest neighbours by vantage-point trees, one tree per shard of the vectors.

Vectors are scaled to length one, where the straight distance orders neighbours
as the cosine does. A tree splits its points at the median distance from a
vantage point. A query skips a side if the triangle inequality proves that no
point there can be nearer than its current k-th neighbour. ``relax`` scales the
margin of that proof: 1 keeps the search exact, smaller values skip more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_ROWS = 4096
QUERY_ROWS = 2048
LEAF_ROWS = 256
#: Rounding slack of scores and distances.
SLACK = 1e-9


class VantageTree:
    """A vantage-point tree over the rows of ``vectors``, named by ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.norms = np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors))
        self.units = self.vectors / self.norms[:, None]
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> tuple:
        if len(rows) <= LEAF_ROWS:
            return (rows,)
        vantage = self.units[rows[0]]
        far = np.sqrt(np.maximum(0, 2 - 2 * self.units[rows] @ vantage))
        middle = np.median(far)
        inside = far <= middle
        if inside.all():
            return (rows,)
        return vantage, middle, self._build(rows[inside]), self._build(rows[~inside])

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, relax: float = 1.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query row, id, cosine) of the k nearest others of every query, ties to the smaller id."""
        norms = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        units = queries / norms[:, None]
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        worst = np.full(len(queries), -np.inf)

        def visit(node: tuple, rows: np.ndarray) -> None:
            nonlocal best
            if not len(rows):
                return
            if len(node) == 1:
                points = node[0]
                near = units[rows] @ self.units[points].T
                near[ids[rows][:, None] == self.ids[points][None, :]] = -np.inf
                least = worst[rows]
                if near.shape[1] > k:
                    least = np.maximum(least, np.partition(near, -k, axis=1)[:, -k])
                q, p = np.nonzero((near >= least[:, None] - SLACK) & np.isfinite(near))
                q, p = rows[q], points[p]
                score = np.einsum("ij,ij->i", queries[q], self.vectors[p]) / (norms[q] * self.norms[p])
                q, found, score = (np.concatenate(pair) for pair in zip(best, (q, self.ids[p], score)))
                order = np.lexsort((found, -score, q))
                q, found, score = q[order], found[order], score[order]
                place = np.arange(len(q)) - np.searchsorted(q, q)
                best = q[place < k], found[place < k], score[place < k]
                last = place == k - 1
                worst[q[last]] = score[last]
                return
            vantage, middle, inner, outer = node
            distance = np.sqrt(np.maximum(0, 2 - 2 * units[rows] @ vantage))
            inside = distance <= middle
            visit(inner, rows[inside])
            visit(outer, rows[~inside])

            def open_rows(side: np.ndarray) -> np.ndarray:
                reach = np.sqrt(np.maximum(0, 2 - 2 * np.maximum(worst[rows[side]], -1))) * relax
                return rows[side][np.abs(distance[side] - middle) <= reach + 1e-7]

            visit(outer, open_rows(inside))
            visit(inner, open_rows(~inside))

        visit(self.root, np.arange(len(queries)))
        return best


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, relax: float = 1.0) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k nearest vectors by cosine.

    Both inputs have ``vec_id`` and ``embedding``. Vectors that are null, of zero
    length, or hold null or non-finite components take no part; neither do rows
    without an id. A query never finds a row of its own id. Vectors meet queries
    in blocks of bounded size.
    """

    def usable(rows: DataFrame) -> DataFrame:
        values = F.col("embedding").cast("array<double>")
        sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
        return rows.select("vec_id", values.alias("embedding")).where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))

    vectors, queries = usable(vectors), usable(queries)
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))

    def place(rows: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_parts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))))

    def search(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        # Vectors of different lengths can't be compared.
        for width, group in asked.groupby(asked["embedding"].map(len)):
            same = points[points["embedding"].map(len) == width]
            if len(same):
                ids = group["vec_id"].to_numpy()
                tree = VantageTree(same["vec_id"].to_numpy(), np.stack(same["embedding"]))
                q, found, score = tree.search(ids, np.stack(group["embedding"]), k, relax)
                out.append(pd.DataFrame({"query_id": ids[q], "vec_id": found, "score": score}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    placed = place(vectors, "shard", shards, "block", blocks).groupBy("shard", "block")
    asked = place(queries, "block", blocks, "shard", shards).groupBy("shard", "block")
    found = placed.cogroup(asked).applyInPandas(search, "query_id long, vec_id long, score double")
    ranked = found.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))).alias("near"))
    return ranked.select("query_id", F.posexplode(F.slice("near", 1, k)).alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score"))
