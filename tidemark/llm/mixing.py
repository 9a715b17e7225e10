"""Mix sources to target weights with balanced sampling by the cube method.

Every document of a source is due the same number of copies. Whole copies are
certain; the fractional rest is an inclusion probability. The flight moves these
probabilities along directions that change neither the expected number of words
nor of documents. A dozen documents of all sizes sit out in every block and meet
in fewer, later blocks; the last of a source land together where its words come
nearest to the target.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import run_folder

BLOCK_ROWS = 4096
# Documents of a block that sit out the flight. All outcomes of theirs are compared in the landing.
SPARE_ROWS = 12
MAX_REPEATS = 3.0
WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, limit: float = MAX_REPEATS) -> dict[str | None, float]:
    """Share all words by weight; no source gets over ``limit`` times its size, the excess is shared anew."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target: dict[str | None, float] = {}
    free, left = order, float(sum(sizes.values()))
    while free:
        total = sum(weight[s] for s in free)
        full = [s for s in free if left * weight[s] / total > limit * sizes[s]]
        if not full:
            return target | {s: left * weight[s] / total for s in free}
        target |= {s: limit * sizes[s] for s in full}
        left -= sum(limit * sizes[s] for s in full)
        free = [s for s in free if s not in full]
    return target


def flight(chance: np.ndarray, size: np.ndarray, seed: int, spare: int = SPARE_ROWS) -> np.ndarray:
    """Move probabilities to 0 or 1 while keeping the sums of chance and of chance x size.

    Up to ``spare`` documents, from the smallest to the largest, aren't touched;
    at most two others stay between 0 and 1.
    """
    small = 1e-9
    chance = np.where((chance > small) & (chance < 1 - small), chance, np.round(chance))
    moving = np.flatnonzero((chance > 0) & (chance < 1))
    by_size = moving[np.argsort(size[moving], kind="stable")]
    resting = by_size[np.unique(np.linspace(0, len(by_size) - 1, spare).round().astype(int))] if spare and len(by_size) else by_size[:0]
    p = chance.astype(float).tolist()
    x = size.astype(float).tolist()
    flips = np.random.default_rng(seed).random(len(p)).tolist()
    held: list[int] = []
    turn = 0
    for i in np.setdiff1d(moving, resting).tolist():
        held.append(i)
        if len(held) < 3:
            continue
        a, b, c = held
        u = [x[b] - x[c], x[c] - x[a], x[a] - x[b]]
        if u == [0.0, 0.0, 0.0]:
            u = [1.0, -1.0, 0.0]
        up = min((1 - p[k]) / d if d > 0 else -p[k] / d for k, d in zip(held, u) if d)
        down = min(p[k] / d if d > 0 else (p[k] - 1) / d for k, d in zip(held, u) if d)
        step = up if flips[turn] * (up + down) < down else -down
        turn += 1
        for k, d in zip(held, u):
            p[k] += step * d
            if p[k] < small or p[k] > 1 - small:
                p[k] = float(round(p[k]))
        held = [k for k in held if 0 < p[k] < 1]
    return np.array(p)


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Round the few open probabilities to the outcome nearest in words to the expectation, then in documents."""
    left = np.flatnonzero((chance > 0) & (chance < 1))
    outcomes = np.arange(2 ** len(left))[:, None] >> np.arange(len(left)) & 1
    words = np.abs(outcomes @ size[left].astype(float) - chance[left] @ size[left])
    number = np.abs(outcomes.sum(axis=1) - chance[left].sum())
    landed = chance.copy()
    landed[left] = outcomes[np.lexsort((number, words.round(6)))[0]]
    return landed


def _fly(last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def fly(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["text_key", "doc_id", "size"], kind="stable")
        seed = int(block["text_key"].to_numpy().view(np.uint64)[0])
        size = block["size"].to_numpy()
        chance = flight(block["chance"].to_numpy(), size, seed)
        return block.assign(chance=land(chance, size) if last else chance)

    return fly


def mix_sources(docs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """doc_id, text_key, source, size, source_size, target, copies and taken of every document.

    ``size`` counts words, 0 for a null or blank text. Sources come in code-point
    order with null last. Repeated rows are documents of their own. The result
    depends on the rows alone, not on their order.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "mixing")
    docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("source").cast("string").alias("source"),
                word_count(F.col("text")).alias("size")).write.parquet(f"{folder}/sizes")
    rows = spark.read.parquet(f"{folder}/sizes")
    totals = {r["source"]: (r["words"], r["n"]) for r in rows.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()}
    targets = source_targets({s: words for s, (words, _) in totals.items()})
    plan = spark.createDataFrame(
        [(s, words, targets[s], min(MAX_REPEATS, targets[s] / words) if words else 0.0) for s, (words, _) in totals.items()],
        "origin string, source_size long, target double, due double")
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("origin"))).select(
        "doc_id", "text_key", "source", "size", "source_size", "target",
        F.floor("due").cast("double").alias("whole"), (F.col("due") - F.floor("due")).alias("chance"))

    most = max((n for _, n in totals.values()), default=0)
    done, level = [], 0
    while True:
        blocks = -(-most // block_rows) if most else 1
        last = blocks <= 1
        spread = F.pmod(F.xxhash64("text_key", "doc_id", F.lit(level)), F.lit(blocks))
        rows.groupBy("source", spread.alias("block")).applyInPandas(_fly(last), rows.schema).write.parquet(f"{folder}/level-{level}")
        flown = spark.read.parquet(f"{folder}/level-{level}")
        open_row = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(flown.where(~open_row))
        if last:
            break
        rows, most, level = flown.where(open_row), (SPARE_ROWS + 2) * blocks, level + 1
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    copies = (F.col("whole") + F.col("chance")).cast("int")
    return out.select("doc_id", "text_key", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
