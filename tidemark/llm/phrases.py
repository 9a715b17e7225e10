"""Phrases whose words keep company, mined set by set from stored occurrence relations.

The relation of a phrase length holds (doc, at, id) for every place where a
frequent phrase starts, sorted by document and place. Joined with itself at the
next place it gives the phrases that are one word longer; they are counted in
groups, and only the places of the frequent ones go into the next relation. The
relations are stored in buckets by document, so the merge joins move no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.scratch import ScratchTables
from tidemark.plans.jobspec import sql_conf

LONGEST = 4
MIN_COUNT = 30
TOP = 2000
#: A phrase is dropped if a longer one has at least this percentage of its occurrences.
ABSORBED_PERCENT = 80
SCALE = 2_000_000
#: Phrases and their ids up to this number, about 100 MB, are sent to every executor.
BROADCAST_ROWS = 1_000_000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Ends a piece; takes a place of its own, so that no phrase reaches across it.
_STOP = "."


def tokens(text: Column) -> Column:
    """Words of a text in order, ASCII letters in lower case, with ``.`` wherever a piece ends."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.split(F.regexp_replace(lower, r"[.,;:!?\x0A-\x0D]+", f" {_STOP} "), r"[\x20\x09]+")


def _side(rows: DataFrame) -> DataFrame:
    """A stored table as a join's smaller side: sent to every executor only if it has few rows."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, length, f) of all phrases that occur ``min_count`` times, and (lang, n) with all words."""
    spark = docs.sparkSession
    tables = ScratchTables(spark, "phrases")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    # Documents are numbered before the words are spread; in one step every word would get a number.
    numbered = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text", F.monotonically_increasing_id().alias("doc"))
    words = numbered.select("lang", "doc", F.posexplode(tokens(F.col("text"))).alias("at", "phrase")).where(
        ~F.col("phrase").isin("", _STOP))
    counts = tables.store(words.groupBy("lang", "phrase").agg(F.count("*").alias("f")), "words")
    found = [tables.store(counts.where(F.col("f") >= min_count).withColumn("id", F.monotonically_increasing_id()), "frequent_1")]
    places = words.join(_side(found[0].drop("f")), ["lang", "phrase"]).select("doc", "at", "id")
    # Buckets by document serve joins by document and place, if Spark may use them.
    with sql_conf(spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}):
        for length in range(2, longest + 1):
            places = tables.store(places, f"places_{length - 1}", buckets, "doc", ("doc", "at"))
            if length > 2:
                tables.drop(f"places_{length - 2}")
            after = places.select("doc", (F.col("at") - 1).alias("at"), F.col("id").alias("next"))
            pairs = places.withColumnRenamed("id", "first").hint("merge").join(after, ["doc", "at"])
            groups = pairs.groupBy("first", "next").agg(F.count("*").alias("f")).where(F.col("f") >= min_count)
            # Two phrases that overlap in all but one word each make a longer one.
            known = found[-1].select("lang", "phrase", "id")
            ends = known.select(F.col("id").alias("next"), F.substring_index("phrase", " ", -1).alias("end"))
            groups = groups.join(known.withColumnRenamed("id", "first"), "first").join(ends, "next").select(
                "first", "next", "lang", F.concat_ws(" ", "phrase", "end").alias("phrase"), "f", F.monotonically_increasing_id().alias("id"))
            found.append(tables.store(groups, f"frequent_{length}"))
            places = pairs.join(_side(found[-1].select("first", "next", "id")), ["first", "next"]).select("doc", "at", "id")
    tables.drop(f"places_{longest - 1}")
    phrases = [rows.select("lang", "phrase", F.lit(n).alias("length"), "f") for n, rows in enumerate(found, 1)]
    return reduce(DataFrame.union, phrases), counts.groupBy("lang").agg(F.sum("f").alias("n"))


def _part(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def collocations(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT, longest: int = LONGEST) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, and
    the score is the Dice coefficient of that cut in millionths, rounded down.
    Phrases that occur mostly inside a longer one are left out. Texts need the columns
    ``text`` (null: empty) and ``lang`` (null: ``und``); repeated rows count each
    time and further columns are ignored.
    """
    phrases, totals = frequent_phrases(docs, min_count, longest)
    known = phrases.select("lang", F.col("phrase").alias("part"), F.col("f").alias("count"))
    candidates = phrases.where("length > 1").withColumnRenamed("f", "a")

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    cuts = cuts.withColumn("part", _part(1, F.col("cut"))).join(known, ["lang", "part"]).withColumnRenamed("count", "l")
    cuts = cuts.withColumn("part", _part(F.col("cut") + 1, F.col("length"))).join(known, ["lang", "part"]).withColumnRenamed("count", "r")
    exact = lambda name: F.col(name).cast("decimal(20,0)")
    # Whole-number division: a rounded quotient could pass the next whole number.
    score = F.expr(f"(cast(a AS decimal(20,0)) * {SCALE}) div (cast(l AS decimal(20,0)) + cast(r AS decimal(20,0)))")
    cuts = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))

    inside = candidates.where("length > 2").select(
        "lang", "phrase", "length", "a", F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size")).select(
        "*", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)).alias("start"))
    inside = inside.select("lang", _part(F.col("start"), F.col("size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    apart = cuts.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * ABSORBED_PERCENT))

    best = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    return apart.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
