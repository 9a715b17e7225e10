"""How far the values of one day lie from those of the days before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.decode import utc_date

BASELINE_DAYS = 7


def daily_value_counts(decoded: DataFrame) -> DataFrame:
    """How often each amount (``number``) and country (``text``) arrived on each UTC day.

    Null amounts don't count; a null country is a value of its own. Both fields are
    counted in one pass that combines before it shuffles.
    """
    amount = F.struct(F.lit("amount").alias("field"), F.col("amount").cast("double").alias("number"), F.lit(None).cast("string").alias("text"))
    country = F.struct(F.lit("country").alias("field"), F.lit(None).cast("double").alias("number"), F.col("country").alias("text"))
    values = decoded.where(~F.col("bad")).select(utc_date(F.col("timestamp")).alias("day"), F.explode(F.array(amount, country)).alias("v"))
    return values.select("day", "v.*").where("field = 'country' OR number IS NOT NULL").groupBy("day", "field", "number", "text").agg(F.count("*").alias("n"))


def value_drift(counts: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """Distance of each day's values from those of the ``days`` calendar days before it, pooled.

    Amounts are ordered, so theirs is the largest gap between the two cumulative
    shares; for countries it is half the sum of the differences in share. Both lie
    between 0 (equal shares) and 1 (nothing in common). A day needs values of its
    own and in its baseline. Cumulative counts run within blocks of neighbouring
    amounts and over the blocks' totals, so no task orders all amounts of a day.
    """
    later = counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("later"))
    own = F.col("later") == 0
    pooled = later.groupBy(F.date_add("day", F.col("later")).alias("day"), "field", "number", "text").agg(
        F.sum(F.when(own, F.col("n")).otherwise(0)).alias("here"), F.sum(F.when(own, 0).otherwise(F.col("n"))).alias("before"))
    totals = pooled.groupBy("day", "field").agg(F.sum("here").alias("day_values"), F.sum("before").alias("baseline_values")).where(
        "day_values > 0 AND baseline_values > 0")

    amounts = pooled.where("field = 'amount'").withColumn("block", F.rint("number"))
    earlier = Window.partitionBy("day").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = amounts.groupBy("day", "block").agg(F.sum("here").alias("here"), F.sum("before").alias("before")).select(
        "day", "block", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_below") for c in ("here", "before")])
    within = Window.partitionBy("day", "block").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    reached = amounts.select("day", "field", "block", *[F.sum(c).over(within).alias(c) for c in ("here", "before")]).join(blocks, ["day", "block"]).select(
        "day", "field", (F.col("here") + F.col("here_below")).alias("here"), (F.col("before") + F.col("before_below")).alias("before"))

    apart = F.abs(F.col("here") / F.col("day_values") - F.col("before") / F.col("baseline_values"))
    steps = reached.union(pooled.where("field = 'country'").select("day", "field", "here", "before"))
    return steps.join(totals, ["day", "field"]).groupBy("day", "field", "day_values", "baseline_values").agg(
        F.when(F.col("field") == "amount", F.max(apart)).otherwise(F.least(F.sum(apart) / 2, F.lit(1.0))).alias("distance"))
