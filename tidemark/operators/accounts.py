"""Events that count once, and what they say about each account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.decode import utc_date
from tidemark.operators.topic_audit import EVENT_FIELDS, RECORD_KEY


def clean_events(decoded: DataFrame) -> DataFrame:
    """Every event once, with the number of records that carried it and their first arrival.

    Rows of one topic, partition and offset are one record that was read again.
    Records with equal fields (null equals null) are one event that was sent
    again. Without an id or a time records can't be matched; each is its own event.
    Both steps combine before they shuffle, so a hot account moves few rows.
    """
    records = decoded.where(~F.col("bad")).groupBy(*RECORD_KEY, *EVENT_FIELDS).agg(F.min("timestamp").alias("timestamp"))
    unmatched = F.col("id").isNull() | F.col("timeField").isNull()
    own = F.when(unmatched, F.struct(*RECORD_KEY)).alias("_own")
    return records.groupBy(*EVENT_FIELDS, own).agg(
        F.count("*").alias("records"), F.min("timestamp").alias("first_arrival")).drop("_own")


def account_documents(events: DataFrame) -> DataFrame:
    """One row per account over clean events: activity, amounts and most frequent country.

    Events without an id or a time are left out. Of equally frequent countries
    the first in code point order counts. Events are first folded by account, day
    and country, which leaves little of an account with very many events.
    """
    amount = F.col("amount").cast("double")
    folded = events.where("id IS NOT NULL AND timeField IS NOT NULL").groupBy("id", utc_date(F.col("timeField")).alias("day"), "country").agg(
        F.count("*").alias("events"), F.min("timeField").alias("first_event"), F.max("timeField").alias("last_event"),
        F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"), F.sum(amount).alias("sum_amount"))
    activity = folded.groupBy("id").agg(
        F.sum("events").alias("events"), F.count_distinct("day").alias("active_days"), F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"), F.min("min_amount").alias("min_amount"), F.max("max_amount").alias("max_amount"),
        F.sum("sum_amount").alias("sum_amount"))
    by_country = folded.where("country IS NOT NULL").groupBy("id", "country").agg(F.sum("events").alias("n"))
    top = by_country.groupBy("id").agg(F.min_by("country", F.struct(-F.col("n"), "country")).alias("top_country"))
    return activity.join(top, "id", "left")
