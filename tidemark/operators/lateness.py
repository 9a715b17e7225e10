"""Late-data accounting of a watermarked window profile, computed in batch.

A stream fed one arrival day per micro-batch keeps a watermark W_k = (largest
event time seen in batches 0..k) - delay. An event of batch k is dropped from
each of its windows whose end <= W_(k-1) and still counts in the others.
This report recomputes those drops per batch directly from the records, so
the numbers are exact (the stream's own progress counts dropped partial
aggregates, not events). The per-day tables are one row per arrival day, so
the running maximum is a window over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.decode import utc_date


def late_drop_report(
    decoded: DataFrame,
    *,
    delay_seconds: int = 1800,
    duration_seconds: int = 12 * 3600,
    slide_seconds: int = 4 * 3600,
    arrival_col: str = "timestamp",
    time_col: str = "timeField",
) -> DataFrame:
    """Per arrival day: events, dropped (event, window) pairs, fully dropped events, W_k.

    ``decoded`` holds every record (bad or untimed ones included, so that a
    day with records but no events is still a batch). An event's windows are
    fixed by its last window end, so the records are folded once into counts
    per (arrival day, last window end) -- a map-side combined aggregate --
    and the watermark arithmetic runs on that small table only.
    """
    if duration_seconds % slide_seconds:
        raise ValueError("the slide must divide the window length")
    fan_out = duration_seconds // slide_seconds
    slide_us = slide_seconds * 1_000_000
    is_event = ~F.col("bad") & F.col(time_col).isNotNull()
    last_end = F.floor(F.unix_micros(time_col) / F.lit(slide_us)) * F.lit(slide_us) + F.lit(
        duration_seconds * 1_000_000
    )
    folded = decoded.groupBy(
        utc_date(F.col(arrival_col)).alias("day"), F.when(is_event, last_end).alias("_last_end")
    ).agg(
        F.sum(F.when(is_event, 1).otherwise(0)).cast("bigint").alias("_n"),
        F.max(F.when(is_event, F.col(time_col))).alias("_max"),
    )
    # Running maxima over arrival days: through the current day gives W_k,
    # through the day before gives W_(k-1) (days without records are no
    # batches and change nothing). The folded table has one row per day and
    # last window end, so one ordered window over it is small.
    by_day = Window.orderBy(F.unix_date("day"))
    seen = F.max("_max").over(by_day.rangeBetween(Window.unboundedPreceding, 0))
    seen_before = F.max("_max").over(by_day.rangeBetween(Window.unboundedPreceding, -1))
    delay = F.make_dt_interval(secs=F.lit(delay_seconds))
    marked = folded.select(
        "day", "_last_end", "_n",
        (seen - delay).alias("watermark"),
        F.unix_micros(seen_before - delay).alias("_previous"),
    )
    prev = F.col("_previous")
    dropped = sum(
        F.when(prev.isNotNull() & (F.col("_last_end") - F.lit(k * slide_us) <= prev), 1).otherwise(0)
        for k in range(fan_out)
    )
    per_row = marked.select("day", "_n", "watermark", F.when(F.col("_last_end").isNotNull(), dropped).alias("_d"))
    return per_row.groupBy("day").agg(
        F.sum("_n").cast("bigint").alias("events"),
        F.coalesce(F.sum(F.col("_n") * F.col("_d")), F.lit(0)).cast("bigint").alias("dropped_memberships"),
        F.coalesce(F.sum(F.when(F.col("_d") == fan_out, F.col("_n"))), F.lit(0)).cast("bigint").alias("fully_dropped"),
        F.max("watermark").alias("watermark"),
    )


# Candidate watermark delays, in minutes, compared by the delay sweep.
SWEEP_DELAYS_MINUTES = (10, 30, 60, 120, 360)


def watermark_delay_sweep(
    decoded: DataFrame,
    *,
    delays_minutes=SWEEP_DELAYS_MINUTES,
    duration_seconds: int = 12 * 3600,
    slide_seconds: int = 4 * 3600,
    arrival_col: str = "timestamp",
    time_col: str = "timeField",
) -> DataFrame:
    """For each candidate delay: events, dropped window memberships, fully dropped events.

    The records are folded once into (arrival day, last window end) counts;
    every delay is then one more column over that small table, unpivoted
    into one row per delay at the end.
    """
    if duration_seconds % slide_seconds:
        raise ValueError("the slide must divide the window length")
    fan_out = duration_seconds // slide_seconds
    slide_us = slide_seconds * 1_000_000
    is_event = ~F.col("bad") & F.col(time_col).isNotNull()
    last_end = F.floor(F.unix_micros(time_col) / F.lit(slide_us)) * F.lit(slide_us) + F.lit(
        duration_seconds * 1_000_000
    )
    folded = decoded.groupBy(
        utc_date(F.col(arrival_col)).alias("day"), F.when(is_event, last_end).alias("_last_end")
    ).agg(
        F.sum(F.when(is_event, 1).otherwise(0)).cast("bigint").alias("_n"),
        F.max(F.when(is_event, F.unix_micros(time_col))).alias("_max"),
    )
    by_day = Window.orderBy(F.unix_date("day"))
    seen_before = F.max("_max").over(by_day.rangeBetween(Window.unboundedPreceding, -1))
    marked = folded.select("_last_end", "_n", seen_before.alias("_seen"))
    per_delay = []
    for minutes in delays_minutes:
        prev = F.col("_seen") - F.lit(minutes * 60_000_000)
        d = sum(
            F.when(F.col("_seen").isNotNull() & (F.col("_last_end") - F.lit(k * slide_us) <= prev), 1)
            .otherwise(0)
            for k in range(fan_out)
        )
        d = F.when(F.col("_last_end").isNotNull(), d).otherwise(0)
        per_delay += [
            F.sum(F.col("_n") * d).cast("bigint").alias(f"m{minutes}"),
            F.sum(F.when(d == fan_out, F.col("_n")).otherwise(0)).cast("bigint").alias(f"f{minutes}"),
        ]
    totals = marked.agg(F.sum("_n").cast("bigint").alias("events"), *per_delay)
    pairs = ", ".join(f"{m}, m{m}, f{m}" for m in delays_minutes)
    stacked = totals.selectExpr(
        "events",
        f"stack({len(delays_minutes)}, {pairs}) AS (delay_minutes, dropped_memberships, fully_dropped)",
    )
    return stacked.select(
        F.col("delay_minutes").cast("int"),
        "events",
        F.coalesce("dropped_memberships", F.lit(0)).cast("bigint").alias("dropped_memberships"),
        F.coalesce("fully_dropped", F.lit(0)).cast("bigint").alias("fully_dropped"),
        (F.col("dropped_memberships") / F.nullif(F.col("events") * F.lit(fan_out), F.lit(0))).alias(
            "dropped_share"
        ),
    )


def batch_watermarks(decoded: DataFrame, *, delay_seconds: int = 1800,
                     arrival_col: str = "timestamp", time_col: str = "timeField") -> DataFrame:
    """One row per arrival day: W_k and, as epoch micros, the previous batch's W_(k-1)."""
    is_event = ~F.col("bad") & F.col(time_col).isNotNull()
    per_day = decoded.groupBy(utc_date(F.col(arrival_col)).alias("day")).agg(
        F.max(F.when(is_event, F.col(time_col))).alias("_max")
    )
    by_day = Window.orderBy(F.unix_date("day"))
    delay = F.make_dt_interval(secs=F.lit(delay_seconds))
    seen = F.max("_max").over(by_day.rangeBetween(Window.unboundedPreceding, 0))
    seen_before = F.max("_max").over(by_day.rangeBetween(Window.unboundedPreceding, -1))
    return per_day.select(
        "day", (seen - delay).alias("watermark"), F.unix_micros(seen_before - delay).alias("previous_us")
    )


def late_event_detail(
    decoded: DataFrame,
    times: DataFrame,
    *,
    delay_seconds: int = 1800,
    duration_seconds: int = 12 * 3600,
    slide_seconds: int = 4 * 3600,
    keep=("partition", "offset", "id", "timeField", "country"),
    arrival_col: str = "timestamp",
    time_col: str = "timeField",
) -> DataFrame:
    """Every event dropped from at least one window, with the windows it missed.

    ``times`` is a light decode of the same records (event time only) that
    fixes each day's watermark; ``decoded`` is the full decode. The per-day
    table is one row per arrival day, joined to the events by day.
    """
    if duration_seconds % slide_seconds:
        raise ValueError("the slide must divide the window length")
    fan_out = duration_seconds // slide_seconds
    slide_us = slide_seconds * 1_000_000
    marks = batch_watermarks(times, delay_seconds=delay_seconds, arrival_col=arrival_col, time_col=time_col)
    events = decoded.where(~F.col("bad") & F.col(time_col).isNotNull()).select(
        *keep, utc_date(F.col(arrival_col)).alias("day")
    )
    first_start = F.floor(F.unix_micros(time_col) / F.lit(slide_us)) * F.lit(slide_us) - F.lit(
        (fan_out - 1) * slide_us
    )
    windows = F.transform(
        F.sequence(F.lit(0), F.lit(fan_out - 1)),
        lambda k: F.struct(
            (first_start + k * F.lit(slide_us)).alias("start_us"),
            (first_start + k * F.lit(slide_us) + F.lit(duration_seconds * 1_000_000)).alias("end_us"),
        ),
    )
    judged = events.join(marks.select("day", "previous_us"), "day").select(
        "day", *keep,
        F.filter(windows, lambda w: F.col("previous_us").isNotNull() & (w["end_us"] <= F.col("previous_us")))
        .alias("_missed"),
    )
    missed = F.transform(
        F.col("_missed"),
        lambda w: F.struct(F.timestamp_micros(w["start_us"]).alias("start"), F.timestamp_micros(w["end_us"]).alias("end")),
    )
    return judged.where(F.size("_missed") > 0).select(
        "day", *keep, missed.alias("missed_windows"), (F.lit(fan_out) - F.size("_missed")).alias("kept_windows")
    )
