"""Profile metrics: counts, distinct and duplicate counts, amount statistics.

Each builder returns aggregate ``Column``s so a profile computes all of its
metrics in one ``agg`` (one partial + final hash aggregate, one shuffle).
Sums are taken in double precision, and the average is the sum divided by the
number of non-null amounts, so both come from the same partial aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.windows import event_window, flatten_window

# Relative standard deviation of the bounded-memory distinct counter.
DEFAULT_RSD = 0.05


def count_ids(id_col: str, alias: str = "count") -> Column:
    """Non-null ids of the group."""
    return F.count(F.col(id_col)).alias(alias)


def approx_distinct(col: str, alias: str, rsd: float = DEFAULT_RSD) -> Column:
    """HyperLogLog++ estimate of distinct non-null values (mergeable state)."""
    return F.approx_count_distinct(F.col(col), rsd).alias(alias)


def exact_distinct(col: str, alias: str) -> Column:
    """Exact distinct non-null values (a distinct aggregate: batch only)."""
    return F.count_distinct(F.col(col)).alias(alias)


def amount_stat_parts(amount_col: str, prefix: str = "") -> list[Column]:
    """Partial pieces of the amount statistics; finish with ``finish_amount_stats``."""
    a = F.col(amount_col)
    return [
        F.min(a).alias(f"{prefix}min_amount"),
        F.max(a).alias(f"{prefix}max_amount"),
        F.sum(a.cast("double")).alias(f"{prefix}sum_amount"),
        F.count(a).alias(f"{prefix}_n_amounts"),
    ]


def finish_amount_stats(prefix: str = "") -> list[Column]:
    n = F.col(f"{prefix}_n_amounts")
    return [
        F.col(f"{prefix}min_amount"),
        F.col(f"{prefix}max_amount"),
        F.col(f"{prefix}sum_amount"),
        (F.col(f"{prefix}sum_amount") / F.nullif(n, F.lit(0))).alias(f"{prefix}avg_amount"),
    ]


def window_amount_profile(
    events: DataFrame,
    *,
    time_col: str = "timeField",
    id_col: str = "id",
    amount_col: str = "amount",
    group_cols: Sequence[str] = ("country",),
    duration: str = "12 hours",
    slide: str | None = "4 hours",
) -> DataFrame:
    """Rows, ids, distinct and duplicate ids and amount statistics per window.

    One row per (window, group) holding at least one timed event; a null group
    value is its own group. Output has ``window_start`` / ``window_end``.
    """
    grouped = events.groupBy(event_window(time_col, duration, slide).alias("window"), *group_cols)
    agg = grouped.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.col(id_col)).alias("ids"),
        F.count_distinct(F.col(id_col)).alias("distinct_ids"),
        *amount_stat_parts(amount_col),
        F.count_distinct(F.col(amount_col)).alias("distinct_amounts"),
    )
    out = agg.select(
        "window",
        *group_cols,
        "rows",
        "ids",
        "distinct_ids",
        (F.col("ids") - F.col("distinct_ids")).alias("duplicate_ids"),
        *finish_amount_stats(),
        "distinct_amounts",
    )
    return flatten_window(out)


def distinct_with_estimate(
    events: DataFrame,
    *,
    time_col: str = "timeField",
    id_col: str = "id",
    group_cols: Sequence[str] = ("country",),
    duration: str = "12 hours",
    slide: str | None = "4 hours",
    rsd: float = DEFAULT_RSD,
) -> DataFrame:
    """Exact distinct ids beside the HyperLogLog estimate and its error check.

    ``within`` holds when ``|approx - exact| <= max(2, 0.2 * exact)``.
    """
    grouped = events.groupBy(event_window(time_col, duration, slide).alias("window"), *group_cols)
    agg = grouped.agg(
        F.count_distinct(F.col(id_col)).alias("exact_ids"),
        F.approx_count_distinct(F.col(id_col), rsd).alias("approx_ids"),
    )
    bound = F.greatest(F.lit(2.0), F.col("exact_ids") * F.lit(0.2))
    out = agg.withColumn("within", F.abs(F.col("approx_ids") - F.col("exact_ids")) <= bound)
    return flatten_window(out)


def duplicate_id_detail(
    events: DataFrame,
    *,
    time_col: str = "timeField",
    id_col: str = "id",
    group_cols: Sequence[str] = ("country",),
    duration: str = "12 hours",
    slide: str | None = "4 hours",
) -> DataFrame:
    """Ids occurring two or more times in a window and group, with their count."""
    counted = (
        events.where(F.col(id_col).isNotNull())
        .groupBy(event_window(time_col, duration, slide).alias("window"), *group_cols, id_col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
    )
    return flatten_window(counted)


def window_totals(
    events: DataFrame,
    *,
    time_col: str = "timeField",
    group_cols: Sequence[str] = ("country",),
    duration: str = "12 hours",
    slide: str | None = "4 hours",
) -> DataFrame:
    """Input rows, timed rows, windows, result rows and window memberships.

    The per-group counts are computed once (the profile's own shape) and then
    summarised; input counts come from one pass over the input. The two
    one-row summaries are stacked and folded into the single result row.
    """
    names = ["input_rows", "timed_rows", "windows", "result_rows", "memberships"]
    none = F.lit(None).cast("bigint")
    inputs = events.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count(F.col(time_col)).alias("timed_rows"),
    ).select("input_rows", "timed_rows", *[none.alias(n) for n in names[2:]])
    groups = events.groupBy(event_window(time_col, duration, slide).alias("window"), *group_cols).agg(
        F.count(F.lit(1)).alias("n")
    )
    summary = groups.agg(
        F.count_distinct(F.col("window")).alias("windows"),
        F.count(F.lit(1)).alias("result_rows"),
        F.sum("n").cast("bigint").alias("memberships"),
    ).select(*[none.alias(n) for n in names[:2]], "windows", "result_rows", "memberships")
    stacked = inputs.unionByName(summary)
    return stacked.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def pane_profile(
    events: DataFrame,
    *,
    time_col: str = "timeField",
    id_col: str = "id",
    amount_col: str = "amount",
    group_cols: Sequence[str] = ("country",),
    duration_hours: int = 24,
    slide_hours: int = 1,
) -> DataFrame:
    """Rows, amount sum and exact distinct ids over heavily overlapping windows.

    A window of ``duration`` sliding every ``slide`` is the union of
    ``duration / slide`` consecutive panes of one slide each. The plan:

    1. fold events per (pane, group, id) -- map-side combined, so a hot id
       costs one row per pane and task;
    2. note how many panes ago each id was last seen in its group: in a window,
       an id counts at its first pane only, the one whose predecessor lies
       before the window's start;
    3. fold per (pane, group, panes since the id was last seen), which drops the ids;
    4. copy these few rows into the windows covering their pane and fold per (window, group).

    Ids cross the network once per pane that holds them, never once per window.
    """
    if duration_hours % slide_hours:
        raise ValueError("pane profiles need a slide that divides the window length")
    slide_us = slide_hours * 3_600_000_000
    fan_out = duration_hours // slide_hours
    pane = F.floor(F.unix_micros(F.col(time_col)) / F.lit(slide_us)).cast("bigint")
    panes = (
        events.where(F.col(time_col).isNotNull())
        .groupBy(pane.alias("_pane"), *group_cols, id_col)
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum(F.col(amount_col).cast("double")).alias("_sum"),
        )
    )
    last_seen = F.lag("_pane").over(Window.partitionBy(*group_cols, id_col).orderBy("_pane"))
    # Null at an id's first pane; least() skips nulls.
    since = F.least(F.col("_pane") - last_seen, F.lit(fan_out).cast("bigint"))
    folded = panes.withColumn("_since", since).groupBy("_pane", *group_cols, "_since").agg(
        F.sum("_rows").alias("_rows"),
        F.sum("_sum").alias("_sum"),
        F.count(F.col(id_col)).alias("_ids"),
    )
    copies = folded.select("*", F.explode(F.sequence(F.lit(0), F.lit(fan_out - 1))).alias("_k"))
    start_us = (F.col("_pane") - F.col("_k")) * F.lit(slide_us)
    agg = copies.groupBy(start_us.alias("_start_us"), *group_cols).agg(
        F.sum("_rows").alias("rows"),
        F.sum("_sum").alias("sum_amount"),
        F.sum(F.when(F.col("_since") > F.col("_k"), F.col("_ids")).otherwise(0)).alias("distinct_ids"),
    )
    return agg.select(
        F.timestamp_micros(F.col("_start_us")).alias("window_start"),
        F.timestamp_micros(F.col("_start_us") + F.lit(fan_out * slide_us)).alias("window_end"),
        *group_cols,
        "rows",
        "sum_amount",
        "distinct_ids",
    )
