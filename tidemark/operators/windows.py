"""Event-time windows and the window group-by.

Windows are Spark's epoch-aligned, half-open ``[start, end)`` buckets. A
sliding window copies each event into ``ceil(duration / slide)`` windows with
an ``Expand`` that stays inside the scan's codegen stage, so the copies are
pre-aggregated map side before the only shuffle (hash on window and keys).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_COL = "window"

# Events in windows that one task groups by fine keys: it may hold as many groups.
WINDOWED_ROWS_PER_TASK = 1_000_000


def event_window(time_col: str | Column, duration: str, slide: str | None = None) -> Column:
    """Sliding window (``slide`` < ``duration``) or tumbling window (no slide)."""
    if slide is None or slide == duration:
        return F.window(time_col, duration)
    return F.window(time_col, duration, slide)


def window_group_by(
    df: DataFrame,
    time_col: str,
    duration: str,
    slide: str | None = None,
    fields: Sequence[str] = (),
    keys: Sequence[str] = (),
):
    """Group by the window, then dimension fields, then key fields.

    Rows with a null event time belong to no window and are dropped.
    """
    return df.groupBy(event_window(time_col, duration, slide).alias(WINDOW_COL), *fields, *keys)


def window_aggregate(
    df: DataFrame,
    aggregates: Sequence[Column],
    *,
    time_col: str,
    duration: str,
    slide: str | None = None,
    fields: Sequence[str] = (),
    keys: Sequence[str] = (),
) -> DataFrame:
    """``window``, the grouping columns, then the aggregates in order."""
    if not aggregates:
        raise ValueError("a window profile needs at least one aggregate")
    return window_group_by(df, time_col, duration, slide, fields, keys).agg(*aggregates)


def fine_group_tasks(spark: SparkSession, rows: int, duration: str, slide: str | None = None) -> int:
    """Tasks that bound the groups of each when ``rows`` events are grouped by window and a fine key."""
    micros = "unix_micros(timestamp'1970-01-01 00:00:00Z' + interval '{}')"
    copies = spark.sql(f"SELECT ceil({micros.format(duration)} / {micros.format(slide or duration)})").first()[0]
    return max(spark.sparkContext.defaultParallelism, -(-rows * int(copies) // WINDOWED_ROWS_PER_TASK))


def fine_window_aggregate(
    df: DataFrame,
    aggregates: Sequence[Column],
    *,
    tasks: int,
    time_col: str,
    duration: str,
    slide: str | None = None,
    fields: Sequence[str] = (),
    keys: Sequence[str] = (),
) -> DataFrame:
    """``window_aggregate`` for fine keys, such as account ids, in ``tasks`` tasks of bounded size.

    There are nearly as many groups as events in windows, so combining before the
    shuffle would save little and hold every group of a split. Events are dealt evenly
    before they are copied into their windows. The copies then meet by window and key,
    which spreads even an account with very many events over its windows.
    """
    groups = [*fields, *keys]
    events = df.repartition(tasks, time_col, *groups)
    copies = events.select(event_window(time_col, duration, slide).alias("_window"), "*").repartition(tasks, "_window", *groups)
    return copies.groupBy(F.col("_window").alias(WINDOW_COL), *groups).agg(*aggregates)


def flatten_window(df: DataFrame, window_col: str = WINDOW_COL) -> DataFrame:
    """Replace the ``window`` struct by ``window_start`` and ``window_end``."""
    rest = [c for c in df.columns if c != window_col]
    return df.select(
        F.col(f"{window_col}.start").alias("window_start"),
        F.col(f"{window_col}.end").alias("window_end"),
        *rest,
    )


def select_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Result projection: ``*``, ``window``, ``window.start`` or any column name."""
    if not fields or list(fields) == ["*"]:
        return df
    return df.select(*[F.col(f) for f in fields])
