"""Pivots and crosstabs: spread a category into columns of each row.

Pivot columns are always taken from an explicit value list, so the output
schema is known before any data is read (no extra pass to discover values,
and the same code runs on a stream). Each value becomes one conditional count
inside a single aggregate, which keeps partial aggregation map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_LABEL = "null"


def _count_when(cond: Column, alias: str) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias(alias)


def pivot_counts(
    df: DataFrame,
    group_cols: Sequence[str | Column],
    pivot_col: str,
    values: Sequence,
    other: str | None = "other",
) -> DataFrame:
    """Per group, one count column per listed value plus an ``other`` column.

    Values match exactly; ``other`` counts every remaining row, nulls included,
    so the columns add up to the group's row count.
    """
    c = F.col(pivot_col)
    counts = [_count_when(c == F.lit(v), str(v)) for v in values]
    if other is not None:
        counts.append(_count_when(c.isNull() | ~c.isin(*values), other))
    return df.groupBy(*group_cols).agg(*counts)


def crosstab_labels(col: Column) -> Column:
    """Crosstab row/column labels: the value as text, null as the text ``null``."""
    return F.coalesce(col.cast("string"), F.lit(NULL_LABEL))


def crosstab_long(df: DataFrame, a: str, b: str, count_col: str = "count") -> DataFrame:
    """Pair frequencies of two columns in long form: one row per pair that occurs.

    Nulls are values of their own; absent pairs mean 0. Works on streams
    (complete mode), where a wide pivot cannot be kept as state.
    """
    return df.groupBy(a, b).agg(F.count(F.lit(1)).alias(count_col))


def crosstab_wide(df: DataFrame, a: str, b: str, b_values: Sequence) -> DataFrame:
    """Contingency table: one row per distinct ``a`` label, one column per ``b`` value.

    The first column is ``<a>_<b>`` holding ``a`` as text; each listed ``b``
    value is a bigint column named by its text, 0 for absent pairs. Nulls on
    either side are labelled ``null`` (list ``None`` to get a null column).
    """
    label = f"{a}_{b}"
    labelled = df.select(
        crosstab_labels(F.col(a)).alias(label), crosstab_labels(F.col(b)).alias("_b")
    )
    names = [NULL_LABEL if v is None else str(v) for v in b_values]
    counts = [_count_when(F.col("_b") == F.lit(n), n) for n in names]
    return labelled.groupBy(label).agg(*counts)
