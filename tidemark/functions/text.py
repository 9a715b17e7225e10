"""Text normalisation for grouping values sent with inconsistent spelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_label(text: Column) -> Column:
    """Strip surrounding white space and upper-case by Unicode rules (ç -> Ç)."""
    return F.upper(F.regexp_replace(text, r"^\s+|\s+$", ""))


def is_blank(text: Column) -> Column:
    """Not null, but empty or only white space."""
    return text.isNotNull() & (F.regexp_replace(text, r"\s", "") == F.lit(""))
