"""Data-quality reports over typed events and decoded topic records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.decode import (
    INTEGER_VARIANT_TYPES,
    OFFSET_TIME_REGEX,
    as_schema,
    is_bad_payload,
    json_number_literal,
    parse_once,
    payload_text,
    utc_date,
)
from tidemark.functions.text import is_blank, normalize_label


def _count_when(cond: Column, alias: str) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias(alias)


def null_profile(events: DataFrame, time_col: str = "timeField") -> DataFrame:
    """Rows and missing values per UTC day of the event time.

    Rows without an event time form one extra group with a null day.
    """
    return events.groupBy(utc_date(F.col(time_col)).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_when(F.col("id").isNull(), "null_id"),
        _count_when(F.col("amount").isNull(), "null_amount"),
        _count_when(F.col("country").isNull(), "null_country"),
        _count_when(is_blank(F.col("country")), "blank_country"),
    )


def decode_quality_by_hour(decoded: DataFrame, arrival_col: str = "timestamp") -> DataFrame:
    """Hourly counts of records, undecodable payloads and missing event fields."""
    good = ~F.col("bad")
    hour = F.window(F.col(arrival_col), "1 hour").start
    return decoded.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        _count_when(F.col("bad"), "bad"),
        _count_when(good & F.col("id").isNull(), "missing_id"),
        _count_when(good & F.col("timeField").isNull(), "missing_time"),
        _count_when(good & F.col("amount").isNull(), "missing_amount"),
        _count_when(good & F.col("country").isNull(), "missing_country"),
    )


def spelling_variants(decoded: DataFrame, col: str = "country") -> DataFrame:
    """Each exact spelling of a label, its normalised form and sibling count.

    Rows per exact text are aggregated first (map-side combined); the number
    of exact texts per normalised value is then a window over that result,
    which holds one row per distinct spelling.
    """
    spelled = (
        decoded.where(~F.col("bad") & F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized", normalize_label(F.col(col)))
    )
    variants = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return spelled.select(
        col,
        "normalized",
        "rows",
        variants.alias("variants"),
        (F.col(col) == F.col("normalized")).alias("canonical"),
    )


# Bounds of the plausible epoch ranges (2000-01-01 to 2100-01-01).
EPOCH_MS_RANGE = (946684800000, 4102444800000)
EPOCH_SECONDS_RANGE = (946684800, 4102444800)


def time_encodings(messages: DataFrame, value_col: str = "value", field: str = "timeField") -> DataFrame:
    """One ``encoding`` label per record: how its payload encodes the event time.

    Staged like payload decoding: one parse per record, then the field's JSON
    type and value, then the label.
    """
    text = payload_text(F.col(value_col))
    parsed = parse_once(
        messages.select(text.alias("_text")), as_schema(f"`{field}` STRING"), []
    )
    v = F.col("_json").getField(field)
    typed = parsed.select(
        "_text",
        is_bad_payload(F.col("_text"), F.col("_json")).alias("_bad"),
        v.isNull().alias("_missing"),
        F.schema_of_variant(v).alias("_kind"),
        F.try_variant_get(v, "$", "bigint").alias("_n"),
        F.try_variant_get(v, "$", "string").alias("_s"),
        F.try_variant_get(v, "$", "double").alias("_d"),
    )
    kind, n, s = F.col("_kind"), F.col("_n"), F.col("_s")
    fractional = json_number_literal(F.col("_text"), field, F.col("_d")).rlike(r"[.eE]")
    label = (
        F.when(F.col("_text").isNull() | (F.col("_text") == F.lit("")), F.lit("no_payload"))
        .when(F.col("_bad"), F.lit("not_object"))
        .when(F.col("_missing"), F.lit("missing"))
        .when(kind == "VOID", F.lit("json_null"))
        .when(
            kind.isin(*INTEGER_VARIANT_TYPES),
            F.when(n.between(EPOCH_MS_RANGE[0], EPOCH_MS_RANGE[1] - 1), F.lit("epoch_ms"))
            .when(n.between(EPOCH_SECONDS_RANGE[0], EPOCH_SECONDS_RANGE[1] - 1), F.lit("epoch_seconds"))
            .otherwise(F.lit("other_integer")),
        )
        .when(kind.startswith("DECIMAL") & ~F.coalesce(fractional, F.lit(True)), F.lit("other_integer"))
        .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), F.lit("decimal"))
        .when(
            kind == "STRING",
            F.when(s.rlike(OFFSET_TIME_REGEX), F.lit("iso_text"))
            .when(s.rlike(r"^[0-9]+$"), F.lit("digit_text"))
            .otherwise(F.lit("other_text")),
        )
        .otherwise(F.lit("other"))
    )
    return typed.select(label.alias("encoding"))


def time_encoding_audit(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Records per event-time encoding and their share of all records."""
    counts = time_encodings(messages, value_col).groupBy("encoding").agg(F.count(F.lit(1)).alias("rows"))
    # The window runs over the handful of encoding rows, not over the records.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("encoding", "rows", (F.col("rows") / total).alias("share"))
