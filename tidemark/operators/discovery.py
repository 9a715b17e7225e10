"""What data there is: fields of raw payloads and columns of typed tables."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_JSON_TYPES = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def _fields(value: dict, path: tuple[str, ...] = ()) -> Iterator[tuple[tuple[str, ...], str]]:
    """Path and type of every field, with those of inner objects. Numbers come as their type's name."""
    open_objects = [(path, value)]
    while open_objects:
        above, fields = open_objects.pop()
        for key, inner in fields.items():
            here = (*above, key)
            yield here, inner.kind if isinstance(inner, _Number) else _JSON_TYPES[type(inner)]
            if isinstance(inner, dict):
                open_objects.append((here, inner))


class _Number:
    def __init__(self, kind: str):
        self.kind = kind


def _parser() -> json.JSONDecoder:
    """A JSON parser that keeps of a number only whether it was written as an integer."""
    integer, decimal = _Number("integer"), _Number("decimal")
    return json.JSONDecoder(parse_int=lambda _: integer, parse_float=lambda _: decimal, strict=False)


def payload_fields(payloads: DataFrame) -> DataFrame:
    """(path, type, records, first_seen, last_seen) over ``text`` (one JSON object) and ``timestamp``.

    The empty path stands for the payloads themselves. Parsed columns don't tell
    ``2.0`` from ``2``, so the texts are read in Python, batch by batch, and folded
    there: only one row per field and batch is shuffled.
    """

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parser = _parser()
        for batch in batches:
            seen: dict[tuple, list] = {}
            for text, at in zip(batch["text"], batch["at"]):
                for field in [((), "object"), *_fields(parser.decode(text))]:
                    known = seen.setdefault(field, [0, at, at])
                    known[0] += 1
                    known[1], known[2] = min(known[1], at), max(known[2], at)
            # A lone half of a surrogate pair can't be written as UTF-8.
            rows = [([k.encode("utf-8", "replace").decode() for k in path], kind, *known) for (path, kind), known in seen.items()]
            yield pd.DataFrame(rows, columns=["path", "type", "records", "first", "last"])

    texts = payloads.select("text", F.unix_micros("timestamp").alias("at"))
    folded = texts.mapInPandas(fold, "path array<string>, type string, records long, first long, last long")
    return folded.groupBy("path", "type").agg(
        F.sum("records").alias("records"), F.timestamp_micros(F.min("first")).alias("first_seen"), F.timestamp_micros(F.max("last")).alias("last_seen"))


def _identity(column: Column, kind: T.DataType) -> tuple[Column, Column, Column]:
    """A value as text that differs for different values, as a number and as microseconds since 1970 (UTC)."""
    none = F.lit(None)
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        # Adding 0 turns -0.0 into 0.0; NaN is no value.
        clean = F.when(~F.isnan(column), column + F.lit(0).cast(kind))
        return clean.cast("string"), clean.cast("double"), none
    if isinstance(kind, T.NumericType):
        return column.cast("string"), column.cast("double"), none
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        zoneless = isinstance(kind, T.TimestampNTZType)
        micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), column) if zoneless else F.unix_micros(column)
        return micros.cast("string"), none, micros
    if isinstance(kind, T.BinaryType):
        return F.hex(column), none, none
    if isinstance(kind, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(column), none, none
    return column.cast("string"), none, none


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: filled rows, distinct and most frequent values, range and sums.

    All columns become rows of one grouping by column and value, so the table is
    read once and every value shuffled once with its count.
    """
    if not table.columns:
        raise ValueError(f"table {name} has no columns")
    cells = []
    for field in table.schema.fields:
        key, number, micros = _identity(F.col(f"`{field.name}`"), field.dataType)
        cells.append(F.struct(F.lit(field.name).alias("column_name"), key.alias("key"), number.cast("double").alias("number"), micros.cast("long").alias("micros")))
    values = table.select(F.inline(F.array(*cells))).groupBy("column_name", "key").agg(
        F.count("*").alias("n"), F.first("number").alias("number"), F.first("micros").alias("micros"))
    n, filled = F.col("n"), F.when(F.col("key").isNotNull(), F.col("n"))
    total = F.sum(F.col("number") * n)
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(filled), F.lit(0)).alias("filled"), F.count("key").alias("distinct_values"),
        F.coalesce(F.max(filled), F.lit(0)).alias("top_rows"), F.min("number").alias("min_value"), F.max("number").alias("max_value"),
        (total / F.sum(F.when(F.col("number").isNotNull(), n))).alias("avg_value"), total.alias("sum_value"),
        F.timestamp_micros(F.min("micros")).alias("first_time"), F.timestamp_micros(F.max("micros")).alias("last_time"))
    # A table without rows still has its columns.
    columns = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column_name string")
    counts = ["rows", "filled", "distinct_values", "top_rows"]
    return columns.join(found, "column_name", "left").fillna(0, counts).select(F.lit(name).alias("table_name"), *found.columns)
