"""Typed event tables and JSON-lines folders as bounded inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.decode import EVENT_SCHEMA_DDL, EVENT_TIME_FIELD, decode_payloads


def read_json_lines(
    spark: SparkSession,
    path: str,
    schema: str = EVENT_SCHEMA_DDL,
    time_fields: tuple[str, ...] = (EVENT_TIME_FIELD,),
) -> DataFrame:
    """Load a folder of JSON-lines files, one event per line, with a declared schema.

    Each line decodes exactly like a message payload: an invalid or non-object
    line (a JSON array included) is one row with ``bad`` true and null fields.
    Lines are read as text first so a JSON array never fans out into rows.
    """
    lines = spark.read.text(path, wholetext=False)
    return decode_payloads(lines, schema, value_col="value", time_fields=time_fields)
