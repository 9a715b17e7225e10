"""Encode typed events as topic records: the inverse of payload decoding.

The payload is one JSON object with the event time as integer epoch
milliseconds; the record key is the account id as UTF-8 bytes, so every
event of one account lands in one topic partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def event_payload(df: DataFrame, time_fields: Sequence[str] = ("timeField",)) -> Column:
    """JSON text of all columns; timestamp fields as epoch milliseconds."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in time_fields or isinstance(f.dataType, T.TimestampType):
            c = F.unix_millis(c)
        parts.append(c.alias(f.name))
    return F.to_json(F.struct(*parts))


def encode_messages(
    events: DataFrame,
    key_col: str = "id",
    time_fields: Sequence[str] = ("timeField",),
) -> DataFrame:
    """``key`` (id bytes, null when id is null), ``value`` JSON text, then the event columns."""
    key = F.when(F.col(key_col).isNotNull(), F.encode(F.col(key_col), "UTF-8"))
    return events.select(
        key.alias("key"), event_payload(events, time_fields).alias("value"), *events.columns
    )


def publish_messages(
    records: DataFrame,
    target: str,
    *,
    format: str = "parquet",
    topic: str | None = None,
    options: dict | None = None,
) -> None:
    """Write ``key`` / ``value`` records to a Kafka topic or to a message folder."""
    out = records.select("key", F.col("value").cast("binary").alias("value"))
    if format == "kafka":
        writer = out.write.format("kafka").options(**(options or {}))
        writer.option("topic", topic or target).save()
        return
    out.write.mode("append").format(format).save(target)
