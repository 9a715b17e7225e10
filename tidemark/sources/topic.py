"""Topic records: the message envelope as a bounded table or as a stream.

A topic record carries ``key`` and ``value`` bytes, the ``topic``, its
``partition`` and ``offset`` and the broker's append ``timestamp``. In batch
the records come from an archived table (Parquet); as a stream they come from
Kafka (``format="kafka"`` with its usual options) or from a folder of record
files that lands new files over time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# The reader's envelope of one topic record.
MESSAGE_SCHEMA_DDL = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``base_dir``, in the splits its files give."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_messages(
    spark: SparkSession,
    source: str | None = None,
    *,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Topic records as an unbounded stream.

    ``format="kafka"`` subscribes through the Kafka connector (pass
    ``kafka.bootstrap.servers`` and ``subscribe`` in ``options``; the
    connector jar must be on the classpath). Any file format reads a folder
    of record files with the envelope schema declared up front.
    """
    opts = dict(options or {})
    if format == "kafka":
        return spark.readStream.format("kafka").options(**opts).load()
    reader = spark.readStream.format(format).schema(MESSAGE_SCHEMA_DDL).options(**opts)
    return reader.load(source)
