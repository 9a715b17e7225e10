"""Streaming profile jobs: source -> decode -> watermark -> window aggregate -> sink.

One ``JobSpec`` drives the whole chain. The aggregate's state is keyed by
window and grouping keys and evicted once the watermark passes a window's end;
the partial aggregate before the state store is map-side combined, so the
shuffle per micro-batch carries one row per key and task.

Each query gets its own checkpoint folder (metrics and crosstab statistics
never share one), and sinks are idempotent per batch id, so a restart after a
failure resumes from the saved offsets and state without duplicates.

``run_until_caught_up`` runs a query with ``availableNow``: it processes
everything the source holds, emits what the watermark allows and stops --
the bounded way to replay an archive or to catch up after downtime. Pass a
``trigger`` to run it continuously instead.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.jobs import decode_for_job, keyed_profile
from tidemark.operators.pivots import crosstab_long
from tidemark.plans.jobspec import JobSpec, sql_conf
from tidemark.sources.topic import stream_messages
from tidemark.streaming.sinks import INDEX_FORMAT, ROW_DAY, ROW_KEY, DocumentSink, SnapshotTable

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# With one stateful operator per query, late rows of batch k are judged
# against the watermark left by batch k-1 (the one that also evicts state).
# Spark's multi-operator mode would judge them against batch k-2's watermark.
SINGLE_OPERATOR_WATERMARK = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


@dataclass(frozen=True)
class StreamSource:
    """Where topic records stream from: Kafka, or a folder of record files.

    Tasks follow the source's own splits; Kafka's ``minPartitions`` option
    makes more of them without a shuffle.
    """

    location: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] | None = None

    def read(self, spark: SparkSession, topic: str | None = None) -> DataFrame:
        """Records of ``topic``, or all that the source holds."""
        options = dict(self.options or {})
        if topic and self.format == "kafka" and not {"subscribe", "subscribePattern", "assign"} & set(options):
            options["subscribe"] = topic
        records = stream_messages(spark, self.location, format=self.format, options=options)
        return records.where(F.col("topic") == topic) if topic else records


# The topic of a decoded event's record.
EVENT_TOPIC = "_topic"


@dataclass(frozen=True)
class EventFolder:
    """Well-formed events that were decoded once, for jobs of the same schema to stream or read."""

    location: str
    schema: T.StructType

    def read(self, spark: SparkSession, topic: str | None = None) -> DataFrame:
        """Events of ``topic`` as a stream, or all of the folder."""
        events = spark.readStream.schema(self.schema).parquet(self.location)
        return (events.where(F.col(EVENT_TOPIC) == topic) if topic else events).drop(EVENT_TOPIC)

    def table(self, spark: SparkSession) -> DataFrame:
        """All events as a bounded table."""
        return spark.read.schema(self.schema).parquet(self.location).drop(EVENT_TOPIC)


def table_as_stream(base_dir: str, table: str = "messages", **options: str) -> StreamSource:
    """Stream the archived table ``<base_dir>/<table>.parquet`` (one micro-batch unless limited).

    The table may be a single Parquet file or a folder of part files.
    """
    path = f"{base_dir.rstrip('/')}/{table}.parquet"
    if _is_folder(path):
        return StreamSource(path, "parquet", dict(options))
    opts = {"pathGlobFilter": f"{table}.parquet", **options}
    return StreamSource(base_dir, "parquet", opts)


def _is_folder(path: str) -> bool:
    active = SparkSession.getActiveSession()
    if active is None:
        return False
    jvm = active.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(active.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def folder_as_stream(folder: str, files_per_batch: int | None = None) -> StreamSource:
    """Stream a folder that receives record files; optionally one file per batch."""
    opts = {"recursiveFileLookup": "true"}
    if files_per_batch:
        opts["maxFilesPerTrigger"] = str(files_per_batch)
    return StreamSource(folder, "parquet", opts)


def decode_once(spark: SparkSession, spec: JobSpec, source: StreamSource, work_dir: str) -> EventFolder:
    """Stream what the source holds through the job's decoding into a folder of events.

    Decoding costs more than most profiles, so jobs over the same records share its result.
    """
    records = source.read(spark).withColumn(EVENT_TOPIC, F.col("topic"))
    events = decode_for_job(spec, records, keep=(EVENT_TOPIC,))
    folder = f"{work_dir.rstrip('/')}/events"
    writer = events.writeStream.format("parquet").option("path", folder)
    run_until_caught_up(writer.option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint"), spark=spark)
    return EventFolder(folder, events.schema)


def event_stream(spark: SparkSession, spec: JobSpec, source: StreamSource | EventFolder, keep=()) -> DataFrame:
    """Decoded, well-formed events of the job's own topic and schema as a stream."""
    if isinstance(source, EventFolder):
        return source.read(spark, spec.kafka_topic)
    return decode_for_job(spec, source.read(spark, spec.kafka_topic), keep=tuple(keep))


def watermarked_profile(spark: SparkSession, spec: JobSpec, events: DataFrame) -> DataFrame:
    """The job's keyed window profile with the watermark on its event-time field."""
    marked = events.withWatermark(spec.watermark_field, spec.watermark_duration)
    return keyed_profile(spark, spec, marked, dated=_upserts(spec))


def _upserts(spec: JobSpec) -> bool:
    """True for jobs whose results are rows replaced by key in a file table."""
    return spec.output_mode == "update" and spec.output_format != INDEX_FORMAT


def run_until_caught_up(
    writer,
    *,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    state_store: str | None = None,
    single_operator: bool = False,
    spark: SparkSession | None = None,
) -> StreamingQuery:
    """Start a query; with the default trigger, wait until it has caught up.

    The default ``availableNow`` trigger processes what the source holds and
    stops; the call waits and re-raises a failure. Any other ``trigger``
    (``processingTime``) starts a continuous query and returns its handle at once.

    ``state_partitions`` fixes the shuffle (and state store) partition count at
    the query's first start; a checkpoint keeps it afterwards.
    ``single_operator`` applies the previous-batch watermark to late rows;
    queries that chain two stateful aggregations must leave it off.
    """
    settings = dict(SINGLE_OPERATOR_WATERMARK) if single_operator else {}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    if state_store == "rocksdb":
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
    bounded = trigger is None or bool(trigger.get("availableNow"))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if settings and spark is not None:
        with sql_conf(spark, settings):
            query = writer.start()
    else:
        query = writer.start()
    if not bounded:
        return query
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def finish_replay(query: StreamingQuery, append: bool) -> None:
    """Let a paced query work through what its source holds now, then stop it.

    Append output needs the batches after the last record, which close windows.
    The other modes are done once a batch reached the source's end, and needn't sit
    out another interval. File sources must not limit the files of a batch.
    """
    if append:
        query.processAllAvailable()
    else:
        # Sources that can't tell how far they reach, such as folders, say so with the text "None".
        while query.isActive and not (query.lastProgress and all(
                s.latestOffset in (None, "None", s.endOffset) for s in query.lastProgress.sources)):
            time.sleep(0.1)
    query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def metrics_sink(spec: JobSpec, result: DataFrame, target: str, checkpoint: str):
    """The writer for the job's metrics, chosen by output format and mode.

    * ``es``, any mode: one document per row with a repeatable id, so an updated
      or recomputed row replaces its older document.
    * append to a file format: Spark's exactly-once file sink.
    * update to a file format: upsert into a snapshot table, of which only the days with changed windows are rewritten.
    * complete to a file format: the whole result replaces the table's contents each batch.
    """
    mode = spec.output_mode
    writer = result.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if spec.output_format == INDEX_FORMAT:
        sink = DocumentSink(target, spec.job_name, resource=spec.output_start)
        return writer.foreachBatch(sink.write_batch), sink
    if mode == "append":
        plain = result.drop(ROW_KEY).writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
        return plain.format(spec.output_format).option("path", target), None
    table = SnapshotTable(target, keys=[ROW_KEY], mode=mode, format=spec.output_format, part=ROW_DAY if _upserts(spec) else None)
    return writer.foreachBatch(table.write_batch), table


def run_stream_job(
    spark: SparkSession,
    spec: JobSpec,
    source: StreamSource | EventFolder,
    work_dir: str,
    *,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    state_store: str | None = None,
    with_crosstab: bool = True,
) -> dict:
    """Run one job description as a stream; returns where its outputs went.

    A job naming two crosstab columns also runs its running crosstab as a
    second query with its own checkpoint, unless ``with_crosstab`` is off.
    ``state_store="rocksdb"`` keeps window state in RocksDB on local disk
    instead of executor memory, for jobs whose state outgrows the heap
    (fine-grained keys, long windows, running crosstabs).
    """
    events = event_stream(spark, spec, source)
    result = watermarked_profile(spark, spec, events)
    base = f"{work_dir.rstrip('/')}/{spec.job_name}"
    checkpoint = f"{work_dir.rstrip('/')}/{(spec.check_point_location or spec.job_name).strip('/')}"
    target = f"{base}/{(spec.output_start or 'metrics').strip('/')}"
    writer, sink = metrics_sink(spec, result, target, f"{checkpoint}/metrics")
    query = run_until_caught_up(
        writer, trigger=trigger, state_partitions=state_partitions, state_store=state_store,
        single_operator=True, spark=spark,
    )
    out = {"job": spec.job_name, "target": target, "sink": sink, "schema": result.schema, "format": spec.output_format,
           "query": query, "stats": None, "stats_query": None}
    if spec.has_crosstab and with_crosstab:
        stats_target = f"{base}/{(spec.output_start_stats or 'stats').strip('/')}"
        out["stats"], out["stats_query"] = run_stream_crosstab(
            spark, spec, source, stats_target, f"{checkpoint}/stats",
            trigger=trigger, state_partitions=state_partitions, state_store=state_store,
        )
    return out


def read_metrics(spark: SparkSession, run: dict) -> DataFrame:
    """Read back what a stream job wrote to its metrics target, without the row keys."""
    sink, keyed = run["sink"], run["schema"]
    schema = T.StructType([f for f in keyed.fields if f.name not in (ROW_KEY, ROW_DAY)])
    if isinstance(sink, DocumentSink):
        return sink.read(spark, schema).select(*[F.col(f"`{f.name}`") for f in schema.fields])
    if isinstance(sink, SnapshotTable):
        table = sink.read(spark, keyed)
        return spark.createDataFrame([], schema) if table is None else table.drop(ROW_KEY, ROW_DAY)
    return spark.read.schema(schema).format(run["format"]).load(run["target"])


def run_stream_crosstab(
    spark: SparkSession,
    spec: JobSpec,
    source: StreamSource | EventFolder,
    target: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    state_store: str | None = None,
) -> tuple[SnapshotTable, StreamingQuery]:
    """Running crosstab of the job's two columns in long form, complete mode.

    A wide crosstab's columns depend on the data and cannot be streaming
    state; the long form (one row per pair that occurs) can. Each batch
    rewrites the stats target with the current table.
    """
    events = event_stream(spark, spec, source)
    a, b = _resolve(events, spec.cross_tab_1), _resolve(events, spec.cross_tab_2)
    pairs = crosstab_long(events, a, b)
    table = SnapshotTable(target, mode="complete")
    writer = (
        pairs.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(table.write_batch)
    )
    query = run_until_caught_up(
        writer, trigger=trigger, state_partitions=state_partitions, state_store=state_store,
        single_operator=True, spark=spark,
    )
    return table, query


def _resolve(df: DataFrame, name: str) -> str:
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise ValueError(f"no column {name}")
