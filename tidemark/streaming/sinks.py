"""Streaming sinks that stay correct when a micro-batch is replayed.

Structured Streaming may run a batch id again after a failure. Every sink
here writes a batch's output under a folder named by its batch id and
replaces that folder as a whole, so a replay rewrites the same result:

* ``SnapshotTable`` keeps a keyed table (update mode upserts, complete mode
  rewrites). What batch ``n`` writes follows only from earlier batches' folders
  and batch ``n``'s rows; readers take the newest finished version of each part.
* ``DocumentSink`` writes one document per row with a repeatable id to a search
  index, so a replay overwrites instead of duplicating. A folder of JSON
  documents takes the index's place while it can't be reached.

Rows come with ``ROW_KEY``, their identity, whatever other columns a job selects.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOT_PREFIX = "batch_id="
ROW_KEY = "doc_id"
# The day on which a row's window starts, as a number: the part of a table that holds it.
ROW_DAY = "window_day"

log = logging.getLogger(__name__)

# Batch folders that didn't exist before this process wrote them.
_made_here: set[str] = set()

# Timestamps in documents carry an explicit UTC offset.
DOC_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def finished_snapshots(spark: SparkSession, root: str) -> list[int]:
    """Batch ids whose snapshot folder holds a ``_SUCCESS`` marker, ascending."""
    fs, jroot = _hadoop_fs(spark, root)
    if not fs.exists(jroot):
        return []
    ids = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if name.startswith(SNAPSHOT_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                ids.append(int(name[len(SNAPSHOT_PREFIX):]))
    return sorted(ids)


def null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


class SnapshotTable:
    """A keyed table in any file format that takes each batch id once, however often it is sent.

    Update mode replaces rows by key. With ``part``, a column that follows from the
    key, a batch rewrites only the parts it has rows for, each under the batch's
    folder; the others stay where an earlier batch wrote them. Complete mode
    replaces the whole table. A part's last two versions are kept: the
    current one, and the one from which a replayed batch starts again. Older
    ones go if this process wrote them.
    """

    def __init__(self, root: str, keys: Sequence[str] = (), mode: str = "update", format: str = "parquet", part: str | None = None):
        if mode not in ("update", "complete"):
            raise ValueError("snapshot tables take update or complete output")
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.mode = mode
        self.format = format
        self.part = part

    def _path(self, batch_id: int, part: str = "") -> str:
        return f"{self.root}/{SNAPSHOT_PREFIX}{batch_id}" + (f"/{part}" if part else "")

    def versions(self, spark: SparkSession) -> dict[str, list[int]]:
        """The finished batches that wrote each part, ascending; a table without parts has the one part ""."""
        found: dict[str, list[int]] = {}
        for batch_id in finished_snapshots(spark, self.root):
            parts = [""]
            if self.part:
                fs, folder = _hadoop_fs(spark, self._path(batch_id))
                names = [status.getPath().getName() for status in fs.listStatus(folder)]
                parts = [name for name in names if name.startswith(f"{self.part}=")]
            for part in parts:
                found.setdefault(part, []).append(batch_id)
        return found

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.mode == "complete":
            self._write(batch, batch_id)
            return
        # The batch is looked at several times; its aggregate runs once.
        batch.persist()
        try:
            # If nothing changed, the earlier versions stay current.
            if not batch.isEmpty():
                self._write(self._merged(batch, batch_id), batch_id)
        finally:
            batch.unpersist()

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        spark, path = rows.sparkSession, self._path(batch_id)
        fs, folder = _hadoop_fs(spark, path)
        if not fs.exists(folder):
            _made_here.add(path)
        if self.part:
            # Rows of a part meet in few files; large parts are split again.
            rows.hint("rebalance", self.part).write.mode("overwrite").format(self.format).partitionBy(self.part).save(path)
        else:
            rows.write.mode("overwrite").format(self.format).save(path)
        self._drop_old(spark, batch_id)

    def _drop_old(self, spark: SparkSession, batch_id: int) -> None:
        """Remove the versions that neither a reader nor a replay of ``batch_id`` needs."""
        for part, batches in self.versions(spark).items():
            for old in [b for b in batches if b < batch_id][:-1]:
                if self._path(old) in _made_here:
                    fs, folder = _hadoop_fs(spark, self._path(old, part))
                    fs.delete(folder, True)

    def _load(self, spark: SparkSession, current: Mapping[str, int], schema: T.StructType | None) -> DataFrame:
        reader = spark.read.format(self.format)
        reader = reader.schema(schema) if schema else reader
        paths = [self._path(batch_id, part) for part, batch_id in sorted(current.items())]
        return reader.option("basePath", self.root).load(paths).drop(SNAPSHOT_PREFIX.rstrip("="))

    def _merged(self, batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        touched = {f"{self.part}={r[0]}" for r in batch.select(self.part).distinct().collect()} if self.part else {""}
        earlier = {part: [b for b in batches if b < batch_id] for part, batches in self.versions(spark).items() if part in touched}
        before = {part: batches[-1] for part, batches in earlier.items() if batches}
        if not before:
            return batch
        previous = self._load(spark, before, batch.schema)
        kept = previous.join(batch, null_safe_match(previous, batch, self.keys), "left_anti")
        return kept.unionByName(batch)

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame | None:
        """The newest version of every part; formats without a schema of their own need ``schema``."""
        current = {part: batches[-1] for part, batches in self.versions(spark).items()}
        return self._load(spark, current, schema) if current else None


def document_id(job_name: Column, window: Column, keys: Sequence[Column]) -> Column:
    """Repeatable document id: SHA-256 over job, window bounds and key values.

    The key tuple is serialised as JSON (null stays null, text stays quoted),
    so equal keys always give equal ids and different keys different ids.
    """
    ident = F.struct(
        job_name.alias("job"),
        F.unix_micros(window.getField("start")).alias("start"),
        F.unix_micros(window.getField("end")).alias("end"),
        *[k for k in keys],
    )
    return F.sha2(F.to_json(ident, {"ignoreNullFields": "false"}), 256)


INDEX_FORMAT = "es"


def index_options(resource: str) -> dict[str, str]:
    """Options of the index connector: the row's key is the document's id, and null fields are written."""
    return {
        "es.resource": resource,
        "es.mapping.id": ROW_KEY,
        "es.write.operation": "index",
        "es.spark.dataframe.write.null": "true",
    }


class DocumentSink:
    """Documents for a search index: one folder of JSON lines per batch id, then the index itself.

    The folder is written first and holds every document, so nothing is lost
    while the index is away; a batch that the index doesn't take is logged and
    stays in the folder. Documents of equal id replace each other in both.
    ``resource`` names the index; without it only the folder is written.
    """

    def __init__(self, root: str, job_name: str, resource: str | None = None, options: Mapping[str, str] | None = None):
        self.root = root.rstrip("/")
        self.job_name = job_name
        self.resource = resource
        self.options = dict(options or {})

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """One document per row: ``doc_id``, ``job_name``, then every column (nulls kept)."""
        docs = batch.select(ROW_KEY, F.lit(self.job_name).alias("job_name"), *[F.col(f"`{c}`") for c in batch.columns if c != ROW_KEY])
        line = F.to_json(F.struct("*"), {"ignoreNullFields": "false", "timestampFormat": DOC_TIME_FORMAT})
        folder = f"{self.root}/{SNAPSHOT_PREFIX}{batch_id}"
        docs.select(line.alias("value")).write.mode("overwrite").text(folder)
        if self.resource:
            written = _read_documents(batch.sparkSession, docs.schema).json(folder)
            try:
                written.write.format(INDEX_FORMAT).options(**index_options(self.resource), **self.options).mode("append").save()
            except Exception as error:  # a missing connector, or an index that doesn't answer
                log.warning("index %s took no documents of batch %s, they stay in %s: %s", self.resource, batch_id, folder, str(error)[:200])

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The newest document of every id, with the metrics schema."""
        full = T.StructType([T.StructField(ROW_KEY, T.StringType()), T.StructField("job_name", T.StringType()), *schema.fields])
        if not finished_snapshots(spark, self.root):
            return spark.createDataFrame([], full)
        docs = _read_documents(spark, full).option("basePath", self.root).json(f"{self.root}/{SNAPSHOT_PREFIX}*")
        newest = docs.groupBy(ROW_KEY).agg(F.max_by(F.struct(*[f"`{f.name}`" for f in full.fields[1:]]), "batch_id").alias("doc"))
        return newest.select(ROW_KEY, "doc.*")


def _read_documents(spark: SparkSession, schema: T.StructType):
    return spark.read.schema(schema).option("timestampFormat", DOC_TIME_FORMAT)
