"""Intermediate tables of one run, which go as soon as nothing reads them any more."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import run_folder


class ScratchTables:
    """Tables in a database of their own, in a fresh folder of the shared storage.

    Dropping a table deletes its files, so a long job holds only what it still
    needs. Tables that a returned DataFrame reads must stay.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.database = f"{purpose}_{uuid.uuid4().hex}"
        spark.sql(f"CREATE DATABASE {self.database} LOCATION '{run_folder(spark, purpose)}'")

    def store(self, rows: DataFrame, name: str, buckets: int = 0, by: str = "", order: tuple[str, ...] = ()) -> DataFrame:
        """Write ``rows`` and read them back; with ``buckets``, dealt out by one column and sorted."""
        writer = rows.write.format("parquet")
        if buckets:
            writer = rows.repartition(buckets, by).write.format("parquet").bucketBy(buckets, by).sortBy(*order)
        writer.saveAsTable(f"{self.database}.{name}")
        return self.spark.table(f"{self.database}.{name}")

    def drop(self, *names: str) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {self.database}.{name}")
