"""Scripted micro-batches: late data, output modes and restart from a checkpoint."""

import datetime as dt
import glob
import json
import os
import time

import pytest

from tidemark.session import run_folder
from tidemark.sources.topic import MESSAGE_SCHEMA_DDL

EPOCH = dt.datetime(1970, 1, 1)

# Made-up events for the test: (id, hour, minute, amount) per micro-batch, all on 2024-01-02.
BATCHES = [
    [(1, 1, 0, 10), (1, 2, 0, 20)],
    [(2, 13, 0, 5)],
    [(3, 13, 10, 1)],
    [(4, 5, 0, 7), (5, 3, 0, 9)],
    [(6, 23, 59, 2)],
]


def _ms(h, m):
    return int((dt.datetime(2024, 1, 2, h, m) - EPOCH).total_seconds() * 1000)


def write_batches(spark, folder, batches, first=0):
    for k, events in enumerate(batches, start=first):
        rows = [
            (str(i).encode(), json.dumps({"id": str(i), "timeField": _ms(h, m), "amount": a}).encode(),
             "models", 0, 100 * k + j, dt.datetime(2024, 1, 3, 0, k), 1)
            for j, (i, h, m, a) in enumerate(events)
        ]
        spark.createDataFrame(rows, MESSAGE_SCHEMA_DDL).coalesce(1).write.parquet(f"{folder}/batch={k:03d}")
    files = sorted(glob.glob(f"{folder}/batch=*/*.parquet"))
    base = time.time() - 100
    for n, path in enumerate(files):
        os.utime(path, (base + n, base + n))


def counts(df):
    return {
        r.window.start.strftime("%m-%d %H:%M"): (r["count"], r.sum_amount) for r in df.collect()
    }


APPEND = {"01-01 16:00": (2, 30.0), "01-01 20:00": (2, 30.0), "01-02 00:00": (2, 30.0),
          "01-02 04:00": (3, 13.0), "01-02 08:00": (2, 6.0)}
UPDATE = {**APPEND, "01-02 12:00": (3, 8.0), "01-02 16:00": (1, 2.0), "01-02 20:00": (1, 2.0)}
COMPLETE = {**UPDATE, "01-01 16:00": (3, 39.0), "01-01 20:00": (4, 46.0), "01-02 00:00": (4, 46.0)}


def test_update_sink_replay_is_idempotent(spark):
    """Writing one batch id twice leaves the snapshot table unchanged."""
    from tidemark.streaming.sinks import SnapshotTable

    work = run_folder(spark, "fixture-replay")
    table = SnapshotTable(f"{work}/t", keys=["k"], mode="update")
    b0 = spark.createDataFrame([(1, 10), (2, 20)], "k INT, v INT")
    b1 = spark.createDataFrame([(2, 21), (None, 5)], "k INT, v INT")
    table.write_batch(b0, 0)
    table.write_batch(b1, 1)
    once = sorted(table.read(spark).collect(), key=str)
    table.write_batch(b1, 1)
    assert sorted(table.read(spark).collect(), key=str) == once
    assert {(r.k, r.v) for r in once} == {(1, 10), (2, 21), (None, 5)}
    table.write_batch(spark.createDataFrame([(None, 6)], "k INT, v INT"), 2)
    assert {(r.k, r.v) for r in table.read(spark).collect()} == {(1, 10), (2, 21), (None, 6)}
    table.write_batch(spark.createDataFrame([], "k INT, v INT"), 3)
    assert {(r.k, r.v) for r in table.read(spark).collect()} == {(1, 10), (2, 21), (None, 6)}


def test_update_table_rewrites_only_touched_parts_and_drops_old_ones(spark):
    from tidemark.streaming.sinks import SnapshotTable

    work = run_folder(spark, "fixture-parts")
    table = SnapshotTable(f"{work}/t", keys=["k"], part="day")
    rows = lambda *r: spark.createDataFrame(r, "k INT, day INT, v INT")
    read = lambda: {(r.k, r.day, r.v) for r in table.read(spark).collect()}
    table.write_batch(rows((1, 1, 10), (2, 2, 20), (3, 2, 30)), 0)
    table.write_batch(rows((2, 2, 21)), 1)
    assert read() == {(1, 1, 10), (2, 2, 21), (3, 2, 30)}
    assert table.versions(spark) == {"day=1": [0], "day=2": [0, 1]}
    for _ in range(2):  # the second time as a replay
        table.write_batch(rows((2, 2, 22), (4, 3, 40)), 2)
        assert read() == {(1, 1, 10), (2, 2, 22), (3, 2, 30), (4, 3, 40)}
        assert table.versions(spark) == {"day=1": [0], "day=2": [1, 2], "day=3": [2]}
