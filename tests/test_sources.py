"""Readers: JSON-lines folders and archived tables."""

import datetime as dt

from tidemark.plans.activity_reports import activity_stream_profile
from tidemark.session import run_folder
from tidemark.sources.tables import read_json_lines
from tidemark.sources.topic import read_table


def test_json_lines_one_row_per_line(spark):
    # Made-up lines for the test, including broken ones.
    lines = [
        '{"id":"1","timeField":1451288431000,"amount":-37.97,"country":"SPAIN"}',
        '[{"id":"2"},{"id":"3"}]',
        'ERR|1451288431000|4',
        '{"id":5,"timeField":"1451288431000"}',
    ]
    folder = run_folder(spark, "lines")
    spark.createDataFrame([(x,) for x in lines], "value STRING").coalesce(1).write.text(folder)
    rows = read_json_lines(spark, folder).collect()
    assert len(rows) == 4
    by_id = {r.id: r for r in rows if not r.bad}
    assert by_id["1"].timeField == dt.datetime(2015, 12, 28, 7, 40, 31)
    assert by_id["5"].timeField is None
    assert sum(1 for r in rows if r.bad) == 2


def test_activity_stream_reads_folders_of_part_files(spark, sf0001):
    whole = sorted(map(str, activity_stream_profile(spark, sf0001).drop("sum_value", "avg_value").collect()))
    folder = run_folder(spark, "parts")
    read_table(spark, sf0001, "events").repartition(3).write.parquet(f"{folder}/events.parquet")
    parts = sorted(map(str, activity_stream_profile(spark, folder).drop("sum_value", "avg_value").collect()))
    assert whole and parts == whole
