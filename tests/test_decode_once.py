"""Jobs of one schema share the decoded events instead of decoding the topic again."""

import datetime as dt

import pytest

from tidemark.plans import operator_queries
from tidemark.sources.topic import MESSAGE_SCHEMA_DDL
from tidemark.streaming import jobs

# Made up for the test: a plain event, one of the year 1500, one without a time and a broken payload.
PAYLOADS = [b'{"id":"a","timeField":1704153600000,"amount":1.5,"country":"SPAIN"}', b'{"id":"b","timeField":-14830974000000}',
            b'{"id":"c"}', b'{"id":']


def write_topic(spark, folder, payloads):
    rows = [(None, p, "even" if n % 2 == 0 else "odd", 0, n, dt.datetime(2024, 1, 2), 0) for n, p in enumerate(payloads)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA_DDL).coalesce(1).write.parquet(f"{folder}/messages.parquet")


@pytest.mark.parametrize("payloads", [PAYLOADS, []])
def test_output_modes_decode_the_topic_once(spark, tmp_path, monkeypatch, payloads):
    write_topic(spark, tmp_path, payloads)
    decodings = count_decodings(monkeypatch)
    out = operator_queries.output_modes(spark, str(tmp_path))
    assert decodings == ["window_counts_append"]
    assert out.where("mode = 'complete'").count() == (6 if payloads else 0)


def count_decodings(monkeypatch):
    decodings, decode = [], jobs.decode_for_job

    def counted(spec, *args, **kwargs):
        decodings.append(spec.job_name)
        return decode(spec, *args, **kwargs)

    monkeypatch.setattr(jobs, "decode_for_job", counted)
    return decodings
