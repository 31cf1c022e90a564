"""Incremental landing: a restart between drops gives the same counts as one run and as plain Python.

The feed rows are made up for the test; the second drop repeats records of the
first and holds a record twice, and one record is scraped a day before its date.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from promocat.streaming.ingest import ingest_counts, ingest_feed_stream

SCHEMA = "record_id bigint, source string, dt date, run_id string, scraped_at timestamp_ntz"
D1, D2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
FIRST = [
    (1, "andino", D1, "r1", dt.datetime(2026, 3, 1, 6)),
    (2, "andino", D1, "r1", dt.datetime(2026, 2, 28, 23, 59)),
    (3, "sur", D1, "r2", dt.datetime(2026, 3, 1, 6)),
]
SECOND = [
    (1, "andino", D1, "r1", dt.datetime(2026, 3, 1, 6)),
    (3, "sur", D1, "r2", dt.datetime(2026, 3, 1, 6)),
    (4, "andino", D2, "r3", dt.datetime(2026, 3, 2, 6)),
    (4, "andino", D2, "r3", dt.datetime(2026, 3, 2, 6)),
    (5, "andino", D2, "r4", dt.datetime(2026, 3, 2, 7)),
    (6, "sur", D2, None, None),
]


def expected() -> set[tuple]:
    seen = {r[0]: r for r in FIRST + SECOND}
    out = {}
    for rid, source, day, run, scraped in seen.values():
        rec = out.setdefault((source, day), [set(), set(), set()])
        rec[0].add(rid)
        if scraped is not None and scraped.date() < day:
            rec[1].add(rid)
        if run is not None:
            rec[2].add(run)
    return {(s, d, len(a), len(b), len(c)) for (s, d), (a, b, c) in out.items()}


def _drop(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).repartition(2).write.mode("append").parquet(folder)


def _counts(spark, sink):
    return {tuple(r) for r in ingest_counts(spark, sink).collect()}


def test_restart_between_drops(spark):
    scratch = tempfile.mkdtemp(prefix="ingest-test-")
    arrivals, sink, checkpoint = f"{scratch}/arrivals", f"{scratch}/landed", f"{scratch}/checkpoint"
    schema = spark.createDataFrame([], SCHEMA).schema
    _drop(spark, FIRST, arrivals)
    ingest_feed_stream(spark, arrivals, sink, checkpoint, schema)
    _drop(spark, SECOND, arrivals)
    ingest_feed_stream(spark, arrivals, sink, checkpoint, schema)
    assert _counts(spark, sink) == expected()
    landed = spark.read.parquet(sink)
    assert landed.count() == landed.select("record_id").distinct().count()


def test_one_run_gives_the_same_counts(spark):
    scratch = tempfile.mkdtemp(prefix="ingest-test-")
    arrivals, sink, checkpoint = f"{scratch}/arrivals", f"{scratch}/landed", f"{scratch}/checkpoint"
    schema = spark.createDataFrame([], SCHEMA).schema
    _drop(spark, FIRST, arrivals)
    _drop(spark, SECOND, arrivals)
    ingest_feed_stream(spark, arrivals, sink, checkpoint, schema)
    assert _counts(spark, sink) == expected()


def test_a_large_drop_is_taken_in_several_batches(spark):
    scratch = tempfile.mkdtemp(prefix="ingest-test-")
    arrivals, sink, checkpoint = f"{scratch}/arrivals", f"{scratch}/landed", f"{scratch}/checkpoint"
    _drop(spark, FIRST, arrivals)
    _drop(spark, SECOND, arrivals)
    ingest_feed_stream(spark, arrivals, sink, checkpoint, spark.createDataFrame([], SCHEMA).schema, max_bytes_per_batch=1)
    assert _counts(spark, sink) == expected()
    assert len([f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()]) == 4  # one for each file
