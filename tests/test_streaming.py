"""Streaming ingestion and the feed's first-delivery stage, across batches and restarts."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from tallybayes.session import input_job_dir
from tallybayes.sources import corpus as C
from tallybayes.streaming import corpus_stream, kept
from tests.test_corpus import LISTING, T0

SCHEMA = "path string, modification_time timestamp, length long, content binary"


def _land(spark, folder, rows, name):
    df = spark.createDataFrame([(p, T0, len(b), bytearray(b)) for p, b in rows], SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_stream_ingest_survives_restart_without_repeats(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    schema = spark.createDataFrame([], SCHEMA).schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(landing + "/*")
        corpus_stream.start_ingest(stream, f"{out}/corpus", f"{out}/quarantine", f"{out}/ck").awaitTermination()

    _land(spark, landing, LISTING[:4], "part-a")
    _land(spark, landing, LISTING[4:8], "part-b")
    run()
    _land(spark, landing, LISTING[8:], "part-c")
    run()
    run()
    got = sorted(tuple(r) for r in corpus_stream.read_corpus_table(spark, f"{out}/corpus").collect())
    listing = spark.createDataFrame([(p, T0, len(b), bytearray(b)) for p, b in LISTING], SCHEMA)
    expected = sorted(tuple(r) for r in C.ingest(listing).collect())
    assert got == expected
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined + len(got) == len(LISTING)


T = dt.datetime(2026, 3, 1, 12, 0)
FEED_SCHEMA = "msg_id long, channel string, sent_at timestamp, received_at timestamp, body string, label string"


def _feed(spark, scratch, *files):
    """A stream over made-up feed rows, one micro-batch per file; more files may land later."""
    landing = os.path.join(scratch, "feed")
    for name, rows in files:
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, name))
    schema = spark.createDataFrame([], FEED_SCHEMA).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(landing + "/*")


# Message 1 arrives late first, then (in a later file) with an earlier delivery
# that has another text and label, then again; message 2 arrives twice in one file.
HOUR = dt.timedelta(hours=1)
LATE_FIRST = [(1, "wire", T, T + 5 * HOUR, "bb bb", "Y"), (2, "api", T, T + 2 * HOUR, "bb", "Y"), (2, "api", T, T + HOUR, "bb", "Y")]
EARLY_LATER = [(1, "email", T, T + HOUR, "aa", "X"), (3, "api", T, T + HOUR, None, None)]
ONCE_MORE = [(1, "wire", T, T + 9 * HOUR, "bb", "Y")]


def test_kept_state_depends_on_inputs_and_version_only(spark):
    first = input_job_dir(spark, "a job", "/tables")
    assert first == input_job_dir(spark, "a job", "/tables", version=1)
    assert len({first, input_job_dir(spark, "a job", "/tables", version=2), input_job_dir(spark, "a job", "/others")}) == 3


def test_kept_tables_stay_within_their_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr(kept, "COMPACT_EVERY", 3)
    table = kept.KeptTable(spark, os.path.join(scratch, "counts"), "word string, n long", kept.summed(["word"], "n"))
    for batch in range(14):
        rows = spark.createDataFrame([("every", 1), (f"only {batch}", 1)], "word string, n long")
        table.write(batch, rows.coalesce(1))
        table.write(batch, rows.coalesce(1))  # as a replay would
        state = {x.word: x.n for x in table.read(batch + 1).collect()}
        assert state == {"every": batch + 1} | {f"only {b}": 1 for b in range(batch + 1)}
        assert table.read(batch).count() == (batch + 1 if batch else 0)
    assert len(os.listdir(os.path.join(scratch, "counts"))) == 2 * 3 + 2
