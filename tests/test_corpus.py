"""File corpora: layout rules, quarantine, directory reading and packing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tallybayes.sources import corpus as C

T0 = dt.datetime(2026, 1, 5)
# Made-up listing entries covering every layout rule.
LISTING = [
    ("/corpus/train/A/1.txt", b"aa bb"),
    ("/corpus/train/B c+d/2 %.txt", b"x"),
    ("/corpus/test/A/1.txt", b"cc"),
    ("/corpus/test/a/1.txt", b"cc"),
    ("/corpus/train/A/empty.txt", b""),
    ("/corpus/train/A/.1.txt.crc", b"z"),
    ("/corpus/train/A/_tmp_1", b"z"),
    ("/corpus/train/_SUCCESS", b""),
    ("/corpus/train/stray.txt", b"s"),
    ("/corpus/train/A/deep/3.txt", b"d"),
    ("/corpus/other/A/4.txt", b"d"),
    ("/corpus/train/A/bad.txt", b"ab \xff"),
]


def _listing(spark):
    rows = [(p, T0, len(b), bytearray(b)) for p, b in LISTING]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_documents_and_quarantine_account_for_every_entry(spark):
    listing = _listing(spark)
    docs = {(r.split, r.label, r.doc_id): r.text for r in C.ingest(listing).collect()}
    assert docs == {
        ("train", "A", "1.txt"): "aa bb",
        ("train", "B c+d", "2 %.txt"): "x",
        ("test", "A", "1.txt"): "cc",
        ("test", "a", "1.txt"): "cc",
        ("train", "A", "bad.txt"): "ab �",
    }
    q = {r.path: r.reason for r in C.quarantine(listing).collect()}
    assert q == {
        "/corpus/train/A/empty.txt": "empty",
        "/corpus/train/A/.1.txt.crc": "hidden",
        "/corpus/train/A/_tmp_1": "hidden",
        "/corpus/train/_SUCCESS": "outside_layout",
        "/corpus/train/stray.txt": "outside_layout",
        "/corpus/train/A/deep/3.txt": "outside_layout",
        "/corpus/other/A/4.txt": "outside_layout",
    }
    assert len(docs) + len(q) == len(LISTING)


def test_keep_empty_counts_zero_byte_files(spark):
    got = {(r.split, r.label): (r.documents, r.empty_documents) for r in C.split_class_counts(_listing(spark)).collect()}
    assert got[("train", "A")] == (3, 1)


def test_census(spark):
    got = {r.label: (r.train, r.test, r.total) for r in C.corpus_census(C.ingest(_listing(spark))).collect()}
    assert got == {"A": (2, 1, 3), "a": (0, 1, 1), "B c+d": (1, 0, 1)}


def test_directory_reading_matches_listing_rules(spark, scratch):
    root = os.path.join(scratch, "corpus")
    for path, content in LISTING:
        full = os.path.join(scratch, path.lstrip("/"))
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as f:
            f.write(content)
    files = C.read_corpus_files(spark, root)
    docs = {(r.split, r.label, r.doc_id) for r in C.ingest(files, root).collect()}
    assert docs == {
        ("train", "A", "1.txt"), ("train", "B c+d", "2 %.txt"), ("test", "A", "1.txt"),
        ("test", "a", "1.txt"), ("train", "A", "bad.txt"),
    }
    with_empty = C.read_corpus_files(spark, root, keep_empty=True)
    counts = {(r.split, r.label): r.empty_documents for r in C.split_class_counts(with_empty, root).collect()}
    assert counts[("train", "A")] == 1


def test_packed_output_is_sorted_per_split(spark, scratch):
    out = os.path.join(scratch, "packed")
    docs = C.ingest(_listing(spark))
    C.write_packed(docs, out)
    C.write_packed(docs, out)
    train = C.read_packed_split(spark, out, "train")
    rows = [(r.label, r.doc_id) for r in train.collect()]
    assert rows == sorted(rows) and len(rows) == 3
    assert C.read_packed_split(spark, out, "test").count() == 2


def test_decode_listing_reports_bad_bytes(spark):
    got = {r.path: (r.text, r.bad_bytes) for r in C.decode_listing(_listing(spark)).collect()}
    assert got["/corpus/train/A/bad.txt"] == ("ab �", True)
    assert got["/corpus/train/A/empty.txt"] == ("", False)
    assert got["/corpus/train/A/1.txt"] == ("aa bb", False)


def test_scheme_prefix_is_ignored(spark):
    df = _listing(spark).withColumn("path", F.concat(F.lit("file:"), "path"))
    assert C.ingest(df).count() == 5
