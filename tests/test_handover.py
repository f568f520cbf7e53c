"""Handing over SequenceFiles, and training from folders of files. All documents are made up for the tests."""

from __future__ import annotations

import os

import pytest

from tallybayes.__main__ import main
from tallybayes.plans import folders, handover
from tallybayes.sources import keyvalue as KV
from tallybayes.sources import storage

DOCS = "split string, label string, doc_id string, content binary"


def rows(*docs):
    return [(split, label, doc_id, bytearray(text.encode())) for split, label, doc_id, text in docs]


FIRST = [("train", f"C{i}", f"d{i}", "red red blue") for i in range(9)] + [("test", "C1", "t", "red")]
SECOND = [("train", "ä b", "1@2", "red red   blue"), ("train", "B+", "x", "sky sky sky"), ("test", "B+", "y", "sky"), ("test", "ä b", "z", "sky")]


def test_a_smaller_handover_leaves_nothing_of_the_first(spark, scratch):
    path = os.path.join(scratch, "handover")
    handover.hand_over(spark.createDataFrame(rows(*FIRST), DOCS).repartition(8), path)
    assert handover.handover_report(spark, path).where("dataset = 'train_docs'").count() == 9
    handover.hand_over(spark.createDataFrame(rows(*SECOND), DOCS), path)
    found = {(r.dataset, r.label): (r.records, r.total) for r in handover.handover_report(spark, path).collect()}
    assert found == {
        ("train_docs", "ä b"): (1, len("red red   blue".encode())), ("train_docs", "B+"): (1, 11),
        ("test_docs", "B+"): (1, 3), ("test_docs", "ä b"): (1, 3),
        ("doc_counts", "ä b"): (1, 1), ("doc_counts", "B+"): (1, 1),
        ("word_counts", "ä b"): (2, 3), ("word_counts", "B+"): (1, 3),
        ("token_totals", "ä b"): (1, 3), ("token_totals", "B+"): (1, 3),
        ("predictions", "B+"): (1, 1), ("predictions", "ä b"): (1, 0),
    }
    assert sorted(storage.child_names(spark, path)) == ["_SUCCESS", *sorted(handover.DATASETS)]
    keys = spark.sparkContext.sequenceFile(f"{path}/train_docs").keys().collect()
    assert keys == sorted(keys) == ["B+@x", "ä b@1@2"]
    assert [n for n in os.listdir(scratch) if os.listdir(os.path.join(scratch, n)) and n != "handover"] == []


def test_a_refused_handover_changes_nothing(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "handover")
    handover.hand_over(spark.createDataFrame(rows(*SECOND), DOCS), path)
    before = sorted(map(tuple, handover.handover_report(spark, path).collect()))
    with pytest.raises(KV.ExportError, match="K@L"):
        handover.hand_over(spark.createDataFrame(rows(*FIRST, ("test", "K@L", "a", "b")), DOCS), path)
    monkeypatch.setattr(KV, "INT32_MAX", 2)
    with pytest.raises(KV.ExportError, match="sky"):
        handover.hand_over(spark.createDataFrame(rows(*SECOND), DOCS), path)
    assert sorted(map(tuple, handover.handover_report(spark, path).collect())) == before


def test_single_sequence_datasets_are_replaced(spark, scratch):
    path = os.path.join(scratch, "counts")
    frame = lambda n: spark.createDataFrame([(f"C{i}", i) for i in range(n)], "label string, doc_count long")
    for n in (20, 3):
        KV.write_table(frame(n).repartition(n), path, "doc_counts", fmt="sequence")
        assert KV.read_table(spark, path, "doc_counts", fmt="sequence").count() == n


FILES = {
    "train/A b/1.txt": "red red blue", "train/A b/2+ü.txt": "the red", "train/a b/1.txt": "sky", "train/a b/empty.txt": "",
    "train/a b/.hidden": "red", "train/a b/_tmp": "red", "train/a b/deep/3.txt": "red", "train/stray.txt": "red",
    "test/A b/x %20.txt": "red", "test/a b/x.txt": "sky sky",
}


@pytest.fixture()
def corpus_root(scratch):
    for name, text in FILES.items():
        place = os.path.join(scratch, "files [1]", name)
        os.makedirs(os.path.dirname(place), exist_ok=True)
        with open(place, "w", encoding="utf-8") as f:
            f.write(text)
    return os.path.join(scratch, "files [1]")


def test_training_from_folders_keeps_names(spark, scratch, corpus_root):
    for _ in range(2):  # the second run replaces the first
        report = folders.train_and_evaluate_folders(spark, f"{corpus_root}/train", f"{corpus_root}/test/", f"{scratch}/out")
    assert {r.label: (r.tp, r.fn, r.fp, r.tn) for r in report.where("scope = 'class'").collect()} == {"A b": (1, 0, 0, 1), "a b": (1, 0, 0, 1)}
    packed = {(r.split, r.label, r.doc_id): r.text for r in spark.read.parquet(f"{scratch}/out/corpus").collect()}
    assert set(packed) == {("train", "A b", "1.txt"), ("train", "A b", "2+ü.txt"), ("train", "a b", "1.txt"), ("test", "A b", "x %20.txt"), ("test", "a b", "x.txt")}
    assert spark.read.parquet(f"{scratch}/out/predictions").count() == 2
    with pytest.raises(Exception, match="(?i)not.*exist|not_found"):
        folders.train_and_evaluate_folders(spark, f"{corpus_root}/missing", f"{corpus_root}/test", f"{scratch}/out")


def test_command_line_needs_both_folders(capsys):
    with pytest.raises(SystemExit):
        main(["--train", "somewhere", "--out", "elsewhere"])
    assert "--test" in capsys.readouterr().err
