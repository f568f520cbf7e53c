"""Withdrawing documents from a stored corpus, model and predictions. All documents are made up for the tests."""

from __future__ import annotations

import pytest

from tallybayes.operators import model as M
from tallybayes.plans import withdrawal, workflow
from tallybayes.sources import corpus as C
from tallybayes.sources import model_store as MS

DOCUMENTS = [
    ("train", "A", "1", "red red blue"),
    ("train", "A", "2", "red only"),
    ("train", "B", "1", "sky blue"),
    ("train", "C", "9", "sand"),
    ("train", "B", "3", ""),
    ("test", "A", "1", "red"),
    ("test", "B", "7", "sky red"),
]
NOTICES = [("A", "2"), ("A", "2"), ("C", "9"), ("A", "1"), ("a", "1"), ("B", "9")]
LEFT = {("train", "B", "1"), ("train", "B", "3"), ("test", "B", "7")}


@pytest.fixture()
def stored_run(spark, scratch):
    C.write_packed(spark.createDataFrame(DOCUMENTS, "split string, label string, doc_id string, text string"), f"{scratch}/corpus")
    workflow.train_and_evaluate(*(C.read_packed_split(spark, f"{scratch}/corpus", s) for s in ("train", "test")), out=scratch)
    return scratch


def counts(model):
    return {tuple(r) for r in model.combined().collect()}, {tuple(r) for r in model.doc_counts.collect()}


def check(spark, folder):
    corpus = spark.read.parquet(f"{folder}/corpus")
    assert {(r.split, r.label, r.doc_id) for r in corpus.collect()} == LEFT
    assert counts(MS.load_model(spark, f"{folder}/model")) == counts(M.fit(corpus.where("split = 'train'")))
    assert [(r.label, r.doc_id) for r in spark.read.parquet(f"{folder}/predictions").collect()] == [("B", "7")]
    assert spark.read.parquet(f"{folder}/metrics").where("label in ('A', 'C') and tp + fn > 0").count() == 0


def test_nothing_of_a_withdrawn_document_stays(spark, stored_run):
    before = spark.read.parquet(f"{stored_run}/predictions").where("doc_id = '7'").collect()
    notices = spark.createDataFrame(NOTICES, "label string, doc_id string")
    for _ in range(2):  # the second time changes nothing
        withdrawal.withdraw(spark, stored_run, notices)
        check(spark, stored_run)
    assert spark.read.parquet(f"{stored_run}/predictions").collect() == before


@pytest.mark.parametrize("step", ["evaluation_report", "write_packed"])
def test_a_restarted_withdrawal_takes_counts_away_once(spark, stored_run, monkeypatch, step):
    def fails(*args, **kwargs):
        raise OSError("made up for the test")

    notices = spark.createDataFrame(NOTICES, "label string, doc_id string")
    with monkeypatch.context() as m:
        m.setattr(withdrawal.E if step == "evaluation_report" else withdrawal.C, step, fails)
        with pytest.raises(OSError, match="made up"):
            withdrawal.withdraw(spark, stored_run, notices)
    withdrawal.withdraw(spark, stored_run, notices)
    check(spark, stored_run)


def test_a_model_of_another_corpus_is_refused(spark, stored_run):
    MS.save_model(M.fit(spark.createDataFrame([("A", "red")], "label string, text string")), f"{stored_run}/model")
    with pytest.raises(MS.ModelError, match="not trained on"):
        withdrawal.withdraw(spark, stored_run, spark.createDataFrame(NOTICES, "label string, doc_id string"))
