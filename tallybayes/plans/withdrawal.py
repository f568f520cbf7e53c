"""Taking withdrawn documents out of everything that was stored from them.

The stored run is what :func:`tallybayes.plans.workflow.train_and_evaluate` leaves in
a folder, beside the packed corpus it read (``corpus``, one folder per split). Only the
texts of withdrawn training documents are read again: their counts leave the model,
which then equals one trained without them.

The model is corrected first and the corpus last, so the corpus tells what is still
to do. A repeated or restarted withdrawal compares the model's document counts with the
corpus and never takes a document's counts away twice. New tables are written completely
beside the old ones, under names that a restart uses again, and then replace them.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.operators import evaluation as E
from tallybayes.operators import model as M
from tallybayes.session import cut_lineage
from tallybayes.sources import corpus as C
from tallybayes.sources import model_store as MS
from tallybayes.sources import storage

_NAME = ["label", "doc_id"]


def less(counts: DataFrame, removed: DataFrame, value: str) -> DataFrame:
    """``counts`` with the values of ``removed`` taken away; rows that reach 0 go."""
    keys = [c for c in counts.columns if c != value]
    negative = removed.withColumn(value, -F.col(value))
    return counts.unionByName(negative).groupBy(*keys).agg(F.sum(value).alias(value)).where(F.col(value) > 0)


def without_documents(model: M.NaiveBayesModel, docs: DataFrame) -> M.NaiveBayesModel:
    """The model as if it had never been trained on ``docs`` (label, text)."""
    words = less(model.word_counts, M.class_word_counts(docs, settings=model.settings), "word_count")
    labels = less(model.doc_counts, M.class_doc_counts(docs), "doc_count")
    return replace(model, doc_counts=labels, word_counts=words, token_totals=M.class_token_totals(words), derived_totals=True)


def _per_class(doc_counts: DataFrame) -> dict[str, int]:
    return {r.label: r.doc_count for r in doc_counts.collect()}


def _correct_model(spark: SparkSession, path: str, train: DataFrame, names: DataFrame) -> None:
    """Take the named documents of ``train`` out of the stored model unless an interrupted run has done so."""
    model = MS.load_model(spark, path)
    counted = _per_class(model.doc_counts)
    if counted == _per_class(M.class_doc_counts(train.join(names, _NAME, "left_anti"))):
        return
    if counted != _per_class(M.class_doc_counts(train)):
        raise MS.ModelError(f"the model at {path} was not trained on the corpus beside it")
    MS.save_model(without_documents(model, train.join(names, _NAME, "left_semi")), f"{path}.new")
    storage.replace_folder(spark, f"{path}.new", path)


def withdraw(spark: SparkSession, folder: str, notices: DataFrame) -> None:
    """Remove every document that ``notices`` (label, doc_id) names from the run stored in ``folder``.

    Names compare exactly; repeated notices and unknown names change nothing. The
    other documents' predictions stay as they are, and the metrics are computed anew.
    """
    base = folder.rstrip("/")
    names = cut_lineage(notices.select(*_NAME).distinct())
    corpus = spark.read.parquet(f"{base}/corpus")
    if corpus.join(names, _NAME, "left_semi").isEmpty():
        return
    _correct_model(spark, f"{base}/model", corpus.where("split = 'train'"), names)

    spark.read.parquet(f"{base}/predictions").join(names, _NAME, "left_anti").write.mode("overwrite").parquet(f"{base}/predictions.new")
    storage.replace_folder(spark, f"{base}/predictions.new", f"{base}/predictions")
    E.evaluation_report(spark.read.parquet(f"{base}/predictions")).write.mode("overwrite").parquet(f"{base}/metrics")

    C.write_packed(corpus.join(names, _NAME, "left_anti"), f"{base}/corpus.new")
    storage.replace_folder(spark, f"{base}/corpus.new", f"{base}/corpus")
