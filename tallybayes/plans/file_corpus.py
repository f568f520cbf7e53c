"""Jobs over a labelled file corpus given as a file listing (``news_files``).

The listing holds one row per file under ``/corpus/train/`` and
``/corpus/test/``; the layout rules of :mod:`tallybayes.sources.corpus`
decide which files are documents. Jobs that store results write under the
session's shared work folder (see :func:`tallybayes.session.output_path`),
replacing their earlier output, and return what they stored as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.operators import model as M
from tallybayes.operators import scoring as S
from tallybayes.operators import tokens as TK
from tallybayes.plans import workflow
from tallybayes.session import input_job_dir, output_path
from tallybayes.sources import corpus as C
from tallybayes.sources import keyvalue as KV
from tallybayes.sources import model_store as MS
from tallybayes.sources.tables import read_table

CORPUS_ROOT = "/corpus"
# Relative error allowed for the sketch-based vocabulary estimate.
VOCABULARY_RSD = 0.01

_KEYS = ["label", "doc_id"]


def listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file listing."""
    return read_table(spark, tables_dir, "news_files")


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(split, label, doc_id, text) for every document of the listing."""
    return C.ingest(listing(spark, tables_dir), CORPUS_ROOT)


def trained(spark: SparkSession, tables_dir: str) -> M.NaiveBayesModel:
    """The model of the corpus's training split with its lineage cut."""
    return M.fit(corpus(spark, tables_dir).where(F.col("split") == "train")).materialize()


def write_predictions(preds: DataFrame, path: str) -> DataFrame:
    """Store (label, doc_id, predicted, score), replacing earlier predictions, and read them back."""
    preds.select("label", "doc_id", "predicted", "score").write.mode("overwrite").parquet(path)
    return preds.sparkSession.read.parquet(path)


# --- ingestion ------------------------------------------------------------


def decode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, text, bad_bytes) for every listed file; invalid UTF-8 is replaced, never fatal."""
    return C.decode_listing(listing(spark, tables_dir))


def ingest_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(split, label, doc_id, text): the corpus, stored packed per split and sorted."""
    out = output_path(spark, "ingest_corpus", tables_dir, "corpus")
    C.write_packed(corpus(spark, tables_dir), out)
    return spark.read.parquet(out).select("split", "label", "doc_id", "text")


def quarantine_corpus_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, reason, length, modification_time) of every listed file that is not a document."""
    out = output_path(spark, "quarantine_corpus_entries", tables_dir, "quarantine")
    C.quarantine(listing(spark, tables_dir), CORPUS_ROOT).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def read_corpus_keep_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(split, label, documents, empty_documents) counting zero-byte files as documents."""
    return C.split_class_counts(listing(spark, tables_dir), CORPUS_ROOT)


def corpus_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, train, test, total): documents per class and split."""
    docs = C.classify_entries(listing(spark, tables_dir), CORPUS_ROOT).where(F.col("reason").isNull())
    return C.corpus_census(docs.select("split", "label"))


# --- training and storage ---------------------------------------------------


def train_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the training split, store the model, and return its counts as stored."""
    out = output_path(spark, "train_model", tables_dir, "model")
    MS.save_model(trained(spark, tables_dir), out)
    return MS.load_model(spark, out).combined()


def save_and_reload_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the trained model over any older one at the same place and read every part back."""
    out = output_path(spark, "save_and_reload_model", tables_dir, "model")
    MS.save_model(trained(spark, tables_dir), out)
    return MS.load_model(spark, out).combined()


def approx_class_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, distinct_words): sketch-based distinct training words per class.

    HyperLogLog++ sketches merge partially per class, so the estimate needs
    one pass and no per-class set of words, at 1% relative standard error.
    """
    train = corpus(spark, tables_dir).where(F.col("split") == "train")
    occ = TK.words(train, ["label"])
    return occ.groupBy("label").agg(
        F.approx_count_distinct("word", rsd=VOCABULARY_RSD).cast("double").alias("distinct_words")
    )


# --- classification and evaluation -------------------------------------------


def classify_test_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, doc_id, predicted, score) for every test document, stored keyed by label and id."""
    docs = corpus(spark, tables_dir)
    model = trained(spark, tables_dir)
    preds = S.classify(docs.where(F.col("split") == "test"), model, _KEYS)
    return write_predictions(preds, output_path(spark, "classify_test_corpus", tables_dir, "predictions"))


def train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job: ingest, pack, train, store, classify, evaluate and store the metrics.

    Each stage reads what the previous one stored, so a failure stops the
    job with the stage's error and nothing later runs on partial input.
    """
    base = input_job_dir(spark, "train_and_evaluate", tables_dir)
    packed = f"{base}/corpus"
    C.write_packed(corpus(spark, tables_dir), packed)
    train = C.read_packed_split(spark, packed, "train")
    test = C.read_packed_split(spark, packed, "test")
    _, metrics = workflow.train_and_evaluate(train, test, out=base)
    return metrics


# --- export to the key/value layout ---------------------------------------


def export_model_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(kind, key, value): the trained model as '@'-keyed 32-bit records, one dataset per kind."""
    out = output_path(spark, "export_model_sequence", tables_dir, "records")
    KV.write_record_sets(KV.model_records(trained(spark, tables_dir)), out, "kind")
    return KV.read_record_sets(spark, out, "kind")


def export_predictions_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(key, value): test-corpus predictions as 'label@doc_id' -> 'predicted@score'."""
    out = output_path(spark, "export_predictions_sequence", tables_dir, "predictions")
    test = corpus(spark, tables_dir).where(F.col("split") == "test")
    KV.check_labels(test)
    preds = S.classify(test, trained(spark, tables_dir), _KEYS)
    KV.write_records(KV.prediction_records(preds, check=False), out)
    return spark.read.parquet(out)


def export_corpus_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(split, key, value): each document's original bytes under 'label@doc_id', one dataset per split."""
    out = output_path(spark, "export_corpus_sequence", tables_dir, "records")
    docs = C.ingest_bytes(listing(spark, tables_dir), CORPUS_ROOT)
    KV.write_record_sets(KV.corpus_records(docs), out, "split")
    return KV.read_record_sets(spark, out, "split")
