"""Handing a corpus, its model and its predictions to older tools as Hadoop SequenceFiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.functions.text import decode_utf8
from tallybayes.operators import model as M
from tallybayes.operators import scoring as S
from tallybayes.plans import file_corpus as FC
from tallybayes.session import output_path
from tallybayes.sources import corpus as C
from tallybayes.sources import keyvalue as KV

COUNTS = ("doc_counts", "word_counts", "token_totals")
DATASETS = ("train_docs", "test_docs", *COUNTS, "predictions")


def hand_over(docs: DataFrame, path: str) -> None:
    """Write the six datasets of ``docs`` (split, label, doc_id, content) under ``path``, replacing an earlier handover.

    The model is trained on the training documents and classifies the test
    documents. Fails before anything is written if a label holds '@' or a
    count needs more than 32 bits.
    """
    corpus = KV.corpus_records(docs)
    texts = docs.select("split", "label", "doc_id", decode_utf8("content").alias("text"))
    model = M.fit(texts.where("split = 'train'")).materialize()
    counts = KV.model_records(model)
    predictions = S.classify(texts.where("split = 'test'"), model, ["label", "doc_id"])
    datasets = {f"{split}_docs": corpus.where(F.col("split") == split) for split in C.SPLITS}
    datasets |= {kind: counts.where(F.col("kind") == kind) for kind in COUNTS}
    datasets["predictions"] = KV.prediction_records(predictions, check=False)
    KV.write_sequence_sets(datasets, path)


def handover_report(spark: SparkSession, path: str) -> DataFrame:
    """(dataset, label, records, total) of a handover as older tools read it, every part file included.

    ``total`` sums the documents' bytes or the counts; for predictions it
    counts the right ones. Only labels and sizes leave the task that reads a file.
    """

    def figures(name: str):
        def figure(record: tuple) -> tuple[str, str, int]:
            key, value = record
            label = key.split("@", 1)[0]
            if name == "predictions":
                return name, label, int(value.split("@", 1)[0] == label)
            return name, label, value if name in COUNTS else len(value)

        return figure

    read = [spark.sparkContext.sequenceFile(f"{path}/{name}").map(figures(name)) for name in DATASETS]
    records = spark.createDataFrame(spark.sparkContext.union(read), "dataset string, label string, figure long")
    return records.groupBy("dataset", "label").agg(F.count(F.lit(1)).alias("records"), F.sum("figure").alias("total"))


def hand_over_sequence_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(dataset, label, records, total): what reads back after handing over the file corpus, its model and its predictions."""
    out = output_path(spark, "hand_over_sequence_files", tables_dir, "handover")
    hand_over(C.ingest_bytes(FC.listing(spark, tables_dir), FC.CORPUS_ROOT), out)
    return handover_report(spark, out)
