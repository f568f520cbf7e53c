"""Continuous ingestion of corpus files as they land.

Each micro-batch of listed files is split by the layout rules into
documents and quarantined entries, and both are written into folders named
after the batch id. Rewriting a batch's folder on replay makes the output
exactly-once: together with the stream checkpoint, a restart neither loses
nor repeats a file. The corpus table is the union of the batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallybayes.functions.text import decode_utf8
from tallybayes.session import input_job_dir
from tallybayes.sources import corpus as C
from tallybayes.sources.tables import stream_table


def start_ingest(
    listing_stream: DataFrame,
    corpus_path: str,
    quarantine_path: str,
    checkpoint: str,
    root: str = "/corpus",
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting a stream of listed files into the corpus and quarantine tables."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        entries = C.classify_entries(batch, root).persist()
        docs = entries.where(F.col("reason").isNull()).select(
            "split", "label", "doc_id", decode_utf8("content").alias("text")
        )
        docs.write.mode("overwrite").parquet(f"{corpus_path}/batch={batch_id}")
        entries.where(F.col("reason").isNotNull()).select(
            "path", "reason", "length", "modification_time"
        ).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        entries.unpersist()

    writer = listing_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_corpus_table(spark: SparkSession, corpus_path: str) -> DataFrame:
    """(split, label, doc_id, text) of everything ingested so far."""
    return spark.read.parquet(corpus_path).select("split", "label", "doc_id", "text")


def ingest_corpus_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest ``news_files`` as a stream of arriving files and return the resulting corpus."""
    base = input_job_dir(spark, "ingest_corpus_stream", tables_dir)
    q = start_ingest(
        stream_table(spark, tables_dir, "news_files"),
        f"{base}/corpus",
        f"{base}/quarantine",
        f"{base}/checkpoint",
    )
    q.awaitTermination()
    return read_corpus_table(spark, f"{base}/corpus")
