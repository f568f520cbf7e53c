"""The '@'-keyed key/value layout that older tools read and write.

Every dataset is a set of (key, value) records. Compound keys and values
join their parts with '@'; readers cut at the first '@', so a label may not
contain one. Counts are 32-bit integers. Each dataset is written either as
Parquet with ``key`` and ``value`` columns (default) or as a Hadoop
SequenceFile (Text keys; Text, IntWritable or BytesWritable values).

Checks run before anything is written: a label holding '@' or a count above
2^31-1 makes the export fail, naming the offending entries, and leaves the
target untouched.

SequenceFiles are written to a new folder beside the target first and then take
its place, so a failed export keeps the earlier output and a finished one leaves
nothing of it.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.functions.keys import INT32_MAX, after_first_at, before_first_at, join_at
from tallybayes.operators.model import NaiveBayesModel
from tallybayes.sources import storage

FORMATS = ("parquet", "sequence")


class ExportError(ValueError):
    """Data that the key/value layout cannot represent."""


def _fail_if_any(bad: DataFrame, what: str) -> None:
    rows = bad.limit(10).collect()
    if rows:
        names = ", ".join(repr(r[0]) for r in rows)
        raise ExportError(f"{what}: {names}")


def check_labels(df: DataFrame, label_col: str = "label") -> None:
    """Raise :class:`ExportError` naming labels that hold '@'."""
    _fail_if_any(df.where(F.col(label_col).contains("@")).select(label_col).distinct(), "label contains '@'")


def model_records(model: NaiveBayesModel) -> DataFrame:
    """(kind, key, value) for the three count tables, values as 32-bit ints.

    Fails (before any output exists) on '@' in a label or a count above 2^31-1.
    """
    dc = model.doc_counts.select(F.lit("doc_counts").alias("kind"), F.col("label").alias("key"), F.col("doc_count").alias("value"), "label")
    wc = model.word_counts.select(
        F.lit("word_counts").alias("kind"), join_at("label", "word").alias("key"), F.col("word_count").alias("value"), "label"
    )
    tt = model.token_totals.select(F.lit("token_totals").alias("kind"), F.col("label").alias("key"), F.col("token_total").alias("value"), "label")
    records = dc.unionByName(wc).unionByName(tt)
    _fail_if_any(
        records.where(F.col("label").contains("@") | (F.col("value") > INT32_MAX))
        .select(F.concat_ws(" ", "kind", "key").alias("entry")),
        "cannot export as 32-bit '@'-keyed records",
    )
    return records.select("kind", "key", F.col("value").cast("int").alias("value"))


def prediction_records(predictions: DataFrame, check: bool = True) -> DataFrame:
    """(key, value): 'label@doc_id' -> 'predicted@score'; the score text reads back exactly.

    ``check=False`` skips the label check when the caller already checked the
    documents the predictions come from (saving a pass over the scoring).
    """
    if check:
        check_labels(predictions)
    return predictions.select(
        join_at("label", "doc_id").alias("key"),
        F.concat(F.col("predicted"), F.lit("@"), F.col("score").cast("string")).alias("value"),
    )


def corpus_records(docs: DataFrame) -> DataFrame:
    """(split, key, value): 'label@doc_id' -> the file's original bytes."""
    check_labels(docs)
    return docs.select("split", join_at("label", "doc_id").alias("key"), F.col("content").alias("value"))


def write_records(records: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite", sort: bool = True) -> None:
    """Write a key/value dataset, sorted by key when ``sort``."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    kv = records.select("key", "value")
    if sort:
        kv = kv.orderBy("key")
    if fmt == "parquet":
        kv.write.mode(mode).parquet(path)
        return
    if mode == "overwrite":
        staged = f"{path.rstrip('/')}.new-{uuid.uuid4().hex}"
        _save_sequence(kv, staged)
        storage.replace_folder(kv.sparkSession, staged, path)
    elif mode in ("error", "errorifexists"):
        _save_sequence(kv, path)
    else:
        raise ValueError(f"SequenceFiles are written with mode 'overwrite' or 'error', not {mode!r}")


def _save_sequence(kv: DataFrame, path: str) -> None:
    """Text keys; Text, IntWritable or BytesWritable values. Spark writes SequenceFiles from RDDs only."""
    binary = dict(kv.dtypes)["value"] == "binary"
    kv.rdd.map(lambda r: (r[0], bytearray(r[1]) if binary else r[1])).saveAsSequenceFile(path)


def write_sequence_sets(datasets: Mapping[str, DataFrame], path: str) -> None:
    """Write several key/value datasets as SequenceFile folders ``<path>/<name>``, replacing all that was at ``path``.

    The target changes only after every dataset has been written.
    """
    staged = f"{path.rstrip('/')}.new-{uuid.uuid4().hex}"
    for name, records in datasets.items():
        _save_sequence(records.select("key", "value").orderBy("key"), f"{staged}/{name}")
    storage.replace_folder(next(iter(datasets.values())).sparkSession, staged, path)


def read_records(spark: SparkSession, path: str, fmt: str = "parquet", value_type: str = "string") -> DataFrame:
    """Read a key/value dataset back as (key, value)."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    rdd = spark.sparkContext.sequenceFile(path)
    return spark.createDataFrame(rdd, f"key string, value {value_type}")


def split_key(records: DataFrame, left: str = "label", right: str = "doc_id") -> DataFrame:
    """Cut ``key`` at its first '@' into two columns."""
    return records.select(before_first_at("key").alias(left), after_first_at("key").alias(right), "*")


def write_record_sets(records: DataFrame, path: str, by: str, mode: str = "overwrite") -> None:
    """Write one key/value dataset per value of ``by`` (folders ``<by>=<value>``) in a single pass.

    Range partitioning on (by, key) sorts every dataset by key and spreads a
    large one over many files.
    """
    (
        records.select(by, "key", "value")
        .repartitionByRange(by, "key")
        .sortWithinPartitions(by, "key")
        .write.mode(mode)
        .partitionBy(by)
        .parquet(path)
    )


def read_record_sets(spark: SparkSession, path: str, by: str) -> DataFrame:
    """Read datasets written by :func:`write_record_sets` as (by, key, value)."""
    return spark.read.parquet(path).select(by, "key", "value")


# The five stored dataset kinds and how their records map to typed columns.
KINDS = ("docs", "doc_counts", "word_counts", "token_totals", "predictions")
_VALUE_TYPES = {
    "docs": "binary",
    "doc_counts": "int",
    "word_counts": "int",
    "token_totals": "int",
    "predictions": "string",
}


def to_records(df: DataFrame, kind: str) -> DataFrame:
    """(key, value) records of one dataset kind, checked for what the layout cannot hold."""
    if kind == "docs":
        check_labels(df)
        return df.select(join_at("label", "doc_id").alias("key"), F.col("content").alias("value"))
    if kind == "predictions":
        return prediction_records(df)
    count = {"doc_counts": "doc_count", "word_counts": "word_count", "token_totals": "token_total"}[kind]
    key = join_at("label", "word") if kind == "word_counts" else F.col("label")
    _fail_if_any(
        df.where(F.col("label").contains("@") | (F.col(count) > INT32_MAX)).select(F.col("label")),
        "cannot export as 32-bit '@'-keyed records",
    )
    return df.select(key.alias("key"), F.col(count).cast("int").alias("value"))


def from_records(records: DataFrame, kind: str) -> DataFrame:
    """Typed columns of one dataset kind from its (key, value) records."""
    if kind == "docs":
        return records.select(before_first_at("key").alias("label"), after_first_at("key").alias("doc_id"), F.col("value").alias("content"))
    if kind == "predictions":
        return records.select(
            before_first_at("key").alias("label"),
            after_first_at("key").alias("doc_id"),
            before_first_at("value").alias("predicted"),
            after_first_at("value").try_cast("double").alias("score"),
        )
    if kind == "word_counts":
        return records.select(
            before_first_at("key").alias("label"), after_first_at("key").alias("word"),
            F.col("value").cast("bigint").alias("word_count"),
        )
    count = {"doc_counts": "doc_count", "token_totals": "token_total"}[kind]
    return records.select(F.col("key").alias("label"), F.col("value").cast("bigint").alias(count))


def write_table(df: DataFrame, path: str, kind: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Store one dataset kind in the key/value layout (Parquet or SequenceFile)."""
    if kind not in KINDS:
        raise ValueError(f"unknown kind {kind!r}; expected one of {KINDS}")
    write_records(to_records(df, kind), path, fmt=fmt, mode=mode)


def read_table(spark: SparkSession, path: str, kind: str, fmt: str = "parquet") -> DataFrame:
    """Read one dataset kind stored in the key/value layout, every part file included."""
    if kind not in KINDS:
        raise ValueError(f"unknown kind {kind!r}; expected one of {KINDS}")
    return from_records(read_records(spark, path, fmt=fmt, value_type=_VALUE_TYPES[kind]), kind)
