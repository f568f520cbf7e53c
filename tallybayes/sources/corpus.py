"""Labelled file corpora: listing, layout rules, ingestion and packing.

A corpus is a folder tree ``<root>/<split>/<label>/<file>``: the parent
folder names the class and the file name is the document id. A *listing* is
a DataFrame with one row per file, ``path, modification_time, length,
content``, as Spark's binary file source produces it.

A listed file becomes a document when its path is exactly
``<root>/<split>/<label>/<name>`` with split 'train' or 'test' and non-empty
parts, the name does not start with '.' or '_' (hidden and temporary files),
and it is not empty. Every other entry is quarantined with the first reason
that applies: 'outside_layout', 'hidden', 'empty'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.functions.text import decode_utf8, is_valid_utf8
from tallybayes.sources import storage
from tallybayes.sources.tables import _glob_escape

SPLITS = ("train", "test")
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?"


def _strip_scheme(c: Column) -> Column:
    return F.regexp_replace(c, _SCHEME, "")


def classify_entries(listing: DataFrame, root: str = "/corpus", keep_empty: bool = False) -> DataFrame:
    """The listing with ``split, label, doc_id`` parsed and ``reason`` (NULL for documents)."""
    base = root.rstrip("/")
    plain = _strip_scheme(F.col("path"))
    prefix = base + "/"
    rel = F.when(plain.startswith(prefix), F.substr(plain, F.lit(len(prefix) + 1)))
    parts = F.split(rel, "/", -1)
    split = F.try_element_at(parts, F.lit(1))
    label = F.try_element_at(parts, F.lit(2))
    name = F.try_element_at(parts, F.lit(3))
    in_layout = (
        rel.isNotNull()
        & (F.size(parts) == 3)
        & split.isin(*SPLITS)
        & (F.length(label) > 0)
        & (F.length(name) > 0)
    )
    hidden = name.startswith(".") | name.startswith("_")
    reason = F.when(~in_layout, F.lit("outside_layout")).when(hidden, F.lit("hidden"))
    if not keep_empty:
        reason = reason.when(F.col("length") == 0, F.lit("empty"))
    return listing.select(
        "*",
        F.when(in_layout, split).alias("split"),
        F.when(in_layout, label).alias("label"),
        F.when(in_layout, name).alias("doc_id"),
        reason.alias("reason"),
    )


def ingest(listing: DataFrame, root: str = "/corpus", keep_empty: bool = False) -> DataFrame:
    """(split, label, doc_id, text): one row per document, contents decoded as UTF-8."""
    return (
        classify_entries(listing, root, keep_empty)
        .where(F.col("reason").isNull())
        .select("split", "label", "doc_id", decode_utf8("content").alias("text"))
    )


def ingest_bytes(listing: DataFrame, root: str = "/corpus", keep_empty: bool = False) -> DataFrame:
    """(split, label, doc_id, content, length): documents with their raw bytes."""
    return (
        classify_entries(listing, root, keep_empty)
        .where(F.col("reason").isNull())
        .select("split", "label", "doc_id", "content", "length")
    )


def quarantine(listing: DataFrame, root: str = "/corpus") -> DataFrame:
    """(path, reason, length, modification_time) for entries that are not documents."""
    return (
        classify_entries(listing, root)
        .where(F.col("reason").isNotNull())
        .select("path", "reason", "length", "modification_time")
    )


def decode_documents(docs: DataFrame, content_col: str = "content", text_col: str = "text") -> DataFrame:
    """Replace a binary content column by its text, invalid UTF-8 repaired rather than fatal."""
    others = [c for c in docs.columns if c != content_col]
    return docs.select(*others, decode_utf8(content_col).alias(text_col))


def decode_listing(listing: DataFrame) -> DataFrame:
    """(path, text, bad_bytes) for every entry; invalid UTF-8 becomes U+FFFD."""
    return listing.select(
        "path",
        F.coalesce(decode_utf8("content"), F.lit("")).alias("text"),
        (~F.coalesce(is_valid_utf8("content"), F.lit(True))).alias("bad_bytes"),
    )


def corpus_census(docs: DataFrame) -> DataFrame:
    """(label, train, test, total) documents per label and split."""
    return docs.groupBy("label").agg(
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "test").alias("test"),
        F.count(F.lit(1)).alias("total"),
    )


def split_class_counts(listing: DataFrame, root: str = "/corpus") -> DataFrame:
    """(split, label, documents, empty_documents) with zero-byte files kept as documents."""
    return (
        classify_entries(listing, root, keep_empty=True)
        .where(F.col("reason").isNull())
        .groupBy("split", "label")
        .agg(F.count(F.lit(1)).alias("documents"), F.count_if(F.col("length") == 0).alias("empty_documents"))
    )


def write_packed(docs: DataFrame, path: str, mode: str = "overwrite", sort_cols=("label", "doc_id")) -> None:
    """Store documents one folder per split, globally sorted by label then id.

    Range partitioning on (split, label, doc_id) gives sorted, evenly sized
    files; a large class spreads over many ranges instead of one task.
    """
    cols = ["split", *sort_cols]
    (
        docs.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .write.mode(mode)
        .partitionBy("split")
        .parquet(path)
    )


def read_packed_split(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Read one split of a packed corpus written by :func:`write_packed`."""
    return spark.read.parquet(f"{path.rstrip('/')}/split={split}").select(F.lit(split).alias("split"), "*")


def read_class_folders(spark: SparkSession, folder: str, split: str) -> DataFrame:
    """(split, label, doc_id, text) of the files in the class folders of ``folder``, names exactly as on disk.

    Empty and hidden files, and files directly in ``folder`` or in deeper
    folders, are no documents.
    """
    root = storage.qualified(spark, folder).rstrip("/") + "/"
    parts = F.split(F.substr("path", F.lit(len(root) + 1)), "/", -1)
    files = read_corpus_files(spark, _glob_escape(folder)).where((F.size(parts) == 2) & (F.col("length") > 0))
    named = files.select(F.lit(split).alias("split"), parts[0].alias("label"), parts[1].alias("doc_id"), decode_utf8("content").alias("text"))
    return named.where(~F.col("doc_id").startswith(".") & ~F.col("doc_id").startswith("_"))


def read_corpus_files(spark: SparkSession, root: str, keep_empty: bool = False) -> DataFrame:
    """List a corpus folder tree as ``path, modification_time, length, content``.

    Uses Spark's binary file source, which reads each file as one record and
    skips zero-byte and hidden files. With ``keep_empty`` the listing comes
    from ``SparkContext.binaryFiles`` instead, which also returns zero-byte
    files (its records carry no modification time).
    """
    if not keep_empty:
        return (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(root)
            .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
        )
    rdd = spark.sparkContext.binaryFiles(root.rstrip("/") + "/*/*/*")
    df = spark.createDataFrame(rdd, "path string, content binary")
    return df.select(
        "path",
        F.lit(None).cast("timestamp").alias("modification_time"),
        F.octet_length("content").cast("bigint").alias("length"),
        "content",
    )
