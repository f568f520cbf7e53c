"""Storing and loading count models.

Native storage is one folder holding three Parquet tables plus the text
settings: ``doc_counts``, ``word_counts``, ``token_totals``, ``settings``.
Saving replaces the whole folder's tables, so an older model with more part
files leaves nothing behind; loading reads every part.

Models written by older tools come as '@'-keyed key/value tables with 32-bit
counts; :func:`read_saved_word_counts` and :func:`read_saved_class_counts`
parse them, undoing counts that wrapped past 2^31-1, and
:func:`validate_saved_model` lists inconsistencies before such a model is
used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.functions.keys import after_last_at, before_last_at, unwrap_int32
from tallybayes.operators.model import NaiveBayesModel, class_token_totals
from tallybayes.operators.tokens import TextSettings
from tallybayes.sources import storage

MODEL_TABLES = ("doc_counts", "word_counts", "token_totals")


class ModelError(RuntimeError):
    """A stored model is missing or inconsistent."""


def save_model(model: NaiveBayesModel, path: str, mode: str = "overwrite") -> None:
    """Write the three count tables and the settings under ``path``."""
    base = path.rstrip("/")
    spark = model.doc_counts.sparkSession
    model.doc_counts.select("label", F.col("doc_count").cast("bigint")).write.mode(mode).parquet(f"{base}/doc_counts")
    model.word_counts.select("label", "word", F.col("word_count").cast("bigint")).write.mode(mode).parquet(
        f"{base}/word_counts"
    )
    # Totals of a trained model come from the word counts just stored, so
    # the corpus is not tokenized a second time.
    totals = (
        class_token_totals(spark.read.parquet(f"{base}/word_counts"))
        if model.derived_totals
        else model.token_totals
    )
    totals.select("label", F.col("token_total").cast("bigint")).write.mode(mode).parquet(f"{base}/token_totals")
    settings = spark.createDataFrame(
        [(list(model.settings.stop_words), model.settings.split_compounds, model.smoothing)],
        "stop_words array<string>, split_compounds boolean, smoothing string",
    )
    settings.coalesce(1).write.mode(mode).parquet(f"{base}/settings")


def replace_model(model: NaiveBayesModel, path: str) -> None:
    """Put a model in the place of everything at ``path``, once it has been written completely beside it."""
    staged = f"{path.rstrip('/')}.new-{uuid.uuid4().hex}"
    save_model(model, staged)
    storage.replace_folder(model.doc_counts.sparkSession, staged, path)


def load_model(spark: SparkSession, path: str) -> NaiveBayesModel:
    """Read a model stored by :func:`save_model`; raises :class:`ModelError` if a table is missing."""
    base = path.rstrip("/")
    for t in (*MODEL_TABLES, "settings"):
        if not storage.exists(spark, f"{base}/{t}"):
            raise ModelError(f"model at {base} has no {t} table")
    row = spark.read.parquet(f"{base}/settings").first()
    settings = TextSettings(tuple(row["stop_words"]), bool(row["split_compounds"]))
    return NaiveBayesModel(
        spark.read.parquet(f"{base}/doc_counts"),
        spark.read.parquet(f"{base}/word_counts"),
        spark.read.parquet(f"{base}/token_totals"),
        settings,
        row["smoothing"],
    )


def read_saved_word_counts(saved: DataFrame) -> DataFrame:
    """(label, word, word_count, wrapped) from '<label>@<word>' keys.

    Words never hold '@', so the key is cut at its last '@'. A negative
    stored value is a wrapped 32-bit count.
    """
    return saved.select(
        before_last_at("key").alias("label"),
        after_last_at("key").alias("word"),
        unwrap_int32("value").alias("word_count"),
        (F.col("value") < 0).alias("wrapped"),
    )


def read_saved_class_counts(saved: DataFrame) -> DataFrame:
    """(label, doc_count, token_total): one row per class key, NULL where a kind is missing."""
    v = unwrap_int32("value")
    return saved.groupBy(F.col("key").alias("label")).agg(
        F.max(F.when(F.col("kind") == "doc_count", v)).alias("doc_count"),
        F.max(F.when(F.col("kind") == "token_total", v)).alias("token_total"),
    )


def model_from_saved(
    word_counts: DataFrame, class_counts: DataFrame, settings: TextSettings | None = None
) -> NaiveBayesModel:
    """A scoring model from parsed saved tables, using the stored totals as T(c)."""
    wc = word_counts.select("label", "word", "word_count")
    dc = class_counts.where(F.col("doc_count").isNotNull()).select("label", "doc_count")
    tt = class_counts.where(F.col("token_total").isNotNull()).select("label", "token_total")
    return NaiveBayesModel(dc, wc, tt, settings or TextSettings())


def validate_saved_model(word_counts: DataFrame, class_counts: DataFrame) -> DataFrame:
    """(label, problem, detail): every inconsistency of a parsed saved model.

    Problems: 'wrapped_count' (detail = the word), 'no_total', 'no_doc_count',
    'total_mismatch' (detail = the summed word counts) and 'at_in_label'.
    """
    wrapped = word_counts.where(F.col("wrapped")).select(
        "label", F.lit("wrapped_count").alias("problem"), F.col("word").alias("detail")
    )
    sums = word_counts.groupBy("label").agg(F.sum("word_count").alias("word_sum"))
    per_class = class_counts.join(sums, "label", "full_outer")
    none = F.lit(None).cast("string")
    no_total = per_class.where(F.col("doc_count").isNotNull() & F.col("token_total").isNull()).select(
        "label", F.lit("no_total").alias("problem"), none.alias("detail")
    )
    no_doc = per_class.where(
        F.col("doc_count").isNull() & (F.col("word_sum").isNotNull() | F.col("token_total").isNotNull())
    ).select("label", F.lit("no_doc_count").alias("problem"), none.alias("detail"))
    mismatch = per_class.where(
        F.col("token_total").isNotNull()
        & (F.col("token_total") != F.coalesce(F.col("word_sum"), F.lit(0)))
    ).select(
        "label",
        F.lit("total_mismatch").alias("problem"),
        F.coalesce(F.col("word_sum"), F.lit(0)).cast("string").alias("detail"),
    )
    at = per_class.where(F.col("label").contains("@")).select(
        "label", F.lit("at_in_label").alias("problem"), none.alias("detail")
    )
    return wrapped.unionByName(no_total).unionByName(no_doc).unionByName(mismatch).unionByName(at)


def require_scorable(problems: DataFrame) -> None:
    """Raise :class:`ModelError` when a saved model must not be used for scoring."""
    bad = (
        problems.where(F.col("problem").isin("no_doc_count", "total_mismatch"))
        .select("label", "problem")
        .limit(20)
        .collect()
    )
    if bad:
        listed = ", ".join(f"{r.label} ({r.problem})" for r in bad)
        raise ModelError(f"stored model is inconsistent: {listed}")
